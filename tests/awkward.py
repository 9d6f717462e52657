"""Generate a small random fleet dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed keys, cells and documents. Timestamps cluster around
window, minute, hour, day and poll boundaries, and values have low cardinality so that ties are
common.
"""

import json
from random import Random

from hypocaust.plans.defaults import INSPECTED_HUB
from tests.support import (
    BOILER,
    NOW,
    TEMPERATURE,
    utc_datetime,
    reading_row,
    reverse_epoch,
    scenario_key,
)

HUBS = ["0000abcd"] * 3 + ["ffffffff", INSPECTED_HUB, "00000000"]
MIDNIGHT = NOW // 86_400 * 86_400
POLL = MIDNIGHT + 300
SPLIT = 1_706_745_600
SCAN_END = 1_709_287_200
SCAN_START = SCAN_END - 86_400
ANCHOR_EPOCHS = [
    7,
    MIDNIGHT - 3_600,
    MIDNIGHT,
    POLL,
    POLL + 3_600,
    SCAN_START,
    SCAN_END,
    NOW - 3_600,
]

BOILER_CODES = (1, 1, 1, 1, 0, 2, -1)
TEMPERATURES = (1_500, 2_000, 2_001, 2_050, 8_500)
EDGE_CASE_CELLS = [
    None,
    "",
    " 7",
    "7\n",
    "7.5",
    "7e1",
    "7°",
    "nan",
    "٧",
    "+7",
    "007",
    "-0",
    "+",
]
INTEGER_BOUNDARY_VALUES = ["9" * 21, "2147483647", "-2147483648", "2147483648"]
STATUSES = [
    None,
    "",
    "tbc",
    "TBC",
    " tbc ",
    "x\nTbc",
    "ｔｂｃ",
    "Running",
    "running\n",
    "runnıng",
]

BAD_BODIES = [
    None,
    "",
    "<html>down</html>",
    "null",
    '{"main":{"temp":280.0},"dt":3600',
    '{"main":{"temp":280.0},"dt":3600} tail',
    '{"main":{"temp":280.0},"dt":3600}]',
    '{"main":{"temp":280.0},"dt":3600},{}',
    '[{"main":{"temp":280.0},"dt":3600}]',
    "{'main':{'temp':280.0},'dt':3600}",
    '{"Main":{"temp":280.0},"dt":3600}',
    '{"main":{"temp":"280.0"},"dt":3600}',
    '{"main":{"temp":"NaN"},"dt":3600}',
    '{"main":{"temp":null},"dt":3600}',
    '{"main":{"temp":1e30},"dt":3600}',
    '{"main":{"temp":280.0,"dt":3600}}',
    '{"main":{"temp":280.0},"dt":"3600"}',
    '{"main":{"temp":280.0},"dt":3600.0}',
    '{"main":{"temp":280.0},"dt":-1}',
    '{"main":{"temp":280.0},"dt":1709291100000}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _FleetGenerator(seed)
    catalog = generator.catalog()
    runs = generator.runs([row[0] for row in catalog])
    run_keys = [row[0] for row in runs]
    return {
        "sensor_values": generator.readings(),
        "scenario_runs": runs,
        "run_queue": generator.queue(run_keys),
        "scenario_catalog": catalog,
        "cell_changes": generator.changes(run_keys),
        "weather_docs": generator.documents(),
        "outside_temp": generator.observations(),
        "catalog_cells": generator.cells(),
        "hubs": [
            ("0000abcd", 1),
            ("ffffffff", None),
            ("00000000", 2),
            ("idle", 1),
            ("far", 3),
        ],
        "preset_centres": [
            (7, 100.0, 0.0),
            (3, -100.0, 0.0),
            (12, 0.5, -202.5),
            (-1, 0.5, -202.5),
            (40, 90_000.0, 90_000.0),
        ],
    }


class _FleetGenerator(Random):
    def one(self, *options):
        return self.choice(options)

    def cell(self, *typical_values) -> str | None:
        return (
            self.choice(EDGE_CASE_CELLS + INTEGER_BOUNDARY_VALUES)
            if self.random() < 0.08
            else str(self.one(*typical_values))
        )

    def key(self, key: str) -> str:
        if self.random() > 0.04:
            return key
        padded_keys = [key + "\n", " " + key, key + "0"]
        return self.one(*padded_keys, key[:-1], key.replace("_", "-"), "é" + key[1:])

    def moment(self) -> int:
        offset = self.one(
            0, 0, 0, 3_600, 3_600, 60, 900, 1_800, 2_700, self.randrange(3_600)
        )
        return self.choice(ANCHOR_EPOCHS) + offset + self.randint(-3, 3)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 50
        self.shuffle(rows)
        return rows

    def readings(self) -> list[tuple]:
        rows = []
        for _ in range(3_000):
            hub, epoch = self.choice(HUBS), self.moment()
            sensor = self.one(
                TEMPERATURE, TEMPERATURE, BOILER, BOILER, BOILER, "rx000a04"
            )
            typical_values = BOILER_CODES if sensor == BOILER else TEMPERATURES
            seq = self.one(0, 1, 2, 9_999_999, self.randrange(10**7))
            next_poll = (epoch - 300) // 3_600 * 3_600 + 3_900
            arrival_epoch = self.one(
                epoch, epoch - 5, epoch + 7_200, next_poll, next_poll + 3_600, NOW
            )
            key = self.key(f"{hub}_{sensor}_{reverse_epoch(epoch)}_{seq:07d}")
            written_at = utc_datetime(
                min(max(arrival_epoch, 0), NOW), self.one(0, 0, 1)
            )
            rows.append(
                (
                    key,
                    self.cell(*typical_values),
                    self.one(hub, hub, hub, "relay"),
                    written_at,
                )
            )
        rows.append(("", "1", "silent", utc_datetime(MIDNIGHT)))
        # Cover an hour whose only reading is an idle boiler state in its last second.
        rows.append(reading_row(BOILER, MIDNIGHT - 1, 0, hub="deadbeef"))
        for _ in range(40):
            rows += self.series()
        return self.with_copies(_deduplicate_by_key(rows))

    def series(self) -> list[tuple]:
        """Generate one reading per second for a sensor; the sequence number may wrap around."""
        hub = self.choice(HUBS)
        start = max(self.moment() - self.randrange(70), 0)
        sensor, typical_values = self.one(
            (BOILER, BOILER_CODES), (TEMPERATURE, TEMPERATURES)
        )
        seq = 10**7 - self.randrange(140)
        value = self.choice(typical_values)
        rows = []
        for step in range(70):
            value = self.choice(typical_values) if self.random() < 0.1 else value
            rows.append(
                reading_row(sensor, start + step, value, (seq + step) % 10**7, hub)
            )
        return rows

    def catalog(self) -> list[tuple]:
        rows = []
        versions = [
            0,
            SPLIT - 10**6,
            SPLIT,
            SPLIT + 1,
            SPLIT + 10**6,
            MIDNIGHT,
            POLL,
            NOW - 1,
        ]
        for _ in range(130):
            key = scenario_key(
                self.randrange(5), self.choice(versions), self.choice(HUBS[:-1])
            )
            conditions = self.cell(100, 100, 100, -100), self.cell(0)
            numeric_cells = self.cell(10, 20, 20), *conditions, self.cell(1)
            controls = [
                self.cell(4),
                "1",
                "2",
                "3",
                "10",
                self.one("0", "0", "0", "0", None),
            ]
            rows.append(
                (
                    self.key(key),
                    self.one("1", "1", "1", "", None),
                    *numeric_cells,
                    *controls,
                )
            )
        rows.append((scenario_key(hub="deadbeef"), "1", *[None] * 10))
        return _deduplicate_by_key(rows)

    def runs(self, catalog_keys: list[str]) -> list[tuple]:
        rows = []
        for i in range(900):
            hub = self.choice(HUBS)
            if i < 200:
                start = self.moment()
                score = self.one(None, None, None, None, "x", "17")
            else:
                day = SPLIT + 86_400 * self.randint(-40, 25)
                start = day + self.one(-1, 0, 36_599, 36_600, self.randrange(86_400))
                score = self.cell(
                    -7, 100, 101, 103, self.randrange(200), self.randrange(200)
                )
            scenario = scenario_key(
                self.randrange(6), self.one(0, SPLIT, MIDNIGHT), hub
            )
            scenario_ref = self.one(
                scenario,
                scenario,
                scenario,
                self.key(scenario),
                self.choice([*catalog_keys, None]),
            )
            conditions = (
                self.cell(0, 0, 100, -100, self.randint(-150, 150)),
                self.cell(0, -25, self.randint(-250, 50)),
            )
            key = self.key(f"{hub}_{reverse_epoch(start)}_{scenario}")
            written_at = utc_datetime(start + self.one(0, 0, 20_000))
            rows.append(
                (
                    key,
                    scenario_ref,
                    self.cell(200, 205, 900),
                    *conditions,
                    score,
                    written_at,
                )
            )
        return _deduplicate_by_key(rows)

    def queue(self, run_keys: list[str]) -> list[tuple]:
        orphan_keys = [
            f"deadbeef_{reverse_epoch(self.moment())}_{scenario_key()}"
            for _ in range(20)
        ]
        claim_epochs = (NOW - 3_601, NOW - 3_600, NOW, NOW + 5, 0, -(2**63))
        rows = []
        for key in run_keys[20:230] + orphan_keys:
            status = self.one("tbc", "running", self.choice(STATUSES))
            rows.append((key, status, self.one(None, self.cell(*claim_epochs))))
        return _deduplicate_by_key(rows)

    def changes(self, run_keys: list[str]) -> list[tuple]:
        unknown_keys = [
            f"deadbeef_{reverse_epoch(start)}_{scenario_key()}" for start in range(8)
        ]
        keys = [*run_keys[10:50], *unknown_keys, "junk"]
        writes = [
            ("run_queue", "cd", "tbc"),
            ("run_queue", "cd", "running"),
            ("run_queue", "vepoch", "5"),
            ("scenario_runs", "score", "12"),
            ("scenario_runs", "settemp", "210"),
        ]
        rows = []
        for change_id in self.sample(range(10_000), 600):
            table, qualifier, cell = self.choice(writes)
            if self.random() < 0.3:
                table = self.one(table, table, "RUN_QUEUE")
                qualifier = self.one(qualifier, qualifier, "tempdif", "note", None)
                cell = self.choice(STATUSES + EDGE_CASE_CELLS)
            op = self.one("put", "put", "put", "put", "put", "delete", "PUT")
            changed_at = utc_datetime(
                NOW + 86_460 + self.randint(-4, 2), self.one(0, 0, 1)
            )
            rows.append(
                (change_id, table, self.choice(keys), op, qualifier, cell, changed_at)
            )
        return self.with_copies(rows)

    def observed(self) -> int:
        offset = self.one(
            0, 3_600, -10_800, -21_600, -43_200, self.randrange(-90_000, 0)
        )
        return max(
            self.choice([*ANCHOR_EPOCHS, SPLIT]) + offset + self.one(0, 0, 0, 1, -1), 0
        )

    def documents(self) -> list[tuple]:
        bodies = list(BAD_BODIES)
        for _ in range(120):
            kelvin = self.one(280, 272.895, 273.155, 273.145, 280.65, 310.5)
            document = {
                "sky": [{"main": "x"}],
                "main": {"temp": kelvin},
                "dt": self.observed(),
            }
            bodies.append(json.dumps(document, indent=self.one(None, 1)))
        return self.with_copies(
            [
                (
                    fetch_id,
                    self.one(1, 1, 2),
                    utc_datetime(NOW - self.randrange(4)),
                    body,
                )
                for fetch_id, body in enumerate(bodies)
            ]
        )

    def observations(self) -> list[tuple]:
        keys = {
            (self.one(1, 1, 2, 9), self.key(reverse_epoch(self.observed())))
            for _ in range(120)
        }
        return [(*key, self.cell(-300, 0, 750, 2_500)) for key in sorted(keys)]

    def cells(self) -> list[tuple]:
        qualifiers = [
            "group",
            "score",
            "iepoch",
            "tempdif",
            "run0",
            "run5",
            "grp",
            "Score",
            "run6",
        ]
        writes = {}
        for _ in range(400):
            key = self.key(scenario_key(self.one(0, 0, self.randrange(60)), NOW + 5))
            written_at = utc_datetime(NOW + self.randrange(3), self.one(0, 1_000))
            version_key = (
                key,
                self.one("fd", "fd", "fd", "FD", "fd "),
                self.choice(qualifiers),
                written_at,
            )
            writes[version_key] = self.one(None, "", self.cell(1, 2, 3), self.cell(4))
        return self.with_copies(
            [
                (*cell_key, cell, timestamp)
                for (*cell_key, timestamp), cell in writes.items()
            ]
        )


def _deduplicate_by_key(rows) -> list[tuple]:
    return list({row[0]: row for row in rows}.values())
