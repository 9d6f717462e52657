"""Validate, parse and build row keys for the key-value store.

A key is a sequence of fixed-width fields joined by `_`. Time is stored as a reverse timestamp,
`MAX_EPOCH - epoch`, so that the latest row sorts first.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EPOCH = 9_999_999_999
MAX_SEQ = 9_999_999

_DIGIT = r"\d"


@dataclass(frozen=True)
class KeyField:
    """A row key field of `width` characters from the regex character class `alphabet`."""

    width: int
    alphabet: str

    def write(self, value: Column) -> Column:
        """Format `value` for this field, zero-padding it if the field is numeric."""
        return (
            F.lpad(value.cast("string"), self.width, "0")
            if self.alphabet == _DIGIT
            else value
        )


HUB_FIELD = KeyField(8, "[0-9a-f]")
SENSOR_FIELD = KeyField(8, r"\p{Alnum}")
REVERSED_TIME_FIELD = KeyField(10, _DIGIT)
SERIAL_FIELD = KeyField(7, _DIGIT)


class KeyLayout:
    """The ordered, named fields of a table's row key.

    `text`, `number` and `epoch` never fail, but are only meaningful for keys that pass `matches`.
    """

    def __init__(self, **fields: KeyField):
        self._pieces = fields
        pattern = "_".join(
            f"{field.alphabet}{{{field.width}}}" for field in fields.values()
        )
        # Anchor with `\z` because `$` would accept a trailing newline.
        self._pattern = rf"\A{pattern}\z"
        self._positions = {}
        position = 1
        for name, field in fields.items():
            self._positions[name] = position
            position += field.width + 1

    def matches(self, key_col: str = "rowkey") -> Column:
        """Check whether `key_col` matches this layout exactly. Returns null for a null key."""
        return F.expr(f"{key_col} RLIKE r'{self._pattern}'")

    def text(self, field_name: str, key_col: str = "rowkey") -> Column:
        """Extract a field as a string."""
        return F.expr(self._cut(field_name, key_col))

    def number(self, field_name: str, key_col: str = "rowkey") -> Column:
        """Extract a numeric field as a BIGINT."""
        return F.expr(f"try_cast({self._cut(field_name, key_col)} AS BIGINT)")

    def epoch(self, key_col: str = "rowkey") -> Column:
        """The key's own time, in seconds since 1970."""
        return MAX_EPOCH - self.number("rev", key_col)

    def build(self, **values: Column) -> Column:
        """Build a row key from the named field values."""
        parts = (field.write(values[name]) for name, field in self._pieces.items())
        return F.concat_ws("_", *parts)

    def during(
        self, first_epoch: int, last_epoch: int, key_col: str = "rowkey"
    ) -> Column:
        """Check whether the key's time is in an inclusive range, using a cheap string comparison."""
        low, high = (
            min(max(MAX_EPOCH - bound, 0), MAX_EPOCH)
            for bound in (last_epoch, first_epoch)
        )
        return self.text("rev", key_col).between(
            *(REVERSED_TIME_FIELD.write(F.lit(n)) for n in (low, high))
        )

    def _cut(self, field_name: str, key_col: str) -> str:
        # Keys are ASCII, so slice by byte to avoid the cost of counting UTF-8 characters.
        start = self._positions[field_name]
        width = self._pieces[field_name].width
        return f"string(substring(binary({key_col}), {start}, {width}))"


READING_KEY = KeyLayout(
    hub=HUB_FIELD, sensor=SENSOR_FIELD, rev=REVERSED_TIME_FIELD, seq=SERIAL_FIELD
)
CATALOG_KEY = KeyLayout(
    hub=HUB_FIELD, rev=REVERSED_TIME_FIELD, scenario_id=SERIAL_FIELD
)
RUN_KEY = KeyLayout(
    hub=HUB_FIELD,
    rev=REVERSED_TIME_FIELD,
    catalog_hub=HUB_FIELD,
    catalog_rev=REVERSED_TIME_FIELD,
    scenario_id=SERIAL_FIELD,
)
OBSERVATION_KEY = KeyLayout(rev=REVERSED_TIME_FIELD)


def has_hub_prefix(hub: str) -> Column:
    """Check whether `rowkey` starts with `hub`. The predicate pushes down to the Parquet scan."""
    return F.col("rowkey").startswith(f"{hub}_")


def reading_key() -> Column:
    """Rebuild a decoded reading's row key, which is cheaper than carrying it through a shuffle."""
    return READING_KEY.build(
        hub=F.col("hub"),
        sensor=F.col("sensor"),
        rev=MAX_EPOCH - F.col("epoch"),
        seq=F.col("seq"),
    )


def catalog_key(version_epoch: int) -> Column:
    """Build the catalog key for the row's `hub` and `scenario_id` at `version_epoch`."""
    if not 0 <= version_epoch <= MAX_EPOCH:
        raise ValueError(
            f"a key cannot hold the time {version_epoch}; give seconds since 1970"
        )
    return CATALOG_KEY.build(
        hub=F.col("hub"),
        rev=F.lit(MAX_EPOCH - version_epoch),
        scenario_id=F.col("scenario_id"),
    )


def time_sort_key() -> Column:
    """Return a numeric sort key that orders a sensor's readings by `epoch`, then `seq`."""
    return F.col("epoch") * (MAX_SEQ + 1) + F.col("seq")


def rowkey_sort_key() -> Column:
    """Return a numeric sort key matching a sensor's row key order: latest first, then `seq`."""
    return (MAX_EPOCH - F.col("epoch")) * (MAX_SEQ + 1) + F.col("seq")
