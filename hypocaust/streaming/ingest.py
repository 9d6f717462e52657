"""Streaming ingestion jobs. Input rows may be out of order, late or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import utc_date
from hypocaust.jobs.loading import load_uploads, get_quarantine_spec, quarantine_rows
from hypocaust.operators import weather
from hypocaust.operators.changes import (
    combine_writes,
    get_last_writes,
    last_writes_schema,
    apply_writes,
)
from hypocaust.operators.validation import OBSERVATION_RULES, find_validation_errors
from hypocaust.session import materialise
from hypocaust.sources.decode import valid_observations
from hypocaust.sources.schemas import (
    CELL_CHANGES,
    OUTSIDE_TEMP,
    QUEUE_CELLS,
    RUN_QUEUE,
    SENSOR_VALUES,
    WEATHER_DOCS,
)
from hypocaust.sources.tables import TableSpec
from hypocaust.streaming.job import StreamJob
from hypocaust.streaming.state import upsert_aggregates

UPLOAD_LEDGER = TableSpec(
    "upload_ledger",
    "sender STRING, arrival_date DATE, received BIGINT, copies BIGINT, bad_keys BIGINT, "
    "bad_values BIGINT, accepted BIGINT",
)
FETCHED_TEMPERATURES = TableSpec(
    "fetched_temperatures",
    "location_id BIGINT, epoch BIGINT, curt INT, fetched_at TIMESTAMP, file_name STRING, "
    "fetch_id BIGINT",
    key=("location_id", "epoch"),
)
APPLIED_FETCHES = TableSpec(
    "applied_fetches",
    f"{FETCHED_TEMPERATURES.schema}, stored_curt INT",
    FETCHED_TEMPERATURES.key,
)
QUEUE_WRITES = TableSpec(
    "queue_writes", last_writes_schema(QUEUE_CELLS), key=("rowkey",)
)


class ReadingsIngest(StreamJob):
    """Loads valid, deduplicated uploads into the typed readings table and logs counts by status."""

    name = "readings_ingest"
    sources = (SENSOR_VALUES,)

    def apply(self, batch: DataFrame, step: str) -> None:
        accepted = load_uploads(self.warehouse, batch, step)
        rejected = self.warehouse.table(get_quarantine_spec(SENSOR_VALUES)).written_by(
            step
        )
        error_type = F.when(F.col("reason") == "bad_key", "bad_keys").otherwise(
            "bad_values"
        )
        group_cols = [
            "sender",
            utc_date(F.unix_seconds("written_at")).alias("arrival_date"),
        ]
        entries = (
            batch.select(*group_cols, F.lit("received").alias("entry"))
            .union(accepted.select(*group_cols, F.lit("accepted")))
            .union(rejected.select(*group_cols, error_type))
        )
        count_exprs = (
            F.count_if(F.col("entry") == name).alias(name)
            for name in ("received", "bad_keys", "bad_values", "accepted")
        )
        ledger = (
            entries.groupBy("sender", "arrival_date")
            .agg(*count_exprs)
            .withColumn("copies", F.expr("received - bad_keys - bad_values - accepted"))
        )
        self.warehouse.log(UPLOAD_LEDGER).append(ledger, step)

    def result(self) -> DataFrame:
        sender, arrival_date, *count_cols = UPLOAD_LEDGER.columns
        ledger = self.warehouse.log(UPLOAD_LEDGER).read()
        return ledger.groupBy(sender, arrival_date).agg(
            *(F.sum(c).alias(c) for c in count_cols)
        )


class WeatherIngest(StreamJob):
    """Upserts the latest fetched temperature per location and time, regardless of arrival order."""

    name = "weather_ingest"
    sources = (WEATHER_DOCS,)

    def prepare(self, documents: DataFrame) -> DataFrame:
        return weather.parse_documents(documents)

    def apply(self, batch: DataFrame, step: str) -> None:
        quarantine_rows(
            self.warehouse, WEATHER_DOCS, batch.filter(F.isnotnull("reason")), step
        )
        table = self.warehouse.table(FETCHED_TEMPERATURES)
        upsert_aggregates(
            table, weather.extract_observations(batch), weather.latest_fetches, step
        )

    def result(self) -> DataFrame:
        fetched = self.warehouse.table(FETCHED_TEMPERATURES).read()
        rowkey = weather.observation_key().alias("rowkey")
        return fetched.select("location_id", rowkey, "curt", "fetch_id")


class OutsideTemperatures(StreamJob):
    """Upserts raw weather responses into the outside temperature table that all other jobs read.

    That table has no lineage column, so `APPLIED_FETCHES` records the source fetch of each value to
    prevent an older fetch from overwriting it. It also keeps the value stored before any fetch.
    """

    name = "outside_temperatures"
    sources = (WEATHER_DOCS,)

    def prepare(self, documents: DataFrame) -> DataFrame:
        return weather.parse_documents(documents)

    def apply(self, batch: DataFrame, step: str) -> None:
        self._set_broken_rows_aside()
        quarantine_rows(
            self.warehouse, WEATHER_DOCS, batch.filter(F.isnotnull("reason")), step
        )
        applied = self.warehouse.table(APPLIED_FETCHES)
        applied.upsert(
            lambda: self._winners(materialise(weather.extract_observations(batch))),
            step,
        )
        self.warehouse.table(OUTSIDE_TEMP).upsert(
            weather.encode_observations(applied.written_by(step)), step
        )

    def result(self) -> DataFrame:
        applied = self.warehouse.table(APPLIED_FETCHES).read().drop("curt")
        stored = valid_observations(self.warehouse.table(OUTSIDE_TEMP).read())
        return stored.join(applied, list(APPLIED_FETCHES.key), "left").select(
            "location_id",
            weather.observation_key().alias("rowkey"),
            "epoch",
            "curt",
            "fetch_id",
            F.nvl2("fetch_id", "stored_curt", "curt").alias("stored_curt"),
        )

    def _set_broken_rows_aside(self) -> None:
        table = self.warehouse.table(OUTSIDE_TEMP)
        step = f"{self.name}-first-sweep"
        if not table.has(step):
            invalid_rows = materialise(
                find_validation_errors(table.read(), OBSERVATION_RULES)
            )
            quarantine_rows(self.warehouse, OUTSIDE_TEMP, invalid_rows, step)
            table.delete(invalid_rows, step)

    def _winners(self, fetches: DataFrame) -> DataFrame:
        """Return the latest known fetch and `stored_curt` for each observation in `fetches`."""
        join_keys = list(APPLIED_FETCHES.key)
        rowkey = weather.observation_key()
        applied = (
            self.warehouse.table(APPLIED_FETCHES)
            .read()
            .join(fetches, join_keys, "left_semi")
        )
        in_range = F.col("rowkey").between(
            *fetches.agg(F.min(rowkey), F.max(rowkey)).first()
        )
        stored = valid_observations(
            self.warehouse.table(OUTSIDE_TEMP).read().filter(in_range)
        )
        original_values = applied.select(*join_keys, "stored_curt").union(
            stored.join(applied, join_keys, "left_anti")
        )
        latest = weather.latest_fetches(
            applied.drop("stored_curt").unionByName(fetches)
        )
        return latest.join(original_values, join_keys, "left")


class QueueMirror(StreamJob):
    """Applies CDC puts and deletes from the source store to the queue table.

    Each key's latest delete is kept as a tombstone, so a late, older put cannot restore the row.
    """

    name = "queue_mirror"
    sources = (CELL_CHANGES,)

    def apply(self, batch: DataFrame, step: str) -> None:
        history, queue = map(self.warehouse.table, (QUEUE_WRITES, RUN_QUEUE))
        upsert_aggregates(
            history,
            get_last_writes(batch, RUN_QUEUE.name, QUEUE_CELLS),
            combine_writes,
            step,
        )
        last_writes = history.written_by(step)
        queue.upsert(
            lambda: apply_writes(queue.read(), last_writes, QUEUE_CELLS),
            step,
            F.col("deleted"),
        )

    def result(self) -> DataFrame:
        return self.warehouse.table(RUN_QUEUE).read()
