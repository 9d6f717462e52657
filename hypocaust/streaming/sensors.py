"""Streaming jobs that monitor hub sensor readings and upload activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypocaust.functions.arithmetic import integer_divide
from hypocaust.functions.cells import BOILER_SENSOR, BOILER_ON, TEMPERATURE_SENSOR
from hypocaust.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    is_written_by,
    floor_to,
)
from hypocaust.operators import boiler
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.strands import reading_count, unpack_readings
from hypocaust.operators.timeline import explode_time_blocks, with_neighbours
from hypocaust.session import materialise
from hypocaust.sources.decode import valid_readings
from hypocaust.sources.schemas import SENSOR_VALUES
from hypocaust.sources.tables import TableSpec
from hypocaust.streaming.job import StreamJob
from hypocaust.streaming.state import append_new_readings, packed_table_spec

# Live views drop readings uploaded more than this many seconds after their event time.
MAX_DELAY = 2 * HOUR

# Slide interval of the one-hour sliding window.
WINDOW_SLIDE_SECONDS = 900

# An alert is raised when a hub has no uploads for longer than this many seconds.
MAX_SILENCE = HOUR

PACKED_BOILER_READINGS = packed_table_spec("boiler_strands")
PACKED_BURNING_READINGS = packed_table_spec("burning_strands")
PACKED_TEMPERATURE_READINGS = packed_table_spec("temperature_strands")
BOILER_HOURS = TableSpec(
    "boiler_hours",
    "hub STRING, hour_epoch BIGINT, on_seconds BIGINT, switches BIGINT, overflows BIGINT",
    key=("hub", "hour_epoch"),
)
TEMPERATURE_QUARTERS = TableSpec(
    "temperature_quarters",
    "hub STRING, epoch BIGINT, readings BIGINT, low INT, peak INT, total BIGINT",
)
HEATING_SESSIONS = TableSpec(
    "heating_sessions",
    "hub STRING, first_epoch BIGINT, last_epoch BIGINT, on_seconds BIGINT",
    key=("hub", "first_epoch"),
)
LAST_UPLOADS = TableSpec(
    "last_uploads", "sender STRING, last_seen TIMESTAMP", key=("sender",)
)
SILENCES = TableSpec(
    "silences",
    "sender STRING, last_seen TIMESTAMP, back_at TIMESTAMP, silent_seconds BIGINT",
    key=("sender", "last_seen"),
)


class BoilerUsage(StreamJob):
    """Maintains hourly on-time, switch counts and overflow counts for each boiler.

    The two readings that form a switch can arrive days apart, so readings are stored in packed
    form and each batch re-aggregates the hours it affects.
    """

    name = "boiler_usage"
    sources = (SENSOR_VALUES,)

    def apply(self, batch: DataFrame, step: str) -> None:
        table = self.warehouse.log(PACKED_BOILER_READINGS)
        new_readings = append_new_readings(
            table, batch, valid_readings(batch, [BOILER_SENSOR]), step
        )
        epoch = F.col("epoch")
        hour_keys = list(BOILER_HOURS.key)
        # An hour's last minute also affects the next hour, whose first second may be a switch.
        hour_epoch = explode_time_blocks(epoch, epoch + MINUTE, HOUR).alias(
            "hour_epoch"
        )
        in_hour = floor_to(epoch, HOUR) == F.col("hour_epoch")
        affected_hours = (
            new_readings.select("*", hour_epoch)
            .groupBy(hour_keys)
            .agg(F.bool_or(in_hour).alias("reported"))
        )
        stored = table.read_dates(new_readings, epoch - HOUR, epoch + MINUTE).select(
            "*", hour_epoch
        )
        usage = (
            boiler.compute_activity(
                stored.join(affected_hours, hour_keys, "left_semi"), ["hour_epoch"]
            )
            .filter(in_hour)
            .groupBy(hour_keys)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("on_seconds", "switches", "overflows")
                )
            )
        )
        updates = (
            affected_hours.join(usage, hour_keys, "left")
            .filter("reported OR on_seconds > 0")
            .fillna(0)
        )
        self.warehouse.table(BOILER_HOURS).upsert(updates, step)

    def result(self) -> DataFrame:
        return self.warehouse.table(BOILER_HOURS).read()


class TemperatureSpans(StreamJob):
    """Computes each hub's min, max and mean temperature over a one-hour sliding window.

    Each batch appends partial aggregates per 15-minute slide, which are merged into windows on read.
    """

    name = "temperature_spans"
    sources = (SENSOR_VALUES,)

    def apply(self, batch: DataFrame, step: str) -> None:
        table = self.warehouse.log(PACKED_TEMPERATURE_READINGS)
        new_readings = append_new_readings(
            table, batch, _filter_on_time_readings(batch, TEMPERATURE_SENSOR), step
        )
        partial_aggs = new_readings.groupBy(
            "hub", floor_to("epoch", WINDOW_SLIDE_SECONDS).alias("epoch")
        ).agg(
            reading_count().alias("readings"),
            F.min("value").alias("low"),
            F.max("value").alias("peak"),
            F.sum(F.col("value").cast("bigint") * F.bit_count("seconds")).alias(
                "total"
            ),
        )
        self.warehouse.log(TEMPERATURE_QUARTERS).append(partial_aggs, step)

    def result(self) -> DataFrame:
        window = F.window(
            F.timestamp_seconds("epoch"),
            f"{HOUR} seconds",
            f"{WINDOW_SLIDE_SECONDS} seconds",
        )
        return (
            self.warehouse.log(TEMPERATURE_QUARTERS)
            .read()
            .withColumn("span", window)
            .groupBy("hub", F.unix_seconds("span.start").alias("span_start"))
            .agg(
                F.sum("readings").alias("readings"),
                F.min("low").alias("low"),
                F.max("peak").alias("peak"),
                (F.sum("total") / F.sum("readings")).alias("mean_temp"),
            )
        )


class HeatingSessions(StreamJob):
    """Maintains each hub's open and closed heating sessions. A late reading can merge two."""

    name = "heating_sessions"
    sources = (SENSOR_VALUES,)

    def apply(self, batch: DataFrame, step: str) -> None:
        boiler_on = _filter_on_time_readings(batch, BOILER_SENSOR).filter(
            F.col("value") == BOILER_ON
        )
        new_readings = append_new_readings(
            self.warehouse.log(PACKED_BURNING_READINGS), batch, boiler_on, step
        )
        table = self.warehouse.table(HEATING_SESSIONS)
        min_epochs = new_readings.groupBy("hub").agg(F.min("epoch").alias("earliest"))
        merge_candidates = (
            skew_aware_join(table.read(), min_epochs, ["hub"])
            .filter(
                F.col("earliest") - F.col("last_epoch") <= boiler.SESSION_GAP_SECONDS
            )
            .drop("earliest")
        )
        intervals = merge_candidates.withColumn("stored", F.lit(True)).unionByName(
            boiler.split_into_bursts(unpack_readings(new_readings)).withColumn(
                "stored", F.lit(False)
            )
        )
        session_window = Window.partitionBy("hub", "session")
        # Sessions are keyed by start time, so delete stored sessions merged into an earlier one.
        merged = boiler.assign_sessions(intervals).withColumns(
            {
                "swallowed": F.col("first_epoch")
                > F.min("first_epoch").over(session_window),
                "last_epoch": F.max("last_epoch").over(session_window),
                "on_seconds": F.sum("on_seconds").over(session_window),
            }
        )
        changes = merged.filter("stored OR NOT swallowed").drop("stored").distinct()
        table.upsert(changes, step, deleted=F.col("swallowed"))

    def result(self) -> DataFrame:
        return self.warehouse.table(HEATING_SESSIONS).read()


class SilenceAlerts(StreamJob):
    """Opens an alert when a hub stops uploading and closes it when uploads resume.

    Uploads from any hub advance the watermark, so an alert fires even if its hub sends no more data.
    """

    name = "silence_alerts"
    sources = (SENSOR_VALUES,)
    needs_order = True

    def prepare(self, uploads: DataFrame) -> DataFrame:
        return uploads.select("sender", F.col("written_at").alias("last_seen"))

    def apply(self, batch: DataFrame, step: str) -> None:
        last_uploads = self.warehouse.table(LAST_UPLOADS)
        # Gaps within a bucket cannot exceed `MAX_SILENCE`, so only its first and last upload matter.
        time_bucket = floor_to(F.unix_seconds("last_seen"), MAX_SILENCE).alias(
            "stretch"
        )
        buckets = materialise(
            batch.unionByName(last_uploads.read())
            .groupBy("sender", time_bucket)
            .agg(
                F.min("last_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        (watermark,) = buckets.agg(F.max(F.unix_micros("last_seen"))).first()
        gap_end = F.coalesce(F.unix_micros("after.first_seen"), F.lit(watermark))
        gap_micros = gap_end - F.unix_micros("last_seen")
        alerts = with_neighbours(
            buckets,
            ["sender"],
            "stretch",
            ["first_seen"],
            keep=gap_micros > MAX_SILENCE * MICROS_PER_SECOND,
        ).withColumns(
            {
                "back_at": F.col("after.first_seen"),
                "silent_seconds": integer_divide(gap_micros, MICROS_PER_SECOND),
            }
        )
        self.warehouse.table(SILENCES).upsert(alerts, step)
        latest = buckets.groupBy("sender").agg(F.max("last_seen").alias("last_seen"))
        last_uploads.replace(latest, step)

    def result(self) -> DataFrame:
        return self.warehouse.table(SILENCES).read()


def _filter_on_time_readings(uploads: DataFrame, sensor: str) -> DataFrame:
    return valid_readings(uploads, [sensor]).filter(
        is_written_by(F.col("epoch") + MAX_DELAY)
    )
