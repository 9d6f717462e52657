"""Pack up to 60 readings per row using a bitmask, to deduplicate them and reduce shuffle volume.

A hub numbers its messages, so while a sensor reports every second, `epoch` and `seq` increase
together. A packed row encodes such a series within one minute: each bit i set in `seconds`
represents the reading at `epoch + i` with `seq + i`. Packing is lossless for any input; a reading
that fits no series gets its own row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import MINUTE, WINDOW_SECONDS
from hypocaust.operators.joins import WINDOW_COLUMNS, has_max_seq, join_first_hour

PACKED_READINGS_SCHEMA = "hub STRING, sensor STRING, epoch BIGINT, seq BIGINT, value INT, edge BOOLEAN, seconds BIGINT"

FULL_MINUTE_MASK = (1 << MINUTE) - 1


def pack_readings(
    readings: DataFrame, *extra_cols: str, tasks: int | None = None
) -> DataFrame:
    """Pack valid `readings` into bitmask rows, preserving `extra_cols`.

    Duplicates set the same bit and so collapse. `edge` flags rows that contain an edge reading.
    Each task holds its packed rows in memory, so scale `tasks` with the number of readings.
    """
    packed = pack_without_shuffle(readings, *extra_cols)
    key_cols = packed.drop("seconds").columns
    if tasks:
        packed = packed.repartition(tasks, *key_cols)
    return packed.groupBy(key_cols).agg(F.bit_or("seconds").alias("seconds"))


def pack_without_shuffle(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Like `pack_readings`, but without a shuffle: one row per reading, including duplicates."""
    second = f"int(epoch % {MINUTE})"
    minute_aligned_cols = (
        F.expr(f"{name} - {second} AS {name}") for name in ("epoch", "seq")
    )
    edge = has_max_seq().alias("edge")
    seconds = F.expr(f"1L << {second} AS seconds")
    return readings.select(
        "hub", "sensor", *minute_aligned_cols, "value", edge, *extra_cols, seconds
    )


def unpack_readings(packed: DataFrame) -> DataFrame:
    """Expand packed rows into one row per reading."""
    return (
        explode_bits(packed, "seconds")
        .withColumns({name: F.expr(f"{name} + bit") for name in ("epoch", "seq")})
        .drop("seconds", "bit")
    )


def deduplicate_readings(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid readings and drop the long row key. Duplicates collapse map-side."""
    return unpack_readings(pack_readings(readings, *extra_cols))


def subtract_readings(packed: DataFrame, existing: DataFrame) -> DataFrame:
    """Remove the readings in `existing` from `packed`. Both inputs must be packed."""
    key_cols = packed.drop("seconds").columns
    existing_masks = existing.groupBy(key_cols).agg(F.bit_or("seconds").alias("_known"))
    return (
        packed.join(existing_masks, key_cols, "left")
        .selectExpr(*key_cols, "seconds & ~ifnull(_known, 0) AS seconds")
        .filter("seconds != 0")
    )


def join_run_windows(runs: DataFrame, packed: DataFrame) -> DataFrame:
    """Join each run to the packed rows that overlap its window, masking out readings outside it."""
    return (
        join_first_hour(runs, packed, length=MINUTE)
        .withColumn("seconds", F.expr(mask_in_window(delay="int(edge)")))
        .filter("seconds != 0")
    )


def count_per_window(runs: DataFrame, packed: DataFrame, *group_cols: str) -> DataFrame:
    """Count `readings` per distinct run window and `group_cols`. Empty windows are omitted."""
    mask_counts = packed.groupBy("hub", "epoch", "edge", "seconds", *group_cols).count()
    return (
        join_run_windows(runs.select(WINDOW_COLUMNS).distinct(), mask_counts)
        .groupBy(*WINDOW_COLUMNS, *group_cols)
        .agg(F.expr("sum(count * bit_count(seconds)) AS readings"))
    )


def reading_count(mask: Column | str = "seconds") -> Column:
    """Return an aggregate expression that counts the readings in a group of packed rows."""
    return F.sum(F.bit_count(mask))


def explode_bits(df: DataFrame, mask: str) -> DataFrame:
    """Emit one row per second set in the SQL expression `mask`, with its position as `bit`."""
    return (
        df.selectExpr("*", f"({mask}) & {FULL_MINUTE_MASK} AS _mask")
        .selectExpr("*", f"explode({bit_range('_mask')}) AS bit")
        .filter("bit_get(_mask, bit) = 1")
        .drop("_mask")
    )


def bit_range(mask: str) -> str:
    """Return SQL for a short range of positions covering all bits set in `mask` (null if none)."""
    lowest_bit = f"bit_count(({mask} & -{mask}) - 1)"
    upper_bound = f"int(rint(log2({mask})))"
    return f"sequence({lowest_bit}, {upper_bound})"


def mask_before_epoch(epoch: str) -> str:
    """Return SQL for a bitmask of the seconds in the row's minute that fall before `epoch`."""
    return f"((1L << int(least(greatest({epoch} - epoch, 0), {MINUTE}))) - 1)"


def mask_in_window(delay: str | int) -> str:
    """Return SQL that masks the row's `seconds` to the hour starting at `start_epoch + delay`."""
    start = f"start_epoch + {delay}"
    return f"seconds & {mask_before_epoch(f'{start} + {WINDOW_SECONDS}')} & ~{mask_before_epoch(start)}"
