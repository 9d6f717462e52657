"""Skew-tolerant joins for data in which one hub has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import WINDOW_SECONDS
from hypocaust.functions.keys import MAX_SEQ

# Runs with the same values in these columns share a window.
WINDOW_COLUMNS = ["hub", "start_epoch"]

# Runs are joined to readings on hub and 15-minute bucket; a window overlaps five buckets.
QUARTER_SECONDS = 900

_QUARTER_EXPR = f"epoch div {QUARTER_SECONDS}"
_EXPLODE_QUARTERS_EXPR = (
    f"explode(sequence(start_epoch div {QUARTER_SECONDS}, "
    f"(start_epoch + {WINDOW_SECONDS}) div {QUARTER_SECONDS}))"
)

# Maximum number of 64-bit words in the `prefilter_by_keys` bitmap, about 100 MB when broadcast.
FILTER_WORDS = 1 << 21


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key `lookup_df` onto `df` so that adaptive query execution can split a hot key.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next
    operator does not rely on the join's partitioning. A lookup produced by `groupBy(keys)` violates
    the first condition, and a finer downstream `groupBy` violates the second. Null-safe keys hash
    differently from plain ones, which gives the join its own shuffles. Null keys match each other.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def has_max_seq() -> Column:
    """Return whether a reading has the maximum `seq`, which affects window boundary checks.

    A window is a key range whose bounds both end in that `seq`. Such a reading is therefore
    excluded in the window's first second and included at the instant the window ends.
    """
    return F.col("seq") == MAX_SEQ


def in_window(
    offset: Column, is_max_seq: Column | bool, length: int = WINDOW_SECONDS
) -> Column:
    """Return whether a reading taken `offset` seconds after a window starts falls within it."""
    return (offset - F.lit(is_max_seq).cast("int")).between(0, length - 1)


def join_first_hour(
    runs: DataFrame, events: DataFrame, by: Sequence[str] = (), length: int = 1
) -> DataFrame:
    """Join each run to its hub's `events` from `start_epoch` to one hour later, inclusive.

    An event starts at `epoch` and spans one second, or a whole minute if `length` is 60. This is an
    equi-join on hub, 15-minute bucket and `by`, which spreads a hot hub across buckets and compares
    a run only with rows near its window. Adds `offset`, which is `epoch` minus `start_epoch`.
    """
    return (
        events.selectExpr("*", f"{_QUARTER_EXPR} AS _quarter")
        .join(
            runs.selectExpr("*", f"{_EXPLODE_QUARTERS_EXPR} AS _quarter"),
            ["hub", *by, "_quarter"],
        )
        .selectExpr("* EXCEPT (_quarter)", "epoch - start_epoch AS offset")
        .filter(f"offset BETWEEN {1 - length} AND {WINDOW_SECONDS}")
    )


def prefilter_by_run_windows(
    readings: DataFrame,
    runs: DataFrame,
    num_words: int = FILTER_WORDS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Drop most readings that fall outside every run's window, before any shuffle.

    There are no false negatives, and the window join removes the false positives. Readings must
    also match a run on the `by` columns, which must have the same types on both sides.
    """
    run_buckets = runs.selectExpr("hub", *by, f"{_EXPLODE_QUARTERS_EXPR} AS quarter")
    return prefilter_by_keys(
        readings, ["hub", *by, _QUARTER_EXPR], run_buckets, num_words
    )


def prefilter_by_keys(
    df: DataFrame,
    key_exprs: Sequence[str],
    keys_df: DataFrame,
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Drop most rows of `df` whose `key_exprs` match no row of `keys_df`, before any shuffle.

    Keys are hashed into a bitmap of `num_words` words (a single-hash Bloom filter), which bounds
    the broadcast size regardless of the number of keys. Matching rows always pass, and the false
    positive rate rises as the bitmap fills.
    """
    num_bits = 64 * num_words
    bitmap = (
        keys_df.select(
            F.pmod(F.xxhash64(*keys_df.columns), F.lit(num_bits)).alias("place")
        )
        .groupBy(F.expr("place >> 6 AS _word"))
        .agg(F.expr("bit_or(1L << int(place & 63)) AS _bits"))
    )
    is_bit_set = F.expr("_word = _place >> 6 AND bit_get(_bits, int(_place & 63)) = 1")
    # Make `_place` non-nullable, or Spark would compute it a second time just for a null check.
    return (
        df.selectExpr(
            "*",
            f"ifnull(pmod(xxhash64({', '.join(key_exprs)}), {num_bits}), 0) AS _place",
        )
        .join(F.broadcast(bitmap), is_bit_set, "left_semi")
        .drop("_place")
    )
