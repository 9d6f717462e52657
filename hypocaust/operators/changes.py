"""Apply the store's change log (CDC) of single-cell puts and row deletes to a snapshot.

The log is never replayed sequentially. A row depends only on its last delete and the last put of
each cell, and both are max aggregates. They are unaffected by duplicates, out-of-order arrival and
hot keys, and the same aggregation serves as streaming state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_applicable(qualifiers: Sequence[str]) -> Column:
    """Return whether a change is a delete or a put to one of `qualifiers`. Never null."""
    is_known_put = (F.col("op") == "put") & F.col("qualifier").isin(*qualifiers)
    return ((F.col("op") == "delete") | is_known_put).eqNullSafe(True)


def get_last_writes(
    changes: DataFrame, store: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Return the last delete time and the last put of each cell for each row key in `store`."""
    version = F.struct("changed_at", "change_id")
    put = F.struct(version.alias("stamp"), "cell")
    is_put = F.col("op") == "put"
    return (
        changes.filter((F.col("store") == store) & is_applicable(qualifiers))
        .groupBy("rowkey")
        .agg(
            F.max(F.when(~is_put, version)).alias("last_delete"),
            F.max(F.when(is_put, version)).alias("last_put"),
            *(
                F.max(F.when(is_put & (F.col("qualifier") == qualifier), put)).alias(
                    f"put_{qualifier}"
                )
                for qualifier in qualifiers
            ),
        )
    )


def last_writes_schema(qualifiers: Sequence[str]) -> str:
    """Return the output schema of `get_last_writes` as a DDL string."""
    version_type = "STRUCT<changed_at TIMESTAMP, change_id BIGINT>"
    put_fields = ", ".join(
        f"put_{qualifier} STRUCT<stamp {version_type}, cell STRING>"
        for qualifier in qualifiers
    )
    return f"rowkey STRING, last_delete {version_type}, last_put {version_type}, {put_fields}"


def combine_writes(writes: DataFrame) -> DataFrame:
    """Merge partial `get_last_writes` results into the result for the whole log."""
    max_aggs = (F.max(name).alias(name) for name in writes.drop("rowkey").columns)
    return writes.groupBy("rowkey").agg(*max_aggs)


def apply_writes(
    snapshot: DataFrame, writes: DataFrame, qualifiers: Sequence[str]
) -> DataFrame:
    """Apply `writes` (see `get_last_writes`) to `snapshot` and return only the affected rows.

    Adds `deleted`, plus the `last_change_id` and `last_changed_at` of the row's last put. The
    operation is idempotent.
    """
    never_deleted = F.isnull("last_delete")

    def is_after_last_delete(version_col: str) -> Column:
        return F.isnotnull(version_col) & (
            never_deleted | (F.col(version_col) > F.col("last_delete"))
        )

    def resolve_value(qualifier: str) -> Column:
        put_value = F.when(
            is_after_last_delete(f"put_{qualifier}.stamp"),
            F.col(f"put_{qualifier}.cell"),
        )
        return put_value.when(never_deleted, F.col(qualifier))

    return (
        writes.join(snapshot, "rowkey", "left")
        .withColumns({qualifier: resolve_value(qualifier) for qualifier in qualifiers})
        .select(
            *snapshot.columns,
            (~is_after_last_delete("last_put")).alias("deleted"),
            F.col("last_put.change_id").alias("last_change_id"),
            F.col("last_put.changed_at").alias("last_changed_at"),
        )
    )
