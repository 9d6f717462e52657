"""Put runs into temperature groups: each goes to the centre nearest to its conditions.

Distances are Euclidean on the unscaled (`outtempdif`, `tempdif`); ties go to the lowest cluster.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.operators.joins import skew_aware_join

# A set of centres is a model and travels inside the query plan, so its size is checked.
MAX_CENTRES = 10_000

# The models of many hubs are broadcast up to this many centres in all, which is about 50 MB.
MAX_BROADCAST_CENTRES = 1_000_000

# Up to this many centres are compared in generated code; more are looped over as an array.
_MAX_UNROLLED = 20

# How a fitted model holds its centres.
CENTRE_ARRAY_TYPE = (
    "ARRAY<STRUCT<cluster_id BIGINT, centre_out DOUBLE, centre_in DOUBLE>>"
)


class Centre(NamedTuple):
    """The middle of one temperature group, in hundredths of a degree."""

    cluster_id: int
    centre_out: float
    centre_in: float


def collect_centres(table: DataFrame) -> list[Centre]:
    """The rows of a table of `cluster_id`, `outtempdif` and `tempdif`, in cluster order."""
    rows = table.select("cluster_id", "outtempdif", "tempdif").take(MAX_CENTRES + 1)
    if len(rows) > MAX_CENTRES:
        raise ValueError(
            f"a table of temperature groups has at most {MAX_CENTRES} rows"
        )
    return sorted(Centre(*row) for row in rows)


def assign_clusters(runs: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest of `centres`: `cluster_id`, `centre_out`, `centre_in`, `squared_distance`.

    Also adds `runner_up`, the squared distance to the next centre. This is a projection, with no
    join or shuffle, so it works on streams too. No centres give nulls.
    """
    structs = ", ".join(
        f"struct(bigint('{int(cluster_id)}'), double('{float(x)!r}'), double('{float(y)!r}'))"
        for cluster_id, x, y in sorted(centres)
    )
    constant = F.expr(f"array({structs})").cast(CENTRE_ARRAY_TYPE)
    return _select_nearest_centre(runs.withColumn("centres", constant), len(centres))


def assign_clusters_by_key(
    runs: DataFrame, models: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Like `assign`, but each run uses the `centres` of the stored `models` that share `by`."""
    most, centres = models.agg(
        F.max(F.size("centres")), F.sum(F.size("centres"))
    ).first()
    return _select_nearest_centre(
        skew_aware_join(runs, with_join_hint(models, centres or 0), by), most or 0
    )


def with_join_hint(models: DataFrame, centres: int) -> DataFrame:
    """Have a join broadcast `models` if their number of `centres` allows it, and else shuffle."""
    return (
        F.broadcast(models)
        if centres <= MAX_BROADCAST_CENTRES
        else models.hint("merge")
    )


def _select_nearest_centre(runs: DataFrame, most: int) -> DataFrame:
    """Replace each row's `centres`, at most `most` and in cluster order, with the nearest one."""

    def squared_distance(centre: str) -> str:
        across = f"(outtempdif - {centre}.centre_out)"
        up = f"(tempdif - {centre}.centre_in)"
        return f"{across} * {across} + {up} * {up}"

    if 0 < most <= _MAX_UNROLLED:
        distances = F.array(
            *(F.expr(squared_distance(f"get(centres, {i})")) for i in range(most))
        )
    else:
        distances = F.expr(
            f"transform(centres, centre -> {squared_distance('centre')})"
        )
    least = F.array_min("_distances")
    nearest = F.get("centres", (F.array_position("_distances", least) - 1).cast("int"))
    # As a generator, the search is not copied into every filter and join key that uses its result.
    return (
        runs.withColumn("_distances", distances)
        .select("*", F.inline(F.array(nearest)).alias(*Centre._fields))
        .withColumns(
            {"squared_distance": least, "runner_up": _second_smallest("_distances")}
        )
        .drop("centres", "_distances")
    )


def _second_smallest(values: str) -> Column:
    return F.get(F.sort_array(F.array_compact(values)), 1)
