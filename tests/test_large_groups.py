"""Test operators that split large groups against naive per-group implementations."""

from random import Random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from hypocaust.operators.intervals import with_min_over_intervals
from hypocaust.operators.nearest import join_nearest_option
from hypocaust.operators.ranking import (
    exact_median,
    range_partition_and_sort,
    with_row_number,
)
from hypocaust.operators.timeline import (
    join_as_of,
    with_neighbours,
    with_running_aggregate,
)
from tests.support import assert_rows_equal, create_df, settings

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing, which would merge the splits under test into one task."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def series() -> dict[str, list[int]]:
    """Return sorted epochs per key, spanning many days and heavily skewed towards one key."""
    rng = Random(3)
    sizes = {"busy": 900, "quiet": 12, "pair": 2, "single": 1}
    return {
        key: sorted(rng.sample(range(40 * 86_400), size)) for key, size in sizes.items()
    }


@pytest.fixture
def moments(spark, series):
    rows = [(key, epoch) for key, epochs in series.items() for epoch in epochs]
    return create_df(spark, "key STRING, epoch BIGINT", rows)


def test_hot_key_is_spread_evenly_across_partitions(moments):
    partition_sizes_df = (
        range_partition_and_sort(moments, ["key", "epoch"]).groupBy("_range").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 200


def test_row_numbers(moments, series):
    expected = [
        (key, epoch, n)
        for key in series
        for n, epoch in enumerate(series[key], start=1)
    ]
    assert_rows_equal(
        with_row_number(moments, ["key"], ["epoch"], "position"), expected
    )


def test_exact_median(moments, series):
    histogram_df = moments.groupBy("key", (F.col("epoch") % 97).alias("value")).count()
    expected = [
        (key, median_low(epoch % 97 for epoch in series[key])) for key in series
    ]
    assert_rows_equal(
        exact_median(histogram_df, ["key"], "value", "count", "median"), expected
    )


def test_neighbours_match_lag_and_lead(moments, series):
    result_df = with_neighbours(moments, ["key"], "epoch")
    expected = [
        (key, *triple)
        for key, epochs in series.items()
        for triple in zip(
            epochs, [None, *epochs[:-1]], [*epochs[1:], None], strict=True
        )
    ]
    assert_rows_equal(
        result_df.selectExpr("key", "epoch", "before.epoch b", "after.epoch a"),
        expected,
    )


def test_running_totals(moments, series):
    expected = [
        (key, epoch, n)
        for key in series
        for n, epoch in enumerate(series[key], start=1)
    ]
    assert_rows_equal(
        with_running_aggregate(moments, ["key"], "epoch", "so_far", F.sum, F.lit(1)),
        expected,
    )


def test_as_of_join(spark, moments, series):
    timestamps = [-1, *range(0, 50 * 86_400, 99_991), *series["quiet"]]
    lookups = [(key, ts) for key in [*series, "unknown", None] for ts in timestamps]
    lookups_df = create_df(spark, "key STRING, at BIGINT", lookups)
    result_df = join_as_of(lookups_df, moments, ["key"], "at", "epoch")
    expected = [
        (
            key,
            ts,
            max((epoch for epoch in series.get(key, []) if epoch <= ts), default=None),
        )
        for key, ts in lookups
    ]
    assert_rows_equal(result_df.select("key", "at", "latest.epoch"), expected)


def test_min_over_covering_intervals(spark):
    rng = Random(5)
    intervals = [
        (*sorted(rng.sample(range(38), 2)), rng.randrange(99)) for _ in range(25)
    ]
    result_df = with_min_over_intervals(
        create_df(
            spark, "step BIGINT, steps BIGINT", [(step, 37) for step in range(37)]
        ),
        create_df(spark, "first_step BIGINT, end_step BIGINT, value BIGINT", intervals),
        [],
        "value",
    )
    values_by_step = {
        step: [value for start, end, value in intervals if start <= step < end]
        for step in range(37)
    }
    assert_rows_equal(
        result_df,
        [(step, 37, min(values)) for step, values in values_by_step.items() if values],
    )


def test_nearest_neighbour_join_with_many_options(spark):
    rng = Random(11)
    options = [
        ("many", rng.randint(-20, 20), rng.randint(-20, 20), n) for n in range(600)
    ]
    options += [
        ("many", 2**31 - 1, -(2**31), 600),
        ("few", 3, 4, 1),
        ("few", -3, -4, 0),
    ]
    queries = [("many", rng.randint(-60, 60), rng.randint(-30, 30)) for _ in range(400)]
    queries += [("many", 2**31 - 9, -(2**31)), ("few", 0, 0), ("none", 1, 1)]

    def find_nearest(key, x, y):
        distances = (
            (float((x - a) ** 2 + (y - b) ** 2), n)
            for k, a, b, n in options
            if k == key
        )
        return key, x, y, *min(distances, default=(None, None))

    point_schema = "key STRING, outtempdif BIGINT, tempdif BIGINT"
    options_df = create_df(spark, f"{point_schema}, option BIGINT", options)
    result_df = join_nearest_option(
        create_df(spark, point_schema, queries), options_df, ["key"], few=3
    )
    assert_rows_equal(result_df, [find_nearest(*row) for row in queries])
