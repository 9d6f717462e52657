"""Tests that packing readings is lossless apart from removing duplicates."""

import pytest
from pyspark.sql import functions as F

from hypocaust.operators.joins import prefilter_by_run_windows
from hypocaust.operators.strands import (
    explode_bits,
    join_run_windows,
    subtract_readings,
    pack_readings,
    unpack_readings,
    deduplicate_readings,
)
from tests.support import (
    BOILER,
    assert_rows_equal,
    create_df,
    reading_row,
    collect_sorted_rows,
)

pytestmark = pytest.mark.side_by_side

READING_COLUMNS = ["hub", "sensor", "epoch", "seq", "value"]


def test_deduplicate_readings_matches_distinct(fleet):
    readings = fleet.readings()
    assert_rows_equal(
        deduplicate_readings(readings).select(READING_COLUMNS),
        readings.select(READING_COLUMNS).distinct(),
    )


def test_constant_series_packs_into_one_row_per_minute(make_warehouse):
    series = [
        reading_row(BOILER, 600 + offset, 1, seq=77 + offset) for offset in range(120)
    ]
    packed_df = pack_readings(make_warehouse(sensor_values=series * 3).readings())
    assert collect_sorted_rows(
        packed_df.select("epoch", "seq", F.bit_count("seconds"))
    ) == [
        (600, 77, 60),
        (660, 137, 60),
    ]


def test_explode_bits_returns_every_set_bit(spark):
    bit_ranges = [(low, high) for high in range(60) for low in range(high + 1)]
    masks = {1 << low | 1 << high for low, high in bit_ranges}
    masks |= {(2 << high) - (1 << low) for low, high in bit_ranges} | {0}
    exploded_df = explode_bits(create_df(spark, "mask BIGINT", zip(masks)), "mask")
    assert_rows_equal(
        exploded_df,
        [(mask, bit) for mask in masks for bit in range(60) if mask >> bit & 1],
    )


def test_subtract_readings_removes_known_readings(fleet):
    readings = fleet.readings()
    is_known = F.col("seq") % 3 == 0
    remaining_df = unpack_readings(
        subtract_readings(
            pack_readings(readings), pack_readings(readings.filter(is_known))
        )
    )
    assert_rows_equal(
        remaining_df.select(READING_COLUMNS),
        readings.filter(~is_known).select(READING_COLUMNS).distinct(),
    )


def test_prefilter_has_no_false_negatives_regardless_of_bitmap_size(fleet):
    runs = fleet.open_runs().select("hub", "start_epoch").filter("start_epoch % 5 = 0")
    readings = fleet.readings()
    expected = collect_sorted_rows(join_run_windows(runs, pack_readings(readings)))
    for num_words in (1, 1 << 20):
        assert (
            collect_sorted_rows(
                join_run_windows(
                    runs,
                    pack_readings(prefilter_by_run_windows(readings, runs, num_words)),
                )
            )
            == expected
        )
    assert prefilter_by_run_windows(readings, runs).count() < readings.count()
