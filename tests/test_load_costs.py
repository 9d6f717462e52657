"""Test that loading and archiving readings minimise shuffles, writes and output size."""

import re
from pathlib import Path

import pyarrow.parquet as pq

from hypocaust.jobs import loading, upkeep
from hypocaust.sources.schemas import SENSOR_VALUES
from tests.support import (
    NOW,
    TEMPERATURE,
    create_df,
    utc_datetime,
    explain_plan,
    reading_row,
    collect_sorted_rows,
    run,
)


def test_new_readings_are_sorted_and_deduplicated_in_one_shuffle(spark, make_warehouse):
    uploads = [reading_row(TEMPERATURE, NOW + second, second) for second in range(4)]
    warehouse = make_warehouse(sensor_values=uploads[::2])
    loading.load_readings(warehouse)
    new_df = loading._get_new_readings(
        warehouse, create_df(spark, SENSOR_VALUES.schema, uploads * 2)
    )
    assert re.findall(r"(\w+)partitioning\([^)]*hub#", explain_plan(new_df)) == [
        "range"
    ]
    assert collect_sorted_rows(new_df.select("value")) == [(1,), (3,)]
    parquet_path = next(Path(warehouse.log(loading.READINGS).folder).rglob("*.parquet"))
    assert (
        "DELTA_BYTE_ARRAY"
        in pq.read_metadata(parquet_path).row_group(0).column(0).encodings
    )


def test_watermark_advances_only_after_split_upload_is_fully_loaded(
    spark, make_warehouse
):
    early = [
        reading_row(TEMPERATURE, epoch, 1, seq=epoch, written=utc_datetime(20))
        for epoch in (10, 11)
    ]
    late = [reading_row(TEMPERATURE, epoch, 1) for epoch in (30, 40)]
    warehouse = make_warehouse(sensor_values=early + late)
    watermarks = []
    for step, batch in zip("ab", zip(early, late, strict=True), strict=True):
        loading.load_uploads(
            warehouse, create_df(spark, SENSOR_VALUES.schema, batch), step
        )
        watermarks.append(warehouse.log(loading.READINGS).mark())
    assert watermarks == [None, 40_000_000]


def test_hot_keys_are_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(loading, "READINGS_PER_TASK", 100)
    distinct_rows = [reading_row(TEMPERATURE, epoch, 1) for epoch in range(50)]
    uploads_df = create_df(
        spark, SENSOR_VALUES.schema, distinct_rows + distinct_rows[:1] * 500
    )
    assert collect_sorted_rows(
        loading._deduplicate_hot_keys(uploads_df, 550)
    ) == collect_sorted_rows(uploads_df.distinct())


def test_archiving_joins_only_old_readings_with_run_windows(
    make_warehouse, monkeypatch
):
    joined_rows = []
    original_by_retention = upkeep.by_retention

    def spy_by_retention(packed_df, *args):
        joined_rows.extend(collect_sorted_rows(packed_df.select("value")))
        classified_df = original_by_retention(packed_df, *args)
        assert "Broadcast" not in explain_plan(classified_df)
        return classified_df

    monkeypatch.setattr(upkeep, "by_retention", spy_by_retention)
    readings = [
        reading_row(TEMPERATURE, epoch, n) for n, epoch in enumerate((5, 9_000, NOW))
    ]
    warehouse = make_warehouse(sensor_values=readings, scenario_runs=[run(8_000)])
    counts_df = upkeep.archive_readings(warehouse, NOW).select(
        "recent", "needed", "archived"
    )
    assert joined_rows == [(0,), (1,)]
    assert collect_sorted_rows(counts_df) == [(0, 1, 1), (1, 0, 0)]
    assert collect_sorted_rows(
        warehouse.log(loading.READINGS).read().select("value")
    ) == [(1,), (2,)]
