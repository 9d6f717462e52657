"""Test query plan properties that job performance on large, skewed data depends on."""

import re
from datetime import date

from pyspark.sql import functions as F

from hypocaust.operators import centres
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.kmeans import fit_hub_models
from hypocaust.operators.scoring import SCORED_SENSORS, score_runs
from hypocaust.streaming.state import append_dated, dated_table_spec
from tests.support import create_df, explain_plan, collect_sorted_rows, settings


def test_scoring_scans_readings_once_with_column_pruning_and_no_python_udfs(awkward):
    plan = explain_plan(
        score_runs(awkward.open_runs(), awkward.readings(*SCORED_SENSORS))
    )
    assert plan.count("sensor_values.parquet") == 1
    assert "ReadSchema: struct<rowkey:string,cd:string>" in plan
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_aqe_splits_hot_key_in_skew_aware_join(spark):
    values_df = spark.range(60_000, numPartitions=8).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key"),
        F.hash("id").alias("x"),
    )
    totals_df = values_df.groupBy("key").agg(F.sum("x").alias("total"))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        result_df = (
            skew_aware_join(values_df, totals_df, ["key"])
            .groupBy("key")
            .agg(F.max(F.expr("x - total")))
        )
        result_df.collect()
        assert "skew=true" in explain_plan(result_df)


def test_models_are_broadcast_only_within_size_limit(awkward, monkeypatch):
    runs_df = awkward.scored_runs()
    models = fit_hub_models(runs_df)
    broadcast_df = centres.assign_clusters_by_key(runs_df, models, ["hub"])
    monkeypatch.setattr(centres, "MAX_BROADCAST_CENTRES", 0)
    shuffled_df = centres.assign_clusters_by_key(runs_df, models, ["hub"])
    assert "BroadcastHashJoin" in explain_plan(broadcast_df)
    assert "Broadcast" not in explain_plan(shuffled_df)
    assert collect_sorted_rows(shuffled_df) == collect_sorted_rows(broadcast_df)


def test_batch_date_filter_is_pushed_down_to_parquet_scan(spark, make_warehouse):
    table = make_warehouse().log(dated_table_spec("moments", "epoch BIGINT"))
    stored_df = append_dated(
        table, create_df(spark, "epoch BIGINT", zip([5, 9, 86_400])), "epoch", "all"
    )
    same_date_df = table.read_dates(stored_df.filter("epoch = 5"), "epoch")
    assert "EqualTo(epoch_date,1970-01-01)" in explain_plan(same_date_df)
    assert collect_sorted_rows(same_date_df) == [
        (5, date(1970, 1, 1)),
        (9, date(1970, 1, 1)),
    ]
