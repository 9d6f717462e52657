"""Publishing, previewing, exporting and compacting scenario catalogue versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.functions.keys import catalog_key
from hypocaust.jobs import learning
from hypocaust.jobs.upkeep import compact_catalog, export_catalog, import_cells
from hypocaust.operators.catalog import build_candidates, candidate_sort_order
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.kmeans import DEFAULT_NUM_CLUSTERS, MAX_ITERATIONS
from hypocaust.operators.ranking import with_row_number
from hypocaust.plans.defaults import SNAPSHOT_EPOCH
from hypocaust.plans.winners import best_per_cluster
from hypocaust.session import materialise, create_scratch_dir
from hypocaust.sources.schemas import (
    CATALOG_CELLS,
    CONTROLS,
    PRESET_CENTRES,
    SCENARIO_CATALOG,
)
from hypocaust.sources.warehouse import Warehouse


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int = SNAPSHOT_EPOCH,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit temperature clusters per hub and publish each cluster's best scenario in a new version."""
    warehouse = Warehouse(spark, data_dir).trial()
    return learning.refresh_per_hub(warehouse, now, clusters, max_iterations)


def catalog_refresh_fleet(
    spark: SparkSession,
    data_dir: str,
    *,
    now: int = SNAPSHOT_EPOCH,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Publish a new version for every hub using temperature clusters fitted on the whole fleet."""
    warehouse = Warehouse(spark, data_dir).trial()
    return learning.refresh_for_fleet(warehouse, now, clusters, max_iterations)


def catalog_refresh_preset(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """Publish a new version using the preset temperature clusters, without fitting."""
    warehouse = Warehouse(spark, data_dir).trial()
    return learning.refresh_from_centres(warehouse, now, warehouse.read(PRESET_CENTRES))


def daily_learning_cycle(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """Run the full feedback loop and return the new version with each hub's `new_scores` count."""
    outcomes, new_version = learning.run_daily_cycle(
        Warehouse(spark, data_dir).trial(), now
    )
    new_score_counts = (
        outcomes.filter("outcome = 'scored'")
        .groupBy(F.substring_index("rowkey", "_", 1).alias("hub"))
        .agg(F.count("*").alias("new_scores"))
    )
    return (
        skew_aware_join(new_version, new_score_counts, ["hub"], "left")
        .fillna(0, "new_scores")
        .drop("hub", "scenario_id", "iepoch", *CONTROLS)
    )


def catalog_refresh_candidates(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """Rank all candidates for a preset-cluster refresh; `precedence` 1 would be published."""
    best_scenarios = materialise(best_per_cluster(spark, data_dir))
    detail_columns = ["source_key", "cluster_id", "score", "outtempdif", "tempdif"]
    candidates = build_candidates(
        Warehouse(spark, data_dir).catalog(), best_scenarios
    ).select(catalog_key(now).alias("new_key"), "version_epoch", *detail_columns)
    ranked = with_row_number(
        candidates, ["new_key"], candidate_sort_order(), "precedence"
    )
    return ranked.select("new_key", "precedence", *detail_columns)


def catalog_rollback(
    spark: SparkSession, data_dir: str, *, now: int = SNAPSHOT_EPOCH
) -> DataFrame:
    """Republish an earlier version for hubs whose scores regressed under the latest version."""
    return learning.roll_back(Warehouse(spark, data_dir).trial(), now)


def catalog_cell_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the store's cell-level dump into rows and write them to the catalogue."""
    warehouse = Warehouse(spark, data_dir).trial()
    return import_cells(warehouse, SCENARIO_CATALOG, warehouse.read(CATALOG_CELLS))


def catalog_cell_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each hub's latest version as text cells in the store's import format."""
    return export_catalog(
        Warehouse(spark, data_dir), f"{create_scratch_dir(spark, 'export')}/cells"
    )


def catalog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive catalogue rows that are no longer needed by the hubs or the learning jobs."""
    return compact_catalog(Warehouse(spark, data_dir).trial())
