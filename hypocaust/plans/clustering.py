"""K-means clustering of runs by their starting temperature conditions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.jobs.learning import apply_model, preset_centres, save_model
from hypocaust.operators.centres import (
    assign_clusters,
    assign_clusters_by_key,
    collect_centres,
)
from hypocaust.operators.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    KMeans,
    explode_centres,
    fit_fleet_models,
    fit_hub_models,
)
from hypocaust.session import create_scratch_dir
from hypocaust.sources.decode import CONDITIONS
from hypocaust.sources.schemas import PRESET_CENTRES
from hypocaust.sources.warehouse import Warehouse

_CENTRE_COLUMNS = ["cluster_id", "centre_out", "centre_in"]


def cluster_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run with non-null conditions to the nearest preset cluster centre."""
    warehouse = Warehouse(spark, data_dir)
    return assign_clusters(
        warehouse.runs().dropna(subset=CONDITIONS), preset_centres(warehouse)
    ).select(
        "rowkey", "cluster_id", "squared_distance", F.isnull("score").alias("is_open")
    )


def fleet_centres_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the preset cluster centres with k-means on the scored runs of all hubs."""
    warehouse = Warehouse(spark, data_dir)
    runs = warehouse.scored_runs()
    refined = explode_centres(KMeans().refine(runs, preset_centres(warehouse)))
    centres = collect_centres(refined)
    # Without scored runs there is no model, so fall back to the preset centres.
    return _with_fit_metrics(
        refined if centres else warehouse.read(PRESET_CENTRES),
        assign_clusters(runs, centres),
    )


def hub_centres_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the preset cluster centres with k-means separately on each hub's scored runs."""
    warehouse = Warehouse(spark, data_dir)
    runs = warehouse.scored_runs()
    models = KMeans(by=("hub",)).refine(runs, preset_centres(warehouse))
    return _with_fit_metrics(
        explode_centres(models), assign_clusters_by_key(runs, models, ["hub"]), ["hub"]
    )


def fleet_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Fit a fleet-wide k-means model and assign each scored run to a cluster."""
    runs = Warehouse(spark, data_dir).scored_runs()
    centres = collect_centres(explode_centres(fit_fleet_models(runs, [clusters])))
    return assign_clusters(runs, centres).select(
        "rowkey", *CONDITIONS, *_CENTRE_COLUMNS
    )


def hub_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Fit one k-means model per hub and assign each scored run to a cluster."""
    runs = Warehouse(spark, data_dir).scored_runs()
    return assign_clusters_by_key(runs, fit_hub_models(runs, clusters), ["hub"]).select(
        "rowkey", "hub", *_CENTRE_COLUMNS
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    cluster_counts: Sequence[int] = (2, 5, 10, 15, 20)
) -> DataFrame:
    """Fit k-means for each of `cluster_counts` and report fit metrics to help choose k.

    `separation` is the simplified silhouette score: a cluster's mean of 1 - a / b, where a and b
    are a run's distances to the nearest and second-nearest centres. It is near 1 for a
    well-separated cluster and near 0 for an arbitrary split.
    """
    runs = Warehouse(spark, data_dir).scored_runs()
    models = fit_fleet_models(runs, cluster_counts)
    runs_per_k = runs.select(
        *CONDITIONS, F.explode(F.lit(list(cluster_counts))).alias("k")
    )
    distance_ratio = F.sqrt(F.try_divide("squared_distance", "runner_up"))
    separation = F.avg(1 - distance_ratio).alias("separation")
    metrics = _with_fit_metrics(
        explode_centres(models),
        assign_clusters_by_key(runs_per_k, models, ["k"]),
        ["k"],
        separation,
    )
    return metrics.withColumnsRenamed(
        {"outtempdif": "centre_out", "tempdif": "centre_in"}
    )


def cluster_model_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model of clusters and winners, then recommend a scenario per open run."""
    warehouse = Warehouse(spark, data_dir)
    model_dir = create_scratch_dir(spark, "model")
    save_model(warehouse.scored_runs(), model_dir)
    return apply_model(warehouse.open_runs(), model_dir)


def _with_fit_metrics(
    centres: DataFrame,
    clustered_runs: DataFrame,
    by: Sequence[str] = (),
    *extra_aggs: Column
) -> DataFrame:
    """Add each centre's run count (`runs`), total `squared_error` and any `extra_aggs`."""
    keys = [*by, "cluster_id"]
    metrics = clustered_runs.groupBy(keys).agg(
        F.count("*").alias("runs"),
        F.sum("squared_distance").alias("squared_error"),
        *extra_aggs
    )
    return centres.join(metrics, keys, "left").fillna(0, ["runs", "squared_error"])
