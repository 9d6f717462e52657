"""Daily jobs: fit temperature clusters, select winning scenarios and publish a catalog version.

Each version is computed and logged first, then upserted into the catalog in one atomic commit. Hubs
never see a partial version, and a rerun with the same `now` does not fit or publish twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.jobs.scoring import run_hourly_cycle
from hypocaust.operators.catalog import to_store_format, build_next_version, rolled_back
from hypocaust.operators.centres import (
    CENTRE_ARRAY_TYPE,
    Centre,
    assign_clusters,
    assign_clusters_by_key,
    collect_centres,
)
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.kmeans import (
    DEFAULT_NUM_CLUSTERS,
    MAX_ITERATIONS,
    KMeans,
    explode_centres,
    fit_fleet_models,
    fit_hub_models,
)
from hypocaust.operators.winners import select_hub_winners, select_lowest_mean
from hypocaust.session import materialise
from hypocaust.sources.decode import CONDITIONS
from hypocaust.sources.schemas import CONTROLS, PRESET_CENTRES, SCENARIO_CATALOG
from hypocaust.sources.tables import TableSpec
from hypocaust.sources.warehouse import Warehouse

# Log of all published rows, including columns the catalog lacks: `is_winner` and `source_key`.
PUBLICATIONS = TableSpec(
    "publications",
    "rowkey STRING, hub STRING, scenario_id STRING, iepoch BIGINT, is_winner BOOLEAN, "
    "source_key STRING, grp STRING, score BIGINT, outtempdif BIGINT, tempdif BIGINT, "
    + ", ".join(f"{control} STRING" for control in CONTROLS),
)
ROLLBACKS = TableSpec(
    "rollbacks",
    "hub STRING, scenario_id STRING, rowkey STRING, source_key STRING, newest_mean BIGINT, "
    f"earlier_mean BIGINT, {SCENARIO_CATALOG.schema.removeprefix('rowkey STRING, ')}",
)
HUB_CENTRES = TableSpec(
    "hub_centres", f"hub STRING, fitted_epoch BIGINT, centres {CENTRE_ARRAY_TYPE}"
)

# The two tables stored in a model directory.
MODEL_CENTRES = TableSpec("centres", PRESET_CENTRES.schema)
MODEL_WINNERS = TableSpec(
    "winners", "hub STRING, cluster_id BIGINT, best_key STRING, expected_score BIGINT"
)
_MODEL_STEP = "fit"


def preset_centres(warehouse: Warehouse) -> list[Centre]:
    """Load the factory-preset temperature cluster centres."""
    return collect_centres(warehouse.read(PRESET_CENTRES))


def assign_preset_clusters(warehouse: Warehouse) -> DataFrame:
    """Assign each scored run to the nearest factory-preset temperature cluster."""
    return assign_clusters(warehouse.scored_runs(), preset_centres(warehouse))


def refresh_per_hub(
    warehouse: Warehouse,
    now: int,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit clusters on each hub's own runs, then publish and return the version for `now`."""

    def fit_and_assign(runs_df: DataFrame) -> DataFrame:
        runs_df = materialise(runs_df)
        return assign_clusters_by_key(
            runs_df, fit_hub_models(runs_df, clusters, max_iterations), ["hub"]
        )

    return _publish_winners(warehouse, now, fit_and_assign)


def refresh_for_fleet(
    warehouse: Warehouse,
    now: int,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit fleet-wide clusters on all runs, then publish and return the version for `now`."""

    def fit_and_assign(runs_df: DataFrame) -> DataFrame:
        runs_df = materialise(runs_df)
        model_df = fit_fleet_models(runs_df, [clusters], max_iterations)
        return assign_clusters(runs_df, collect_centres(explode_centres(model_df)))

    return _publish_winners(warehouse, now, fit_and_assign)


def refresh_from_centres(
    warehouse: Warehouse, now: int, centres_df: DataFrame
) -> DataFrame:
    """Publish and return the version for `now` using the given cluster centres."""
    return _publish_winners(
        warehouse,
        now,
        lambda runs_df: assign_clusters(runs_df, collect_centres(centres_df)),
    )


def run_daily_cycle(warehouse: Warehouse, now: int) -> tuple[DataFrame, DataFrame]:
    """Score the due runs, refit each hub's clusters starting from the presets, and publish.

    Returns the scoring outcomes and the new catalog version. Each stage persists its result, so a
    restarted cycle resumes after the last completed stage.
    """
    outcomes_df = run_hourly_cycle(warehouse, now)

    def refit() -> DataFrame:
        models_df = KMeans(by=("hub",)).refine(
            warehouse.scored_runs(), preset_centres(warehouse)
        )
        return models_df.withColumn("fitted_epoch", F.lit(now).cast("bigint"))

    models_df = warehouse.log(HUB_CENTRES).append(refit, f"refit-{now}")
    return outcomes_df, _publish_winners(
        warehouse,
        now,
        lambda runs_df: assign_clusters_by_key(runs_df, models_df, ["hub"]),
    )


def roll_back(warehouse: Warehouse, now: int) -> DataFrame:
    """Republish an earlier version at `now` for hubs whose scores regressed under the latest.

    Returns each scenario's latest row after the rollback, with the two mean scores compared.
    """
    step = f"rollback-{now}"
    latest_df = warehouse.log(ROLLBACKS).append(
        lambda: rolled_back(
            warehouse.read(SCENARIO_CATALOG), warehouse.scored_runs(), now
        ),
        step,
    )
    warehouse.table(SCENARIO_CATALOG).upsert(
        latest_df.filter(F.isnotnull("source_key")), step
    )
    return latest_df


def save_model(
    runs_df: DataFrame,
    model_dir: str,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> None:
    """Fit fleet-wide clusters on scored runs; save them and each hub's winners to a new `model_dir`."""
    model_store = Warehouse(runs_df.sparkSession, model_dir)
    if model_store.log(MODEL_WINNERS).has(_MODEL_STEP):
        raise FileExistsError(f"{model_dir} holds a model already")
    centres_df = model_store.log(MODEL_CENTRES).append(
        lambda: explode_centres(fit_fleet_models(runs_df, [clusters], max_iterations)),
        _MODEL_STEP,
    )
    best_df = select_lowest_mean(
        assign_clusters(runs_df, collect_centres(centres_df)),
        ["hub", "cluster_id"],
        "scenariokey",
    )
    winners_df = best_df.withColumnsRenamed(
        {"scenariokey": "best_key", "mean_score": "expected_score"}
    )
    model_store.log(MODEL_WINNERS).append(winners_df, _MODEL_STEP)


def load_model(spark: SparkSession, model_dir: str) -> tuple[list[Centre], DataFrame]:
    """Load the cluster centres and winners that `save_model` wrote to `model_dir`."""
    model_store = Warehouse(spark, model_dir)
    if not model_store.log(MODEL_WINNERS).has(_MODEL_STEP):
        raise FileNotFoundError(f"{model_dir} holds no finished model")
    return (
        collect_centres(model_store.log(MODEL_CENTRES).read()),
        model_store.log(MODEL_WINNERS).read(),
    )


def apply_model(runs_df: DataFrame, model_dir: str) -> DataFrame:
    """Assign each run with non-null conditions to a cluster and join its hub's winner for it."""
    centres, winners_df = load_model(runs_df.sparkSession, model_dir)
    assigned_df = assign_clusters(runs_df.dropna(subset=CONDITIONS), centres)
    return skew_aware_join(
        assigned_df, winners_df, ["hub", "cluster_id"], "left"
    ).select(
        "rowkey", "cluster_id", "centre_out", "centre_in", "best_key", "expected_score"
    )


def _publish_winners(
    warehouse: Warehouse, now: int, cluster_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Cluster the scored runs with `cluster_fn` and publish each hub's winner per cluster."""

    def build_version() -> DataFrame:
        runs_df = warehouse.scored_runs().select(
            "hub", "scenariokey", *CONDITIONS, "score"
        )
        winners_df = materialise(select_hub_winners(cluster_fn(runs_df)))
        return build_next_version(warehouse.catalog(), winners_df, now)

    step = f"version-{now}"
    version_df = warehouse.log(PUBLICATIONS).append(build_version, step)
    warehouse.table(SCENARIO_CATALOG).upsert(to_store_format(version_df), step)
    return version_df
