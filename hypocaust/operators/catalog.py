"""Build, roll back, apply and export versions of the scenario catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.keys import CATALOG_KEY, catalog_key
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.nearest import join_nearest_option
from hypocaust.operators.ranking import first_per_group
from hypocaust.operators.timeline import join_as_of
from hypocaust.operators.winners import aggregate_scores
from hypocaust.session import materialise
from hypocaust.sources.decode import CONDITIONS
from hypocaust.sources.schemas import CONTROLS, SCENARIO_CATALOG

SCENARIO_COLUMNS = ("hub", "scenario_id")
VERSION_COLUMNS = ("hub", "version_epoch")


def build_candidates(catalog: DataFrame, winners: DataFrame) -> DataFrame:
    """Build candidate rows for the next version from catalogue rows of all versions.

    A row that won clusters at its own hub yields one candidate per cluster, with that cluster's
    mean score and centre. Any other row yields one candidate with a null `cluster_id` and the hub's
    alternative score.
    """
    wins = winners.select(
        "hub",
        F.col("scenariokey").alias("rowkey"),
        "cluster_id",
        F.struct(
            F.col("cluster_id").cast("string").alias("grp"),
            F.col("mean_score").alias("score"),
            "outtempdif",
            "tempdif",
        ).alias("win"),
    )
    alt_scores = winners.select("hub", F.col("alt_score").alias("score")).distinct()
    is_winner = F.isnotnull("cluster_id")
    return (
        skew_aware_join(catalog.drop("score"), alt_scores, ["hub"], "left")
        .join(wins, ["hub", "rowkey"], "left")
        .withColumns(
            {
                name: F.when(is_winner, F.col(f"win.{name}")).otherwise(F.col(name))
                for name in ("grp", "score", "outtempdif", "tempdif")
            }
        )
        .withColumnRenamed("rowkey", "source_key")
        .drop("win")
    )


def candidate_sort_order() -> list[Column]:
    """Return the candidate sort keys: winners first, then score, cluster and newest version."""
    return [
        F.isnull("cluster_id"),
        F.col("score"),
        F.col("cluster_id"),
        -F.col("version_epoch"),
    ]


def build_next_version(catalog: DataFrame, winners: DataFrame, now: int) -> DataFrame:
    """Build the version at `now` from the top candidate of every hub and scenario ever listed."""
    return first_per_group(
        build_candidates(catalog, winners), SCENARIO_COLUMNS, candidate_sort_order()
    ).select(
        catalog_key(now).alias("rowkey"),
        *SCENARIO_COLUMNS,
        F.lit(now).cast("bigint").alias("iepoch"),
        F.isnotnull("cluster_id").alias("is_winner"),
        "source_key",
        "grp",
        "score",
        "outtempdif",
        "tempdif",
        *CONTROLS,
    )


def compute_version_trend(versions: DataFrame, scored_runs: DataFrame) -> DataFrame:
    """Compute each hub's mean score for its newest version and its latest earlier one with runs.

    `back_to` is the epoch of that earlier version if it scored better (lower), and null otherwise.
    """
    same_hub_runs = scored_runs.filter(
        CATALOG_KEY.text("hub", "scenariokey") == F.col("hub")
    )
    versions = versions.select(*VERSION_COLUMNS).distinct()
    version_scores = versions.join(
        aggregate_scores(same_hub_runs, VERSION_COLUMNS), [*VERSION_COLUMNS], "left"
    )
    is_earlier = ~F.col("in_newest") & F.isnotnull("mean_score")
    earlier_epoch = F.when(is_earlier, F.col("version_epoch"))
    return (
        with_newest_version_flag(versions, version_scores)
        .groupBy("hub")
        .agg(
            F.max_by("mean_score", "version_epoch").alias("newest_mean"),
            F.max_by("mean_score", earlier_epoch).alias("earlier_mean"),
            F.max(earlier_epoch).alias("back_to"),
        )
        .withColumn("back_to", F.expr("if(newest_mean > earlier_mean, back_to, NULL)"))
    )


def rolled_back(raw_catalog: DataFrame, scored_runs: DataFrame, now: int) -> DataFrame:
    """Return each scenario's newest row after rolling back hubs whose score regressed.

    A republished row gets its key and `iepoch` from `now` and keeps its old key in `source_key`.
    All other cells are copied unchanged.
    """
    versions = raw_catalog.filter(
        CATALOG_KEY.matches() & (CATALOG_KEY.epoch() < now)
    ).select(
        *(CATALOG_KEY.text(key_part).alias(key_part) for key_part in SCENARIO_COLUMNS),
        CATALOG_KEY.epoch().alias("version_epoch"),
        "*",
    )
    is_rollback = (F.col("version_epoch") <= F.col("back_to")).eqNullSafe(True)
    with_trend = skew_aware_join(
        versions, compute_version_trend(versions, scored_runs), ["hub"]
    )
    overrides = {"rowkey": catalog_key(now), "iepoch": F.lit(str(now))}
    return (
        first_per_group(
            with_trend, SCENARIO_COLUMNS, [~is_rollback, -F.col("version_epoch")]
        )
        .withColumn("source_key", F.when(is_rollback, F.col("rowkey")))
        .withColumns(
            {
                name: F.when(is_rollback, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )
    )


def with_recommendation(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the scenario recommended by the catalogue version in effect at the start of each run.

    `runs` must have known conditions. The recommendation is the version's nearest winner, reported
    as `chosen_key`, `squared_distance` and `followed`. Scenarios with a version's highest score are
    treated as non-winners, unless all its scores are equal.
    """
    catalog = materialise(
        catalog.select("rowkey", *VERSION_COLUMNS, "scenario_id", "score", *CONDITIONS)
    )
    scored = catalog.dropna()
    score_bounds = scored.groupBy(*VERSION_COLUMNS).agg(
        F.min("score").alias("low"), F.max("score").alias("top")
    )
    winners = (
        skew_aware_join(scored, score_bounds, VERSION_COLUMNS)
        .filter("score < top OR low = top")
        .select(
            *VERSION_COLUMNS,
            *CONDITIONS,
            F.struct("score", "rowkey", "scenario_id").alias("option"),
        )
    )
    versions = catalog.select(*VERSION_COLUMNS).distinct()
    versioned_runs = join_as_of(runs, versions, ["hub"], "start_epoch", "version_epoch")
    versioned_runs = versioned_runs.withColumn(
        "version_epoch", F.col("latest.version_epoch")
    ).drop("latest")
    followed = F.col("scenario_id").eqNullSafe(F.col("option.scenario_id"))
    return join_nearest_option(versioned_runs, winners, VERSION_COLUMNS).select(
        *versioned_runs.columns,
        F.col("option.rowkey").alias("chosen_key"),
        "squared_distance",
        F.when(F.isnotnull("option"), followed).alias("followed"),
    )


def to_store_format(version: DataFrame) -> DataFrame:
    """Cast typed catalogue rows to the store's schema, in which every column is a string."""
    return version.select(
        *(F.col(name).cast("string") for name in SCENARIO_CATALOG.columns)
    )


def with_newest_version_flag(catalog: DataFrame, df: DataFrame) -> DataFrame:
    """Add `in_newest` to `df`, flagging rows from their hub's newest version in `catalog`."""
    newest_versions = catalog.groupBy("hub").agg(
        F.max("version_epoch").alias("_newest")
    )
    return (
        skew_aware_join(df, newest_versions, ["hub"])
        .withColumn("in_newest", F.col("version_epoch") == F.col("_newest"))
        .drop("_newest")
    )


def plan_retention(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each catalogue row's usage count (`runs`) and retention `action`.

    A refresh reads only each scenario's newest row and the rows referenced by runs, so the rest can
    be archived.
    """
    newest_versions = catalog.groupBy(*SCENARIO_COLUMNS).agg(
        F.max("version_epoch").alias("newest")
    )
    run_counts = runs.groupBy(F.col("scenariokey").alias("rowkey")).agg(
        F.count("*").alias("runs")
    )
    action = (
        F.when(F.col("version_epoch") == F.col("newest"), "keep_newest")
        .when(F.col("runs") > 0, "keep_used")
        .otherwise("archive")
    )
    return (
        skew_aware_join(catalog, newest_versions, SCENARIO_COLUMNS)
        .join(run_counts, "rowkey", "left")
        .fillna(0, "runs")
        .select("rowkey", "runs", action.alias("action"))
    )
