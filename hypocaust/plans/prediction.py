"""Score prediction and control value tuning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.jobs.learning import assign_preset_clusters
from hypocaust.operators.score_model import ScoreModel, propose_controls, with_controls
from hypocaust.plans.defaults import HOLDOUT_EPOCH
from hypocaust.session import materialise
from hypocaust.sources.decode import CONDITIONS
from hypocaust.sources.schemas import CONTROLS
from hypocaust.sources.warehouse import Warehouse


def score_prediction(
    spark: SparkSession, data_dir: str, *, split: int = HOLDOUT_EPOCH
) -> DataFrame:
    """Train the score model on runs before `split` and predict scores for the holdout runs."""
    warehouse = Warehouse(spark, data_dir)
    runs = with_controls(warehouse.scored_runs(), warehouse.catalog())
    is_training = F.col("start_epoch") < split
    model = ScoreModel.fit(runs.filter(is_training))
    return model.predict(runs.filter(~is_training)).select(
        "rowkey", "score", "predicted"
    )


def scenario_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose control values per hub and temperature cluster that should outperform those tried.

    The proposal (`run0` to `run5`) and its `expected_score` are null unless that score beats
    `best_tried_score`, the best predicted score among tried values. It is `recommended` if it also
    beats `best_observed_mean`, the lowest scenario mean there, based on `best_observed_runs` runs.
    """
    warehouse = Warehouse(spark, data_dir)
    runs = with_controls(assign_preset_clusters(warehouse), warehouse.catalog())
    columns = ["hub", "cluster_id", "scenario_id", "score", *CONDITIONS, *CONTROLS]
    runs = materialise(runs.select(columns))
    return propose_controls(runs, ScoreModel.fit(runs))
