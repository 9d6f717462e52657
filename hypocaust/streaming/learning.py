"""Streaming jobs that update scenario rankings and cluster centres from scored runs."""

from dataclasses import dataclass
from datetime import date
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.clock import utc_week_start
from hypocaust.jobs.learning import preset_centres
from hypocaust.operators.centres import Centre, assign_clusters
from hypocaust.operators.ranking import first_per_group
from hypocaust.operators.winners import aggregate_scores
from hypocaust.sources.decode import CONDITIONS, scored_runs, valid_runs
from hypocaust.sources.schemas import SCENARIO_RUNS
from hypocaust.sources.tables import TableSpec
from hypocaust.streaming.job import StreamJob

# Decay factor applied to each centre's weight once per week. Weeks without any runs are skipped.
WEEKLY_DECAY = 0.5

SCENARIO_MEANS = TableSpec(
    "scenario_means",
    "hub STRING, cluster_id BIGINT, scenario_id STRING, mean_score BIGINT, runs BIGINT",
    key=("hub", "cluster_id", "scenario_id"),
)
BEST_SCENARIOS = TableSpec(
    "best_scenarios",
    f"{SCENARIO_MEANS.schema}, all_runs BIGINT",
    key=("hub", "cluster_id"),
)
WEEKLY_POINTS = TableSpec(
    "weekly_points",
    "week_start DATE, outtempdif INT, tempdif INT, count BIGINT",
    sort_by=("week_start",),
)
WEEKLY_CENTRES = TableSpec(
    "weekly_centres",
    "week_start DATE, cluster_id BIGINT, runs BIGINT, outtempdif DOUBLE, tempdif DOUBLE, "
    "weight DOUBLE",
    key=("week_start", "cluster_id"),
)


class BestScenarios(StreamJob):
    """Maintains the best scenario per hub and preset temperature cluster.

    Runs may arrive in any order. Every scenario's mean is stored because the ranking can change.
    """

    name = "best_scenarios"
    sources = (SCENARIO_RUNS,)
    stateful = True

    def prepare(self, raw_runs: DataFrame) -> DataFrame:
        assigned = assign_clusters(
            scored_runs(valid_runs(raw_runs)), preset_centres(self.warehouse)
        )
        return aggregate_scores(assigned, SCENARIO_MEANS.key)

    def apply(self, batch: DataFrame, step: str) -> None:
        means = self.warehouse.table(SCENARIO_MEANS)
        means.upsert(batch, step)
        group_cols = list(BEST_SCENARIOS.key)
        candidates = means.read().join(batch, group_cols, "left_semi")
        order_cols = ["mean_score", "scenario_id"]
        best = first_per_group(
            candidates, group_cols, order_cols, all_runs=F.sum("runs")
        )
        self.warehouse.table(BEST_SCENARIOS).upsert(best, step)

    def result(self) -> DataFrame:
        return self.warehouse.table(BEST_SCENARIOS).read()


@dataclass(frozen=True)
class WeeklyCentre:
    """A cluster centre at the end of a week, with that week's run count."""

    week_start: date | None
    cluster_id: int
    runs: int
    outtempdif: float
    tempdif: float
    weight: float = 0.0

    def followed_by(
        self, week_start: date, runs: int, sum_out: float, sum_in: float
    ) -> Self:
        """Return the updated centre after decaying its weight and adding another week's runs."""
        decayed_weight = self.weight * WEEKLY_DECAY
        x, y = self.outtempdif, self.tempdif
        if runs:
            x = (decayed_weight * x + sum_out) / (decayed_weight + runs)
            y = (decayed_weight * y + sum_in) / (decayed_weight + runs)
        return type(self)(
            week_start, self.cluster_id, runs, x, y, decayed_weight + runs
        )


class SeasonalCentres(StreamJob):
    """Adapts the preset temperature clusters to seasonal drift with one k-means step per week.

    Each week's runs are assigned to the previous week's centres. Point counts are stored, and each
    batch recomputes the centres from its earliest week onward, so runs may arrive in any order.
    """

    name = "seasonal_centres"
    sources = (SCENARIO_RUNS,)

    def prepare(self, raw_runs: DataFrame) -> DataFrame:
        week_start = utc_week_start(F.unix_seconds("written_at")).alias("week_start")
        return scored_runs(valid_runs(raw_runs)).select(week_start, *CONDITIONS)

    def apply(self, batch: DataFrame, step: str) -> None:
        new_points = self.warehouse.log(WEEKLY_POINTS).append(
            batch.groupBy(batch.columns).count(), step
        )
        (earliest_week,) = new_points.agg(F.min("week_start")).first()
        if earliest_week is not None:
            self.warehouse.table(WEEKLY_CENTRES).upsert(
                lambda: self._weeks_from(earliest_week), step
            )

    def result(self) -> DataFrame:
        return self.warehouse.table(WEEKLY_CENTRES).read()

    def _weeks_from(self, earliest_week: date) -> DataFrame:
        points = (
            self.warehouse.log(WEEKLY_POINTS)
            .read()
            .filter(F.col("week_start") >= earliest_week)
        )
        centres, updated = self._centres_before(earliest_week), []
        for (week_start,) in sorted(points.select("week_start").distinct().collect()):
            centres = _update_weekly_centres(points, week_start, centres)
            updated += centres
        columns = {
            name: [getattr(c, name) for c in updated] for name in WEEKLY_CENTRES.columns
        }
        centres_df = self.warehouse.spark.createDataFrame(
            pa.table(columns), WEEKLY_CENTRES.schema
        )
        return centres_df.hint("rebalance")

    def _centres_before(self, week_start: date) -> list[WeeklyCentre]:
        """Return the latest centres before `week_start`, falling back to the presets."""
        presets = [
            WeeklyCentre(None, id_, 0, x, y)
            for id_, x, y in preset_centres(self.warehouse)
        ]
        prior_weeks = self.result().filter(F.col("week_start") < week_start)
        latest_rows = prior_weeks.orderBy(F.desc("week_start"), "cluster_id").take(
            len(presets)
        )
        return [WeeklyCentre(*row) for row in latest_rows] or presets


def _update_weekly_centres(
    points: DataFrame, week_start: date, prev_centres: list[WeeklyCentre]
) -> list[WeeklyCentre]:
    """Run one k-means step on the given week's count-weighted `points` and return the centres."""
    centres = [Centre(c.cluster_id, c.outtempdif, c.tempdif) for c in prev_centres]
    weighted_sums = (
        F.sum(F.col(name).cast("double") * F.col("count")) for name in CONDITIONS
    )
    assigned = assign_clusters(
        points.filter(F.col("week_start") == week_start), centres
    )
    totals = assigned.groupBy("cluster_id").agg(F.sum("count"), *weighted_sums)
    cluster_sums = {cluster_id: sums for cluster_id, *sums in totals.collect()}
    return [
        c.followed_by(week_start, *cluster_sums.get(c.cluster_id, (0, 0.0, 0.0)))
        for c in prev_centres
    ]
