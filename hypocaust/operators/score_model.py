"""Predict a run's score from its conditions and control values, and search for better values.

The score is lowest when the burner output roughly matches the house's heat demand, and rises on
both sides. The model is therefore a ridge regression on a polynomial of the two temperature
differences and the total burn time, with terms for the distribution of burn time over the hour and
a per-hub offset. Fitting takes a few passes over the runs, regardless of their number.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product
from operator import add
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hypocaust.functions.cells import number
from hypocaust.operators.joins import skew_aware_join
from hypocaust.operators.ranking import first_per_group
from hypocaust.operators.winners import select_lowest_mean
from hypocaust.session import materialise
from hypocaust.sources.decode import CONDITIONS
from hypocaust.sources.schemas import CONTROLS

# Slot length in minutes. A control value is the number of minutes the burner runs in one slot.
SLOT_MINUTES = 10

_POLYNOMIAL_DEGREE = 4
_RIDGE_PENALTY = 0.001
# Conditions and scores are clipped to these quantiles so that outliers do not distort the fit.
_CLIP_QUANTILES = (0.002, 0.998)
# A hub's offset is shrunk towards zero as if the hub had this many extra runs with zero residual.
_PRIOR_RUNS = 10

# Feature columns added by `_with_features`.
_MAIN_FEATURES = (*(f"_{name}" for name in CONDITIONS), "_burn")
_SLOT_FEATURES = tuple(f"_{name}" for name in CONTROLS)
_SPREAD_FEATURES = ("_starts", *_SLOT_FEATURES)


def with_controls(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each run to its scenario's control values in the catalogue; null where unknown."""
    control_cols = (
        F.when(number(name).between(0, SLOT_MINUTES), number(name)).alias(name)
        for name in CONTROLS
    )
    scenarios = catalog.select(F.col("rowkey").alias("scenariokey"), *control_cols)
    return skew_aware_join(runs, scenarios, ["scenariokey"], "left")


@dataclass(frozen=True)
class ScoreModel:
    """A fitted score model. Input rows have `hub`, `scenario_id`, conditions and control values."""

    curve: Column | None = None
    bounds: dict[str, tuple[float, float]] | None = None
    usual_controls: DataFrame | None = None
    hub_levels: DataFrame | None = None
    weights: dict[str, float] | None = None

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Fit on scored runs with control values. With no training data, predictions are null."""
        clipped_cols = [*CONDITIONS, "score"]
        training_df = materialise(
            training_df.select("hub", "scenario_id", *clipped_cols, *CONTROLS)
        )
        quantiles = training_df.agg(*map(_clip_bounds, clipped_cols)).first()
        if not quantiles[0]:
            return cls()
        bounds = dict(zip(clipped_cols, map(tuple, quantiles), strict=True))
        mean_controls = materialise(
            training_df.groupBy("scenario_id").agg(
                *(F.avg(name).alias(f"usual_{name}") for name in CONTROLS)
            )
        )
        labelled = _with_features(training_df, bounds, mean_controls).withColumn(
            "_label", _min_max_scale("score", *bounds["score"])
        )
        labelled = materialise(
            labelled.select("hub", "_label", *_MAIN_FEATURES, *_SPREAD_FEATURES)
        )
        prediction, weights = _fit_regression(labelled)
        hub_offset = F.sum(F.col("_label") - prediction) / (F.count("*") + _PRIOR_RUNS)
        hub_offsets = labelled.groupBy("hub").agg(hub_offset.alias("_level"))
        return cls(prediction, bounds, mean_controls, materialise(hub_offsets), weights)

    def predict(self, df: DataFrame, name: str = "predicted") -> DataFrame:
        """Add the predicted score as `name`. It is finite even if control values are missing."""
        if self.curve is None:
            return df.withColumn(name, F.lit(None).cast("double"))
        low, high = self.bounds["score"]
        features = _with_features(df, self.bounds, self.usual_controls)
        scaled_score = _clip(self.curve + F.zeroifnull("_level"), 0.0, 1.0)
        return skew_aware_join(features, self.hub_levels, ["hub"], "left").select(
            *df.columns, (low + scaled_score * (high - low)).alias(name)
        )

    def best_spreads(
        self, allowed_values: Sequence[Sequence[int]]
    ) -> list[tuple[int, ...]]:
        """Return the best schedule for each total burn time, using each slot's `allowed_values`.

        For a fixed total, each slot contributes an additive term that is independent of the
        conditions, so these few schedules include the optimum for any house and weather.
        """
        best_by_total = {0: (0.0, ())}
        for name, values in zip(_SLOT_FEATURES, allowed_values, strict=True):
            next_best = {}
            for (total, (cost, schedule)), minutes in product(
                best_by_total.items(), values
            ):
                duty_cycle = minutes / SLOT_MINUTES
                cost += (
                    self.weights[name] * duty_cycle
                    + self.weights[f"{name} * {name}"] * duty_cycle**2
                )
                candidate = cost + self.weights["_starts"] * (0 < duty_cycle < 1), (
                    *schedule,
                    minutes,
                )
                next_best[total + minutes] = min(
                    candidate, next_best.get(total + minutes, candidate)
                )
            best_by_total = next_best
        return [schedule for _, schedule in best_by_total.values()]


def propose_controls(assigned_runs: DataFrame, model: ScoreModel) -> DataFrame:
    """Propose the best predicted control values per hub and cluster, if they beat all those tried.

    `assigned_runs` are scored runs with clusters and control values. The model scores every tried
    setting at the group's median conditions, which is fairer than a mean of one or two runs. The
    search is exhaustive but avoids extrapolation: it is limited to values that some hub has used in
    that slot, and to the range of total burn times seen in that cluster.
    """
    group_keys = ["hub", "cluster_id"]
    total_minutes = reduce(add, map(F.col, CONTROLS))
    complete_runs = assigned_runs.dropna(subset=CONTROLS)
    median_conditions = complete_runs.groupBy(*group_keys).agg(
        *(F.median(_quantise(n)).alias(n) for n in CONDITIONS)
    )
    tried_settings = complete_runs.groupBy(*group_keys, *CONTROLS).agg(
        F.min("scenario_id").alias("scenario_id")
    )
    tried_settings = materialise(tried_settings)
    best_tried = first_per_group(
        model.predict(
            skew_aware_join(tried_settings, median_conditions, group_keys),
            "best_tried_score",
        ),
        group_keys,
        ["best_tried_score", *CONTROLS],
        settings_tried=F.count("*"),
    )
    min_max_aggs = F.min(total_minutes).alias("least"), F.max(total_minutes).alias(
        "most"
    )
    burn_time_bounds = tried_settings.groupBy("cluster_id").agg(*min_max_aggs)
    schedules = model.best_spreads(
        tried_settings.agg(*map(F.collect_set, CONTROLS)).first()
    )
    candidates = (
        skew_aware_join(materialise(best_tried), burn_time_bounds, ["cluster_id"])
        .withColumn(
            "spread",
            F.explode(F.lit(list(map(list, schedules))).cast("array<array<int>>")),
        )
        .withColumns(
            {name: F.col("spread")[slot] for slot, name in enumerate(CONTROLS)}
        )
        .filter(total_minutes.between(F.col("least"), F.col("most")))
    )
    scored_candidates = model.predict(candidates, "expected_score")
    expected_score = F.col("expected_score")
    is_better = expected_score < F.col("best_tried_score")
    best_observed = select_lowest_mean(assigned_runs, group_keys, "scenario_id").drop(
        "scenario_id"
    )
    return (
        first_per_group(scored_candidates, group_keys, ["expected_score", *CONTROLS])
        .join(best_observed, group_keys)
        .select(
            *group_keys,
            *(
                F.when(is_better, F.col(n)).alias(n)
                for n in (*CONTROLS, "expected_score")
            ),
            "settings_tried",
            F.col("scenario_id").alias("best_tried"),
            "best_tried_score",
            F.col("mean_score").alias("best_observed_mean"),
            F.col("runs").alias("best_observed_runs"),
            (is_better & (expected_score < F.col("mean_score"))).alias("recommended"),
        )
    )


def _clip_bounds(name: str) -> Column:
    """Return an aggregate expression for the `_CLIP_QUANTILES` of a column."""
    return F.percentile(_quantise(name), list(_CLIP_QUANTILES))


def _quantise(name: str) -> Column:
    """Round a column to seven significant bits.

    This keeps the cardinality low enough for exact quantiles. A quantile sketch would also scale,
    but its result, and therefore every prediction, would depend on the partitioning.
    """
    value = F.col(name).cast("double")
    step = F.pow(2.0, F.floor(F.log2(F.abs(value) + 1)) - 6)
    return F.rint(value / step) * step


def _fit_regression(labelled: DataFrame) -> tuple[Column, dict[str, float]]:
    """Return the fitted model as a column expression, which needs no vectors, and its weights."""
    polynomial_terms = (
        " * ".join(factors)
        for degree in range(1, _POLYNOMIAL_DEGREE + 1)
        for factors in combinations_with_replacement(_MAIN_FEATURES, degree)
    )
    terms = [
        *polynomial_terms,
        *_SPREAD_FEATURES,
        *(f"{name} * {name}" for name in _SLOT_FEATURES),
    ]
    features = array_to_vector(F.expr(f"array({', '.join(terms)})")).alias("features")
    regression = LinearRegression(
        labelCol="_label", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model = regression.fit(labelled.select("_label", features))
    weights = dict(zip(terms, model.coefficients.toArray().tolist(), strict=True))
    weighted_sum = F.expr(
        " + ".join(f"{weight!r}D * {term}" for term, weight in weights.items())
    )
    return weighted_sum + model.intercept, weights


def _with_features(
    df: DataFrame, bounds: dict[str, tuple[float, float]], mean_controls: DataFrame
) -> DataFrame:
    """Add the feature columns, imputing missing control values with the scenario mean, or zero."""
    duty_cycles = {
        f"_{name}": F.coalesce(name, f"usual_{name}", F.lit(0.0)) / SLOT_MINUTES
        for name in CONTROLS
    }
    slots = [F.col(name) for name in duty_cycles]
    return (
        skew_aware_join(df, mean_controls, ["scenario_id"], "left")
        .withColumns(duty_cycles)
        .withColumns(
            {
                **{
                    f"_{name}": _min_max_scale(name, *bounds[name]) - 0.5
                    for name in CONDITIONS
                },
                "_burn": reduce(add, slots) / len(slots) - 0.5,
                # Burning for only part of a slot stops the boiler, so it counts as a restart.
                "_starts": reduce(
                    add, (((slot > 0) & (slot < 1)).cast("int") for slot in slots)
                ),
            }
        )
    )


def _min_max_scale(name: str, low: float, high: float) -> Column:
    return (_clip(F.col(name), low, high) - low) / ((high - low) or 1.0)


def _clip(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
