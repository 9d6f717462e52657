"""Heating behaviour and sensor coverage analysis for open runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hypocaust.functions.arithmetic import integer_divide, overflow_safe_sum
from hypocaust.functions.cells import (
    BOILER_SENSOR,
    BOILER_ON,
    TEMPERATURE_SENSOR,
    number,
)
from hypocaust.functions.clock import MINUTE, WINDOW_SECONDS
from hypocaust.jobs.loading import read_readings_for_runs
from hypocaust.operators.coverage import burning_per_slot, with_coverage
from hypocaust.operators.joins import (
    WINDOW_COLUMNS,
    skew_aware_join,
    in_window,
    has_max_seq,
    join_first_hour,
    prefilter_by_run_windows,
)
from hypocaust.operators.ranking import exact_median
from hypocaust.operators.scoring import scoring_task_count
from hypocaust.operators.strands import count_per_window, pack_readings
from hypocaust.session import materialise
from hypocaust.sources.schemas import CONTROLS
from hypocaust.sources.warehouse import Warehouse


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor coverage of each open run's one-hour window to identify unreliable scores.

    `extra_on_readings` counts boiler-on readings beyond one per second, which inflate burn time.
    """
    warehouse = Warehouse(spark, data_dir)
    runs = materialise(warehouse.open_runs().select("rowkey", *WINDOW_COLUMNS))
    readings = prefilter_by_run_windows(
        read_readings_for_runs(warehouse, runs, TEMPERATURE_SENSOR, BOILER_SENSOR), runs
    )
    packed_readings = pack_readings(readings, tasks=scoring_task_count(runs))
    return with_coverage(runs, packed_readings).drop(*WINDOW_COLUMNS)


def scenario_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and planned boiler burn time per open run and ten-minute slot.

    A run's score is attributed to its scenario, which is only valid if the hub followed it.
    """
    warehouse = Warehouse(spark, data_dir)
    planned_seconds = F.array(
        *(number(name).cast("bigint") * MINUTE for name in CONTROLS)
    )
    plans = warehouse.catalog().select(
        F.col("rowkey").alias("scenariokey"), planned_seconds.alias("plan")
    )
    # Hint a sort-merge join: Spark sizes an array as one value and would broadcast millions of plans.
    runs = skew_aware_join(warehouse.open_runs(), plans.hint("merge"), ["scenariokey"])
    runs = materialise(runs.select("rowkey", *WINDOW_COLUMNS, "plan"))
    readings = prefilter_by_run_windows(
        read_readings_for_runs(warehouse, runs, BOILER_SENSOR), runs
    )
    packed_readings = pack_readings(readings, tasks=scoring_task_count(runs))
    slots = runs.select(
        "rowkey", *WINDOW_COLUMNS, F.posexplode("plan").alias("slot", "planned_seconds")
    )
    return (
        skew_aware_join(
            slots,
            burning_per_slot(runs, packed_readings),
            [*WINDOW_COLUMNS, "slot"],
            "left",
        )
        .withColumn("deviation", F.col("burnt_seconds") - F.col("planned_seconds"))
        .fillna(0, ["reported_seconds", "burnt_seconds"])
        .drop(*WINDOW_COLUMNS)
    )


def heatup_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median inside temperature rise per scenario and run minute."""
    warehouse = Warehouse(spark, data_dir)
    runs = materialise(
        warehouse.open_runs().select(*WINDOW_COLUMNS, "scenario_id").dropna()
    )
    minute = (integer_divide("offset", MINUTE) + 1).cast("int").alias("minute")
    minute_window = Window.partitionBy(WINDOW_COLUMNS).orderBy("minute")
    # Forward-fill each minute's last temperature until the next minute that has a reading.
    fill_until = (
        F.lead("minute", 1, WINDOW_SECONDS // MINUTE + 1).over(minute_window) - 1
    )
    rises = (
        _first_and_last_temperatures(_window_temperatures(warehouse, runs), minute)
        .withColumn("rise", F.col("last") - F.first("first").over(minute_window))
        .withColumn("held_until", fill_until)
        .filter("minute <= held_until")
        .select(
            *WINDOW_COLUMNS,
            "rise",
            F.explode(F.sequence("minute", "held_until")).alias("run_minute"),
        )
    )
    group_keys = ["scenario_id", "run_minute"]
    histogram = materialise(
        rises.join(runs.groupBy(*WINDOW_COLUMNS, "scenario_id").count(), WINDOW_COLUMNS)
        .groupBy(*group_keys, "rise")
        .agg(F.sum("count").alias("runs"))
    )
    means = histogram.groupBy(group_keys).agg(
        F.sum("runs").alias("runs"),
        (F.sum(F.col("rise").cast("double") * F.col("runs")) / F.sum("runs")).alias(
            "mean_rise"
        ),
    )
    return means.join(
        exact_median(histogram, group_keys, "rise", "runs", "median_rise"), group_keys
    )


def hub_heat_model(
    spark: SparkSession, data_dir: str, *, min_runs: int = 3
) -> DataFrame:
    """Fit each hub's temperature `gain` per second of burn time and its heat `loss` coefficient.

    Uses least squares on the open runs: rise = gain * burn seconds - loss * outtempdif. The fit
    is null for a hub with fewer than `min_runs` runs, or whose two predictors are collinear.
    """
    warehouse = Warehouse(spark, data_dir)
    runs = materialise(
        warehouse.open_runs().select(*WINDOW_COLUMNS, "outtempdif").dropna()
    )
    rises = (
        _first_and_last_temperatures(_window_temperatures(warehouse, runs))
        .filter("span > 0")
        .select(*WINDOW_COLUMNS, (F.col("last") - F.col("first")).alias("y"))
    )
    on_readings = read_readings_for_runs(warehouse, runs, BOILER_SENSOR).filter(
        F.col("value") == BOILER_ON
    )
    on_counts = count_per_window(
        runs,
        pack_readings(
            prefilter_by_run_windows(on_readings, runs), tasks=scoring_task_count(runs)
        ),
    )
    samples = skew_aware_join(
        skew_aware_join(runs, rises, WINDOW_COLUMNS), on_counts, WINDOW_COLUMNS, "left"
    )
    samples = materialise(
        samples.selectExpr(
            "hub", "ifnull(readings, 0) AS x", "y", "bigint(outtempdif) AS z"
        )
    )

    product_sums = (
        overflow_safe_sum(F.col(a) * F.col(b)).alias(a + b)
        for a, b in ("xx", "xz", "zz", "xy", "zy")
    )
    determinant = F.when(
        F.col("runs") >= min_runs, _determinant("xx", "zz", "xz", "xz")
    )
    coefficients = (
        samples.groupBy("hub")
        .agg(F.count("*").alias("runs"), *product_sums)
        .select(
            "hub",
            "runs",
            F.try_divide(_determinant("xy", "zz", "zy", "xz"), determinant).alias(
                "gain"
            ),
            F.try_divide(_determinant("xy", "xz", "zy", "xx"), determinant).alias(
                "loss"
            ),
        )
    )
    residual = F.expr("y - gain * x + loss * z")
    return (
        skew_aware_join(samples, coefficients, ["hub"])
        .groupBy(*coefficients.columns)
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    )


def _window_temperatures(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Return the `first` and `last` temperature of each second in the windows of `runs`."""
    value = F.col("value").cast("bigint")
    temps_per_second = (
        prefilter_by_run_windows(
            read_readings_for_runs(warehouse, runs, TEMPERATURE_SENSOR), runs
        )
        .groupBy("hub", "epoch", has_max_seq().alias("edge"))
        .agg(
            F.min_by(value, "seq").alias("first"), F.max_by(value, "seq").alias("last")
        )
    )
    joined = join_first_hour(runs.select(WINDOW_COLUMNS).distinct(), temps_per_second)
    return joined.filter(in_window(F.col("offset"), F.col("edge")))


def _first_and_last_temperatures(seconds: DataFrame, *by: Column) -> DataFrame:
    """Return the `first` and `last` temperature and their time `span` per run window and `by`."""
    sort_key = F.col("offset") * 2 + F.col("edge").cast("int")
    return seconds.groupBy(*WINDOW_COLUMNS, *by).agg(
        F.min_by("first", sort_key).alias("first"),
        F.max_by("last", sort_key).alias("last"),
        (F.max("offset") - F.min("offset")).alias("span"),
    )


def _determinant(a: str, b: str, c: str, d: str) -> Column:
    """Compute a * b - c * d for integers, exactly up to 38 digits so that zero is detected reliably."""
    exact = F.try_subtract(F.try_multiply(a, b), F.try_multiply(c, d)).cast("double")
    return F.coalesce(
        exact, F.expr(f"double({a}) * double({b}) - double({c}) * double({d})")
    )
