"""Streaming jobs, each replayed over the stored tables in a trial warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hypocaust import streaming
from hypocaust.sources.warehouse import Warehouse
from hypocaust.streaming.replay import replay


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each queued run once from streaming readings, at the first poll after its window ends."""
    return replay(streaming.PollScoring(Warehouse(spark, data_dir).trial()))


def target_reached_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the run and reading streams and report when each run first reaches its target."""
    return replay(streaming.TargetWatch(Warehouse(spark, data_dir).trial()))


def weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of outside temperatures from a stream of weather documents."""
    return replay(streaming.WeatherIngest(Warehouse(spark, data_dir).trial()))


def outside_temp_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw weather responses into the outside temperature table used by downstream jobs."""
    return replay(streaming.OutsideTemperatures(Warehouse(spark, data_dir).trial()))


def readings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the upload stream exactly once and reconcile row counts per sender and day."""
    return replay(streaming.ReadingsIngest(Warehouse(spark, data_dir).trial()))


def queue_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the queue state from a stream of puts and deletes that may be late or duplicated."""
    return replay(streaming.QueueMirror(Warehouse(spark, data_dir).trial()))


def boiler_usage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each boiler's hourly burn time, switches and overflows as readings arrive."""
    return replay(streaming.BoilerUsage(Warehouse(spark, data_dir).trial()))


def temperature_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub's min, max and mean inside temperature over a one-hour sliding window."""
    return replay(streaming.TemperatureSpans(Warehouse(spark, data_dir).trial()))


def heating_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group burner activity into heating sessions as readings arrive."""
    return replay(streaming.HeatingSessions(Warehouse(spark, data_dir).trial()))


def hub_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a hub has no uploads for an hour, and resolve it when uploads resume."""
    return replay(streaming.SilenceAlerts(Warehouse(spark, data_dir).trial()))


def best_scenario_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each hub's best scenario per temperature cluster as scored runs arrive."""
    return replay(streaming.BestScenarios(Warehouse(spark, data_dir).trial()))


def online_centres_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update fleet-wide temperature centroids weekly from a stream of runs to track seasonal drift."""
    return replay(streaming.SeasonalCentres(Warehouse(spark, data_dir).trial()))
