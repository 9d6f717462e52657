"""Structured Streaming jobs that incrementally update warehouse tables."""

from hypocaust.streaming.ingest import (
    OutsideTemperatures,
    QueueMirror,
    ReadingsIngest,
    WeatherIngest,
)
from hypocaust.streaming.job import StreamJob
from hypocaust.streaming.learning import BestScenarios, SeasonalCentres
from hypocaust.streaming.scoring import PollScoring, TargetWatch
from hypocaust.streaming.sensors import (
    BoilerUsage,
    HeatingSessions,
    SilenceAlerts,
    TemperatureSpans,
)

STREAM_JOBS: tuple[type[StreamJob], ...] = (
    ReadingsIngest,
    WeatherIngest,
    OutsideTemperatures,
    QueueMirror,
    PollScoring,
    TargetWatch,
    BoilerUsage,
    TemperatureSpans,
    HeatingSessions,
    SilenceAlerts,
    BestScenarios,
    SeasonalCentres,
)
