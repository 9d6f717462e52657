"""Predefined queries. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

Plans never modify their input directory. A plan that wraps a job runs the whole job, including its
writes, against a scratch warehouse in the shared checkpoint directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hypocaust.plans import (
    catalog,
    clustering,
    heating,
    loading,
    prediction,
    publishing,
    queue,
    sensors,
    streams,
    trends,
    weather,
    winners,
)

PLAN_MODULES = (
    queue,
    publishing,
    catalog,
    winners,
    clustering,
    prediction,
    trends,
    heating,
    sensors,
    weather,
    loading,
    streams,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name: the public functions defined in `PLAN_MODULES`."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
