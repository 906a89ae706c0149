"""Registry of all plans by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from hiretally.plans import (
    databases,
    loading,
    modelling,
    quality,
    reports,
    steps,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]


def _discover_plans(*modules: ModuleType) -> dict[str, Plan]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# These plans never modify their input tables, so they can also run against a live deployment.
REPORTS = _discover_plans(quality, reports, modelling, steps)
PLANS = _discover_plans(loading, databases, streams) | REPORTS
