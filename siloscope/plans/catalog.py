"""Catalog of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siloscope.plans import (
    alerts,
    conditions,
    estimates,
    presence,
    registry,
    spoilage,
    streams,
    telemetry,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            conditions,
            telemetry,
            spoilage,
            alerts,
            presence,
            registry,
            streams,
            estimates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
