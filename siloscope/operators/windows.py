"""Aggregate storage conditions per device and time window. Shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
    window,
)

from siloscope.functions.calibration import BASELINE_OHMS
from siloscope.functions.numbers import finite_or_default
from siloscope.functions.risk import environment_score
from siloscope.functions.times import period_start
from siloscope.operators.readings import CLIMATE_MEASURES, parse_readings
from siloscope.operators.risk import with_rule_risk
from siloscope.operators.skew import adaptive_join, lookup_join
from siloscope.session import built_once

WINDOW_SECONDS = 300
WINDOW_KEY = ("device_id", "period_start")

# Upper limits in °C and % for a device whose silo does not exist.
FALLBACK_TEMPERATURE_LIMIT = 40.0
FALLBACK_HUMIDITY_LIMIT = 80.0

_MEASURES = (*CLIMATE_MEASURES, "co2_ppm")
_CORRELATION_PAIRS = {
    "corr_temp_hum": ("temperature", "humidity"),
    "corr_temp_co2": ("temperature", "co2_ppm"),
    "corr_hum_co2": ("humidity", "co2_ppm"),
}


@dataclass(frozen=True)
class ReportSettings:
    """The window duration and the clean-air baseline resistance of the gas sensors."""

    window_seconds: int = WINDOW_SECONDS
    baseline_ohms: float = BASELINE_OHMS


def compute_window_statistics(
    readings: DataFrame,
    keys: Sequence[str] = ("device_id",),
    window_seconds: int = WINDOW_SECONDS,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute mean, min, max, sample standard deviation and correlations per key and epoch-aligned window.

    Nulls are ignored, and a statistic that is undefined, NaN or infinite is reported as 0. ``extra_aggs`` are
    computed in the same aggregation, so there is only one shuffle.
    """
    aggs, output_cols = _build_statistic_columns()
    return (
        readings.groupBy(*keys, window("ts", f"{window_seconds} seconds"))
        .agg(*aggs, *(expr.alias(name) for name, expr in extra_aggs.items()))
        .select(*keys, *output_cols, *extra_aggs)
    )


@built_once
def _build_statistic_columns() -> tuple[list[Column], list[Column]]:
    """Build aggregates and output columns separately; a single step would generate a method too large for the JIT."""
    stat_exprs = {
        **{f"avg_{name}": avg(name) for name in _MEASURES},
        **{
            f"{agg_func.__name__}_{name}": agg_func(name)
            for name in CLIMATE_MEASURES
            for agg_func in (F.max, F.min)
        },
        **{f"std_{name}": stddev_samp(name) for name in _MEASURES},
        **{
            name: _correlation(col(x), col(y))
            for name, (x, y) in _CORRELATION_PAIRS.items()
        },
    }
    aggs = [
        count("*").alias("reading_count"),
        *(expr.alias(name) for name, expr in stat_exprs.items()),
    ]
    bounds = (
        col(f"window.{bound}").alias(f"period_{bound}") for bound in ("start", "end")
    )
    return aggs, [
        *bounds,
        col("reading_count"),
        *(finite_or_default(col(name)).alias(name) for name in stat_exprs),
    ]


def _correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over readings where both measures are non-null; null if either is constant.

    The built-in raises on constant input in ANSI mode. Constant input is detected by comparing min and max
    because merging partial variances introduces rounding error, which would produce a spurious correlation.
    """

    def paired_stddev(measure: Column, other: Column) -> Column:
        paired = when(other.isNotNull(), measure)
        return when(F.max(paired) > F.min(paired), stddev_pop(paired))

    return try_divide(covar_pop(x, y), paired_stddev(x, y) * paired_stddev(y, x))


def get_assigned_devices(devices: DataFrame) -> DataFrame:
    """Return the ``device_id`` and ``silo_id`` of assigned devices. A ``silo_id`` of 0 or null means unassigned."""
    return devices.filter(col("silo_id") != 0).select("device_id", "silo_id")


def get_device_limits(devices: DataFrame, silos: DataFrame) -> DataFrame:
    """Return each assigned device's ``temp_limit`` and ``hum_limit``.

    Fallback limits apply only when the silo does not exist. An existing silo's null limits stay null.
    """
    limits = struct(
        col("max_temperature").alias("temp_limit"),
        col("max_humidity").alias("hum_limit"),
    )
    fallback = struct(
        lit(FALLBACK_TEMPERATURE_LIMIT).alias("temp_limit"),
        lit(FALLBACK_HUMIDITY_LIMIT).alias("hum_limit"),
    )
    return (
        lookup_join(
            get_assigned_devices(devices),
            silos.select("silo_id", limits.alias("limits")),
            "silo_id",
        )
        .withColumn("limits", coalesce("limits", fallback))
        .select("device_id", "silo_id", "limits.*")
    )


def get_silo_readings(
    entries: DataFrame, limits: DataFrame, settings: ReportSettings = ReportSettings()
) -> DataFrame:
    """Return the parsed readings of assigned devices, joined to their limits from ``get_device_limits``.

    Payloads are parsed first so that, if the registry is too large to broadcast, the join shuffles numeric
    columns instead of raw text.
    """
    readings = parse_readings(entries, settings.baseline_ohms)
    return adaptive_join(
        readings, limits, "device_id", ["epoch_s", *_MEASURES], source=entries
    )


def score_windows(
    readings: DataFrame,
    settings: ReportSettings = ReportSettings(),
    **extra_aggs: Column,
) -> DataFrame:
    """Compute each window's statistics, percentage of readings over the limits, environment score and risk.

    Expects the output of ``get_silo_readings``. Readings with a null measure still count in the denominator
    of its percentage.
    """

    def percent_over_limit(measure_col: str, limit_col: str) -> Column:
        return count_if(col(measure_col) > col(limit_col)) / count("*") * 100

    statistics = compute_window_statistics(
        readings,
        ["device_id", "silo_id"],
        settings.window_seconds,
        pct_over_temp=percent_over_limit("temperature", "temp_limit"),
        pct_over_hum=percent_over_limit("humidity", "hum_limit"),
        **extra_aggs,
    )
    score = environment_score(
        col("pct_over_temp"), col("pct_over_hum"), col("std_co2_ppm")
    )
    non_key_cols = [name for name in statistics.columns if name not in WINDOW_KEY]
    return with_rule_risk(
        statistics.select(*WINDOW_KEY, *non_key_cols, score.alias("environment_score"))
    ).drop("branch")


def build_window_report(
    history: DataFrame,
    devices: DataFrame,
    silos: DataFrame,
    settings: ReportSettings = ReportSettings(),
    **extra_aggs: Column,
) -> DataFrame:
    """Build one scored row per assigned device and window, including ``extra_aggs``.

    Devices in the same silo are aggregated separately.
    """
    return score_windows(
        get_silo_readings(history, get_device_limits(devices, silos), settings),
        settings,
        **extra_aggs,
    )


def window_id(*extra_cols: str) -> Column:
    """Build a readable, deterministic ID from the window key, so recomputing a window gives the same ID."""
    return concat_ws(
        "/", "device_id", unix_seconds("period_start").cast("string"), *extra_cols
    )


def get_affected_window_entries(
    history: DataFrame,
    changed: DataFrame,
    window_seconds: int,
    include_condition: Column | bool = False,
) -> DataFrame:
    """Return ``history`` rows that share a device and window with a ``changed`` entry or match ``include_condition``."""
    window_start = period_start(timestamp_seconds("epoch_s"), window_seconds)
    affected_windows = (
        changed.select("device_id", window_start.alias("period_start"))
        .distinct()
        .withColumn("_is_shared", lit(True))
    )
    flagged_history = lookup_join(
        history.withColumn("period_start", window_start), affected_windows, WINDOW_KEY
    )
    return flagged_history.filter(col("_is_shared") | include_condition).drop(
        "period_start", "_is_shared"
    )
