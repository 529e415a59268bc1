"""Hourly and daily rollups of storage conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    covar_pop,
    create_map,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    regr_slope,
    sqrt,
    try_divide,
    var_pop,
    when,
    window,
)

from siloscope.functions.numbers import finite_or_null, null_if_missing
from siloscope.functions.risk import CRITICAL
from siloscope.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
    period_start,
    seconds_between,
)
from siloscope.operators.risk import with_rule_risk
from siloscope.operators.skew import lookup_join
from siloscope.operators.windows import WINDOW_SECONDS, get_assigned_devices

_MEASURES = ("temperature", "humidity", "co2_ppm")


def compute_daily_rollup(
    records: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Aggregate to one row per silo and UTC day. Periods are weighted equally, regardless of their record count."""
    agg_funcs = {
        **{f"avg_{name}": avg for name in _MEASURES},
        **{
            f"{agg_func.__name__}_{name}": agg_func
            for name in ("temperature", "humidity")
            for agg_func in (F.max, F.min)
        },
    }
    is_valid_period = col("silo_id").isNotNull() & (
        seconds_between("period_start", "period_end") == window_seconds
    )
    report_date = date_from_unix_date(
        period_number("period_start", SECONDS_PER_DAY).cast("int")
    )
    return (
        with_rule_risk(records.filter(is_valid_period))
        .groupBy("silo_id", "period_start")
        .agg(
            F.count("*").alias("records"),
            bool_or(col("risk_category") == CRITICAL).alias("is_critical"),
            *(
                agg_func(null_if_missing(col(name))).alias(name)
                for name, agg_func in agg_funcs.items()
            ),
        )
        .groupBy("silo_id", report_date.alias("report_date"))
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("periods"),
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
            count_if("is_critical").alias("critical_periods"),
        )
    )


def compute_hourly_rollup(
    readings: DataFrame, devices: DataFrame, silos: DataFrame
) -> DataFrame:
    """Aggregate conditions per UTC hour at silo, company and fleet level. Readings are weighted equally.

    Readings are pre-aggregated to one row per device and hour before any join. Since a device belongs to
    one silo, counting those rows gives the distinct device count at every level.
    """
    temperature = finite_or_null(col("temperature"))
    hourly_device_stats = readings.groupBy(
        "device_id", period_start("ts", SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        *(
            F.count(finite_or_null(col(name))).alias(f"count_{name}")
            for name in _MEASURES
        ),
        *(F.sum(finite_or_null(col(name))).alias(f"sum_{name}") for name in _MEASURES),
        F.max(temperature).alias("max_temperature"),
        var_pop(temperature).alias("var_temperature"),
    )
    device_hierarchy = lookup_join(
        devices.select("device_id", "silo_id"),
        silos.select("silo_id", "company_id"),
        "silo_id",
        "inner",
    )
    scopes = create_map(
        lit("silo"), "silo_id", lit("company"), "company_id", lit("fleet"), lit(0)
    )
    stddev = _combined_stddev(
        col("count_temperature"), col("sum_temperature"), col("var_temperature")
    )
    return (
        lookup_join(hourly_device_stats, device_hierarchy, "device_id", "inner")
        .select("*", explode(scopes).alias("scope_kind", "scope_id"))
        .filter(col("scope_id").isNotNull())
        .groupBy("scope_kind", "scope_id", "hour_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("device_count"),
            *(
                try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                    f"avg_{name}"
                )
                for name in _MEASURES
            ),
            F.max("max_temperature").alias("max_temperature"),
            stddev.alias("std_temperature"),
        )
    )


def _combined_stddev(count: Column, total: Column, variance: Column) -> Column:
    """Compute the overall sample standard deviation from each group's count, sum and population variance.

    The between-group sum of squares, Σ n·(m − M)², equals k·(cov(n·m, m) − M·cov(n, m)) over the k groups.
    This form is numerically stable for nearly equal means, where Σ n·m² − N·M² suffers catastrophic cancellation.
    """
    mean = try_divide(total, count)
    overall_mean = try_divide(F.sum(total), F.sum(count))
    ss_between = F.count(mean) * (
        covar_pop(total, mean) - overall_mean * covar_pop(count, mean)
    )
    ss_total = F.sum(count * variance) + greatest(ss_between, lit(0.0))
    return when(F.sum(count) > 1, sqrt(ss_total / (F.sum(count) - 1)))


def compute_co2_rise_rate(
    readings: DataFrame,
    devices: DataFrame,
    window_seconds: int = SECONDS_PER_HOUR,
    slide_seconds: int = 900,
    min_span_seconds: int = 300,
) -> DataFrame:
    """Compute the least-squares CO₂ slope per silo sensor over sliding windows.

    Rising CO₂ indicates biological activity in the grain.
    """
    elapsed_hours = seconds_between("window.start", "ts") / SECONDS_PER_HOUR
    slope = when(
        F.max("co2_ppm") > F.min("co2_ppm"), regr_slope("co2_ppm", elapsed_hours)
    ).otherwise(0.0)
    trends = (
        readings.filter(col("co2_ppm").isNotNull())
        .select(
            "device_id",
            "ts",
            "co2_ppm",
            window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds"),
        )
        .groupBy("device_id", col("window.start").alias("window_start"))
        .agg(
            F.count("*").alias("readings"),
            avg("co2_ppm").alias("avg_co2_ppm"),
            slope.alias("ppm_per_hour"),
            seconds_between(F.min("ts"), F.max("ts")).alias("span_s"),
        )
        .filter(col("span_s") >= min_span_seconds)
    )
    return lookup_join(
        trends, get_assigned_devices(devices), "device_id", "inner"
    ).select(
        "device_id",
        "window_start",
        "silo_id",
        "readings",
        "avg_co2_ppm",
        "ppm_per_hour",
    )
