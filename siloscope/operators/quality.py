"""Data quality checks for detecting unreliable sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    timestamp_seconds,
    when,
)

from siloscope.functions import json_values
from siloscope.functions.numbers import is_finite
from siloscope.functions.times import SECONDS_PER_HOUR, floor_div, period_start
from siloscope.operators.ordering import with_row_number
from siloscope.operators.readings import ALLOWED_DELAY_SECONDS, delay_seconds
from siloscope.operators.skew import lookup_join
from siloscope.operators.windows import WINDOW_SECONDS, get_assigned_devices
from siloscope.sources.scratch import materialize

# Tolerance for floating-point differences between means caused by summation order.
_MEAN_TOLERANCE = 1e-9


def compute_quality_metrics(
    readings: DataFrame, allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS
) -> DataFrame:
    """Count each device's missing, non-finite and late readings, which distort its window metrics."""
    climate_is_finite = is_finite(col("temperature")) & is_finite(col("humidity"))
    return readings.groupBy("device_id").agg(
        count("*").alias("readings"),
        count_if(col("temperature").isNull()).alias("null_temperature"),
        count_if(col("humidity").isNull()).alias("null_humidity"),
        count_if(col("co2_ppm").isNull()).alias("null_co2"),
        count_if(~climate_is_finite).alias("non_finite"),
        (
            100 * count_if(climate_is_finite & is_finite(col("co2_ppm"))) / count("*")
        ).alias("complete_pct"),
        count_if(delay_seconds("stored_at") > allowed_delay_seconds).alias("late"),
    )


def compute_longest_gap(history: DataFrame) -> DataFrame:
    """Compute each device's longest gap between consecutive entries; null if all fall in the same second.

    Gaps are computed within each hour, which has at most 3,600 distinct seconds, and then between hours.
    """
    hour_window = Window.partitionBy("device_id", "hour").orderBy("epoch_s")
    device_window = Window.partitionBy("device_id").orderBy("hour")
    return (
        history.select("device_id", "epoch_s")
        .distinct()
        .withColumn("hour", floor_div(col("epoch_s"), SECONDS_PER_HOUR))
        .withColumn("gap", col("epoch_s") - lag("epoch_s").over(hour_window))
        .groupBy("device_id", "hour")
        .agg(
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
            F.max("gap").alias("gap"),
        )
        .withColumn(
            "gap", greatest("gap", col("first_s") - lag("last_s").over(device_window))
        )
        .groupBy("device_id")
        .agg(F.max("gap").alias("longest_silence_s"))
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int = 10, min_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find runs in which a device reported a constant temperature.

    Gaps and invalid readings do not end a run; two different temperatures in the same second do. Runs
    are detected within each hour first. Only those that already meet the thresholds, or that are first or
    last in their hour and may continue, are passed on to be merged across hours.
    """
    per_second = (
        readings.filter(is_finite(col("temperature")))
        .groupBy("device_id", col("epoch_s").alias("first_s"))
        .agg(
            when(
                F.min("temperature") == F.max("temperature"), F.min("temperature")
            ).alias("temperature"),
            count("*").alias("readings"),
        )
        .withColumns(
            {
                "last_s": col("first_s"),
                "hour": floor_div(col("first_s"), SECONDS_PER_HOUR),
            }
        )
    )
    is_stuck = (
        col("temperature").isNotNull()
        & (col("readings") >= min_readings)
        & (col("last_s") - col("first_s") >= min_seconds)
    )
    hour_window = Window.partitionBy("device_id", "hour").orderBy("first_s")
    hourly_runs = (
        _merge_adjacent_runs(
            per_second.withColumn("may_continue", lit(True)), "device_id", "hour"
        )
        .withColumn("may_continue", lag("first_s").over(hour_window).isNull())
        .withColumn("ends_hour", lead("first_s").over(hour_window).isNull())
        .filter(col("may_continue") | col("ends_hour") | is_stuck)
    )
    return (
        _merge_adjacent_runs(hourly_runs, "device_id")
        .filter(is_stuck)
        .select(
            "device_id",
            timestamp_seconds("first_s").alias("run_start"),
            timestamp_seconds("last_s").alias("run_end"),
            "temperature",
            "readings",
        )
    )


def _merge_adjacent_runs(runs: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_s")
    continues_run = col("may_continue") & (
        col("temperature") == lag("temperature").over(window)
    )
    return (
        runs.withColumn("is_break", ~coalesce(continues_run, lit(False)))
        .withColumn("run", count_if("is_break").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first_s").alias("first_s"),
            F.max("last_s").alias("last_s"),
            F.min("temperature").alias("temperature"),
            F.sum("readings").alias("readings"),
        )
        .drop("run")
    )


def compute_sensor_disagreement(
    readings: DataFrame, devices: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compare the mean temperatures of a silo's devices in each window with at least two reporting devices.

    The exact median is selected by rank, since the built-in aggregate holds an entire silo in one task's memory.
    """
    group_keys = ["silo_id", "period_start"]
    mean = col("mean")
    device_means = (
        readings.filter(is_finite(col("temperature")))
        .groupBy(
            "device_id",
            period_start(timestamp_seconds("epoch_s"), window_seconds).alias(
                "period_start"
            ),
        )
        .agg(avg("temperature").alias("mean"))
    )
    means = materialize(
        lookup_join(device_means, get_assigned_devices(devices), "device_id", "inner")
    )
    silo_stats = (
        means.groupBy(*group_keys)
        .agg(
            count("*").alias("device_count"),
            F.max(mean).alias("hottest"),
            F.min(mean).alias("coolest"),
        )
        .filter(col("device_count") >= 2)
    )
    is_median_rank = F.abs(2 * col("rank") - col("device_count") - 1) <= 1
    return (
        lookup_join(
            with_row_number(means, group_keys, ["mean", "device_id"], "rank"),
            silo_stats,
            group_keys,
            "inner",
        )
        .groupBy(*group_keys, "device_count")
        .agg(
            avg(when(is_median_rank, mean)).alias("median_temperature"),
            F.min(
                when(mean >= col("hottest") - _MEAN_TOLERANCE, col("device_id"))
            ).alias("hottest_device_id"),
            F.max("hottest").alias("hottest_temperature"),
            F.max(col("hottest") - col("coolest")).alias("spread"),
        )
    )


def profile_payload_fields(history: DataFrame) -> DataFrame:
    """Return the entry counts, device count and time range for each payload field and JSON type."""
    payload = col("payload")
    fields = json_values.bind_once(json_values.unquote(payload), json_values.members)
    return (
        history.select(
            "device_id",
            "epoch_s",
            json_values.is_string(payload).alias("is_legacy"),
            explode(fields).alias("member_name", "value"),
        )
        .groupBy(
            "member_name", json_values.variant_kind(col("value")).alias("json_kind")
        )
        .agg(
            count("*").alias("entries"),
            count_if("is_legacy").alias("legacy_entries"),
            count_distinct("device_id").alias("device_count"),
            F.min("epoch_s").alias("first_epoch_s"),
            F.max("epoch_s").alias("last_epoch_s"),
        )
    )
