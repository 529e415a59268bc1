"""Approximate fleet-wide aggregates using bounded-size sketches that merge map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    timestamp_seconds,
    xxhash64,
)

from siloscope.functions import routing
from siloscope.functions.numbers import is_finite
from siloscope.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start
from siloscope.operators.messages import filter_device_messages
from siloscope.operators.readings import delay_seconds, parse_readings
from siloscope.operators.skew import adaptive_join, lookup_join

# 2^14 HyperLogLog registers: at most 16 KB per hour, with a standard error under 1 %.
_REGISTER_BITS = 14

# The relative rank error of a quantile estimate is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_hourly_device_sketches(history: DataFrame) -> DataFrame:
    """Compute the entry count and a HyperLogLog sketch of device IDs per UTC hour.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return history.groupBy(
        period_start(timestamp_seconds("epoch_s"), SECONDS_PER_HOUR).alias("hour_start")
    ).agg(
        count("*").alias("entries"),
        hll_sketch_agg(xxhash64("device_id"), _REGISTER_BITS).alias("devices"),
    )


def merge_device_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Union the sketches in each group. A device that appears in several sketches is counted once."""
    return sketches.groupBy(*keys).agg(
        F.sum("entries").alias("entries"), hll_union_agg("devices").alias("devices")
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per hour and per day using only the output of ``build_hourly_device_sketches``."""
    keys = ("period_kind", "period_start")
    periods = create_map(
        lit("hour"),
        "hour_start",
        lit("day"),
        period_start("hour_start", SECONDS_PER_DAY),
    )
    merged = merge_device_sketches(
        sketches.select("*", explode(periods).alias(*keys)), *keys
    )
    return merged.select(
        *keys, "entries", hll_sketch_estimate("devices").alias("approx_devices")
    )


def estimate_condition_quantiles(
    history: DataFrame, devices: DataFrame, silos: DataFrame
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each measure per grain type, as a guide to setting limits."""
    measures = ["temperature", "humidity", "co2_ppm"]
    percentiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    device_grains = lookup_join(
        devices.select("device_id", "silo_id"),
        silos.select("silo_id", "grain"),
        "silo_id",
        "inner",
    )
    estimates = percentile_approx(
        "value", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        adaptive_join(
            parse_readings(history),
            device_grains.drop("silo_id"),
            "device_id",
            ["epoch_s", *measures],
            source=history,
        )
        .unpivot("grain", measures, "measure_name", "value")
        .filter(is_finite(col("value")))
        .groupBy("grain", "measure_name")
        .agg(
            count("*").alias("n"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the devices that sent at least ``min_share`` of all device messages.

    A frequent-items sketch returns at most 2 / ``min_share`` candidates, with no false negatives. Only
    the candidates are counted individually, so the remaining device IDs are never shuffled.
    """
    senders = filter_device_messages(messages, routing.DATA, routing.HELLO).select(
        "device_id"
    )
    sketch = senders.freqItems(["device_id"], min_share / 2)
    candidates = sketch.select(explode("device_id_freqItems").alias("candidate"))
    counts = (
        senders.join(
            broadcast(candidates), col("device_id") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("device_id"))
        .agg(count("*").alias("approx_messages"))
    )
    is_heavy_hitter = col("approx_messages") / col("total_messages") >= min_share
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("approx_messages").alias("total_messages"),
        )
        .select(inline("counts"), "total_messages")
        .filter(col("device_id").isNotNull() & is_heavy_hitter)
    )


def summarize_ingest_delay(decoded: DataFrame) -> DataFrame:
    """Summarize record counts, decode failures and ingest delay per log partition and arrival hour."""
    percentiles = {"p50_delay_s": 0.5, "p95_delay_s": 0.95, "p99_delay_s": 0.99}
    delay = delay_seconds("arrived_at")
    estimates = percentile_approx(delay, list(percentiles.values()), _QUANTILE_ACCURACY)
    return decoded.groupBy(
        "log_partition",
        period_start("arrived_at", SECONDS_PER_HOUR).alias("hour_start"),
    ).agg(
        count("*").alias("records"),
        count_if(col("status") != "ok").alias("bad_records"),
        F.max(delay).alias("max_delay_s"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )
