"""Recent device history, modeled as a set of (device, epoch second, payload) entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    md5,
    unhex,
    when,
)

from siloscope.functions import json_values, routing
from siloscope.operators.ordering import with_row_number, top_n_per_group
from siloscope.operators.projection import compute_once
from siloscope.operators.readings import CLIMATE_MEASURES, with_measures
from siloscope.operators.skew import lookup_join

RETENTION_SECONDS = 18_000
CHART_POINTS = 60

ENTRY_COLUMNS = ("device_id", "epoch_s", "payload")
DEDUP_KEY = ("device_id", "epoch_s", "digest")


def with_digest(entries: DataFrame) -> DataFrame:
    """Add a ``digest`` for comparing payloads: the MD5 of the normalized JSON, or of the raw text if malformed.

    The digest ignores whitespace, escaping and decimal formatting, but is sensitive to field order.
    """
    normalized = coalesce(json_values.compact(col("payload")), col("payload"))
    return compute_once(entries, digest=unhex(md5(normalized)))


def deduplicate_entries(entries: DataFrame, *min_cols: str) -> DataFrame:
    """Deduplicate entries, taking the minimum of each of ``min_cols``. Distinct payloads in one second are kept."""
    hashed = entries if "digest" in entries.columns else with_digest(entries)
    return hashed.groupBy(*DEDUP_KEY).agg(
        *(F.min(name).alias(name) for name in ("payload", *min_cols))
    )


def is_retained(now_s: int, retention_seconds: int = RETENTION_SECONDS) -> Column:
    """Return whether an entry is within retention. It expires as soon as it is ``retention_seconds`` old."""
    return col("epoch_s") > now_s - retention_seconds


def number_device_entries(history: DataFrame) -> DataFrame:
    """Number each device's entries from oldest to newest, breaking ties by payload bytes."""
    return with_row_number(
        history.select(*ENTRY_COLUMNS),
        ["device_id"],
        ["epoch_s", "payload"],
        "entry_no",
    ).select(
        "device_id",
        "entry_no",
        routing.history_key("device_id").alias("history_key"),
        "epoch_s",
        "payload",
    )


def summarize_device_history(history: DataFrame) -> DataFrame:
    """Return the entry count and time range for each device with history."""
    return history.groupBy("device_id").agg(
        count("*").alias("entries"),
        F.min("epoch_s").alias("first_epoch_s"),
        F.max("epoch_s").alias("last_epoch_s"),
    )


def retention_report(removed: DataFrame, retained: DataFrame) -> DataFrame:
    """Return each device's removed and retained entry counts, and the retained time range."""
    retained_epoch_s = col("kept_s")
    return (
        retained.select("device_id", col("epoch_s").alias("kept_s"))
        .unionByName(removed.select("device_id"), allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            count_if(retained_epoch_s.isNull()).alias("removed"),
            count(retained_epoch_s).alias("kept"),
            F.min(retained_epoch_s).alias("oldest_kept_s"),
            F.max(retained_epoch_s).alias("newest_kept_s"),
        )
    )


def get_mapping_status(
    history: DataFrame, devices: DataFrame, silos: DataFrame
) -> DataFrame:
    """Classify each device with history as 'unregistered', 'unassigned', 'silo_missing' or 'ready'."""
    registry = lookup_join(
        devices.select("device_id", "silo_id", lit(True).alias("is_registered")),
        silos.select("silo_id", lit(True).alias("silo_exists")),
        "silo_id",
    )
    status = (
        when(col("is_registered").isNull(), "unregistered")
        .when(coalesce("silo_id", lit(0)) == 0, "unassigned")
        .when(col("silo_exists").isNull(), "silo_missing")
        .otherwise("ready")
    )
    return (
        summarize_device_history(history)
        .join(registry, "device_id", "left")
        .select(
            "device_id",
            status.alias("status"),
            "silo_id",
            "entries",
            "first_epoch_s",
            "last_epoch_s",
        )
    )


def extract_chart_points(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a chart point for each object payload with both climate fields, even if one is null or invalid."""
    complete = with_measures(
        entries.filter(json_values.is_object(col("payload"))), only_complete=True
    )
    return complete.select(
        "device_id",
        *extra_cols,
        (col("epoch_s") * 1000).alias("ts_ms"),
        *CLIMATE_MEASURES,
    )


def build_chart_series(history: DataFrame, live: DataFrame) -> DataFrame:
    """Union the stored and live chart points. An envelope present in both inputs produces two points."""
    stored = history.select(*ENTRY_COLUMNS, lit("history").alias("origin"))
    return extract_chart_points(
        stored.unionByName(live.select(*ENTRY_COLUMNS, lit("live").alias("origin"))),
        "origin",
    )


def chart_tail(points: DataFrame, limit: int = CHART_POINTS) -> DataFrame:
    """Return the latest ``limit`` points per device. Can run incrementally on a previous result plus new points."""
    latest_first = [desc_nulls_last(name) for name in ("ts_ms", *CLIMATE_MEASURES)]
    return top_n_per_group(points, ["device_id"], latest_first, limit, "point_rank")
