"""Dashboard summary tables for silo operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc

from siloscope.functions.risk import CRITICAL, HIGH
from siloscope.functions.times import SECONDS_PER_DAY, add_seconds
from siloscope.operators.ordering import top_n_per_group
from siloscope.operators.risk import with_rule_risk
from siloscope.operators.skew import lookup_join


def count_devices_by_silo(devices: DataFrame) -> DataFrame:
    """Count each silo's total devices and those flagged online in the registry."""
    return devices.groupBy("silo_id").agg(
        count("*").alias("device_count"), count_if("is_online").alias("online_count")
    )


def build_status_board(
    silos: DataFrame,
    companies: DataFrame,
    devices: DataFrame,
    alerts: DataFrame,
    records: DataFrame,
) -> DataFrame:
    """Return one row per silo with its owner, latest conditions and risk, device counts and alert counts.

    Alert counts cover the 24 hours up to the latest alert across all silos. Each table is reduced to one row per silo
    before it is joined.
    """
    latest = top_n_per_group(
        records, ["silo_id"], [desc("period_end"), desc("metric_id")], 1, "recency"
    )
    conditions = with_rule_risk(latest).select(
        "silo_id",
        "period_end",
        "avg_temperature",
        "avg_humidity",
        "risk_probability",
        "risk_category",
    )
    is_recent = (
        col("created_at")
        > alerts.agg(add_seconds(F.max("created_at"), -SECONDS_PER_DAY)).scalar()
    )
    alert_stats = (
        alerts.withColumn("is_recent", is_recent)
        .groupBy("silo_id")
        .agg(
            count_if("is_recent").alias("alerts_24h"),
            count_if(col("is_recent") & (col("alert_level") == "critical")).alias(
                "critical_24h"
            ),
            F.max("created_at").alias("last_alert_at"),
        )
    )
    return (
        lookup_join(silos, companies.select("company_id", "company_name"), "company_id")
        .select("silo_id", "silo_name", "in_use", "company_name")
        .join(conditions, "silo_id", "left")
        .join(count_devices_by_silo(devices), "silo_id", "left")
        .join(alert_stats, "silo_id", "left")
        .fillna(0, ["device_count", "online_count", "alerts_24h", "critical_24h"])
    )


def rank_silos_by_risk(
    windows: DataFrame, silos: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each company's ``top_n`` silos by number of windows with critical, then high, risk on any device."""
    category = col("risk_category")
    risk_stats = (
        windows.groupBy("silo_id", "period_start")
        .agg(
            bool_or(category == CRITICAL).alias("is_critical"),
            bool_or(category.isin(HIGH, CRITICAL)).alias("is_high"),
            F.max("risk_probability").alias("probability"),
            F.min("environment_score").alias("score"),
        )
        .groupBy("silo_id")
        .agg(
            count("*").alias("windows"),
            count_if("is_critical").alias("critical_windows"),
            count_if("is_high").alias("high_windows"),
            F.max("probability").alias("peak_probability"),
            F.min("score").alias("worst_score"),
        )
    )
    owned_silos = silos.filter(col("company_id").isNotNull()).select(
        "silo_id", "silo_name", "company_id"
    )
    order_by = [desc("critical_windows"), desc("high_windows"), "silo_id"]
    return top_n_per_group(
        owned_silos.join(risk_stats, "silo_id"),
        ["company_id"],
        order_by,
        top_n,
        "risk_rank",
    ).select("company_id", "risk_rank", "silo_id", "silo_name", *risk_stats.columns[1:])
