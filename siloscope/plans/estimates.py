"""Approximate fleet-wide aggregations with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siloscope.jobs.reports import sketch_active_devices
from siloscope.operators import envelopes, sketches
from siloscope.plans.running import run_job
from siloscope.sources.tables import InputTables


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices per hour and per day."""
    return sketches.estimate_active_devices(
        run_job(spark, data_dir, sketch_active_devices).read("device_sketches")
    )


def approx_condition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature, humidity and CO2 quantiles for each grain type."""
    tables = InputTables(spark, data_dir)
    return sketches.estimate_condition_quantiles(
        tables.parallel("sensor_history"), tables["devices"], tables["silos"]
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter devices by broker message volume."""
    return sketches.find_heavy_hitters(InputTables(spark, data_dir)["raw_messages"])


def approx_ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize log volume, invalid records and ingest delay quantiles per partition and hour."""
    records = envelopes.deduplicate_log(InputTables(spark, data_dir)["envelope_log"])
    return sketches.summarize_ingest_delay(envelopes.decode(records))
