"""Storage condition queries: the window report, its rollups, and sensor data quality."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    percentile_approx,
    unix_micros,
    when,
)

from siloscope.functions import routing
from siloscope.functions.times import MICROS_PER_SECOND, floor_div
from siloscope.jobs import exports, records, reports
from siloscope.operators import dashboards, quality, rollups, windows
from siloscope.operators.alerts import ALERT_RULES
from siloscope.operators.readings import parse_readings, with_measures
from siloscope.operators.skew import lookup_join
from siloscope.plans.running import run_job
from siloscope.registry.entities import METRICS
from siloscope.registry.views import post_body
from siloscope.sources.schemas import SCORE_COLUMNS, STATISTIC_COLUMNS
from siloscope.sources.store import TableStore
from siloscope.sources.tables import InputTables

CYCLE_SECONDS = 300


def _load_readings(tables: InputTables) -> DataFrame:
    return parse_readings(tables.parallel("sensor_history"))


def _load_temperatures(tables: InputTables) -> DataFrame:
    return with_measures(tables.parallel("sensor_history"), ["temperature"])


def _build_report(tables: InputTables) -> DataFrame:
    return windows.build_window_report(
        tables.parallel("sensor_history"), tables["devices"], tables["silos"]
    )


def silo_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conditions, environment score and spoilage risk per silo sensor and five-minute window."""
    return (
        run_job(spark, data_dir, reports.report_windows)
        .read("window_metrics")
        .drop("hour")
    )


def _run_three_cycles(
    tables: InputTables, run_cycle: Callable[[InputTables, TableStore, int], None]
) -> TableStore:
    """Run an incremental job at three cutoffs that each include new readings, reopening its store for each run."""
    store_root = TableStore.scratch(tables.spark).root
    next_cutoff = (
        -floor_div(-unix_micros("stored_at"), CYCLE_SECONDS * MICROS_PER_SECOND)
        * CYCLE_SECONDS
    )
    cutoffs_with_data = (
        tables["sensor_history"].select(next_cutoff.alias("cutoff_s")).distinct()
    )
    for cutoff_s in cutoffs_with_data.agg(
        percentile_approx("cutoff_s", [0.33, 0.66, 1.0])
    ).first()[0] or [0]:
        run_cycle(tables, TableStore(tables.spark, store_root), cutoff_s)
    return TableStore(tables.spark, store_root)


def window_report_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the window report incrementally in three cycles, each resuming from the saved cursor."""
    return (
        _run_three_cycles(InputTables(spark, data_dir), reports.report_cycle)
        .read("window_metrics")
        .drop("hour")
    )


def report_cycles_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three cycles that store windows and raise alerts, then export and read back all period records."""
    store = _run_three_cycles(InputTables(spark, data_dir), records.record_cycle)
    export_store = TableStore.scratch(spark)
    exports.export_registry(
        InputTables(
            spark, data_dir, dict.fromkeys(("stored_metrics", "alerts"), store.root)
        ),
        export_store,
    )

    window_records = store.read(records.WINDOW_RECORDS_TABLE)
    alert_counts = {
        f"{rule.alert_type}_alerts": count_if(col("alert_type") == rule.alert_type)
        for rule in ALERT_RULES
    }
    alerts_by_metric = (
        records.get_reserved_alert_ids(window_records)
        .join(export_store.read("alerts"), "alert_id")
        .groupBy("metric_id")
    )
    silos = export_store.read("silos").select("silo_id", "silo_name", "company_id")
    enriched_records = (
        lookup_join(export_store.read("stored_metrics"), silos, "silo_id")
        .join(window_records.select("metric_id", "device_id"), "metric_id", "left")
        .join(
            alerts_by_metric.agg(
                *(expr.alias(name) for name, expr in alert_counts.items())
            ),
            "metric_id",
            "left",
        )
    )
    is_from_report = col("device_id").isNotNull()
    return enriched_records.fillna(0, list(alert_counts)).select(
        when(is_from_report, "report").otherwise("stored").alias("origin"),
        coalesce("device_id", col("metric_id").cast("string")).alias("source_key"),
        *("period_start", "metric_id", "silo_id", "silo_name"),
        when(is_from_report, routing.company_room(col("company_id"))).alias("room"),
        "period_end",
        *STATISTIC_COLUMNS,
        *SCORE_COLUMNS,
        *alert_counts,
    )


def window_record_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each scored window as the JSON request body for posting a period record to the management service."""
    return _build_report(InputTables(spark, data_dir)).select(
        *windows.WINDOW_KEY, post_body(METRICS).alias("body")
    )


def window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute statistics for every device with readings, including unregistered devices."""
    return windows.compute_window_statistics(
        _load_readings(InputTables(spark, data_dir))
    )


def late_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows changed by late-arriving readings, with their old and new values."""
    return run_job(spark, data_dir, reports.backfill_late_windows).read(
        "window_corrections"
    )


def hourly_condition_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly conditions at silo, company and fleet level."""
    tables = InputTables(spark, data_dir)
    return rollups.compute_hourly_rollup(
        _load_readings(tables), tables["devices"], tables["silos"]
    )


def silo_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored period records to one row per silo and day."""
    return run_job(spark, data_dir, reports.roll_up_days).read("silo_days").drop("day")


def co2_rise_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CO₂ rise rate per silo sensor over one-hour sliding windows."""
    tables = InputTables(spark, data_dir)
    return rollups.compute_co2_rise_rate(_load_readings(tables), tables["devices"])


def company_riskiest_silos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top five silos by number of critical-risk windows."""
    tables = InputTables(spark, data_dir)
    return dashboards.rank_silos_by_risk(_build_report(tables), tables["silos"])


def silo_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per silo."""
    tables = InputTables(spark, data_dir)
    return dashboards.build_status_board(
        tables["silos"],
        tables["companies"],
        tables["devices"],
        tables["alerts"],
        tables["stored_metrics"],
    )


def sensor_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's missing, non-finite and late readings, and its longest gap between readings."""
    tables = InputTables(spark, data_dir)
    return quality.compute_quality_metrics(_load_readings(tables)).join(
        quality.compute_longest_gap(tables["sensor_history"]), "device_id"
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs where a temperature sensor reported the same value for five minutes or longer."""
    return quality.find_stuck_runs(_load_temperatures(InputTables(spark, data_dir)))


def sensor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature discrepancy between devices in the same silo, per window."""
    tables = InputTables(spark, data_dir)
    return quality.compute_sensor_disagreement(
        _load_temperatures(tables), tables["devices"]
    )


def payload_member_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the payloads."""
    return quality.profile_payload_fields(
        InputTables(spark, data_dir).parallel("sensor_history")
    )
