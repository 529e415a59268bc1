"""Jobs that build the window report and the tables derived from sensor history and period records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count_if, lit, unix_date

from siloscope.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, from_micros
from siloscope.jobs.layout import (
    partition_by_hour,
    repartition_for_write,
    upsert_by_hour,
)
from siloscope.operators import rollups, sketches, windows
from siloscope.operators.history import summarize_device_history
from siloscope.operators.readings import ALLOWED_DELAY_SECONDS, delay_seconds
from siloscope.operators.skew import fits_broadcast, lookup_join
from siloscope.operators.spans import TimeRange
from siloscope.operators.windows import WINDOW_KEY, ReportSettings
from siloscope.sources.scratch import materialize
from siloscope.sources.store import (
    TableStore,
    TableWrite,
    append,
    replace,
    replace_partitions,
)
from siloscope.sources.tables import InputTables, repartition_small_scan


def report_windows(
    tables: InputTables,
    store: TableStore,
    settings: ReportSettings = ReportSettings(),
    max_delay_seconds: int | None = None,
) -> None:
    """Score every assigned device's windows over the full history.

    Writes ``window_metrics``, ``unmapped_devices`` (devices with history but no silo) and ``windows_without_silo``
    (windows whose silo does not exist). Readings stored more than ``max_delay_seconds`` late are excluded.
    """
    history = tables["sensor_history"]
    devices = tables["devices"]
    silos = tables["silos"]
    if max_delay_seconds is not None:
        history = history.filter(delay_seconds("stored_at") <= max_delay_seconds)
    report = windows.build_window_report(
        repartition_small_scan(history, "sensor_history"), devices, silos, settings
    )

    # Anti-join before aggregating only if a broadcast avoids the shuffle; otherwise aggregate first.
    assigned = windows.get_assigned_devices(devices).select("device_id")
    if fits_broadcast(assigned):
        unmapped = summarize_device_history(
            history.join(broadcast(assigned), "device_id", "left_anti")
        )
    else:
        unmapped = summarize_device_history(history).join(
            assigned, "device_id", "left_anti"
        )

    def derive_orphaned_windows(written: dict[str, DataFrame]) -> list[TableWrite]:
        orphaned = lookup_join(
            written["window_metrics"], silos.select("silo_id"), "silo_id", "left_anti"
        )
        return [
            replace("windows_without_silo", orphaned.select(*WINDOW_KEY, "silo_id"))
        ]

    store.commit(
        replace(
            "window_metrics",
            partition_by_hour(report, "period_start", *WINDOW_KEY),
            "hour",
        ),
        replace("unmapped_devices", unmapped),
        derive=derive_orphaned_windows,
    )


def report_cycle(
    tables: InputTables,
    store: TableStore,
    cutoff_s: int,
    settings: ReportSettings = ReportSettings(),
) -> None:
    """Incrementally update ``window_metrics`` with readings stored up to ``cutoff_s`` (epoch seconds).

    Each window with a new reading since the saved cursor is recomputed from all its readings, using the current
    assignments and limits. The cursor is committed with the records, so a cycle is idempotent and safe to
    retry. All readings stored up to the cutoff must already be in the history.
    """
    cursor_s = store.progress.get("reported_through_s")
    if cursor_s is None or cutoff_s > cursor_s:
        report = materialize(
            score_updated_windows(tables, cursor_s, cutoff_s, settings)
        )
        upsert = upsert_by_hour(
            store, "window_metrics", report, "period_start", WINDOW_KEY
        )
        store.commit(upsert, progress={"reported_through_s": cutoff_s})


def score_updated_windows(
    tables: InputTables, cursor_s: int | None, cutoff_s: int, settings: ReportSettings
) -> DataFrame:
    """Score windows that received a reading after ``cursor_s``, using all their readings stored up to ``cutoff_s``.

    Only late readings need a window lookup in the earlier history. Windows still open at the cursor are all
    recomputed, then dropped if they have no new readings. Materialize the result to use it more than once.
    """
    history = tables["sensor_history"]
    cursor_micros = None if cursor_s is None else cursor_s * MICROS_PER_SECOND
    new_readings = _filter_by_stored_at(
        history, cursor_micros, cutoff_s * MICROS_PER_SECOND
    )
    readings = repartition_small_scan(new_readings, "sensor_history")
    if cursor_micros is None:
        return windows.build_window_report(
            readings, tables["devices"], tables["silos"], settings
        )

    in_open_window = col("epoch_s") >= cursor_s - cursor_s % settings.window_seconds
    late_readings = materialize(
        new_readings.filter(~in_open_window).select("device_id", "epoch_s")
    )
    prior_readings = _get_affected_window_entries(
        _filter_by_stored_at(history, None, cursor_micros),
        late_readings,
        settings,
        also=in_open_window,
    )
    readings = readings.withColumn("is_new", lit(True)).unionByName(
        prior_readings.withColumn("is_new", lit(False))
    )
    report = windows.build_window_report(
        readings,
        tables["devices"],
        tables["silos"],
        settings,
        has_new=bool_or("is_new"),
    )
    return report.filter("has_new").drop("has_new")


def backfill_late_windows(
    tables: InputTables,
    store: TableStore,
    settings: ReportSettings = ReportSettings(),
    allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS,
) -> None:
    """Backfill ``window_metrics`` with readings that arrived too late for the live report.

    Appends the readings to ``late_readings`` and the resulting changes to ``window_corrections``. If the store
    has no report yet, one is first built from the on-time readings.
    """
    if "window_metrics" not in store:
        report_windows(tables, store, settings, allowed_delay_seconds)
    max_stored_at = TimeRange.of(tables["sensor_history"], "stored_at").last
    history = _filter_by_stored_at(
        tables["sensor_history"], None, max_stored_at
    ).withColumn("delay_s", delay_seconds("stored_at"))
    is_late = col("delay_s") > allowed_delay_seconds
    late_readings = _filter_by_stored_at(
        history, store.progress.get("backfilled_through"), max_stored_at
    ).filter(is_late)

    limits = windows.get_device_limits(tables["devices"], tables["silos"])
    readings = windows.get_silo_readings(
        _get_affected_window_entries(history, late_readings, settings), limits, settings
    )
    lateness_aggs = {"late_count": count_if(is_late), "max_delay_s": F.max("delay_s")}
    recomputed = materialize(windows.score_windows(readings, settings, **lateness_aggs))

    upsert = upsert_by_hour(
        store,
        "window_metrics",
        recomputed.drop(*lateness_aggs),
        "period_start",
        WINDOW_KEY,
    )
    comparison_cols = ("avg_temperature", "risk_category")
    old_metrics = store.read("window_metrics", upsert.supersedes).select(
        *WINDOW_KEY, *(col(name).alias(f"old_{name}") for name in comparison_cols)
    )
    output_cols = (
        "reading_count",
        "avg_temperature",
        "avg_humidity",
        "environment_score",
        "risk_category",
    )
    corrections = recomputed.select(
        *WINDOW_KEY, "silo_id", *lateness_aggs, *output_cols
    ).join(old_metrics, list(WINDOW_KEY), "left")
    store.commit(
        upsert,
        append("late_readings", late_readings),
        append("window_corrections", corrections),
        progress={} if max_stored_at is None else {"backfilled_through": max_stored_at},
    )


def _filter_by_stored_at(
    history: DataFrame, after_micros: int | None, through_micros: int | None
) -> DataFrame:
    history = history.filter(col("stored_at") <= from_micros(through_micros))
    return (
        history
        if after_micros is None
        else history.filter(col("stored_at") > from_micros(after_micros))
    )


def _get_affected_window_entries(
    history: DataFrame,
    changed_entries: DataFrame,
    settings: ReportSettings,
    also: Column | bool = False,
) -> DataFrame:
    """Return history entries that share a window with ``changed_entries`` or match ``also``.

    The scan is bounded by the time range of the changed entries, so that older files are skipped.
    """
    min_epoch_s, max_epoch_s = changed_entries.agg(
        F.min("epoch_s"), F.max("epoch_s")
    ).first()
    if min_epoch_s is None:
        return history.filter(lit(also))
    window_seconds = settings.window_seconds
    candidates = history.filter(
        col("epoch_s").between(
            min_epoch_s - window_seconds, max_epoch_s + window_seconds
        )
        | also
    )
    return windows.get_affected_window_entries(
        repartition_small_scan(candidates, "sensor_history"),
        changed_entries,
        window_seconds,
        also,
    )


def roll_up_days(
    tables: InputTables, store: TableStore, day: date | None = None
) -> None:
    """Write ``silo_days``, one row per silo and UTC day. If ``day`` is given, overwrite only that partition."""
    records = tables["stored_metrics"]
    epoch_day = day and (day - date(1970, 1, 1)).days
    if day:
        start_micros = epoch_day * SECONDS_PER_DAY * MICROS_PER_SECOND
        end_micros = (epoch_day + 1) * SECONDS_PER_DAY * MICROS_PER_SECOND - 1
        records = records.filter(
            col("period_start").between(
                from_micros(start_micros), from_micros(end_micros)
            )
        )
    daily_rollup = repartition_for_write(
        rollups.compute_daily_rollup(records).withColumn(
            "day", unix_date("report_date")
        ),
        "day",
        "silo_id",
    )
    store.commit(
        replace_partitions("silo_days", daily_rollup, "day", {epoch_day})
        if day
        else replace("silo_days", daily_rollup, "day")
    )


def sketch_active_devices(tables: InputTables, store: TableStore) -> None:
    """Merge newly stored history into ``device_sketches``: one small row per hour, retained after history expires."""
    history = tables["sensor_history"]
    max_stored_at = TimeRange.of(history, "stored_at").last
    cursor_micros = store.progress.get("sketched_through")
    if cursor_micros is not None and (
        max_stored_at is None or max_stored_at <= cursor_micros
    ):
        return
    hourly_sketches = sketches.build_hourly_device_sketches(
        _filter_by_stored_at(history, cursor_micros, max_stored_at)
    )
    if "device_sketches" in store:
        hourly_sketches = sketches.merge_device_sketches(
            hourly_sketches.unionByName(store.read("device_sketches")), "hour_start"
        )
    store.commit(
        replace("device_sketches", hourly_sketches),
        progress={"sketched_through": max_stored_at},
    )
