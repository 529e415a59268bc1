"""Streaming window reports and alerts. Each window is emitted once, when it closes.

Windows close based on arrival time. Every input row is either counted in a window or written to a side output table,
including rows that arrive after their window has closed. To process an out-of-order backlog across several batches,
run the service inside ``holding_clock``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, timestamp_seconds, when
from pyspark.sql.streaming import StreamingQuery

from siloscope.functions import routing
from siloscope.functions.times import period_start
from siloscope.jobs.layout import partition_by_company, partition_by_hour
from siloscope.models.spoilage import SpoilageScorer
from siloscope.operators import envelopes, feeds, windows
from siloscope.operators.alerts import (
    ALERT_RULES,
    is_breach,
    raise_alerts,
    shape_window_alerts,
    window_alerts,
)
from siloscope.operators.history import deduplicate_entries
from siloscope.operators.readings import ALLOWED_DELAY_SECONDS, parse_readings
from siloscope.operators.skew import lookup_join
from siloscope.operators.windows import WINDOW_KEY, ReportSettings
from siloscope.sources.scratch import materialize
from siloscope.sources.store import Commit, TableStore, TableWrite, append
from siloscope.sources.tables import InputTables
from siloscope.streaming.live_registry import LiveRegistry, redact_request_bodies
from siloscope.streaming.open_windows import close_windows, is_window_open
from siloscope.streaming.service import Schedule, bundle, start_service, unbundle
from siloscope.streaming.watermarks import Watermark, arrives_within, stream_clock_ticks


def start_window_report(
    history: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
    settings: ReportSettings = ReportSettings(),
    allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS,
    model_folder: str | None = None,
) -> StreamingQuery:
    """Append each closed window to ``window_metrics``, and readings that arrive too late or early to ``late_readings``.

    Assignments and limits are reloaded for every batch, and windows of devices without a silo are counted in
    ``unassigned_windows``. If ``model_folder`` is set, windows are scored with the model loaded from it at startup.
    """
    scorer = model_folder and SpoilageScorer.load(model_folder)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        entries, ticks = unbundle(batch, store)
        watermark = Watermark.of(
            store, entries.select("stored_at"), ticks, allowed_delay_seconds
        )
        is_on_time = arrives_within(
            "stored_at", allowed_delay_seconds
        ) & is_window_open(store)
        close_result = close_windows(
            store, entries.filter(is_on_time), watermark.after, settings.window_seconds
        )
        devices = tables["devices"]
        report = windows.build_window_report(
            close_result.entries, devices, tables["silos"], settings
        )
        partitioned_report = partition_by_hour(report, "period_start", *WINDOW_KEY)
        commit(
            close_result.write,
            append(
                "window_metrics",
                scorer.score(partitioned_report) if scorer else partitioned_report,
                "hour",
            ),
            _append_unassigned_windows(close_result.entries, devices, settings),
            append("late_readings", entries.filter(~is_on_time)),
            progress={**watermark.progress, **close_result.progress},
        )

    return start_service(
        bundle(rows=history, ticks=stream_clock_ticks(store)),
        store,
        schedule,
        process_batch,
    )


def start_threshold_alerts(
    log: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
    settings: ReportSettings = ReportSettings(),
    allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS,
) -> StreamingQuery:
    """Compute alerts from the deduplicated log and append them to ``window_alerts`` and ``company_feed``.

    Assignments and limits are reloaded for every batch. Undecodable records, and those that arrive too late or too
    early, go to ``records_set_aside``. Windows of devices without a silo go to ``unassigned_windows``.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        decoded, ticks = unbundle(batch, store)
        records = _mark_late_records(decoded, store, allowed_delay_seconds)
        watermark = Watermark.of(
            store, records.select("arrived_at"), ticks, allowed_delay_seconds
        )
        close_result = close_windows(
            store,
            envelopes.get_valid_envelopes(records),
            watermark.after,
            settings.window_seconds,
        )
        entries = materialize(deduplicate_entries(close_result.entries))
        devices = tables["devices"]
        silos = tables["silos"]
        alerts = materialize(
            window_alerts(
                windows.build_window_report(entries, devices, silos, settings), silos
            )
        )
        commit(
            close_result.write,
            append("window_alerts", alerts),
            append(
                "company_feed",
                partition_by_company(feeds.alert_events(alerts, silos)),
                "bucket",
            ),
            _append_unassigned_windows(entries, devices, settings),
            append("records_set_aside", envelopes.get_quarantined_records(records)),
            progress={**watermark.progress, **close_result.progress},
        )

    return start_service(
        bundle(decoded=envelopes.decode(log), ticks=stream_clock_ticks(store)),
        store,
        schedule,
        process_batch,
    )


def start_live_report(
    log: DataFrame,
    requests: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
    settings: ReportSettings = ReportSettings(),
    allowed_delay_seconds: int = ALLOWED_DELAY_SECONDS,
) -> StreamingQuery:
    """Compute window metrics and alerts from the log while a second stream of requests updates the registry.

    Each window is evaluated against the registry as of the window end, so it closes only when both streams, or
    ``advance_clock``, have passed that time. It is written to ``window_metrics`` with its room, limits and alert
    flags. The other output tables are the same as for ``start_threshold_alerts``.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        decoded, new_requests, ticks = unbundle(batch, store)
        records = _mark_late_records(decoded, store, allowed_delay_seconds)
        watermark = Watermark.of(
            store, records.select("arrived_at"), ticks, allowed_delay_seconds
        )
        registry = LiveRegistry(
            tables, store, new_requests, ticks, watermark.after, settings.window_seconds
        )
        close_result = close_windows(
            store,
            envelopes.get_valid_envelopes(records),
            registry.known_through_s,
            settings.window_seconds,
        )
        entries = materialize(deduplicate_entries(close_result.entries))
        enriched_windows = materialize(
            registry.at_window_ends(_count_readings_per_window(entries, settings))
        )

        assigned_windows = enriched_windows.filter(col("silo_id").isNotNull())
        limits = assigned_windows.select(
            *WINDOW_KEY, "silo_id", "temp_limit", "hum_limit"
        )
        readings = parse_readings(entries, settings.baseline_ohms).withColumn(
            "period_start", _window_start(settings)
        )
        scored = windows.score_windows(
            lookup_join(readings, limits, WINDOW_KEY, "inner"), settings
        )
        silo_attributes = assigned_windows.select(
            *WINDOW_KEY,
            "silo_name",
            "company_id",
            *(rule.limit_in_force for rule in ALERT_RULES),
        )
        room = routing.company_room(col("company_id"))
        report = materialize(
            scored.join(silo_attributes, list(WINDOW_KEY)).withColumn("room", room)
        )

        alert_flags = {
            f"{rule.alert_type}_alert": is_breach(
                col(rule.mean), col(rule.limit_in_force)
            )
            for rule in ALERT_RULES
        }
        alerts = shape_window_alerts(raise_alerts(report), "silo_name", "company_id")
        commit(
            close_result.write,
            *registry.writes(),
            append(
                "window_metrics",
                partition_by_hour(
                    report.withColumns(alert_flags), "period_start", *WINDOW_KEY
                ),
                "hour",
            ),
            append("window_alerts", alerts),
            append(
                "company_feed",
                partition_by_company(
                    feeds.events_of_owned(alerts, feeds.ALERT_EVENT, "alert_id")
                ),
                "bucket",
            ),
            append(
                "unassigned_windows",
                enriched_windows.filter(isnull("silo_id")).select(
                    *WINDOW_KEY, "reading_count"
                ),
            ),
            append("records_set_aside", envelopes.get_quarantined_records(records)),
            progress={
                **watermark.progress,
                **close_result.progress,
                **registry.progress,
            },
        )

    combined_stream = bundle(
        decoded=envelopes.decode(log),
        requests=redact_request_bodies(requests),
        ticks=stream_clock_ticks(store),
    )
    return start_service(combined_stream, store, schedule, process_batch)


def _mark_late_records(
    decoded: DataFrame, store: TableStore, allowed_delay_seconds: int
) -> DataFrame:
    is_on_time = arrives_within("arrived_at", allowed_delay_seconds) & is_window_open(
        store
    )
    return decoded.withColumn(
        "status", when(~is_on_time, "late").otherwise(col("status"))
    )


def _window_start(settings: ReportSettings) -> Column:
    return period_start(timestamp_seconds("epoch_s"), settings.window_seconds)


def _count_readings_per_window(
    entries: DataFrame, settings: ReportSettings
) -> DataFrame:
    by_window = entries.groupBy(
        "device_id", _window_start(settings).alias("period_start")
    )
    return by_window.agg(count("*").alias("reading_count"))


def _append_unassigned_windows(
    entries: DataFrame, devices: DataFrame, settings: ReportSettings
) -> TableWrite:
    reading_counts = _count_readings_per_window(entries, settings)
    return append(
        "unassigned_windows",
        lookup_join(
            reading_counts,
            windows.get_assigned_devices(devices),
            "device_id",
            "left_anti",
        ),
    )
