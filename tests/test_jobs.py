"""Tests for batch job output, idempotency and crash recovery.

All names, emails, passwords and secrets here are synthetic test data.
"""

import json
from datetime import date

import pytest

from siloscope.jobs import exports, history, reports
from siloscope.jobs.layout import read_company_feed
from siloscope.operators import sketches
from siloscope.operators.windows import ReportSettings
from siloscope.sources.files import HadoopFileSystem
from siloscope.sources.store import TableStore
from tests.support import START_S, at, make_history_entry, make_message, request, values

HOUR, DAY = 3_600, 86_400
PERIOD = {
    "periodStart": "2025-03-11T01:00:00-03:00",
    "periodEnd": "2025-03-11T04:05:00.250",
}


@pytest.fixture
def farm(tables):
    return tables.put(
        companies=[
            {
                "company_id": number,
                "company_name": f"farm {number}",
                "cnpj": str(number),
            }
            for number in (7, 8, 15)
        ],
        silos=[
            {
                "silo_id": 1,
                "company_id": 7,
                "silo_name": "north",
                "max_temperature": 30,
                "max_humidity": 80,
            }
        ],
        devices=[
            {"device_id": "a", "silo_id": 1},
            {"device_id": "lost", "silo_id": 9},
            {"device_id": "spare"},
        ],
    )


def crash_before_commit(monkeypatch, store, job, after_commits=0):
    """Simulate a crash after ``job`` writes its files but before it commits them, and return the reopened store."""
    original_publish = HadoopFileSystem.publish_text
    crash_version = store.version + after_commits

    def publish_or_fail(filesystem, *args):
        if store.version == crash_version:
            raise ConnectionError
        original_publish(filesystem, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopFileSystem, "publish_text", publish_or_fail)
        job()
    return TableStore(store.spark, store.root)


def make_temperature_entry(second, temperature, delay=0, device_id="a"):
    return make_history_entry(device_id, second, {"temperature": temperature}, delay)


def test_report_lists_unmatched_devices_and_windows_and_is_idempotent(farm, store):
    farm.put(
        sensor_history=[
            make_temperature_entry(0, 20, device_id=device_id)
            for device_id in ("a", "lost", "spare", "stranger")
        ]
        + [make_history_entry("a", 1, "{")]
    )
    reports.report_windows(farm, store)
    reports.report_windows(farm, store)
    assert values(store.read("window_metrics"), "device_id", "reading_count") == [
        ("a", 2),
        ("lost", 1),
    ]
    assert values(store.read("unmapped_devices"), "device_id") == ["spare", "stranger"]
    assert values(
        store.read("windows_without_silo"), "device_id", "period_start", "silo_id"
    ) == [("lost", at(0), 9)]


def test_report_cycle_recomputes_updated_windows_with_current_limits(
    farm, store, monkeypatch
):
    farm.put(
        sensor_history=[
            make_temperature_entry(-HOUR, 25),
            make_temperature_entry(10, 25),
            make_temperature_entry(300, 25),
            make_temperature_entry(20, 27, delay=500),
        ]
    )
    reports.report_cycle(farm, store, START_S + 300)
    earliest_partition = store.folders("window_metrics")[0]

    farm.put(silos=[{"silo_id": 1, "max_temperature": 10}])
    store = crash_before_commit(
        monkeypatch, store, lambda: reports.report_cycle(farm, store, START_S + 600)
    )
    assert store.progress == {"reported_through_s": START_S + 300}
    for cutoff in (600, 600, 900):
        reports.report_cycle(farm, store, START_S + cutoff)

    metrics = values(
        store.read("window_metrics"), "period_start", "reading_count", "pct_over_temp"
    )
    assert metrics == [(at(-HOUR), 1, 0), (at(0), 2, 100), (at(300), 1, 0)]
    assert earliest_partition in store.folders("window_metrics")


@pytest.mark.parametrize("with_late_reading", [False, True])
def test_mid_window_cutoff_updates_only_windows_with_new_readings(
    farm, with_late_reading
):
    # Synthetic malformed rows: null device ID, null event time and null payload.
    malformed = [
        make_temperature_entry(460, 1, device_id=None),
        {**make_temperature_entry(460, 1), "epoch_s": None},
        {**make_temperature_entry(460, 1), "payload": None},
    ]
    future_dated = [
        make_temperature_entry(900, 10, delay=-800),
        make_temperature_entry(1_200, 10, delay=-1_100),
    ]
    idle_device_entries = [
        make_temperature_entry(second, 10, device_id="lost") for second in (299, 300)
    ]
    processed_entries = [
        make_temperature_entry(-1, 10),
        make_temperature_entry(299, 10),
        make_temperature_entry(300, 10),
        make_temperature_entry(300, 10),
        make_temperature_entry(450, 10),
        *future_dated,
        *idle_device_entries,
    ]
    late_entries = (
        [make_temperature_entry(0, 40, delay=500)] * 2 if with_late_reading else []
    )
    farm.put(
        sensor_history=[
            *processed_entries,
            *malformed,
            *late_entries,
            make_temperature_entry(451, 30),
            make_temperature_entry(901, 30, delay=-400),
            make_temperature_entry(599, 99, delay=2),
        ]
    )

    updated_df = reports.score_updated_windows(
        farm, START_S + 450, START_S + 600, ReportSettings()
    )
    expected = [("a", at(0), 3, 30)] * with_late_reading + [
        ("a", at(300), 5, 15),
        ("a", at(900), 2, 20),
    ]
    assert (
        values(
            updated_df, "device_id", "period_start", "reading_count", "avg_temperature"
        )
        == expected
    )
    assert (
        updated_df.columns
        == reports.score_updated_windows(farm, None, START_S, ReportSettings()).columns
    )
    assert reports.score_updated_windows(
        farm, START_S + 601, START_S + 900, ReportSettings()
    ).isEmpty()


def test_backfill_corrects_only_windows_with_late_readings_and_is_idempotent(
    farm, store
):
    farm.put(
        sensor_history=[
            make_temperature_entry(0, 20),
            make_temperature_entry(1, 30, 600.5),
            make_temperature_entry(300, 20, 600),
            make_temperature_entry(600, 24, 900),
        ]
    )
    reports.backfill_late_windows(farm, store)
    reports.backfill_late_windows(farm, store)
    corrections = values(
        store.read("window_corrections"),
        "period_start",
        "max_delay_s",
        "old_avg_temperature",
    )
    assert corrections == [(at(0), 600.5, 20), (at(600), 900, None)]
    assert values(store.read("window_metrics"), "period_start", "avg_temperature") == [
        (at(0), 25),
        (at(300), 20),
        (at(600), 24),
    ]
    assert store.read("late_readings").count() == 2


def test_reprocessing_one_day_leaves_other_days_unchanged(tables, store):
    def make_metrics(*means):
        periods = [
            {"period_start": at(start), "period_end": at(start + 300)}
            for start in (0, 0, 300, DAY)
        ]
        return [
            {"silo_id": 1, "avg_temperature": mean, **period}
            for mean, period in zip(means, periods)
        ]

    reports.roll_up_days(tables.put(stored_metrics=make_metrics(1, 1, 1, 5)), store)
    reports.roll_up_days(
        tables.put(stored_metrics=make_metrics(10, 20, 25, 99)),
        store,
        date(2025, 3, 11),
    )
    assert values(store.read("silo_days"), "report_date", "avg_temperature") == [
        (date(2025, 3, 11), 20),
        (date(2025, 3, 12), 5),
    ]


def test_device_sketches_persist_after_history_is_trimmed(tables, store):
    reports.sketch_active_devices(
        tables.put(
            sensor_history=[
                make_history_entry("a", 0, {}),
                make_history_entry("", 1, {}),
            ]
        ),
        store,
    )
    tables.put(
        sensor_history=[
            make_history_entry("", 1, {}),
            make_history_entry("a", 2, {}),
            make_history_entry("b", HOUR, {}),
        ]
    )
    reports.sketch_active_devices(tables, store)
    reports.sketch_active_devices(tables, store)
    active_df = sketches.estimate_active_devices(store.read("device_sketches"))
    assert values(active_df, "period_kind", "entries", "approx_devices") == [
        ("day", 4, 3),
        ("hour", 1, 1),
        ("hour", 3, 2),
    ]


def test_trim_rewrites_only_the_boundary_hour_partition(tables, store, monkeypatch):
    seconds = [-HOUR, 100, 101, 2 * HOUR]
    history.store_history(
        tables.put(
            sensor_history=[make_temperature_entry(second, 20) for second in seconds]
        ),
        store,
    )
    latest_partition = store.folders("sensor_history")[-1]
    assert len(history.read_history(store, START_S + 101).inputFiles()) == 2

    now_s = START_S + 18_100
    store = crash_before_commit(
        monkeypatch, store, lambda: history.trim_history(tables, store, now_s)
    )
    assert store.read("sensor_history").count() == 4
    for expected_removed in (2, 0):
        history.trim_history(tables, store, now_s)
        assert values(store.read("retention_report"), "removed", "kept") == [
            (expected_removed, 2)
        ]
        assert values(store.read("sensor_history"), "epoch_s") == [
            START_S + 101,
            START_S + 2 * HOUR,
        ]
    assert latest_partition in store.folders("sensor_history")
    assert store.version == 3


def test_trim_can_be_limited_to_selected_devices(farm, store):
    farm.put(
        sensor_history=[
            make_temperature_entry(0, 20, device_id=device_id)
            for device_id in ("a", "stranger")
        ]
    )
    history.trim_history(
        farm, store, START_S + 60, retention_seconds=60, only_devices=farm["devices"]
    )
    assert values(store.read("retention_report"), "device_id", "removed", "kept") == [
        ("a", 1, 0),
        ("stranger", 0, 1),
    ]


def test_feed_isolates_events_by_company(farm, store):
    company_by_silo = {1: 7, 2: 8, 3: 15, 4: None}
    farm.put(
        silos=[
            {"silo_id": silo_id, "company_id": company_id}
            for silo_id, company_id in company_by_silo.items()
        ],
        alerts=[
            {"alert_id": silo_id, "silo_id": silo_id}
            for silo_id in [*company_by_silo, 5]
        ],
        stored_metrics=[{"metric_id": 9, "silo_id": 1}],
    )
    exports.rebuild_company_feed(farm, store)
    feed_df = read_company_feed(store, 7)
    assert values(feed_df, "event_no", "event_name", "record_id") == [
        (1, "newDataProcess", 9),
        (2, "newAlert", 1),
    ]
    assert len(feed_df.inputFiles()) < len(store.read("company_feed").inputFiles())
    document = json.loads(feed_df.filter("event_no = 2").first().document)
    assert (
        document["alert_id"],
        document["message"],
        document["created_at"],
    ) == (1, None, "2025-03-11T04:00:00.000000Z")
    assert values(store.read("undeliverable"), "record_id", "reason") == [
        (4, "no_company"),
        (5, "no_silo"),
    ]


def test_export_reports_unique_and_foreign_key_violations(farm, store):
    emails = {1: "x@example.com", 2: "x@example.com", 3: "X@example.com"}
    exports.export_registry(
        farm.put(
            users=[
                {"user_id": user_id, "company_id": 7, "email": email}
                for user_id, email in emails.items()
            ]
        ),
        store,
    )
    violations = values(store.read("offending_rows"), "table_name", "row_key")
    assert violations == [
        ("devices", "lost"),
        ("devices", "spare"),
        ("users", "1"),
        ("users", "2"),
    ]
