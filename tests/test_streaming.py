"""Test streaming services across batch boundaries, restarts and crashes. Malformed records are synthetic."""

import json
import time
from collections import deque
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from siloscope.operators.ordering import SLICE_ROWS_SETTING
from siloscope.plans import streams_sql
from siloscope.registry.entities import DEVICES, SILOS
from siloscope.session import overriding
from siloscope.sources.store import GRACE_SECONDS_SETTING, TableStore
from siloscope.sources.tables import stream_table
from siloscope.streaming import bridge, ingest, presence, reports
from siloscope.streaming.watermarks import advance_clock, end_stream
from tests.one_at_a_time import ReferenceService
from tests.support import (
    START_S,
    make_arrow_table,
    at,
    make_history_entry,
    make_envelope,
    make_message,
    make_log_record,
    request,
    run_sql,
    values,
)

SECONDS_PER_HOUR = 3_600


class StreamingHarness:
    """Writes one table's rows to a landing directory and runs a service with a new query and reopened store each time."""

    def __init__(self, store, table, start):
        self.store = store
        self.table = table
        self.start = start
        self.landing = Path(f"{store.root}-landing")
        self.landing.mkdir()

    def land(self, *rows):
        path = self.landing / f"{len(list(self.landing.iterdir()))}.parquet"
        staging_path = path.with_name("_draft")
        pyarrow.parquet.write_table(make_arrow_table(self.table, rows), staging_path)
        staging_path.rename(path)

    def run(self, *rows, **options):
        if rows:
            self.land(*rows)
        self.store = TableStore(self.store.spark, self.store.root)
        query = self.start(
            stream_table(self.store.spark, self.table, self.landing),
            store=self.store,
            **options,
        )
        query.awaitTermination()
        return query

    def crash(self, monkeypatch, *rows, after_commit):
        """Run the service and fail just before or after the store commit, before Spark checkpoints the batch as complete."""
        original_commit = TableStore.commit

        def failing_commit(*args, **kwargs):
            if after_commit:
                original_commit(*args, **kwargs)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(TableStore, "commit", failing_commit)
            self.run(*rows)

    def values(self, table, *columns):
        return values(self.store.read(table), *columns)


def with_read_counter(df, accumulator):
    """Return a DataFrame with the same rows that increments ``accumulator`` for every row read."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with overriding(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def farm(tables):
    return tables.put(
        silos=[
            {"silo_id": 1, "company_id": 7, "max_temperature": 30, "max_humidity": 80}
        ],
        devices=[{"device_id": device_id, "silo_id": 1} for device_id in ("a", "fast")],
    )


def test_bridge_forwards_messages_to_ingest_exactly_once_across_crashes(
    spark, tables, store, monkeypatch
):
    harness = StreamingHarness(store, "raw_messages", bridge.start_bridge)
    harness.crash(
        monkeypatch,
        make_message(2, "devices/a/data", 1, "2"),
        make_message(1, "devices/a/data", 0, "1"),
        after_commit=False,
    )
    harness.crash(monkeypatch, after_commit=True)
    harness.run(
        make_message(3, "devices/a/data", 2, "3"),
        make_message(4, "devices/a/data", 3, "{"),
    )
    log_rows = harness.values(
        "envelope_log", "log_offset", "log_partition", "record_key"
    )
    assert log_rows == [(seq, log_rows[0][1], b"a") for seq in (1, 2, 3)]
    assert harness.values("rejected_messages", "seq", "reason") == [(4, "not_json")]

    history_store = TableStore.scratch(spark)
    ingest.start_ingest(
        stream_table(spark, "envelope_log", f"{store.root}/envelope_log"),
        tables,
        history_store,
    ).awaitTermination()
    assert values(history_store.read("sensor_history"), "payload") == ["1", "2", "3"]
    assert values(history_store.read("last_state"), "log_partition", "payload") == [
        (log_rows[0][1], "3")
    ]


def test_ingest_reads_each_record_from_its_source_once(spark, tables, store):
    rows_read = spark.sparkContext.accumulator(0)
    harness = StreamingHarness(
        store,
        "envelope_log",
        lambda log_df, store: ingest.start_ingest(
            with_read_counter(log_df, rows_read), tables, store
        ),
    )
    first, second, out_of_order = (
        make_log_record(offset, make_envelope("a", offset, {}), 10 * offset)
        for offset in (2, 3, 1)
    )
    harness.run(first)
    harness.run(second, out_of_order)
    assert harness.values("device_feed", "log_offset") == [1, 2, 3]
    assert rows_read.value == 3


def test_ingest_advances_clock_on_redelivery_and_keeps_entries_with_nulls(
    tables, store
):
    null_stored_at = {**make_history_entry("a", 50, {}), "stored_at": None}
    null_payload = {**make_history_entry("b", 50, {}), "payload": None}
    tables.put(
        sensor_history=[
            null_stored_at,
            null_stored_at,
            null_payload,
            make_history_entry(None, 50, {}),
            make_history_entry("expiring", 5, {}),
        ]
    )
    harness = StreamingHarness(
        store,
        "envelope_log",
        partial(ingest.start_ingest, tables=tables, retention_seconds=100),
    )
    duplicate_envelope = make_envelope("a", 50, {})
    harness.run(make_log_record(1, None, 60), make_log_record(1, None, 105))
    assert harness.store.progress["clock"] == (START_S + 105) * 1_000_000
    harness.run(
        make_log_record(1, None, 106),
        make_log_record(2, duplicate_envelope, 55),
        make_log_record(2, duplicate_envelope, 55),
    )
    harness.run(make_log_record(3, duplicate_envelope, 107))
    harness.land()
    harness.run()

    assert harness.values(
        "sensor_history", "device_id", "payload", "stored_at", "is_new"
    ) == [
        (None, "{}", at(50), False),
        ("a", "{}", None, False),
        ("a", "{}", at(55), True),
        ("b", None, at(50), False),
    ]
    assert harness.values("device_feed", "log_offset") == [2, 3]
    assert harness.values("quarantined_records", "log_offset", "arrived_at") == [
        (1, at(60))
    ]


def test_out_of_order_batch_does_not_overwrite_latest_state(tables, store):
    tables.put(sensor_history=[make_history_entry("a", 0, {}, delay=999)])
    harness = StreamingHarness(
        store, "envelope_log", partial(ingest.start_last_state, tables=tables)
    )
    harness.run(make_log_record(2, make_envelope("a", 1, "last"), 20))
    harness.run(make_log_record(1, make_envelope("a", 9, "first"), 10))
    assert harness.values("last_state", "origin", "payload") == [("log", '"last"')]


def test_device_feed_publishes_resends_but_deduplicates_redeliveries(tables, store):
    tables.put(
        api_requests=[
            request(second, "GET", "device_updates", "a") for second in (10, 11)
        ]
    )
    harness = StreamingHarness(
        store, "envelope_log", partial(ingest.start_device_feed, tables=tables)
    )
    first, second, third = (
        make_log_record(offset, make_envelope("a", 0, {}), 8 + offset)
        for offset in (1, 2, 3)
    )
    harness.run(first, second)
    harness.run(second, third)
    assert harness.values("device_feed", "log_offset", "subscribers") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
    assert harness.values("deliveries", "log_offset") == [2, 3]


def test_device_feed_reads_log_and_requests_once_per_batch(spark, tables, store):
    tables.put(
        api_requests=[
            request(second, "GET", "device_updates", "hot") for second in (0, 50, 100)
        ]
    )
    log_rows_read, request_rows_read = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    instrumented_tables = {
        "api_requests": with_read_counter(tables["api_requests"], request_rows_read)
    }

    def start_query(log_df, store):
        return ingest.start_device_feed(
            with_read_counter(log_df, log_rows_read), instrumented_tables, store
        )

    harness = StreamingHarness(store, "envelope_log", start_query)
    with overriding(spark, {SLICE_ROWS_SETTING: "4"}):
        harness.run(
            *(
                make_log_record(second, make_envelope("hot", second, {}), second)
                for second in range(150)
            )
        )
    assert harness.values("device_feed", "log_offset", "subscribers") == [
        (n, n // 50 + 1) for n in range(150)
    ]
    assert (log_rows_read.value, request_rows_read.value) == (150, 3)


def test_device_feed_counts_duplicate_and_null_timestamp_subscriptions_but_not_null_device(
    tables, store
):
    duplicate_request = request(10, "GET", "device_updates", "a")
    undated_request = request(99, "GET", "device_updates", "unknown")
    null_device_request = request(1, "GET", "device_updates")
    tables.put(
        api_requests=[
            duplicate_request,
            duplicate_request,
            null_device_request,
            {**undated_request, "requested_at": None},
        ]
    )
    harness = StreamingHarness(
        store, "envelope_log", partial(ingest.start_device_feed, tables=tables)
    )
    harness.land()
    harness.run()
    subscribed_record = make_log_record(2, make_envelope("a", 0, None), 10)
    harness.run(
        make_log_record(1, {}, 9),
        subscribed_record,
        subscribed_record,
        make_log_record(3, make_envelope("b", 0, ""), 10),
        make_log_record(4, None, 11),
    )
    assert harness.values("device_feed", "log_offset", "channel", "subscribers") == [
        (1, "device-updates:unknown", 1),
        (2, "device-updates:a", 2),
        (3, "device-updates:b", 0),
    ]
    delivered = [json.loads(text) for text in harness.values("deliveries", "message")]
    assert delivered == [make_envelope("a", 0, {}), make_envelope("unknown", 9, {})]


def test_chart_tail_keeps_late_point_only_if_among_latest(tables, store):
    payload = {"temperature": 1, "humidity": 2}
    tables.put(
        sensor_history=[
            make_history_entry("a", second, payload) for second in (10, 20, 30)
        ]
    )
    harness = StreamingHarness(
        store, "envelope_log", partial(ingest.start_chart_tail, tables=tables, points=3)
    )
    latest_record = make_log_record(1, make_envelope("a", 40, payload))
    harness.run(latest_record)
    harness.run(
        latest_record,
        make_log_record(2, make_envelope("a", 25, payload)),
        make_log_record(3, make_envelope("a", 5, payload)),
    )
    assert harness.values("chart_tail", "ts_ms") == [
        (START_S + second) * 1000 for second in (25, 30, 40)
    ]


def test_batch_rewrites_only_affected_partitions_and_file_count_stays_bounded(
    spark, tables, store
):
    tables.put(
        sensor_history=[make_history_entry(f"idle{i}", 0, {}) for i in range(40)]
    )
    harness = StreamingHarness(store, "envelope_log", None)
    folders_per_batch = []
    file_counts = []
    with overriding(spark, {GRACE_SECONDS_SETTING: "0"}):
        for hour in range(5):
            harness.land(
                make_log_record(
                    hour,
                    make_envelope("a", hour * SECONDS_PER_HOUR + 9, {}),
                    hour * SECONDS_PER_HOUR + 9,
                )
            )
            log_df = stream_table(spark, "envelope_log", harness.landing)
            ingest.start_ingest(
                log_df, tables, store, retention_seconds=SECONDS_PER_HOUR
            ).awaitTermination()
            folders_per_batch.append(set(store.folders("last_state")))
            table_paths = (
                Path(store.root, name) for name in ("sensor_history", "last_state")
            )
            file_counts.append(
                [len(list(path.rglob("*.parquet"))) for path in table_paths]
            )
    assert (
        len(folders_per_batch[-1]) > 2
        and len(folders_per_batch[-1] - folders_per_batch[0]) == 1
    )
    assert file_counts[2] == file_counts[3] == file_counts[4]
    assert values(store.read("sensor_history"), "epoch_s") == [
        START_S + 4 * SECONDS_PER_HOUR + 9
    ]


def test_dedupe_keeps_state_for_retention_period_then_evicts_by_hour(
    store, monkeypatch
):
    harness = StreamingHarness(
        store, "envelope_log", partial(ingest.start_dedupe, retention_seconds=100)
    )
    original = make_envelope("a", 0, {"n": 1})
    future_dated = make_envelope("fast", 198, {})
    harness.crash(
        monkeypatch,
        make_log_record(1, original, 0),
        make_log_record(2, future_dated, 99),
        after_commit=True,
    )
    harness.run(
        make_log_record(3, json.dumps(original, indent=1), 99.5),
        make_log_record(4, make_envelope("b", 0, {}), 99.5),
    )
    harness.run(
        make_log_record(5, original, 100), make_log_record(6, future_dated, 297)
    )
    assert harness.values("remembered_envelopes", "device_id") == ["a", "b", "fast"]
    harness.run(
        make_log_record(
            8, make_envelope("c", SECONDS_PER_HOUR + 100, {}), SECONDS_PER_HOUR + 100
        )
    )
    assert harness.values("remembered_envelopes", "device_id") == ["c"]
    harness.run(make_log_record(7, original, 1))
    assert harness.values("distinct_envelopes", "device_id") == ["a", "b", "c", "fast"]
    assert harness.values("late_envelopes", "log_offset") == [5, 7]


def test_equivalent_json_payloads_are_distinct_messages_but_one_history_entry(
    spark, tables, store
):
    payloads = [
        '{"t":30.5}',
        '{"t": 30.5}',
        '{"t":30.50}',
        '{"\\u0074":30.5}',
        '{"t":1}',
        '{"t":1.0}',
    ]
    harness = StreamingHarness(store, "envelope_log", ingest.start_dedupe)
    harness.run(
        *(
            make_log_record(offset, f'{{"payload":{text},"timestamp":{START_S}}}')
            for offset, text in enumerate(payloads)
        )
    )
    assert harness.values("distinct_envelopes", "payload") == sorted(
        {text.replace(" ", "") for text in payloads}
    )
    history_store = TableStore.scratch(spark)
    ingest.start_ingest(
        stream_table(spark, "envelope_log", harness.landing), tables, history_store
    ).awaitTermination()
    stored_payloads = values(history_store.read("sensor_history"), "payload")
    assert sorted(repr(json.loads(text)["t"]) for text in stored_payloads) == [
        "1",
        "1.0",
        "30.5",
    ]


def test_window_closes_only_after_watermark_delay_despite_clock_skew(
    farm, store, monkeypatch
):
    harness = StreamingHarness(
        store, "sensor_history", partial(reports.start_window_report, tables=farm)
    )
    harness.run(
        make_history_entry("a", 0, {"temperature": 10}),
        make_history_entry("fast", 1_450, {}, delay=-600),
    )
    assert harness.values("window_metrics", "device_id") == []

    last_on_time_entry = make_history_entry("a", 299, {"temperature": 20}, delay=600)
    late_entry = make_history_entry("a", 298, {}, delay=603)
    harness.crash(monkeypatch, last_on_time_entry, late_entry, after_commit=True)
    harness.run()
    assert harness.values("open_readings", "device_id") == ["fast"]
    assert harness.values("window_metrics", "device_id", "avg_temperature") == [
        ("a", 15)
    ]
    assert harness.values("late_readings", "epoch_s") == [START_S + 298]

    advance_clock(store, START_S + 2_101)
    harness.run()
    assert harness.values("open_readings", "device_id") == []
    assert harness.values("window_metrics", "device_id") == ["a", "fast"]


def test_reading_for_closed_window_is_routed_to_late_readings(farm, store):
    harness = StreamingHarness(
        store, "sensor_history", partial(reports.start_window_report, tables=farm)
    )
    harness.run(
        make_history_entry("a", 0, {}),
        make_history_entry("stranger", 0, {}),
        make_history_entry("a", 900, {}),
    )
    end_stream(store)
    harness.run(make_history_entry("a", 299, {}), make_history_entry("a", 300, {}))
    assert harness.values("window_metrics", "period_start", "reading_count") == [
        (at(0), 1),
        (at(300), 1),
        (at(900), 1),
    ]
    assert harness.values("unassigned_windows", "device_id", "reading_count") == [
        ("stranger", 1)
    ]
    assert harness.values("late_readings", "epoch_s") == [START_S + 299]


def test_window_metrics_use_registry_as_of_window_end(spark, farm, store):
    farm.put(
        companies=[
            {
                "company_id": company_id,
                "company_name": str(company_id),
                "cnpj": str(company_id),
            }
            for company_id in (7, 8)
        ]
    )
    request_harness = StreamingHarness(
        TableStore(spark, f"{store.root}-requests"), "api_requests", None
    )

    def start_query(log_df, store):
        return reports.start_live_report(
            log_df,
            stream_table(spark, "api_requests", request_harness.landing),
            farm,
            store,
        )

    harness = StreamingHarness(store, "envelope_log", start_query)
    reading_keys = product(("a", "new"), range(0, 1_500, 300))
    request_harness.land(request(299, "PATCH", "silos", 1, {"maxTemperature": 20}))
    request_harness.land(request(300, "PATCH", "silos", 1, {"companyId": 8}))
    payload = {"temperature": 25}
    harness.run(
        *(
            make_log_record(offset, make_envelope(device_id, second, payload), second)
            for offset, (device_id, second) in enumerate(reading_keys)
        )
    )
    assert harness.values("window_metrics", "period_start") == [at(0)]

    out_of_order_request = {
        **request(901, "PATCH", "silos", 1, {"maxTemperature": None}),
        "requested_at": at(800),
    }
    registration = request(
        899, "POST", "devices", body={"id": "new", "name": "n", "siloId": 1}
    )
    request_harness.land(
        registration, request(900, "GET", "users", 1), out_of_order_request
    )
    request_harness.land(request(1_200, "DELETE", "companies", 8))
    end_stream(store)
    harness.run()
    assert harness.values(
        "window_metrics", "period_start", "device_id", "room", "temperature_limit"
    ) == [
        (at(0), "a", "company-7", 20),
        (at(300), "a", "company-8", 20),
        *((at(600), device_id, "company-8", 20) for device_id in ("a", "new")),
        *((at(900), device_id, "company-8", None) for device_id in ("a", "new")),
    ]
    assert harness.values("company_feed", "room") == ["company-7", *["company-8"] * 3]
    expected_unassigned = [
        ("a", at(1_200)),
        ("new", at(0)),
        ("new", at(300)),
        ("new", at(1_200)),
    ]
    assert (
        harness.values("unassigned_windows", "device_id", "period_start")
        == expected_unassigned
    )
    assert (
        harness.values("pending_requests", "request_id")
        == harness.values("open_readings", "epoch_s")
        == []
    )


def reference_live_windows(data_dir):
    """Yield expected metrics for log windows assigned to a silo, replaying requests sequentially up to each window's end."""
    service = ReferenceService(data_dir)
    pending_requests = deque(service.requests)
    for window in sorted(
        run_sql(data_dir, streams_sql.LOG_WINDOWS).to_pylist(),
        key=lambda row: row["period_end"],
    ):
        while (
            pending_requests
            and pending_requests[0]["requested_at"] < window["period_end"]
        ):
            service.handle(pending_requests.popleft())
        silo_id = service.tables[DEVICES].get(window["device_id"], {}).get("silo_id")
        silo = service.tables[SILOS].get(str(silo_id), {})
        window.update(
            silo_id=silo_id,
            room=(
                None
                if silo.get("company_id") is None
                else f"company-{silo['company_id']}"
            ),
        )
        for measure, pct_column, default_limit in (
            ("temperature", "pct_over_temp", 40),
            ("humidity", "pct_over_hum", 80),
        ):
            limit, effective_limit = silo.get(f"max_{measure}"), silo.get(
                f"max_{measure}", default_limit
            )
            values_over_limit = [
                value
                for value in window.pop(measure)
                if None not in (value, effective_limit) and not value <= effective_limit
            ]
            window[pct_column], window[f"{measure}_limit"] = (
                100 * len(values_over_limit) / window["reading_count"],
                limit,
            )
            window[f"{measure}_alert"] = (
                bool(limit) and window[f"avg_{measure}"] > limit
            )
        if silo_id:
            yield window


def test_window_report_falls_back_to_rule_scorer_without_model(farm, store, tmp_path):
    harness = StreamingHarness(
        store,
        "sensor_history",
        partial(
            reports.start_window_report, tables=farm, model_folder=tmp_path / "none"
        ),
    )
    end_stream(store)
    harness.run(make_history_entry("a", 0, {"humidity": 60}))
    assert harness.values(
        "window_metrics", "scorer", "rule_probability", "risk_probability"
    ) == [("rule", 0.05, 0.05)]


def test_threshold_alerts_deduplicate_resent_envelopes(farm, store, monkeypatch):
    harness = StreamingHarness(
        store, "envelope_log", partial(reports.start_threshold_alerts, tables=farm)
    )
    below_limit, above_limit = (
        make_envelope("a", 0, {"temperature": temperature}) for temperature in (20, 42)
    )
    harness.crash(
        monkeypatch,
        make_log_record(1, below_limit, 1),
        make_log_record(2, "{", 2),
        after_commit=True,
    )
    end_stream(store)
    harness.run(
        make_log_record(3, below_limit, 500),
        make_log_record(4, above_limit, 600),
        make_log_record(5, make_envelope("a", 0, {"temperature": 0}), 601),
    )
    assert harness.values(
        "window_alerts", "alert_level", "reading_count", "current_value"
    ) == [("critical", 2, 31)]
    assert harness.values("company_feed", "room", "event_name") == [
        ("company-7", "newAlert")
    ]
    assert harness.values("records_set_aside", "log_offset", "reason") == [
        (2, "not_json"),
        (5, "late"),
    ]


def test_registry_sync_handles_out_of_order_heartbeats(tables, store):
    initial_states = {
        "beating": (False, None),
        "never": (True, None),
        "future": (False, at(900)),
        "silent": (True, at(0)),
    }
    tables.put(
        devices=[
            {
                "device_id": device_id,
                "is_online": is_online,
                "last_seen_at": last_seen_at,
            }
            for device_id, (is_online, last_seen_at) in initial_states.items()
        ]
    )
    harness = StreamingHarness(
        store, "raw_messages", partial(presence.start_registry_sync, tables=tables)
    )
    harness.run(make_message(9, "devices/silent/data", 70))
    harness.run(
        *(
            make_message(seq, f"devices/{device_id}/hello", 10)
            for seq, device_id in enumerate(["beating", "future", "stranger"])
        )
    )
    assert harness.values("devices", "device_id", "is_online", "last_seen_at") == [
        ("beating", True, at(10)),
        ("future", True, at(900)),
        ("never", True, None),
        ("silent", False, at(0)),
    ]


def test_device_registered_after_first_batch_goes_online(tables, store):
    harness = StreamingHarness(
        store, "raw_messages", partial(presence.start_registry_sync, tables=tables)
    )
    tables.put(devices=[{"device_id": "a"}, {"device_id": "removed"}])
    harness.run(make_message(1, "devices/a/hello", 0))
    tables.put(devices=[{"device_id": "a", "silo_id": 5}, {"device_id": "new"}])
    harness.run(make_message(2, "devices/new/hello", 10))
    registry_rows = harness.values(
        "devices", "device_id", "silo_id", "is_online", "last_seen_at"
    )
    assert registry_rows == [("a", 5, True, at(0)), ("new", None, True, at(10))]


def test_heartbeat_timeout_emits_offline_event_and_evicts_device_state(store):
    harness = StreamingHarness(store, "raw_messages", presence.start_transitions)
    harness.run(make_message(1, "devices/a/hello", 0))
    harness.run(make_message(2, "devices/a/hello", 149), make_message(3, "garden", 299))
    assert harness.values("presence_events", "changed_at", "new_state") == [
        (at(0), "online"),
        (at(299), "offline"),
    ]
    assert harness.values("online_devices", "device_id") == []

    harness.run(
        make_message(4, "devices/a/hello", 299), make_message(5, "devices/a/hello", 100)
    )
    assert harness.values("presence_events", "changed_at", "new_state")[2:] == [
        (at(299), "online")
    ]
    assert harness.values("late_heartbeats", "seq") == [5]
