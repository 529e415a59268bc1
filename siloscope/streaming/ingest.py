"""Streaming consumers of the envelope log: history, latest states, device feeds, charts and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, unhex, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from siloscope.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, floor_div
from siloscope.jobs.history import HISTORY_TABLE, partition_history
from siloscope.jobs.layout import partition_by_hour, device_buckets, merge_by_device
from siloscope.operators import envelopes, history
from siloscope.operators.envelopes import LOG_POSITION_COLUMNS
from siloscope.operators.history import (
    CHART_POINTS,
    ENTRY_COLUMNS,
    DEDUP_KEY,
    RETENTION_SECONDS,
)
from siloscope.operators.spans import TimeRange
from siloscope.session import union_all
from siloscope.sources.scratch import cached, materialize
from siloscope.sources.store import (
    Commit,
    TableStore,
    TableWrite,
    append,
    collect_partition_values,
    replace_partitions,
)
from siloscope.sources.tables import InputTables
from siloscope.streaming.service import Schedule, bundle, start_service, unbundle
from siloscope.streaming.watermarks import Watermark, arrives_within, stream_clock_ticks

SEEN_ENVELOPES = "remembered_envelopes"

_MAX_RANGE_FILTER_HOURS = 24


def start_ingest(
    log: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
    retention_seconds: int = RETENTION_SECONDS,
) -> StreamingQuery:
    """Incrementally update ``sensor_history``, ``last_state`` and ``device_feed`` from the log.

    History and states are bootstrapped from the stored history. Undecodable records go to ``quarantined_records``.
    Ingestion is idempotent and independent of batch order. Each batch is deduplicated against the stored digests
    in its time range, and rewrites only the state buckets of its devices.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        records, observation = _decode_batch(batch)
        with cached(records):
            new_records, now = _filter_new_records(records, observation, store)
            valid_envelopes = envelopes.get_valid_envelopes(new_records)
            commit(
                _merge_history(valid_envelopes, tables, store, now, retention_seconds),
                _merge_states(valid_envelopes, tables, store),
                _append_by_arrival(
                    "device_feed", envelopes.device_updates(valid_envelopes)
                ),
                _append_by_arrival(
                    "quarantined_records",
                    envelopes.get_quarantined_records(new_records),
                ),
                progress={"clock": now, **device_buckets(store)},
            )

    return start_service(log, store, schedule, process_batch)


def start_last_state(
    log: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Upsert device states into ``last_state``, bootstrapping from the stored history. Replays are idempotent."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        with cached(batch):
            commit(_merge_states(batch, tables, store), progress=device_buckets(store))

    return start_service(
        envelopes.get_valid_envelopes(envelopes.decode(log)),
        store,
        schedule,
        process_batch,
    )


def start_device_feed(
    log: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
) -> StreamingQuery:
    """Append every envelope to ``device_feed``, and those with subscribers to ``deliveries`` as well."""

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        records, observation = _decode_batch(batch)
        new_records, now = _filter_new_records(materialize(records), observation, store)
        # Counting subscribers scans both inputs several times, so pass it only subscriptions and unenriched envelopes.
        subscriptions = materialize(envelopes.get_subscriptions(tables["api_requests"]))
        with cached(
            envelopes.with_subscriber_count(
                envelopes.get_valid_envelopes(new_records), subscriptions
            )
        ) as with_counts:
            updates = envelopes.device_updates(with_counts, "subscribers")
            commit(
                _append_by_arrival("device_feed", updates),
                append("deliveries", updates.filter(col("subscribers") > 0)),
                progress={"clock": now},
            )

    return start_service(log, store, schedule, process_batch)


def start_chart_tail(
    log: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
    points: int = CHART_POINTS,
) -> StreamingQuery:
    """Maintain each device's latest chart ``points`` in ``chart_tail``, bootstrapping from the stored history."""

    def load_initial_points() -> DataFrame:
        return history.extract_chart_points(
            envelopes.states_from_history(tables.parallel(HISTORY_TABLE)),
            *LOG_POSITION_COLUMNS,
        )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        valid_envelopes = envelopes.get_valid_envelopes(
            envelopes.decode(envelopes.deduplicate_batch(batch))
        )
        batch_points = materialize(
            history.extract_chart_points(valid_envelopes, *LOG_POSITION_COLUMNS),
            store.spark,
        )

        def merge(buffered: DataFrame) -> DataFrame:
            # A redelivered record is either still buffered or too old to rank among the latest points.
            new_points = batch_points.join(
                buffered.dropna(subset=list(LOG_POSITION_COLUMNS)),
                list(LOG_POSITION_COLUMNS),
                "left_anti",
            )
            return history.chart_tail(
                buffered.drop("point_rank").unionByName(new_points), points
            )

        commit(
            merge_by_device(
                store, "chart_tail", load_initial_points, batch_points, merge
            ),
            progress=device_buckets(store),
        )

    return start_service(log, store, schedule, process_batch)


def start_dedupe(
    log: DataFrame,
    store: TableStore,
    schedule: Schedule = Schedule(),
    retention_seconds: int = RETENTION_SECONDS,
) -> StreamingQuery:
    """Append deduplicated envelopes to ``distinct_envelopes``, keeping state only for the retention period.

    Payloads are compared as sent, ignoring whitespace. A record goes to ``late_envelopes`` if its arrival and event
    times differ by at least the retention period, or if it is so far out of order that its state may have expired.
    Digests are partitioned by hour in ``remembered_envelopes``; a partition is evicted once the watermark passes it.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        decoded, ticks = unbundle(batch, store)
        valid_envelopes = envelopes.get_valid_envelopes(decoded)
        watermark = Watermark.of(
            store, decoded.select("arrived_at"), ticks, retention_seconds
        )
        is_on_time = arrives_within("arrived_at", retention_seconds, inclusive=False)
        if watermark.before is not None:
            is_on_time &= (
                col("epoch_s")
                >= watermark.before // SECONDS_PER_HOUR * SECONDS_PER_HOUR
            )

        new_entries = (
            valid_envelopes.filter(is_on_time)
            .select(*ENTRY_COLUMNS)
            .distinct()
            .withColumn("digest", unhex(md5("payload")))
        )
        if SEEN_ENVELOPES in store:
            new_entries = new_entries.join(
                _read_overlapping_rows(
                    store, SEEN_ENVELOPES, valid_envelopes.filter(is_on_time)
                ),
                list(DEDUP_KEY),
                "left_anti",
            )
        new_entries = materialize(new_entries)
        expired_hours = _get_hour_partitions_before(
            store, SEEN_ENVELOPES, watermark.after
        )
        commit(
            append("distinct_envelopes", new_entries.select(*ENTRY_COLUMNS)),
            append("late_envelopes", valid_envelopes.filter(~is_on_time)),
            replace_partitions(
                SEEN_ENVELOPES,
                partition_history(new_entries.select(*DEDUP_KEY)),
                "hour",
                expired_hours,
            ),
            progress=watermark.progress,
        )

    decoded = envelopes.decode(log).drop("record_key", "record_value")
    return start_service(
        bundle(decoded=decoded, ticks=stream_clock_ticks(store)),
        store,
        schedule,
        process_batch,
    )


def _get_hour_partitions_before(
    store: TableStore, table: str, epoch_s: int | None
) -> set[int]:
    """Return the stored hour partitions that end at or before ``epoch_s``."""
    return (
        set()
        if epoch_s is None
        else {
            hour
            for hour in store.partitions(table)
            if hour < epoch_s // SECONDS_PER_HOUR
        }
    )


def _read_overlapping_rows(
    store: TableStore, table: str, entries: DataFrame
) -> DataFrame:
    """Read the stored rows in the time range that ``entries`` cover within each hour, without listing other partitions."""
    by_hour = entries.groupBy(floor_div(col("epoch_s"), SECONDS_PER_HOUR))
    hourly_ranges = sorted(by_hour.agg(F.min("epoch_s"), F.max("epoch_s")).collect())
    # A few outliers in older hours do not justify a range filter each, so those partitions are read in full.
    recent_ranges = hourly_ranges[-_MAX_RANGE_FILTER_HOURS:]
    is_in_range = (
        col("epoch_s") < recent_ranges[0][0] * SECONDS_PER_HOUR
        if len(hourly_ranges) > len(recent_ranges)
        else lit(False)
    )
    for _, first_s, last_s in recent_ranges:
        is_in_range |= col("epoch_s").between(first_s, last_s)
    return store.read(table, {hour for hour, _, _ in hourly_ranges}).filter(is_in_range)


def _append_by_arrival(table: str, records: DataFrame) -> TableWrite:
    return append(table, partition_by_hour(records, "arrived_at", "arrived_at"), "hour")


def _decode_batch(batch: DataFrame) -> tuple[DataFrame, Observation]:
    """Return a batch's decoded records and an observation of its latest arrival time, from a single source scan.

    Only undecodable records keep their raw value. The observation includes records dropped as duplicates.
    """
    observation = Observation()
    observed = batch.observe(
        observation, unix_micros(F.max("arrived_at")).alias("last_arrival")
    )
    decoded = envelopes.decode(envelopes.deduplicate_batch(observed))
    return (
        decoded.withColumn(
            "record_value", when(col("status") != "ok", col("record_value"))
        ),
        observation,
    )


def _filter_new_records(
    records: DataFrame, observation: Observation, store: TableStore
) -> tuple[DataFrame, int | None]:
    """Return the records not processed by an earlier batch, and the updated arrival-time clock.

    ``records`` must be cached or materialized, which completes ``observation`` unless the batch is empty.
    Previous output is read only if the batch starts at or before the committed clock.
    """
    time_range = TimeRange.of(records, "arrived_at")
    clock = store.progress.get("clock")
    if time_range.first is not None:
        time_range = TimeRange(time_range.first, observation.get["last_arrival"])
    if time_range.reaches_back_to(clock):
        records = _drop_processed_records(records, time_range, store)
    return records, time_range.advance(clock)


def _drop_processed_records(
    records: DataFrame, time_range: TimeRange, store: TableStore
) -> DataFrame:
    """Drop records that were already published or quarantined. Only log positions are shuffled to find them.

    A redelivered record keeps its original arrival time, so only the output within ``time_range`` is read.
    """
    output_tables = [
        table for table in ("device_feed", "quarantined_records") if table in store
    ]
    if not output_tables:
        return records
    hours = range(
        time_range.first // (SECONDS_PER_HOUR * MICROS_PER_SECOND),
        time_range.last // (SECONDS_PER_HOUR * MICROS_PER_SECOND) + 1,
    )
    is_in_range = col("arrived_at").between(time_range.start, time_range.end)
    processed = union_all(
        store.read(table, hours).filter(is_in_range).select(*LOG_POSITION_COLUMNS)
        for table in output_tables
    )
    duplicates = materialize(
        records.select(*LOG_POSITION_COLUMNS).join(
            processed, list(LOG_POSITION_COLUMNS), "left_semi"
        )
    )
    return (
        records
        if duplicates.isEmpty()
        else materialize(
            records.join(duplicates, list(LOG_POSITION_COLUMNS), "left_anti")
        )
    )


def _merge_states(
    valid_envelopes: DataFrame, tables: InputTables, store: TableStore
) -> TableWrite:
    def merge(existing_states: DataFrame) -> DataFrame:
        return envelopes.get_latest_states(
            existing_states.unionByName(envelopes.states_from_log(valid_envelopes))
        )

    return merge_by_device(
        store,
        "last_state",
        lambda: envelopes.states_from_history(tables[HISTORY_TABLE]),
        valid_envelopes,
        merge,
    )


def _merge_history(
    valid_envelopes: DataFrame,
    tables: InputTables,
    store: TableStore,
    now: int | None,
    retention_seconds: int,
) -> TableWrite:
    """Append new history entries, and filter out expired ones on read until their hour partition can be dropped.

    A partition is rewritten only if a duplicate has an earlier arrival time than the stored entry. ``is_new``
    distinguishes entries ingested from the log from those in the initial history.
    """
    cutoff_s = None if now is None else now // MICROS_PER_SECOND - retention_seconds + 1
    retention_filter = "true" if now is None else f"epoch_s >= {cutoff_s}"
    entries = valid_envelopes.filter(retention_filter).select(
        *ENTRY_COLUMNS, col("arrived_at").alias("stored_at"), lit(True).alias("is_new")
    )

    def union_and_deduplicate(*dfs: DataFrame) -> DataFrame:
        return history.deduplicate_entries(union_all(dfs), "stored_at", "is_new")

    if HISTORY_TABLE not in store:
        initial_history = (
            tables.parallel(HISTORY_TABLE)
            .filter(retention_filter)
            .withColumn("is_new", lit(False))
        )
        return TableWrite(
            HISTORY_TABLE,
            partition_history(union_and_deduplicate(initial_history, entries)),
            "hour",
            None,
            retention_filter,
        )

    # The join reuses the partitioning from deduplication, so it shuffles only the stored digests.
    deduplicated = union_and_deduplicate(entries)
    stored = _read_overlapping_rows(store, HISTORY_TABLE, entries).select(
        *DEDUP_KEY, "hour", col("stored_at").alias("known_at")
    )
    changes = materialize(
        deduplicated.join(stored.dropna(subset="known_at"), list(DEDUP_KEY), "left")
        .select(
            *deduplicated.columns,
            "hour",
            (col("stored_at") < col("known_at")).alias("is_earlier"),
        )
        .filter("is_earlier IS NOT FALSE")
    )
    hours_to_rewrite = collect_partition_values(changes.filter("is_earlier"), "hour")
    rows_to_write = changes.select(*deduplicated.columns)
    if hours_to_rewrite:
        rows_to_write = union_and_deduplicate(
            rows_to_write, store.read(HISTORY_TABLE, hours_to_rewrite).drop("hour")
        )
    return TableWrite(
        HISTORY_TABLE,
        partition_history(rows_to_write),
        "hour",
        hours_to_rewrite | _get_hour_partitions_before(store, HISTORY_TABLE, cutoff_s),
        retention_filter,
    )
