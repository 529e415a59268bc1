"""Streaming services that track device presence using heartbeat timeouts.

State is a table with one row per device, merged with each batch's heartbeats after map-side aggregation.
A per-key stateful function would send every heartbeat of a high-volume device (a hot key) through a single
Python worker.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl2, struct
from pyspark.sql.streaming import StreamingQuery

from siloscope.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    from_micros,
    add_seconds,
)
from siloscope.operators import presence
from siloscope.operators.messages import get_heartbeats
from siloscope.operators.presence import BRIDGE_RULE, REGISTRY_RULE
from siloscope.operators.sessions import sessionize
from siloscope.operators.spans import TimeRange
from siloscope.sources.scratch import cached
from siloscope.sources.store import Commit, TableStore, append, replace
from siloscope.sources.tables import InputTables
from siloscope.streaming.service import Schedule, start_service


def start_registry_sync(
    messages: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(),
    timeout_seconds: int = REGISTRY_RULE.timeout_seconds,
) -> StreamingQuery:
    """Update ``is_online`` and ``last_seen_at`` in ``devices``, using the latest message time as the current time."""
    rule = REGISTRY_RULE.with_timeout(timeout_seconds)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        now = TimeRange.of(batch, "received_at").advance(store.progress.get("clock"))
        updated_devices = presence.apply_heartbeats(
            _load_current_registry(tables, store), get_heartbeats(batch)
        )
        commit(
            replace(
                "devices",
                presence.mark_timed_out_offline(
                    updated_devices, from_micros(now), rule
                ),
            ),
            progress={"clock": now},
        )

    return start_service(messages.drop("payload"), store, schedule, process_batch)


def start_watchdog(
    messages: DataFrame,
    tables: InputTables,
    store: TableStore,
    schedule: Schedule = Schedule(every_seconds=SECONDS_PER_MINUTE),
    timeout_seconds: int = REGISTRY_RULE.timeout_seconds,
    *,
    clock: Callable[[], float] = time.time,
) -> StreamingQuery:
    """Like ``start_registry_sync``, but use wall-clock time so that devices time out even when no messages arrive.

    Spark runs no batch without input, so the messages are unioned with a rate source that emits a row per trigger.
    Each device that is marked offline is appended to ``timeouts``.
    """
    rule = REGISTRY_RULE.with_timeout(timeout_seconds)
    ticks = (
        store.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        now = from_micros(int(clock() * MICROS_PER_SECOND))
        with cached(
            presence.apply_heartbeats(_load_current_registry(tables, store), batch)
        ) as updated_devices:
            timeouts = updated_devices.filter(presence.has_timed_out(now, rule)).select(
                "device_id",
                "last_seen_at",
                add_seconds("last_seen_at", timeout_seconds).alias("offline_at"),
                now.alias("noticed_at"),
            )
            commit(
                replace(
                    "devices",
                    presence.mark_timed_out_offline(updated_devices, now, rule),
                ),
                append("timeouts", timeouts),
            )

    return start_service(
        get_heartbeats(messages).unionByName(ticks, allowMissingColumns=True),
        store,
        schedule,
        process_batch,
    )


def _load_current_registry(tables: InputTables, store: TableStore) -> DataFrame:
    """Load the current registry, taking ``is_online`` and ``last_seen_at`` from the store for known devices."""
    devices = tables["devices"]
    state_columns = ("is_online", "last_seen_at")
    if "devices" not in store:
        return devices
    joined = devices.join(
        store.read("devices").select("device_id", struct(*state_columns).alias("kept")),
        "device_id",
        "left",
    )
    return joined.withColumns(
        {name: nvl2("kept", f"kept.{name}", name) for name in state_columns}
    ).drop("kept")


def start_transitions(
    messages: DataFrame,
    store: TableStore,
    schedule: Schedule = Schedule(),
    timeout_seconds: int = BRIDGE_RULE.timeout_seconds,
) -> StreamingQuery:
    """Append every sender's online and offline events to ``presence_events``, given time-ordered messages.

    State is kept only for online devices, in ``online_devices``. A message from any device advances the clock and
    can time out inactive ones. Heartbeats that have already expired on arrival go to ``late_heartbeats``.
    """
    rule = BRIDGE_RULE.with_timeout(timeout_seconds)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        time_range = TimeRange.of(batch, "received_at")
        clock = store.progress.get("clock")
        now = from_micros(time_range.advance(clock))
        heartbeats = get_heartbeats(batch).select(
            "device_id", "received_at", lit(True).alias("is_new")
        )
        late_writes = []
        if time_range.reaches_back_to(clock):
            is_on_time = rule.is_online("received_at", from_micros(clock))
            heartbeats = heartbeats.filter(is_on_time)
            late_writes.append(
                append("late_heartbeats", get_heartbeats(batch).filter(~is_on_time))
            )
        if "online_devices" in store:
            heartbeats = heartbeats.union(
                store.read("online_devices").select(
                    "device_id", "last_seen_at", lit(False)
                )
            )

        sessions = sessionize(
            heartbeats,
            ["device_id"],
            "received_at",
            rule.max_age_micros,
            is_new=(F.min, col("is_new")),
        )
        with cached(sessions):
            active_sessions = sessions.filter(rule.is_online("ended_at", now))
            commit(
                append(
                    "presence_events",
                    presence.get_transitions(sessions, now, rule, col("is_new")),
                ),
                replace(
                    "online_devices",
                    active_sessions.select(
                        "device_id", col("ended_at").alias("last_seen_at")
                    ),
                ),
                *late_writes,
                progress={"clock": time_range.advance(clock)},
            )

    return start_service(messages.drop("payload"), store, schedule, process_batch)
