"""Determine device online status from heartbeats.

The two presence rules differ intentionally: the bridge only needs to know whether a command can
be delivered, while the registry shows users whether a sensor is healthy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from siloscope.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    add_seconds,
    seconds_between,
)
from siloscope.operators.sessions import sessionize
from siloscope.operators.skew import adaptive_join
from siloscope.operators.spans import TimeRange


@dataclass(frozen=True)
class PresenceRule:
    """A heartbeat timeout, and whether a device still counts as online exactly at the timeout."""

    timeout_seconds: int
    online_at_timeout: bool

    @property
    def max_age_micros(self) -> int:
        return self.timeout_seconds * MICROS_PER_SECOND - (
            0 if self.online_at_timeout else 1
        )

    def with_timeout(self, seconds: int) -> PresenceRule:
        return PresenceRule(seconds, self.online_at_timeout)

    def is_online(self, last_seen_at: Column | str, now: Column | str) -> Column:
        return unix_micros(now) - unix_micros(last_seen_at) <= self.max_age_micros


BRIDGE_RULE = PresenceRule(timeout_seconds=150, online_at_timeout=False)
REGISTRY_RULE = PresenceRule(timeout_seconds=60, online_at_timeout=True)


def get_last_seen(heartbeats: DataFrame) -> DataFrame:
    """Return the time of each device's latest heartbeat."""
    return heartbeats.groupBy("device_id").agg(
        F.max("received_at").alias("last_seen_at")
    )


def online_devices(
    heartbeats: DataFrame, now: Column, rule: PresenceRule = BRIDGE_RULE
) -> DataFrame:
    """Return all devices online at ``now``, registered or not, with the total online count."""
    cutoff = timestamp_micros(unix_micros(now) - rule.max_age_micros)
    online = get_last_seen(heartbeats.filter(col("received_at").between(cutoff, now)))
    return online.withColumns(
        {
            "age_s": seconds_between("last_seen_at", now),
            "online_count": online.agg(count("*")).scalar(),
        }
    )


def apply_heartbeats(devices: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Mark registered devices that sent a heartbeat as online. ``last_seen_at`` never decreases."""
    last_seen = get_last_seen(heartbeats).withColumnRenamed("last_seen_at", "heard_at")
    updates = {
        "is_online": col("is_online") | col("heard_at").isNotNull(),
        "last_seen_at": greatest("last_seen_at", "heard_at"),
    }
    return (
        devices.join(last_seen, "device_id", "left")
        .withColumns(updates)
        .select(*devices.columns)
    )


def has_timed_out(now: Column, rule: PresenceRule = REGISTRY_RULE) -> Column:
    """Return whether a registry row is marked online but its heartbeat has expired. False if it was never seen."""
    return (
        col("is_online")
        & col("last_seen_at").isNotNull()
        & ~rule.is_online("last_seen_at", now)
    )


def mark_timed_out_offline(
    devices: DataFrame, now: Column, rule: PresenceRule = REGISTRY_RULE
) -> DataFrame:
    """Return the registry with every device matching ``has_timed_out`` marked offline."""
    return devices.withColumn("is_online", col("is_online") & ~has_timed_out(now, rule))


def build_device_sessions(heartbeats: DataFrame, rule: PresenceRule) -> DataFrame:
    """Sessionize each device's heartbeats. ``started_at`` and ``ended_at`` are a session's first and last heartbeat."""
    return sessionize(heartbeats, ["device_id"], "received_at", rule.max_age_micros)


def get_transitions(
    sessions: DataFrame, now: Column, rule: PresenceRule, is_new: Column | None = None
) -> DataFrame:
    """Emit an 'online' event at each session's start, and an 'offline' event if it has timed out by ``now``.

    Offline events are timestamped at the timeout, not at detection time. Sessions where ``is_new`` is
    false have already emitted their 'online' event.
    """

    def build_event(
        state: str, changed_at: Column, last_seen_col: str, should_emit: Column
    ) -> Column:
        return struct(
            changed_at.alias("changed_at"),
            lit(state).alias("new_state"),
            col(last_seen_col).alias("last_seen_at"),
            should_emit.alias("happened"),
        )

    events = array(
        build_event(
            "online",
            col("started_at"),
            "started_at",
            lit(True) if is_new is None else is_new,
        ),
        build_event(
            "offline",
            add_seconds("ended_at", rule.timeout_seconds),
            "ended_at",
            ~rule.is_online("ended_at", now),
        ),
    )
    return (
        sessions.select("device_id", inline(events)).filter("happened").drop("happened")
    )


def get_registry_transitions(
    heartbeats: DataFrame,
    devices: DataFrame,
    now: Column,
    rule: PresenceRule = REGISTRY_RULE,
) -> DataFrame:
    """Return each registered device's online and offline transitions, assuming it starts offline."""
    events = get_transitions(build_device_sessions(heartbeats, rule), now, rule).drop(
        "last_seen_at"
    )
    return events.join(devices.select("device_id", "silo_id"), "device_id")


def _compute_coverage_intervals(
    entities: DataFrame,
    key: str,
    heartbeats: DataFrame,
    time_range: TimeRange,
    rule: PresenceRule,
) -> DataFrame:
    """Compute each entity's heartbeat coverage intervals and the adjacent outages.

    An interval runs from ``up_at`` to ``down_at``. It follows an outage starting at ``outage_from`` and,
    if ``is_last``, precedes one that lasts to the end of ``time_range``. An entity with no heartbeats
    gets a single zero-length interval at the end of the range, with a null ``started_at``.
    """
    entity_window = Window.partitionBy(key).orderBy("up_at")
    bounds = {
        "up_at": coalesce("started_at", time_range.end),
        "down_at": least(add_seconds("ended_at", rule.timeout_seconds), time_range.end),
    }
    outage_cols = {
        "outage_from": coalesce(lag("down_at").over(entity_window), time_range.start),
        "is_last": lead("up_at").over(entity_window).isNull(),
    }
    sessions = sessionize(heartbeats, [key], "received_at", rule.max_age_micros)
    return (
        entities.join(sessions, key, "left")
        .withColumns(bounds)
        .withColumns(outage_cols)
    )


def compute_uptime(
    heartbeats: DataFrame,
    devices: DataFrame,
    time_range: TimeRange,
    rule: PresenceRule = REGISTRY_RULE,
) -> DataFrame:
    """Compute each registered device's session count, uptime and longest outage within ``time_range``."""
    online_s = coalesce(
        F.sum(unix_micros("down_at") - unix_micros("up_at")) / MICROS_PER_SECOND,
        lit(0.0),
    )
    outage_s = greatest(
        seconds_between("outage_from", "up_at"),
        when(col("is_last"), seconds_between("down_at", time_range.end)),
        lit(0.0),
    )
    return (
        _compute_coverage_intervals(
            devices.select("device_id", "silo_id"),
            "device_id",
            heartbeats,
            time_range,
            rule,
        )
        .groupBy("device_id", "silo_id")
        .agg(
            count("started_at").alias("sessions"),
            online_s.alias("online_s"),
            F.max(outage_s).alias("longest_outage_s"),
            try_divide(
                100 * online_s, seconds_between(time_range.start, time_range.end)
            ).alias("uptime_pct"),
        )
    )


def find_coverage_gaps(
    heartbeats: DataFrame,
    devices: DataFrame,
    silos: DataFrame,
    time_range: TimeRange,
    rule: PresenceRule = REGISTRY_RULE,
    min_gap_seconds: int = 300,
) -> DataFrame:
    """Find the intervals within ``time_range`` in which an in-use silo had no device online."""
    assigned_devices = devices.filter(col("silo_id").isNotNull()).select(
        "device_id", "silo_id"
    )
    active_silos = (
        silos.filter("in_use")
        .select("silo_id", "company_id")
        .join(
            assigned_devices.groupBy("silo_id").agg(count("*").alias("device_count")),
            "silo_id",
            "left",
        )
        .fillna(0, ["device_count"])
    )
    outages = array(
        struct(col("outage_from").alias("gap_start"), col("up_at").alias("gap_end")),
        struct(
            col("down_at").alias("gap_start"),
            when(col("is_last"), time_range.end).alias("gap_end"),
        ),
    )
    gap_s = seconds_between("gap_start", "gap_end")
    return (
        _compute_coverage_intervals(
            active_silos,
            "silo_id",
            adaptive_join(heartbeats, assigned_devices, "device_id", ["seq"]),
            time_range,
            rule,
        )
        .select("silo_id", inline(outages), "company_id", "device_count")
        .filter(gap_s >= min_gap_seconds)
        .select(
            "silo_id",
            "gap_start",
            "gap_end",
            gap_s.alias("gap_s"),
            "company_id",
            "device_count",
        )
    )


def build_fleet_timeline(
    heartbeats: DataFrame,
    devices: DataFrame,
    time_range: TimeRange,
    step_seconds: int = SECONDS_PER_MINUTE,
) -> DataFrame:
    """Count online devices under each rule at every step boundary in ``time_range``, including zero counts."""
    step_micros = step_seconds * MICROS_PER_SECOND
    lookahead_steps = (
        max(BRIDGE_RULE.max_age_micros, REGISTRY_RULE.max_age_micros) // step_micros
    )
    next_check = floor_div(unix_micros("received_at") + (step_micros - 1), step_micros)
    check_at = timestamp_micros(col("check") * step_micros)

    # Only the latest heartbeat before a check matters, and it affects only that check and the next few.
    latest = heartbeats.groupBy("device_id", next_check.alias("first_check")).agg(
        F.max("received_at").alias("seen_at")
    )
    device_window = Window.partitionBy("device_id").orderBy("first_check")
    last_check = least(
        col("first_check") + lookahead_steps,
        lead("first_check").over(device_window) - 1,
    )
    is_registered = col("is_registered").isNotNull()
    is_bridge_online = BRIDGE_RULE.is_online("seen_at", check_at)
    counts = (
        latest.withColumn("last_check", last_check)
        .join(
            devices.select("device_id", lit(True).alias("is_registered")),
            "device_id",
            "left",
        )
        .withColumn("check", explode(sequence("first_check", "last_check")))
        .groupBy("check")
        .agg(
            count_if(is_bridge_online).alias("bridge_online"),
            count_if(is_bridge_online & ~is_registered).alias("unregistered_online"),
            count_if(
                REGISTRY_RULE.is_online("seen_at", check_at) & is_registered
            ).alias("registry_online"),
        )
    )
    first, last = (
        (0, -1)
        if time_range.first is None
        else (-(-time_range.first // step_micros), time_range.last // step_micros)
    )
    checks = heartbeats.sparkSession.range(first, last + 1).toDF("check")
    return (
        checks.join(counts, "check", "left")
        .fillna(0)
        .select(check_at.alias("check_at"), *counts.columns[1:])
    )
