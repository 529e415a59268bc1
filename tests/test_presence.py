"""Boundary tests for the bridge and registry presence rules."""

from siloscope.plans import presence
from tests.support import START, at, make_message, values


def make_heartbeats(*heartbeats, end=None):
    """Build heartbeats from (device_id, second) pairs; ``end`` adds a non-device message to set the current time."""
    raw_messages = [
        make_message(seq, f"devices/{device_id}/hello", second)
        for seq, (device_id, second) in enumerate(heartbeats)
    ]
    return (
        raw_messages
        if end is None
        else [*raw_messages, make_message(len(raw_messages), "garden", end)]
    )


def test_bridge_expires_device_at_exactly_150_seconds(spark, tables):
    tables.put(
        raw_messages=[
            *make_heartbeats(("gone", 0), ("here", 0.000001), ("", 149)),
            make_message(9, "devices/gone/data", 150),
        ]
    )
    online_df = presence.online_devices(spark, tables.folder)
    assert values(online_df, "device_id", "age_s", "online_count") == [
        ("", 1, 2),
        ("here", 149.999999, 2),
    ]


def test_registry_keeps_device_online_at_exactly_60_seconds(spark, tables):
    heartbeats = make_heartbeats(
        ("a", 10), ("a", 10), ("a", 70), ("a", 131), ("stranger", 0), end=191
    )
    tables.put(
        raw_messages=heartbeats, devices=[{"device_id": "a"}, {"device_id": "mute"}]
    )
    transitions_df = presence.presence_transitions(spark, tables.folder)
    assert values(transitions_df, "changed_at", "new_state") == [
        (at(10), "online"),
        (at(130), "offline"),
        (at(131), "online"),
    ]
    uptime_df = presence.device_uptime(spark, tables.folder)
    assert values(
        uptime_df, "device_id", "sessions", "online_s", "longest_outage_s"
    ) == [("a", 2, 180, 10), ("mute", 0, 0, 191)]


def test_uptime_pct_is_null_for_zero_length_time_range(spark, tables):
    tables.put(raw_messages=make_heartbeats(("a", 0)), devices=[{"device_id": "a"}])
    assert values(
        presence.device_uptime(spark, tables.folder),
        "sessions",
        "online_s",
        "uptime_pct",
    ) == [(1, 0, None)]


def test_silo_coverage_gap_requires_all_devices_offline(spark, tables):
    tables.put(
        raw_messages=make_heartbeats(("a", 0), ("b", 200), ("a", 560), end=919),
        devices=[{"device_id": device_id, "silo_id": 1} for device_id in "ab"],
        silos=[{"silo_id": 1}, {"silo_id": 2}, {"silo_id": 3, "in_use": False}],
    )
    gaps_df = presence.silo_coverage_gaps(spark, tables.folder)
    assert values(gaps_df, "silo_id", "gap_start", "gap_s", "device_count") == [
        (1, at(260), 300, 2),
        (2, START, 919, 0),
    ]


def test_timeline_counts_distinct_devices_and_includes_empty_minutes(spark, tables):
    tables.put(
        raw_messages=make_heartbeats(("a", -1), ("a", 0), ("stranger", 30), end=241),
        devices=[{"device_id": "a"}],
    )
    timeline_df = presence.fleet_online_timeline(spark, tables.folder)
    expected_counts = [(1, 0, 1), (2, 1, 1), (2, 1, 0), (0, 0, 0), (0, 0, 0)]
    assert values(timeline_df, *timeline_df.columns) == [
        (at(60 * minute), *row) for minute, row in enumerate(expected_counts)
    ]


def make_commands(*seconds):
    return [
        {"command_id": command_id, "device_id": "a", "issued_at": at(second)}
        for command_id, second in enumerate(seconds)
    ]


def test_response_must_arrive_strictly_after_command(spark, tables):
    responses = [
        make_message(seq, "devices/a/data", second)
        for seq, second in [(5, 10), (7, 12.5), (6, 12.5)]
    ]
    tables.put(
        raw_messages=make_heartbeats(("a", 0)) + responses,
        commands=make_commands(10, 12.5, 900),
    )
    delays_df = presence.command_response_delay(spark, tables.folder)
    assert values(delays_df, "command_id", "next_seq", "delay_s") == [
        (0, 6, 2.5),
        (1, None, None),
    ]
