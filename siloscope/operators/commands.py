"""Route device commands and measure response latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from siloscope.functions import routing
from siloscope.functions.times import seconds_between
from siloscope.operators.messages import filter_device_messages, get_heartbeats
from siloscope.operators.ordering import Timeline, aggregate_as_of, descending_time_key
from siloscope.operators.presence import BRIDGE_RULE, PresenceRule


def route_commands(
    commands: DataFrame,
    messages: DataFrame,
    require_online: bool = True,
    rule: PresenceRule = BRIDGE_RULE,
) -> DataFrame:
    """Mark each command as 'sent' and add its topic, or as 'offline' if its device was offline at issue time."""
    with_last_seen = aggregate_as_of(
        Timeline(commands, "issued_at", "command_id"),
        Timeline(get_heartbeats(messages), "received_at", "seq"),
        ["device_id"],
        last_seen_at=(F.max, col("received_at")),
    )
    is_sent = (
        rule.is_online("last_seen_at", "issued_at") if require_online else lit(True)
    )
    return with_last_seen.select(
        *commands.columns,
        "last_seen_at",
        when(is_sent, "sent").otherwise("offline").alias("status"),
        when(is_sent, routing.build_topic(col("device_id"), routing.COMMANDS)).alias(
            "topic"
        ),
    )


def compute_response_delays(commands: DataFrame, messages: DataFrame) -> DataFrame:
    """Add the device's first data message strictly after each command, and its delay. No timeout is applied."""
    with_response = aggregate_as_of(
        Timeline(commands, descending_time_key("issued_at"), "command_id"),
        Timeline(
            filter_device_messages(messages, routing.DATA),
            descending_time_key("received_at"),
            "seq",
        ),
        ["device_id"],
        inclusive=False,
        answer=(F.min, struct("received_at", "seq")),
    )
    return with_response.select(
        *commands.columns,
        col("answer.seq").alias("next_seq"),
        col("answer.received_at").alias("next_data_at"),
        seconds_between("issued_at", "answer.received_at").alias("delay_s"),
    )
