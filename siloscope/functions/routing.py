"""Helpers to build and parse the topics, keys, channels and rooms used by devices and clients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substr, substring_index, when

# The last level of a device topic, devices/<id>/<kind>.
DATA = "data"
HELLO = "hello"
COMMANDS = "commands"

# Prefixes that clients prepend to a device id or a company id.
HISTORY_PREFIX = "device:history:"
STATE_PREFIX = "device:last_state:"
CHANNEL_PREFIX = "device-updates:"
ROOM_PREFIX = "company-"


def build_topic(device_id: Column, kind: str) -> Column:
    """Build the topic on which a device sends or receives messages of the given kind."""
    return concat(lit("devices/"), device_id, lit(f"/{kind}"))


def device_id_from_topic(topic: Column) -> Column:
    """Extract the device id from the second topic level, which may be empty."""
    return substring_index(substring_index(topic, "/", 2), "/", -1)


def is_topic(topic: Column, kind: str) -> Column:
    """Check whether a topic is exactly ``devices/<id>/<kind>``. Prefix and suffix checks allow predicate pushdown."""
    return (
        topic.startswith("devices/")
        & topic.endswith(f"/{kind}")
        & (topic == build_topic(device_id_from_topic(topic), kind))
    )


def history_key(device_id: Column | str) -> Column:
    """Build the key that clients use to look up a device's history."""
    return concat(lit(HISTORY_PREFIX), device_id)


def state_key(device_id: Column | str) -> Column:
    """Build the key that clients use to look up a device's latest state."""
    return concat(lit(STATE_PREFIX), device_id)


def device_channel(device_id: Column | str) -> Column:
    """Build the channel name for a device's live updates."""
    return concat(lit(CHANNEL_PREFIX), device_id)


def company_room(company_id: Column) -> Column:
    """Build the name of the room in which a company's users receive events; null if the company id is null."""
    return concat(lit(ROOM_PREFIX), company_id.cast("string"))


def device_id_from_key(key: Column, prefix: str) -> Column:
    """Extract the device id, including any colons, from a key or channel; null if the prefix does not match."""
    return when(key.startswith(prefix), substr(key, lit(len(prefix) + 1)))
