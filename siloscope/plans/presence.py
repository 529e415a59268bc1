"""Device presence and command dispatch queries, evaluated as of the latest message timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siloscope.jobs.messaging import dispatch_commands
from siloscope.operators import commands, presence
from siloscope.operators.messages import get_heartbeats
from siloscope.operators.spans import TimeRange
from siloscope.plans.running import run_job
from siloscope.sources.scratch import materialize
from siloscope.sources.tables import InputTables


def _load_heartbeats_and_time_range(tables: InputTables) -> tuple[DataFrame, TimeRange]:
    messages = tables["raw_messages"]
    return get_heartbeats(messages), TimeRange.of(messages, "received_at")


def online_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the devices the bridge currently considers online, with their total count."""
    heartbeats, time_range = _load_heartbeats_and_time_range(
        InputTables(spark, data_dir)
    )
    return presence.online_devices(heartbeats, time_range.end)


def presence_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online and offline transitions of each registered device."""
    tables = InputTables(spark, data_dir)
    heartbeats, time_range = _load_heartbeats_and_time_range(tables)
    return presence.get_registry_transitions(
        heartbeats, tables["devices"], time_range.end
    )


def device_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime, session count and longest outage for each registered device."""
    tables = InputTables(spark, data_dir)
    heartbeats, time_range = _load_heartbeats_and_time_range(tables)
    return presence.compute_uptime(heartbeats, tables["devices"], time_range)


def silo_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of at least five minutes in which an in-use silo had no online device."""
    tables = InputTables(spark, data_dir)
    heartbeats, time_range = _load_heartbeats_and_time_range(tables)
    return presence.find_coverage_gaps(
        heartbeats, tables["devices"], tables["silos"], time_range
    )


def fleet_online_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online devices at each minute under both the bridge and registry presence rules."""
    tables = InputTables(spark, data_dir)
    heartbeats, time_range = _load_heartbeats_and_time_range(tables)
    return presence.build_fleet_timeline(heartbeats, tables["devices"], time_range)


def command_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command's dispatch result: sent to the device's topic, or rejected if the device was offline."""
    store = run_job(spark, data_dir, dispatch_commands)
    return store.read("outbox").unionByName(store.read("refused_commands"))


def command_response_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each sent command and its device's next data message."""
    tables = InputTables(spark, data_dir)
    issued_commands = tables["commands"]
    messages = tables["raw_messages"]
    sent_commands = (
        commands.route_commands(issued_commands, messages)
        .filter(col("status") == "sent")
        .select(*issued_commands.columns)
    )
    return commands.compute_response_delays(materialize(sent_commands), messages)
