"""Storage and retention jobs for the hourly partitioned sensor history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from siloscope.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND
from siloscope.jobs.layout import partition_by_hour
from siloscope.operators.history import RETENTION_SECONDS, is_retained, retention_report
from siloscope.operators.skew import lookup_join
from siloscope.operators.spans import TimeRange
from siloscope.sources.store import TableStore, replace, replace_partitions
from siloscope.sources.tables import InputTables

HISTORY_TABLE = "sensor_history"


def partition_history(entries: DataFrame) -> DataFrame:
    """Partition by event-time hour and sort by device and time. Per-device partitions would be too small."""
    return partition_by_hour(
        entries, timestamp_seconds("epoch_s"), "device_id", "epoch_s"
    )


def store_history(tables: InputTables, store: TableStore) -> None:
    """Overwrite the store's ``sensor_history`` with the full input history."""
    store.commit(
        replace(HISTORY_TABLE, partition_history(tables[HISTORY_TABLE]), "hour")
    )


def read_history(store: TableStore, since_s: int) -> DataFrame:
    """Read the stored entries at or after ``since_s``. Earlier partitions are pruned before file listing."""
    hours = {
        hour
        for hour in store.partitions(HISTORY_TABLE)
        if hour >= since_s // SECONDS_PER_HOUR
    }
    return store.read(HISTORY_TABLE, hours).filter(col("epoch_s") >= since_s)


def get_last_write_epoch(history: DataFrame) -> int:
    """Return the latest write time in epoch seconds, or 0 if the history is empty."""
    return (TimeRange.of(history, "stored_at").last or 0) // MICROS_PER_SECOND


def get_expiring_hours(
    store: TableStore, now_s: int, retention_seconds: int
) -> set[int]:
    """Return the hourly partitions that may contain expired entries. Only the latest can also contain unexpired ones."""
    return {
        hour
        for hour in store.partitions(HISTORY_TABLE)
        if hour <= (now_s - retention_seconds) // SECONDS_PER_HOUR
    }


def trim_history(
    tables: InputTables,
    store: TableStore,
    now_s: int | None = None,
    retention_seconds: int = RETENTION_SECONDS,
    *,
    only_devices: DataFrame | None = None,
) -> None:
    """Remove expired entries from ``sensor_history`` and write a per-device ``retention_report``.

    An empty store is initialized from the input table. Later runs drop fully expired partitions and rewrite
    only the one containing the cutoff. ``now_s`` defaults to the latest write time. If ``only_devices`` is
    given, entries for all other devices are kept.
    """
    history_df = (
        store.read(HISTORY_TABLE) if HISTORY_TABLE in store else tables[HISTORY_TABLE]
    )
    now_s = get_last_write_epoch(history_df) if now_s is None else now_s
    expiring_hours = get_expiring_hours(store, now_s, retention_seconds)
    candidates_df = (
        store.read(HISTORY_TABLE, expiring_hours)
        if HISTORY_TABLE in store
        else history_df
    )
    should_retain = is_retained(now_s, retention_seconds)
    if only_devices is not None:
        target_devices_df = only_devices.select(
            "device_id", lit(True).alias("is_chosen")
        ).distinct()
        candidates_df = lookup_join(candidates_df, target_devices_df, "device_id")
        should_retain |= col("is_chosen").isNull()

    retained_df = candidates_df.filter(should_retain).select(*history_df.columns)
    expired_df = candidates_df.filter(~should_retain)
    store.commit(
        replace_partitions(
            HISTORY_TABLE, partition_history(retained_df), "hour", expiring_hours
        ),
        derive=lambda written: [
            replace(
                "retention_report", retention_report(expired_df, written[HISTORY_TABLE])
            )
        ],
    )
