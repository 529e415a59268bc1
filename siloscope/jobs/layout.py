"""Partitioning and bucketing of output tables, so that jobs read and rewrite only the partitions they need."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from siloscope.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_number
from siloscope.operators.feeds import deliverable
from siloscope.sources.store import (
    TableStore,
    TableWrite,
    collect_partition_values,
    replace,
    replace_partitions,
)

# Partitioning by company would create millions of small files, so companies share buckets of sorted files.
COMPANY_BUCKETS = 8

# Bucket count for tables with a few rows per device, so that a batch rewrites only the buckets it affects.
DEVICE_BUCKETS_SETTING = "spark.siloscope.deviceBuckets"
_DEFAULT_DEVICE_BUCKETS = 8

_WRITE_SALT_BUCKETS = 16


def repartition_for_write(
    df: DataFrame, partition_col: str, *order: str, salt_by: Column | None = None
) -> DataFrame:
    """Repartition and sort rows to write a few sorted files per partition, without a sampling pass.

    Each partition is salted by ``salt_by`` or the first column of ``order``. Adaptive query execution coalesces
    small salt buckets into one file and splits skewed ones across as many files as needed.
    """
    salted = df.withColumn(
        "_lane",
        pmod(
            xxhash64(order[0] if salt_by is None else salt_by), lit(_WRITE_SALT_BUCKETS)
        ),
    )
    return (
        salted.hint("rebalance", partition_col, "_lane")
        .drop("_lane")
        .sortWithinPartitions(partition_col, *order)
    )


def partition_by_hour(
    df: DataFrame, timestamp_col: Column | str, *order: str
) -> DataFrame:
    """Prepare ``df`` for a table partitioned by ``hour`` (hours since the epoch)."""
    return repartition_for_write(
        df.withColumn("hour", period_number(timestamp_col, SECONDS_PER_HOUR)),
        "hour",
        *order,
    )


def partition_by_day(
    df: DataFrame, timestamp_col: Column | str, *order: str
) -> DataFrame:
    """Prepare ``df`` for a table partitioned by ``day`` (days since the epoch)."""
    return repartition_for_write(
        df.withColumn("day", period_number(timestamp_col, SECONDS_PER_DAY)),
        "day",
        *order,
    )


def with_company_bucket(events: DataFrame) -> DataFrame:
    """Filter to events that have a company and add their feed ``bucket`` column."""
    return deliverable(events).withColumn(
        "bucket", pmod("company_id", lit(COMPANY_BUCKETS))
    )


def partition_by_company(events: DataFrame) -> DataFrame:
    """Prepare events for a feed partitioned by ``bucket``."""
    return repartition_for_write(
        with_company_bucket(events), "bucket", "company_id", "created_at"
    )


def read_company_feed(store: TableStore, company_id: int) -> DataFrame:
    """Read one company's events, pruning other buckets and skipping other companies' row groups."""
    bucket_df = store.read("company_feed", {company_id % COMPANY_BUCKETS})
    return bucket_df.filter(col("company_id") == company_id).drop("bucket")


def upsert_by_hour(
    store: TableStore,
    table: str,
    df: DataFrame,
    timestamp_col: str,
    key_cols: Sequence[str],
) -> TableWrite:
    """Build a write that upserts ``df`` on ``key_cols``, rewriting only the affected hour partitions.

    ``df`` is read three times, so it should be materialized.
    """
    hours = collect_partition_values(
        df.withColumn("hour", period_number(timestamp_col, SECONDS_PER_HOUR)), "hour"
    )
    if hours & store.partitions(table):
        df = df.unionByName(
            store.read(table, hours).drop("hour").join(df, list(key_cols), "left_anti")
        )
    return replace_partitions(
        table, partition_by_hour(df, timestamp_col, *key_cols), "hour", hours
    )


def device_buckets(store: TableStore) -> dict[str, int]:
    """Return the store's device bucket count as a progress entry to commit. The first commit fixes the count."""
    default = int(
        store.spark.conf.get(DEVICE_BUCKETS_SETTING, str(_DEFAULT_DEVICE_BUCKETS))
    )
    return {"device_buckets": store.progress.get("device_buckets", default)}


def merge_by_device(
    store: TableStore,
    table: str,
    load_initial: Callable[[], DataFrame],
    changed_devices: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> TableWrite:
    """Build a write that applies ``merge`` to the buckets containing ``changed_devices``.

    If the table does not exist yet, ``merge`` is applied to all rows of ``load_initial()``.
    """
    bucket = pmod(F.hash("device_id"), lit(device_buckets(store)["device_buckets"]))

    def merge_and_repartition(existing: DataFrame) -> DataFrame:
        return repartition_for_write(
            merge(existing).withColumn("bucket", bucket), "bucket", "device_id"
        )

    if table not in store:
        return replace(table, merge_and_repartition(load_initial()), "bucket")
    affected_buckets = collect_partition_values(
        changed_devices.withColumn("bucket", bucket), "bucket"
    )
    return replace_partitions(
        table,
        merge_and_repartition(store.read(table, affected_buckets).drop("bucket")),
        "bucket",
        affected_buckets,
    )
