"""Read and write the store's six entity tables and the log of requests that changed them.

Each table is read from the input tables until it is first modified, and from the store after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit

from siloscope.jobs.layout import partition_by_day
from siloscope.operators.skew import lookup_join
from siloscope.registry.changes import refused
from siloscope.registry.entities import ALERTS, Entity
from siloscope.registry.settlement import ResolvedChanges, outcomes
from siloscope.session import union_all
from siloscope.sources.store import (
    TableStore,
    TableWrite,
    append,
    collect_partition_values,
)
from siloscope.sources.tables import InputTables


def read_current_table(
    tables: InputTables, store: TableStore, entity: Entity
) -> DataFrame:
    """Read an entity's current table from the store, falling back to the input table."""
    return entity.shape(
        store.read(entity.table) if entity.table in store else tables[entity.table]
    )


def build_table_write(
    store: TableStore,
    entity: Entity,
    df: DataFrame,
    replaced_days: set[int] | None = None,
) -> TableWrite:
    """Build a write that overwrites the table with ``df``, or only ``replaced_days`` if given (an empty set appends).

    Tables that grow over time are partitioned by creation day, which no request can change.
    """
    if entity.grows_with_time:
        return TableWrite(
            entity.table,
            partition_by_day(df, "created_at", entity.key),
            "day",
            replaced_days,
        )
    return TableWrite(entity.table, df, None, replaced_days)


def build_append_write(
    tables: InputTables, store: TableStore, entity: Entity, new_rows: DataFrame
) -> TableWrite:
    """Build a write that appends rows to an entity table without rewriting its existing files."""
    if entity.table not in store:
        new_rows = read_current_table(tables, store, entity).unionByName(new_rows)
    return build_table_write(store, entity, new_rows, set())


def build_merge_write(
    tables: InputTables,
    store: TableStore,
    changes: ResolvedChanges,
    *extra_dfs: DataFrame,
) -> TableWrite:
    """Build a write that applies ``changes`` and adds ``extra_dfs``, rewriting as little as the partitioning allows."""
    entity = changes.entity
    if set(changes.verbs) == {"POST"} and entity.has_generated_key:
        return build_append_write(
            tables, store, entity, union_all([changes.new_rows, *extra_dfs])
        )
    existing = read_current_table(tables, store, entity)
    days = None
    if entity.grows_with_time and entity.table in store:
        days = collect_partition_values(
            store.read(entity.table).join(
                changes.altered_keys, entity.key, "left_semi"
            ),
            "day",
        )
        existing = store.read(entity.table, days)
    return build_table_write(
        store, entity, union_all([changes.apply_to(existing), *extra_dfs]), days
    )


def build_request_log_writes(*resolved_dfs: DataFrame) -> list[TableWrite]:
    """Build the writes that log resolved changes to ``outcomes`` and ``refused_requests``."""
    return [
        append("outcomes", union_all(map(outcomes, resolved_dfs))),
        append("refused_requests", union_all(map(refused, resolved_dfs))),
    ]


def _read_outcomes(store: TableStore, entity: Entity, verb: str) -> DataFrame:
    entity_outcomes = store.read("outcomes").filter(
        (col("entity") == entity.name) & (col("verb") == verb)
    )
    return entity_outcomes.select(
        "request_id",
        "status",
        col("row_key").try_cast(entity.columns[entity.key]).alias(entity.key),
    )


def get_insert_results(
    store: TableStore, entity: Entity, **status_names: str
) -> DataFrame:
    """Return each processed POST with its status and inserted row. Keywords rename statuses: ``applied="stored"``."""
    posts = _read_outcomes(store, entity, "POST").replace(
        status_names, subset=["status"]
    )
    return lookup_join(posts, store.read(entity.table), entity.key).select(
        "request_id", "status", *entity.columns
    )


def with_request_counts(
    store: TableStore, entity: Entity, verb: str, count_col: str
) -> DataFrame:
    """Read an entity table and add ``count_col``, the number of ``verb`` requests applied to each row."""
    counts = (
        _read_outcomes(store, entity, verb)
        .filter(col("status") == "applied")
        .groupBy(entity.key)
        .count()
    )
    joined = store.read(entity.table).join(counts, entity.key, "left")
    return joined.select(*entity.columns, coalesce("count", lit(0)).alias(count_col))


def read_with_stable_keys(store: TableStore, entity: Entity) -> DataFrame:
    """Read a replayed table, adding ``table_name``, ``parent_id`` and a ``row_key`` independent of generated ids.

    Inserted rows are keyed as 'new:<request_id>' and raised alerts as 'new:<request_id>:<alert_type>'.
    """
    df = entity.shape(store.read(entity.table))
    row_key = col(entity.key).cast("string")
    if entity.has_generated_key:
        posts = _read_outcomes(store, entity, "POST").filter(col("status") == "applied")
        stable_keys = posts.select(
            entity.key, format_string("new:%d", "request_id").alias("origin")
        )
        if entity is ALERTS:
            raised_alerts = store.read("raised_alerts")
            stable_keys = stable_keys.union(
                raised_alerts.select(
                    "alert_id", format_string("new:%d:%s", "request_id", "alert_type")
                )
            )
        df = df.join(stable_keys, entity.key, "left")
        row_key = coalesce("origin", row_key)
    parent_id = col(entity.parent.key) if entity.parent else lit(None).cast("bigint")
    return df.withColumns(
        {"table_name": lit(entity.table), "row_key": row_key, "parent_id": parent_id}
    )
