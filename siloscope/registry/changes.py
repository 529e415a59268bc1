"""Parse write requests into typed change records for one table and apply the accepted changes.

A change record holds the request metadata, the target row's key, a typed column for each of the entity's
request fields, and ``given``, which lists the columns it sets to distinguish an omitted field from an
explicit null. Its ``reason`` is null unless the change is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    nvl2,
    rint,
    struct,
    when,
)

from siloscope.functions.times import parse_iso_time
from siloscope.registry.entities import DEVICES, Entity, RequestField
from siloscope.registry.validation import with_validation_errors
from siloscope.session import built_once

# In priority order: if several reasons apply, the first is reported.
REJECTION_REASONS = ("no_route", "invalid", "not_found", "no_parent", "duplicate")

REQUEST_METADATA_COLUMNS = (
    "request_id",
    "requested_at",
    "verb",
    "entity",
    "target_key",
)


def parse_canonical_id(raw_id: Column) -> Column:
    """Parse a path ID in canonical decimal form; return null for '007', ' 7', '+7' or '7.0'."""
    parsed_id = raw_id.try_cast("bigint")
    return when(parsed_id.cast("string") == raw_id, parsed_id)


def parse_changes(
    requests: DataFrame, entity: Entity, verbs: Sequence[str]
) -> DataFrame:
    """Validate the requests matching ``entity`` and ``verbs`` and parse them into typed change records."""
    entity_requests = requests.filter(
        (col("entity") == entity.name) & col("verb").isin(*verbs)
    )
    return with_validation_errors(entity_requests).select(
        *REQUEST_METADATA_COLUMNS, "problems", *_change_columns(entity)
    )


@built_once
def _change_columns(entity: Entity) -> tuple[Column, ...]:
    verb = col("verb")
    body_fields = col("members")
    is_insert = (verb == "POST") & lit(entity.has_generated_key)
    is_valid = col("is_valid")

    values = {entity.key: when(verb != "POST", parse_canonical_id(col("target_key")))}
    provided_columns = []
    for field in entity.members:
        value = body_fields[field.name]
        is_provided = value.isNotNull()
        if entity.is_parent_member(field):
            # Only inserts require a foreign key. Otherwise, null and 0 leave it unchanged.
            is_provided = is_insert | (value.try_cast("double") != 0)
        values[field.column] = when(
            is_valid & is_provided, _cast_field(value, entity, field)
        )
        provided_columns.append(when(is_provided & (verb != "DELETE"), field.column))

    return (
        when(~is_valid, "invalid").alias("reason"),
        array_compact(array(*provided_columns)).alias("given"),
        *(value.alias(column) for column, value in values.items()),
    )


def _cast_field(value: Column, entity: Entity, field: RequestField) -> Column:
    if field.kind == "time":
        return parse_iso_time(value.try_cast("string"))
    if entity.is_parent_member(field):
        return when(
            value.try_cast("double") == rint(value.try_cast("double")),
            value.try_cast("bigint"),
        )
    return value.try_cast(entity.columns[field.column])


def sets_column(column: str) -> Column:
    """Return whether a change sets ``column``, including to null."""
    return array_contains("given", column)


def reject_changes(changes: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Reject changes matching ``condition`` with ``reason``, keeping any existing higher-priority reason."""
    current_reason = col("reason")
    has_priority = current_reason.isin(
        *REJECTION_REASONS[: REJECTION_REASONS.index(reason)]
    )
    return changes.withColumn(
        "reason",
        when(has_priority, current_reason)
        .when(condition, reason)
        .otherwise(current_reason),
    )


def get_accepted_changes(changes: DataFrame, *verbs: str) -> DataFrame:
    """Return the changes matching ``verbs`` that have passed all checks so far."""
    return changes.filter(col("reason").isNull() & col("verb").isin(*verbs))


def refused(changes: DataFrame) -> DataFrame:
    """Return rejected requests for quarantine. Bodies are omitted because they may contain passwords."""
    return changes.filter(col("reason").isNotNull()).select(
        *REQUEST_METADATA_COLUMNS, "reason", "problems"
    )


def with_new_ids(
    changes: DataFrame, entity: Entity, highest_id: int, first_request_id: int
) -> DataFrame:
    """Assign each accepted insert an ID greater than ``highest_id``.

    IDs are derived from the request ID, so assignment needs no shuffle and is deterministic across task retries.
    """
    is_insert = (col("verb") == "POST") & col("reason").isNull()
    new_id = col("request_id") - first_request_id + (highest_id + 1)
    return changes.withColumn(
        entity.key, when(is_insert, new_id).otherwise(col(entity.key))
    )


def build_inserted_rows(changes: DataFrame, entity: Entity) -> DataFrame:
    """Build rows from accepted POSTs, using defaults for missing fields and the request time for audit timestamps."""
    defaults = {
        f.column: coalesce(f.column, lit(f.default))
        for f in entity.members
        if f.default is not None
    }
    timestamps = dict.fromkeys(("created_at", "updated_at"), col("requested_at"))
    return entity.shape(
        get_accepted_changes(changes, "POST").withColumns({**defaults, **timestamps})
    )


def apply_patches(target: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Apply accepted PATCHes to ``target``. Each column takes the latest value provided, including an explicit null."""
    return entity.shape(
        _merge_changes(target, get_accepted_changes(changes, "PATCH"), entity, "left")
    )


def upsert_devices(devices: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert accepted POSTs into ``devices`` by device ID. New devices start offline."""
    defaults = {
        "is_online": coalesce("is_online", lit(False)),
        "created_at": coalesce("created_at", "first_at"),
    }
    return DEVICES.shape(
        _merge_changes(
            devices, get_accepted_changes(changes, "POST"), DEVICES, "full"
        ).withColumns(defaults)
    )


def _merge_changes(
    target: DataFrame, changes: DataFrame, entity: Entity, how: str
) -> DataFrame:
    """Merge one aggregated change per key into ``target``. Map-side aggregation avoids ordering a hot key's changes."""
    aggregations, updates = _build_merge_expressions(entity)
    return (
        entity.shape(target)
        .join(changes.groupBy(entity.key).agg(*aggregations), entity.key, how)
        .withColumns(updates)
    )


@built_once
def _build_merge_expressions(entity: Entity) -> tuple[list[Column], dict[str, Column]]:
    aggregations = [
        min_by("requested_at", "request_id").alias("first_at"),
        max_by("requested_at", "request_id").alias("last_at"),
    ]
    updates = (
        {"updated_at": coalesce("last_at", "updated_at")}
        if "updated_at" in entity.columns
        else {}
    )
    for name in (
        field.column for field in entity.members if field.column != entity.key
    ):
        aggregations.append(
            F.max(when(sets_column(name), struct("request_id", name))).alias(
                f"last_{name}"
            )
        )
        updates[name] = nvl2(f"last_{name}", f"last_{name}.{name}", name)
    return aggregations, updates
