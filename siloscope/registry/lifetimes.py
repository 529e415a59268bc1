"""Compute when existing rows are removed, using request IDs as a logical clock.

With ``removed_at`` known for each removed row, a point-in-time existence check is a join and a comparison,
so requests can be resolved in a batch rather than sequentially. A row exists up to and including the
request that removes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from siloscope.operators.ordering import OrderedGroups, descending_key
from siloscope.operators.skew import lookup_join
from siloscope.registry.changes import get_accepted_changes, sets_column, reject_changes
from siloscope.registry.entities import Entity

BEGINNING = -(2**63)
NEVER = 2**63 - 1


@dataclass(frozen=True)
class ParentTable:
    """The parent table's existing rows and any removals from the same batch of requests."""

    rows: DataFrame
    removals: DataFrame | None = None


def check_targets(changes: DataFrame, entity: Entity, target: DataFrame) -> DataFrame:
    """Reject PATCH and DELETE changes whose key is not in ``target``."""
    joined = lookup_join(
        changes, target.select(entity.key, lit(True).alias("is_stored")), entity.key
    )
    return reject_changes(
        joined, "not_found", (col("verb") != "POST") & col("is_stored").isNull()
    ).drop("is_stored")


def check_removals(
    changes: DataFrame, entity: Entity, removals: DataFrame
) -> DataFrame:
    """Reject changes to rows removed by an earlier request."""
    is_removed = col("request_id") > col("removed_at")
    return reject_changes(
        lookup_join(changes, removals, entity.key), "not_found", is_removed
    ).drop("removed_at")


def check_parents(
    changes: DataFrame, entity: Entity, parents: ParentTable
) -> DataFrame:
    """Reject changes whose foreign key has no parent row at request time, and add ``parent_removed_at``."""
    key = entity.parent.key
    parent_lookup = parents.rows.select(key)
    removed_at = lit(NEVER)
    if parents.removals is not None:
        parent_lookup = parent_lookup.join(parents.removals, key, "left")
        removed_at = coalesce("removed_at", removed_at)
    joined = lookup_join(
        changes, parent_lookup.select(key, removed_at.alias("parent_removed_at")), key
    )
    parent_exists = coalesce(col("request_id") <= col("parent_removed_at"), lit(False))
    return reject_changes(joined, "no_parent", sets_column(key) & ~parent_exists)


def get_direct_removals(changes: DataFrame, entity: Entity) -> DataFrame:
    """Return the earliest accepted DELETE for each key. Run ``check_targets`` on ``changes`` first."""
    return (
        get_accepted_changes(changes, "DELETE")
        .groupBy(entity.key)
        .agg(F.min("request_id").alias("removed_at"))
    )


def get_rows_with_removed_parent(
    target: DataFrame, entity: Entity, parent_removals: DataFrame
) -> DataFrame:
    """Return the key and ``parent_removed_at`` of each existing row whose parent is removed in this batch."""
    parents = parent_removals.withColumnRenamed("removed_at", "parent_removed_at")
    return lookup_join(target, parents, entity.parent.key, "inner").select(
        entity.key, "parent_removed_at"
    )


def get_cascading_removals(
    target: DataFrame, changes: DataFrame, entity: Entity, parent_removals: DataFrame
) -> DataFrame:
    """Return each row's earliest removal, by a direct DELETE or a cascading delete from its parent at the time.

    Each of a row's successive parent assignments is checked independently. A reassignment after the row's
    removal cannot affect the result, since it could only produce a later ``removed_at``.
    """
    reassignments = get_accepted_changes(changes, "PATCH").filter(
        sets_column(entity.parent.key)
    )
    assignments = reassignments.select(
        entity.key, "parent_removed_at", col("request_id").alias("since")
    ).unionByName(
        get_rows_with_removed_parent(target, entity, parent_removals).withColumn(
            "since", lit(BEGINNING)
        )
    )
    cascaded_removals = (
        OrderedGroups.of(assignments, [entity.key], [descending_key("since")])
        .before(left_at=(F.min, col("since")))
        .rows.filter(col("parent_removed_at") < coalesce("left_at", lit(NEVER)))
        .select(entity.key, col("parent_removed_at").alias("removed_at"))
    )
    all_removals = cascaded_removals.unionByName(get_direct_removals(changes, entity))
    return all_removals.groupBy(entity.key).agg(F.min("removed_at").alias("removed_at"))
