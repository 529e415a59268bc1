"""Resolve a table's changes as if they were processed sequentially in request order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from siloscope.operators.skew import lookup_join
from siloscope.registry.changes import (
    get_accepted_changes,
    build_inserted_rows,
    apply_patches,
    parse_changes,
    upsert_devices,
    with_new_ids,
)
from siloscope.registry.entities import COMPANIES, ENTITIES, Entity, get_child_entities
from siloscope.registry.lifetimes import (
    NEVER,
    ParentTable,
    get_cascading_removals,
    check_parents,
    check_removals,
    check_targets,
    get_direct_removals,
)
from siloscope.registry.uniqueness import check_uniqueness
from siloscope.session import run_concurrently
from siloscope.sources.scratch import materialize


@dataclass(frozen=True)
class IdRange:
    """Offsets for ID generation: request ``first_request_id`` maps to ID ``highest_id + 1``."""

    highest_id: int
    first_request_id: int


@dataclass(frozen=True)
class ResolvedChanges:
    """Accepted and rejected ``changes`` to one table, with the ``removals`` of its existing rows, if applicable."""

    entity: Entity
    verbs: Sequence[str]
    changes: DataFrame
    removals: DataFrame | None
    parents: ParentTable | None

    @property
    def new_rows(self) -> DataFrame:
        """The inserted rows, excluding those whose parent is removed by a later request."""
        retained_changes = (
            self.changes.filter(col("parent_removed_at") == NEVER)
            if self.parents
            else self.changes
        )
        return build_inserted_rows(retained_changes, self.entity)

    @property
    def altered_keys(self) -> DataFrame:
        """The distinct keys of existing rows that are patched or removed."""
        patched = get_accepted_changes(self.changes, "PATCH").select(self.entity.key)
        return (
            patched
            if self.removals is None
            else patched.union(self.removals.select(self.entity.key))
        ).distinct()

    def apply_to(self, target: DataFrame) -> DataFrame:
        """Apply the resolved deletes, updates and inserts to ``target``."""
        entity = self.entity
        if self.removals is not None:
            target = target.join(self.removals, entity.key, "left_anti")
        if "PATCH" in self.verbs:
            target = apply_patches(target, self.changes, entity)
        if "POST" in self.verbs and entity.has_generated_key:
            target = entity.shape(target).unionByName(self.new_rows)
        elif "POST" in self.verbs:
            target = upsert_devices(target, self.changes)
        if entity.outlives_parent and self.parents.removals is not None:
            key = entity.parent.key
            parent_id_or_null = when(col("removed_at").isNull(), col(key))
            target = lookup_join(target, self.parents.removals, key).withColumn(
                key, parent_id_or_null
            )
        return entity.shape(target)


def resolve_requests(
    requests: DataFrame,
    entity: Entity,
    verbs: Sequence[str],
    target: DataFrame,
    parents: ParentTable | None = None,
    id_range: IdRange | None = None,
) -> ResolvedChanges:
    """Resolve the requests matching ``entity`` and ``verbs`` against the existing rows in ``target``.

    Each check depends on the previous one. Target and foreign key checks determine which requests can claim
    unique values, and uniqueness determines which parent reassignments apply. Those determine when rows are
    removed, and therefore which requests refer to an already removed row. Requests can only reference
    existing rows, because clients cannot know the IDs generated in this batch.
    """
    changes = parse_changes(requests, entity, verbs)
    if set(verbs) != {"POST"}:
        changes = check_targets(changes, entity, target)
    if parents is not None:
        changes = check_parents(changes, entity, parents)

    parent_removals = (
        None if parents is None or entity.outlives_parent else parents.removals
    )
    removes_rows = "DELETE" in verbs or parent_removals is not None
    if entity.unique or removes_rows:
        changes = materialize(changes)
    if entity.unique:
        changes = check_uniqueness(changes, entity, target, parent_removals)

    removals = None
    if removes_rows:
        is_direct = parent_removals is None
        removals = (
            get_direct_removals(changes, entity)
            if is_direct
            else get_cascading_removals(target, changes, entity, parent_removals)
        )
        removals = materialize(removals)
        changes = check_removals(changes, entity, removals)
    if id_range is not None:
        changes = with_new_ids(
            changes, entity, id_range.highest_id, id_range.first_request_id
        )
    row_key = when(col("reason").isNull(), col(entity.key).cast("string"))
    return ResolvedChanges(
        entity,
        verbs,
        materialize(changes.withColumn("row_key", row_key)),
        removals,
        parents,
    )


def resolve_all_requests(
    requests: DataFrame,
    tables: Mapping[Entity, DataFrame],
    id_ranges: Mapping[Entity, IdRange],
) -> list[ResolvedChanges]:
    """Resolve requests for all six tables, concurrently where dependencies allow.

    A table needs only the removals from its parent's result. Companies have no parent, so their removals
    can be computed up front; only the child tables of silos must wait for their parent to be resolved.
    """
    spark = requests.sparkSession

    def resolve_subtree(
        entity: Entity, parent_removals: DataFrame
    ) -> list[ResolvedChanges]:
        parents = ParentTable(tables[entity.parent], parent_removals)
        resolved = resolve_requests(
            requests,
            entity,
            entity.verbs,
            tables[entity],
            parents,
            id_ranges.get(entity),
        )
        child_results = run_concurrently(
            spark,
            lambda child: resolve_subtree(child, resolved.removals),
            get_child_entities(entity),
        )
        return [resolved, *chain.from_iterable(child_results)]

    def resolve_branch(entity: Entity) -> list[ResolvedChanges]:
        if entity is COMPANIES:
            return [
                resolve_requests(
                    requests,
                    entity,
                    entity.verbs,
                    tables[entity],
                    None,
                    id_ranges[entity],
                )
            ]
        return resolve_subtree(entity, company_removals)

    deletes = check_targets(
        parse_changes(requests, COMPANIES, ["DELETE"]), COMPANIES, tables[COMPANIES]
    )
    company_removals = materialize(get_direct_removals(deletes, COMPANIES))
    return list(
        chain.from_iterable(
            run_concurrently(
                spark, resolve_branch, [COMPANIES, *get_child_entities(COMPANIES)]
            )
        )
    )


def outcomes(changes: DataFrame) -> DataFrame:
    """Return each resolved request's ``status`` and, if it is 'applied', the affected row's key as a string."""
    status = coalesce("reason", lit("applied")).alias("status")
    return changes.select("request_id", "verb", "entity", status, "row_key")


def get_unroutable_requests(requests: DataFrame) -> DataFrame:
    """Return write requests with an unknown entity or unsupported verb, rejected as 'no_route'."""
    is_supported = lit(False)
    for entity in ENTITIES:
        is_supported |= (col("entity") == entity.name) & col("verb").isin(*entity.verbs)
    is_write = col("verb").isin("POST", "PATCH", "DELETE")
    rejection_columns = {
        "reason": lit("no_route"),
        "problems": lit(""),
        "row_key": lit(None).cast("string"),
    }
    return requests.filter(is_write & ~is_supported).withColumns(rejection_columns)
