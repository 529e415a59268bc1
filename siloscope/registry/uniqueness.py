"""Find requests that violate a unique constraint, with the same result as processing them sequentially.

A request claims values, such as an email, for a row. It is rejected if another row holds one of them at
that point. That depends on whether earlier requests were rejected, forming dependency chains of any length.

Every stored or requested value is represented as a claim::

    at, holder, slot, value   the request id, the row, the column and the assigned value
    until                     the current upper bound on when the row releases the value
    expires                   for the parent slot: when that parent is deleted, cascading to the row
    granted                   true once the claim is accepted; null while it is pending

Each pass resolves, in parallel, every pending request whose outcome no longer depends on another pending
one. That covers all conflict-free requests in the first pass and any number of requests competing for one
value in the second. Only dependency chains remain, which cannot be parallelized in general. From the second
pass on, these are split into connected components that share neither a row nor a value. The earliest block
of each is replayed in order, with components running in parallel. The largest component therefore
determines the number of passes, at one pass per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from siloscope.operators.components import connected_components
from siloscope.operators.ordering import OrderedGroups, descending_key, with_row_number
from siloscope.operators.skew import lookup_join
from siloscope.registry.changes import get_accepted_changes, sets_column, reject_changes
from siloscope.registry.entities import Entity
from siloscope.registry.lifetimes import (
    BEGINNING,
    NEVER,
    get_direct_removals,
    get_rows_with_removed_parent,
)
from siloscope.session import union_all
from siloscope.sources.scratch import materialize

BLOCK_REQUESTS_SETTING = "spark.siloscope.blockRequests"
_DEFAULT_BLOCK_REQUESTS = 100_000

# A row's parent reference is also modelled as a claim, on a value that cannot conflict with any other row.
_PARENT_SLOT = "parent"
_CLAIM_COLUMNS = ("at", "holder", "slot", "value", "until", "expires")


def check_uniqueness(
    changes: DataFrame,
    entity: Entity,
    existing_rows: DataFrame,
    parent_removals: DataFrame | None = None,
) -> DataFrame:
    """Reject changes as 'duplicate' if they set a unique value that another row holds at that point."""
    duplicates = find_rejected_claims(
        _build_claims(changes, entity, existing_rows, parent_removals)
    )
    flags = duplicates.select(
        col("at").alias("request_id"), lit(True).alias("is_duplicate")
    )
    return reject_changes(
        changes.join(flags, "request_id", "left"), "duplicate", col("is_duplicate")
    ).drop("is_duplicate")


def _build_claims(
    changes: DataFrame,
    entity: Entity,
    existing_rows: DataFrame,
    parent_removals: DataFrame | None,
) -> DataFrame:
    key = col(entity.key)

    def build_claim(slot: str, value: Column, expires: Column) -> Column:
        return struct(
            lit(slot).alias("slot"), value.alias("value"), expires.alias("expires")
        )

    value_claims = {
        column: build_claim(column, col(column), lit(NEVER)) for column in entity.unique
    }
    parent_claim = build_claim(_PARENT_SLOT, col("holder"), col("parent_removed_at"))
    claims_by_column = (
        {**value_claims, entity.parent.key: parent_claim}
        if parent_removals is not None
        else value_claims
    )

    new_row_key = concat(lit("new:"), col("request_id").cast("string"))
    requested_claims = (
        get_accepted_changes(changes, "POST", "PATCH")
        .withColumns(
            {
                "at": col("request_id"),
                "holder": coalesce(key.cast("string"), new_row_key),
            }
        )
        .select(
            key,
            "at",
            "holder",
            inline(
                array(
                    *(
                        when(sets_column(name), claim)
                        for name, claim in claims_by_column.items()
                    )
                )
            ),
        )
        .filter(col("slot").isNotNull())
    )

    def build_existing_claims(df: DataFrame, *claims: Column) -> DataFrame:
        granted_rows = df.withColumns(
            {"at": lit(BEGINNING), "holder": key.cast("string"), "granted": lit(True)}
        )
        return granted_rows.select(
            key, "at", "holder", "granted", inline(array(*claims))
        )

    requested_values = requested_claims.select("slot", "value").distinct()
    existing_claims = build_existing_claims(existing_rows, *value_claims.values()).join(
        requested_values, requested_values.columns, "left_semi"
    )
    if parent_removals is not None:
        existing_claims = existing_claims.unionByName(
            build_existing_claims(
                get_rows_with_removed_parent(existing_rows, entity, parent_removals),
                parent_claim,
            )
        )
    claims = existing_claims.unionByName(requested_claims, allowMissingColumns=True)
    return (
        lookup_join(claims, get_direct_removals(changes, entity), entity.key)
        .withColumn("until", coalesce("removed_at", lit(NEVER)))
        .select(*_CLAIM_COLUMNS, "granted")
    )


def find_rejected_claims(claims: DataFrame) -> DataFrame:
    """Return the id (``at``) of each rejected request. A request's claims are granted or rejected atomically."""
    claims = materialize(claims)
    is_pending = col("verdict").isNull()
    rejected_dfs = []
    while True:
        requests = materialize(_evaluate_pending_requests(claims))
        all_resolved = requests.filter(is_pending).isEmpty()
        if rejected_dfs and not all_resolved:
            requests = materialize(_replay_earliest(requests))
            all_resolved = requests.filter(is_pending).isEmpty()
        rejected_dfs.append(requests.filter(~col("verdict")).select("at"))
        if all_resolved:
            return union_all(rejected_dfs)
        claims = _get_next_pass_claims(requests)


def _evaluate_pending_requests(claims: DataFrame) -> DataFrame:
    """Return one row per pending request, with its claims and its ``verdict`` (null if still unresolved).

    Each claim includes its ``rival``: the latest preceding granted claim on the same value.
    """
    at = col("at")
    holder = col("holder")
    granted = col("granted")
    rival = col("rival")
    pending_claims = (
        OrderedGroups.of(_with_release_times(claims), ["slot", "value"], ["at"])
        .before(
            rival=(F.max, when(granted, struct(*_CLAIM_COLUMNS, "surely_until"))),
            contested_until=(F.max, col("contests_until")),
            lowest_holder=(F.min, holder),
            highest_holder=(F.max, holder),
        )
        .rows.filter(granted.isNull())
    )
    is_held = at <= rival["surely_until"]
    has_conflict = is_held & (rival["holder"] != holder)
    is_available = (
        (coalesce("contested_until", at) <= at)
        | (is_held & (rival["holder"] == holder))
        | ((col("lowest_holder") == holder) & (col("highest_holder") == holder))
    )
    verdict = when(bool_or(has_conflict), False).when(
        count_if(is_available) == count("*"), True
    )
    return pending_claims.groupBy("at").agg(
        verdict.alias("verdict"),
        collect_list(struct(*_CLAIM_COLUMNS, rival)).alias("claims"),
    )


def _with_release_times(claims: DataFrame) -> DataFrame:
    """Add lower (``surely_until``) and upper (``until``) bounds on each claim's release time, if granted."""
    at = col("at")
    until = col("until")
    granted = col("granted")
    next_claim = col("following")
    is_repeated = next_claim["value"] == col("value")
    bounded_claims = (
        OrderedGroups.of(claims, ["holder", "slot"], [descending_key(at)])
        .before(
            following=(F.min, struct("at", "value")),
            next_granted_at=(F.min, when(granted, at)),
        )
        .so_far(next_change_at=(F.min, when(~is_repeated, next_claim["at"])))
        .rows.withColumn("until", least(until, "next_granted_at"))
    )
    # A parent's deletion may cascade to the row; it must if the claim is granted and no reparenting can precede it.
    expires = col("expires")
    is_cascade_certain = granted & (expires < least(until, next_claim["at"]))
    cascade_removals = (
        bounded_claims.filter((col("slot") == _PARENT_SLOT) & (expires < until))
        .groupBy("holder")
        .agg(
            F.min(expires).alias("may_go_at"),
            F.min(when(is_cascade_certain, expires)).alias("goes_at"),
        )
    )
    return (
        lookup_join(bounded_claims, cascade_removals, "holder")
        .withColumn("until", least(until, "goes_at"))
        .select(
            *_CLAIM_COLUMNS,
            granted,
            least(until, "next_change_at", "may_go_at").alias("surely_until"),
            least(until, when(is_repeated, next_claim["at"])).alias("contests_until"),
        )
    )


def _get_next_pass_claims(requests: DataFrame) -> DataFrame:
    """Return the claims for the next pass. All other granted claims are already reflected in ``until``."""
    claims = requests.select(inline("claims"), col("verdict").alias("granted"))
    prior_claims = (
        claims.filter(col("rival").isNotNull())
        .select("rival.*")
        .select(*_CLAIM_COLUMNS)
        .distinct()
    )
    return (
        claims.filter(coalesce("granted", lit(True)))
        .select(*_CLAIM_COLUMNS, "granted")
        .unionByName(prior_claims.withColumn("granted", lit(True)))
    )


def _replay_earliest(requests: DataFrame) -> DataFrame:
    """Sequentially resolve the earliest block of requests in each component. No other request can affect them."""

    # Nested so that it is serialized by value and executors do not need this package installed.
    def replay_block(arrow_table):
        import pyarrow

        claims_by_request = {
            row["at"]: row["claims"] for row in arrow_table.to_pylist()
        }
        prior_claims = {}
        for claims in claims_by_request.values():
            for prior_claim in filter(None, (claim["rival"] for claim in claims)):
                prior_claims.setdefault(prior_claim["at"], []).append(prior_claim)
        latest_by_slot = {}
        latest_by_value = {}
        verdicts = {}

        def is_removed(holder, request_id):
            parent_claim = latest_by_slot.get((holder, _PARENT_SLOT))
            return parent_claim is not None and parent_claim["expires"] < min(
                request_id, parent_claim["until"]
            )

        def has_conflict(claim, request_id):
            latest = latest_by_value.get((claim["slot"], claim["value"]))
            if (
                latest is None
                or latest["holder"] == claim["holder"]
                or is_removed(latest["holder"], request_id)
            ):
                return False
            return (
                latest_by_slot[latest["holder"], latest["slot"]] is latest
                and request_id <= latest["until"]
            )

        for request_id in sorted({*claims_by_request, *prior_claims}):
            if request_id in claims_by_request:
                verdicts[request_id] = not any(
                    has_conflict(claim, request_id)
                    for claim in claims_by_request[request_id]
                )
            for claim in (
                claims_by_request[request_id]
                if verdicts.get(request_id)
                else prior_claims.get(request_id, ())
            ):
                if not is_removed(claim["holder"], request_id):
                    latest_by_slot[claim["holder"], claim["slot"]] = latest_by_value[
                        claim["slot"], claim["value"]
                    ] = claim
        return pyarrow.table(
            {"at": list(verdicts), "replayed": list(verdicts.values())}
        )

    block_size = int(
        requests.sparkSession.conf.get(
            BLOCK_REQUESTS_SETTING, str(_DEFAULT_BLOCK_REQUESTS)
        )
    )
    component_requests = materialize(_group_pending_by_component(requests))
    earliest_requests = with_row_number(
        component_requests, ["chain"], ["at"], "place"
    ).filter(col("place") <= block_size)
    # Components are independent, so small ones can share a task.
    num_tasks = max(
        -(-component_requests.count() // block_size),
        requests.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = earliest_requests.select(
        "at", "claims", pmod(xxhash64("chain"), num_tasks).alias("task")
    ).groupBy("task")
    return (
        requests.join(
            blocks.applyInArrow(replay_block, "at BIGINT, replayed BOOLEAN"),
            "at",
            "left",
        )
        .withColumn("verdict", coalesce("verdict", "replayed"))
        .drop("replayed")
    )


def _group_pending_by_component(requests: DataFrame) -> DataFrame:
    """Label requests with their connected component of rows and values (``chain``), dropping resolved components."""
    claims = requests.select(inline("claims"))
    holders = explode(array_compact(array("holder", "rival.holder"))).alias("holder")
    edges = claims.select("slot", "value", holders).select(
        xxhash64("holder"), xxhash64("slot", "value")
    )
    components = connected_components(edges.toDF("row", "value").distinct())
    requests_with_root = lookup_join(
        requests.withColumn("node", xxhash64(col("claims")[0]["holder"])),
        components,
        "node",
    )
    component_requests = requests_with_root.withColumn(
        "chain", coalesce("root", "node")
    )
    pending_components = (
        component_requests.filter(col("verdict").isNull()).select("chain").distinct()
    )
    return lookup_join(
        component_requests, pending_components, "chain", "left_semi"
    ).select("chain", "at", "claims")
