"""State that request jobs persist between runs: request cursors and high-water marks for allocated ids."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when

from siloscope.registry.changes import REQUEST_METADATA_COLUMNS
from siloscope.registry.entities import ENTITIES, Entity
from siloscope.registry.settlement import IdRange
from siloscope.session import union_all
from siloscope.sources.store import TableStore, TableWrite, append

# Fallback route for write requests with an unknown entity or a verb that the entity does not support.
UNROUTABLE = "unroutable"


def get_routes(entity: Entity, verbs: Iterable[str]) -> list[str]:
    """Return one ``<verb> <entity>`` route name per verb."""
    return [f"{verb} {entity.name}" for verb in verbs]


ALL_ROUTES = tuple(
    route for entity in ENTITIES for route in get_routes(entity, entity.verbs)
)


@dataclass(frozen=True)
class Backlog:
    """The pending requests for a set of routes, and their id range.

    A store holds one cursor per route, so overlapping jobs never apply a request twice. A request that arrives
    after a higher id on its route has been processed can no longer be applied in order, and is ``stale``.
    """

    requests: DataFrame
    first_id: int | None
    last_id: int | None
    cursors: dict[str, int | None]
    stale: DataFrame | None

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        store: TableStore,
        routes: Sequence[str],
        action: str = "applied",
    ) -> Backlog:
        """Build the backlog for ``routes``. Jobs that only inspect requests pass another ``action`` for separate cursors."""
        requested_route = concat_ws(" ", "verb", "entity")
        is_write = col("verb").isin("POST", "PATCH", "DELETE")
        route = when(requested_route.isin(*ALL_ROUTES), requested_route).when(
            is_write, UNROUTABLE
        )
        cursors = {
            key: store.progress.get(key)
            for key in (f"last {action} {name}" for name in routes)
        }
        last_processed_id = lit(None).cast("bigint")
        for name, cursor in zip(routes, cursors.values(), strict=True):
            last_processed_id = (
                last_processed_id
                if cursor is None
                else when(route == name, cursor).otherwise(last_processed_id)
            )

        routed_df = requests.filter(route.isin(*routes))
        is_new = coalesce(col("request_id") > last_processed_id, lit(True))
        new_id = when(is_new, col("request_id"))
        first_id, last_id, old_count = routed_df.agg(
            F.min(new_id), F.max(new_id), count_if(~is_new)
        ).first()
        stale_df = routed_df.filter(~is_new).select(*REQUEST_METADATA_COLUMNS)
        for table in (
            {"outcomes", "stale_requests"}.intersection(store.tables)
            if old_count
            else ()
        ):
            stale_df = stale_df.join(store.read(table), "request_id", "left_anti")
        return cls(
            routed_df.filter(is_new),
            first_id,
            last_id,
            cursors,
            stale_df if old_count and not stale_df.isEmpty() else None,
        )

    @property
    def id_span(self) -> int:
        return 0 if self.last_id is None else self.last_id - self.first_id + 1

    @property
    def progress(self) -> dict[str, int | None]:
        def get_max_id(*ids: int | None) -> int | None:
            return max(
                (request_id for request_id in ids if request_id is not None),
                default=None,
            )

        return {
            key: get_max_id(cursor, self.last_id)
            for key, cursor in self.cursors.items()
        }

    @property
    def stale_writes(self) -> list[TableWrite]:
        return [] if self.stale is None else [append("stale_requests", self.stale)]

    def is_done_in(self, store: TableStore) -> bool:
        """Return True if there is nothing to do. A first run still writes its tables, even with no requests."""
        return (
            self.last_id is None
            and self.stale is None
            and self.cursors.keys() <= store.progress.keys()
        )


def reserve_ids(
    store: TableStore,
    backlog: Backlog,
    id_sources: dict[Entity, Sequence[DataFrame]],
    ids_per_request: int = 1,
) -> tuple[dict[Entity, IdRange], dict[str, int]]:
    """Return id ranges above the maximum ids in ``id_sources``, and the progress entries that reserve them.

    As with a database sequence, the ids of deleted rows are never reused. The tables are scanned only on the
    first run, since the store persists the high-water marks.
    """
    progress_keys = {entity: f"highest {entity.key}" for entity in id_sources}
    id_dfs = [
        df.select(lit(progress_keys[entity]).alias("mark"), col(entity.key).alias("id"))
        for entity, sources in id_sources.items()
        if progress_keys[entity] not in store.progress
        for df in sources
    ]
    progress = store.progress | (
        dict(union_all(id_dfs).groupBy("mark").max("id").collect()) if id_dfs else {}
    )
    max_ids = {
        entity: max(progress.get(key) or 0, 0) for entity, key in progress_keys.items()
    }
    ranges = {
        entity: IdRange(max_ids[entity], backlog.first_id or 0) for entity in id_sources
    }
    return ranges, {
        key: max_ids[entity] + ids_per_request * backlog.id_span
        for entity, key in progress_keys.items()
    }
