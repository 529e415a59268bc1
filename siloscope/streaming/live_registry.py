"""Point-in-time lookup of device assignments and silo limits at each window end, driven by a request stream.

The store holds a snapshot of companies, silos and devices as of the end of the last closed window, plus the requests
received since. When more windows close, the requests up to their end times are resolved and merged into the snapshot,
so the state does not grow over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from siloscope.functions.times import MICROS_PER_SECOND, period_number
from siloscope.jobs.backlog import Backlog, get_routes
from siloscope.jobs.stored_tables import read_current_table, build_request_log_writes
from siloscope.operators.ordering import Timeline, aggregate_as_of, descending_key
from siloscope.operators.skew import lookup_join
from siloscope.operators.spans import TimeRange
from siloscope.operators.windows import (
    FALLBACK_HUMIDITY_LIMIT,
    FALLBACK_TEMPERATURE_LIMIT,
    WINDOW_KEY,
)
from siloscope.registry.changes import get_accepted_changes
from siloscope.registry.entities import COMPANIES, DEVICES, SILOS
from siloscope.registry.lifetimes import BEGINNING, NEVER, ParentTable
from siloscope.registry.settlement import resolve_requests
from siloscope.sources.scratch import materialize
from siloscope.sources.store import TableStore, TableWrite, replace
from siloscope.sources.tables import InputTables

# The only requests that can affect a window. Requests cannot reference generated ids, so new silos and companies get no devices.
_HTTP_METHODS_BY_ENTITY = {
    COMPANIES: ("DELETE",),
    SILOS: ("PATCH", "DELETE"),
    DEVICES: ("POST",),
}
_ROUTES = [
    route
    for entity, methods in _HTTP_METHODS_BY_ENTITY.items()
    for route in get_routes(entity, methods)
]


def redact_request_bodies(requests: DataFrame) -> DataFrame:
    """Null out unneeded request bodies, which may contain passwords. Keep all rows, as any request advances the clock."""
    return requests.withColumn(
        "body", when(concat_ws(" ", "verb", "entity").isin(_ROUTES), col("body"))
    )
