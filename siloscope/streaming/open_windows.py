"""Buffered readings for open windows, stored in a table with one partition per window.

Each reading is written once and read once, when its window closes; the whole partition is then dropped. Joins and
aggregations are deferred until then, so a window is evaluated against the registry as of its close.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from siloscope.functions.times import floor_div
from siloscope.jobs.layout import repartition_for_write
from siloscope.operators.history import ENTRY_COLUMNS
from siloscope.sources.store import TableStore, TableWrite, replace_partitions

OPEN_READINGS = "open_readings"


@dataclass(frozen=True)
class WindowCloseResult:
    """All ``entries`` of the windows closed by a batch, plus the write and progress that persist the open windows."""

    entries: DataFrame
    write: TableWrite
    progress: dict[str, int | None]


def is_window_open(store: TableStore) -> Column:
    """Return a predicate for rows whose ``epoch_s`` falls in a window that is still open."""
    open_from_s = store.progress.get("open_from_s")
    return lit(True) if open_from_s is None else col("epoch_s") >= open_from_s


def close_windows(
    store: TableStore, entries: DataFrame, watermark_s: int | None, window_seconds: int
) -> WindowCloseResult:
    """Add ``entries``, whose windows must be open, and close every window that ends at or before ``watermark_s``."""
    cutoffs = [
        cutoff_s
        for cutoff_s in (watermark_s, store.progress.get("open_from_s"))
        if cutoff_s is not None
    ]
    first_open_window = max(cutoffs) // window_seconds if cutoffs else None
    windowed = entries.select(
        *ENTRY_COLUMNS, floor_div(col("epoch_s"), window_seconds).alias("window_no")
    )
    is_closed = col("window_no") < first_open_window if cutoffs else lit(False)
    closed_partitions = {
        window_no
        for window_no in store.partitions(OPEN_READINGS)
        if cutoffs and window_no < first_open_window
    }
    closed_entries = (
        windowed.filter(is_closed).union(store.read(OPEN_READINGS, closed_partitions))
        if closed_partitions
        else windowed.filter(is_closed)
    )
    open_entries = repartition_for_write(
        windowed.filter(~is_closed), "window_no", "device_id"
    )
    return WindowCloseResult(
        closed_entries.drop("window_no"),
        replace_partitions(OPEN_READINGS, open_entries, "window_no", closed_partitions),
        {"open_from_s": first_open_window * window_seconds if cutoffs else None},
    )
