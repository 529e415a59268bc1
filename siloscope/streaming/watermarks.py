"""Arrival-time watermarks for services that close windows or evict state.

Spark's built-in watermark tracks the maximum event time and silently drops late rows. This watermark tracks arrival
time, so a device with clock skew cannot advance it. It is committed with each batch, so a service can identify late
rows and route them to a side output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

from siloscope.functions.times import MICROS_PER_SECOND
from siloscope.operators.readings import delay_seconds
from siloscope.operators.spans import TimeRange
from siloscope.sources.files import HadoopFileSystem
from siloscope.sources.store import TableStore

# The first second of the year 9000.
_END_OF_STREAM_EPOCH_S = 221_845_392_000


def arrives_within(
    arrival_column: str, tolerance_seconds: int, inclusive: bool = True
) -> Column:
    """Check that event time is within the tolerance of arrival time, in either direction. Other rows must go to a side output."""
    abs_delay = F.abs(delay_seconds(arrival_column))
    return (
        abs_delay <= tolerance_seconds if inclusive else abs_delay < tolerance_seconds
    )


@dataclass(frozen=True)
class Watermark:
    """The minimum ``epoch_s`` an on-time row can have, ``before`` and ``after`` a batch; initially None."""

    before: int | None
    after: int | None
    clock: int | None

    @classmethod
    def of(
        cls,
        store: TableStore,
        arrival_times: DataFrame,
        ticks: DataFrame,
        allowed_delay_seconds: int,
    ) -> Watermark:
        """Advance the committed clock using a batch's ``arrival_times`` (a single timestamp column) and clock ``ticks``."""
        progress = store.progress
        clock = TimeRange.of(arrival_times.toDF("at").union(ticks), "at").advance(
            progress.get("clock")
        )
        before = progress.get("watermark_s")
        if clock is None or progress.get("clock_is_held"):
            return cls(before, before, clock)
        after = -(-clock // MICROS_PER_SECOND) - allowed_delay_seconds
        return cls(before, after if before is None else max(before, after), clock)

    @property
    def progress(self) -> dict[str, int | None]:
        return {"clock": self.clock, "watermark_s": self.after}


def stream_clock_ticks(store: TableStore) -> DataFrame:
    """Return a stream of the timestamps published by ``advance_clock``."""
    HadoopFileSystem(store.spark, store.root).make_folder(_clock_folder(store))
    ticks = store.spark.readStream.schema("epoch_s BIGINT").json(_clock_folder(store))
    return ticks.select(timestamp_seconds("epoch_s").alias("at"))


def advance_clock(store: TableStore, epoch_s: int | None) -> None:
    """Signal to the store's service that all data up to ``epoch_s`` has arrived, even if its source is idle."""
    tick = json.dumps({"epoch_s": epoch_s})
    HadoopFileSystem(store.spark, store.root).publish_text(
        _clock_folder(store), f"{uuid.uuid4().hex}.json", tick
    )


def end_stream(store: TableStore) -> None:
    """Close every window in the service's next batch. Rows that arrive afterwards are treated as late."""
    advance_clock(store, _END_OF_STREAM_EPOCH_S)


@contextmanager
def holding_clock(store: TableStore) -> Iterator[None]:
    """Pause the watermark to process a backlog in any order and batch size without closing windows or evicting state.

    The watermark catches up in the first batch after the block. If the block raises, it stays paused for the retry.
    """
    store.commit(progress={"clock_is_held": True})
    yield
    store.commit(progress={"clock_is_held": False})
    advance_clock(store, None)


def _clock_folder(store: TableStore) -> str:
    return f"{store.root}/clock"
