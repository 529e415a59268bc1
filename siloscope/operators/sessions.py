"""Gap-based sessionization of events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, unix_micros

from siloscope.functions.times import floor_div
from siloscope.operators.ordering import RunningAggregate


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    max_gap_micros: int,
    **aggs: RunningAggregate,
) -> DataFrame:
    """Return one row per key and session, where consecutive events are at most ``max_gap_micros`` apart.

    Each session has ``started_at``, ``ended_at`` and the aggregates in ``aggs``, passed as
    ``name=(F.sum, expr)`` with ``F.sum``, ``F.max`` or ``F.min``.

    Events in a time bucket no wider than the gap always share a session, so they are first pre-aggregated
    map-side to one row per key and bucket. The window function then processes at most one row per bucket
    for each key (1,440 a day for a one-minute gap), regardless of how many events that key has.
    """
    aggs = {
        "started_at": (F.min, col(timestamp_col)),
        "ended_at": (F.max, col(timestamp_col)),
        **aggs,
    }
    buckets = events.groupBy(
        *keys,
        floor_div(unix_micros(timestamp_col), max_gap_micros + 1).alias("stretch"),
    ).agg(*(agg_func(expr).alias(name) for name, (agg_func, expr) in aggs.items()))
    window_spec = Window.partitionBy(*keys).orderBy("stretch")
    gap_micros = unix_micros("started_at") - unix_micros(
        lag("ended_at").over(window_spec)
    )
    return (
        buckets.withColumn("is_break", gap_micros > max_gap_micros)
        .withColumn("session", count_if("is_break").over(window_spec))
        .groupBy(*keys, "session")
        .agg(*(agg_func(col(name)).alias(name) for name, (agg_func, _) in aggs.items()))
        .drop("session")
    )
