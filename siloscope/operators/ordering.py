"""Skew-tolerant ordered operations within groups: running totals, ranks, as-of joins and sorted lists.

A window partitioned by a key sorts that key's rows in one task, and one device or silo may hold a third
of the table. ``OrderedGroups`` range-partitions large groups into slices at sampled boundaries, runs the
window within each slice, and then merges in the aggregates of the preceding slices. Sampling only affects
partitioning; results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    unix_micros,
    when,
    xxhash64,
)

from siloscope.operators.projection import compute_once
from siloscope.sources.scratch import materialize

SLICE_ROWS_SETTING = "spark.siloscope.sliceRows"
_DEFAULT_SLICE_ROWS = 5_000

# Inputs that fit in this many slices are too small to be worth sampling.
_MIN_SLICES = 32

# Minimum number of sampled boundaries for a group to be treated as a hot key and split.
_HOT_KEY_BOUNDARIES = 4

# Cap the row count and byte size of the broadcast boundaries, regardless of the input.
MAX_CUTS = 131_072
BOUNDARY_PREFIX_LENGTH = 64

RunningAggregate = tuple[Callable[[Column], Column], Column]


def _null_safe_add(earlier: Column, later: Column) -> Column:
    return coalesce(earlier + later, earlier, later)


# Aggregates supported across slices, mapped to the function that merges two partial results.
_MERGE_FUNCTIONS = {F.sum: _null_safe_add, F.max: greatest, F.min: least}


def descending_key(integer: Column | str) -> Column:
    """Return a sort key that reverses the order of ``integer``. Unlike negation, it cannot overflow."""
    return bitwise_not(integer)


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a sort key that orders timestamps from newest to oldest."""
    return descending_key(unix_micros(timestamp))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key in ascending order, with a ``_slice`` column that is null for unsplit groups."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_cut: bool
    has_windows: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedGroups:
        """Group ``rows`` and split hot keys. The input is scanned several times, so it should be cheap or materialized.

        ``order`` must be unique within a group, since rows with equal sort keys share a slice.
        """
        rows_per_slice = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS))
        )
        row_count = rows.count()
        unsplit = cls(
            rows.withColumn("_slice", lit(None).cast("int")), keys, order, False
        )
        if row_count <= _MIN_SLICES * rows_per_slice:
            return unsplit

        expected_boundaries = min(row_count / rows_per_slice, MAX_CUTS / 2)
        sample_limit = min(int(2 * expected_boundaries) + 16, MAX_CUTS)
        group_hash = xxhash64(*keys)
        sort_key = _truncate_sort_key(rows, order)
        sample_score = xxhash64(*keys, *order) / 2.0**64 + 0.5
        boundaries = materialize(
            rows.select(
                group_hash.alias("_group"),
                sort_key.alias("_cut"),
                sample_score.alias("_draw"),
            )
            .filter(col("_draw") < expected_boundaries / row_count)
            .orderBy("_draw", "_group", "_cut")
            .limit(sample_limit)
            .groupBy("_group")
            .agg(sort_array(collect_list("_cut")).alias("_cuts"))
            .filter(size("_cuts") >= _HOT_KEY_BOUNDARIES)
        )
        max_boundary_count = boundaries.agg(F.max(size("_cuts"))).first()[0]
        if max_boundary_count is None:
            return unsplit
        sliced = rows.withColumn("_group", group_hash).join(
            broadcast(boundaries), "_group", "left"
        )

        # Binary search for each row's slice index: the number of boundaries at or before its sort key.
        sliced = sliced.withColumn("_slice", when(col("_cuts").isNotNull(), 0))
        for bit in reversed(range(max_boundary_count.bit_length())):
            candidate_slice = col("_slice") + (1 << bit)
            reaches_boundary = get("_cuts", candidate_slice - 1) <= sort_key
            sliced = sliced.withColumn(
                "_slice",
                when(reaches_boundary, candidate_slice).otherwise(col("_slice")),
            )
        return cls(
            compute_once(sliced.drop("_group", "_cuts"), _slice=col("_slice")),
            keys,
            order,
            True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def so_far(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregates that include the current row, given as ``name=(F.max, value)``."""
        return self._running(columns, Window.currentRow)

    def before(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add running aggregates over the preceding rows only; null on a group's first row."""
        return self._running(columns, -1)

    def _running(
        self, columns: dict[str, RunningAggregate], frame_end: int
    ) -> OrderedGroups:
        # A sliced aggregation scans its input twice, so materialize it to avoid recomputing the previous window.
        sliced = (
            materialize(self.sliced)
            if self.is_cut and self.has_windows
            else self.sliced
        )
        slice_window = (
            Window.partitionBy(*self.keys, "_slice")
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        result = sliced.withColumns(
            {
                name: aggregate(value).over(slice_window)
                for name, (aggregate, value) in columns.items()
            }
        )
        if not self.is_cut:
            return replace(self, sliced=result)

        slice_key = struct(*self.keys, "_slice").alias("_piece")
        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_cols = [
            agg(col(name)).over(prefix_window).alias(name)
            for name, (agg, _) in columns.items()
        ]
        prefix_aggregates = materialize(
            sliced.filter(col("_slice").isNotNull())
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    aggregate(value).alias(name)
                    for name, (aggregate, value) in columns.items()
                )
            )
            .select(slice_key, struct(*prefix_cols).alias("_carry"))
        )
        merged_cols = {
            name: _MERGE_FUNCTIONS[aggregate](col("_carry")[name], col(name))
            for name, (aggregate, _) in columns.items()
        }
        result = result.select("*", slice_key).join(prefix_aggregates, "_piece", "left")
        return replace(
            self,
            sliced=result.withColumns(merged_cols).drop("_piece", "_carry"),
            has_windows=True,
        )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number each group's rows from 1 in ascending ``order``. Null keys form their own group."""
    return OrderedGroups.of(rows, keys, order).so_far(**{name: (F.sum, lit(1))}).rows


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their rank.

    Each map task keeps only its first ``limit`` rows per group before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), so hot keys shuffle few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= limit)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by the timestamp or sequence number ``at``, with the integer column ``serial`` as tiebreaker."""

    rows: DataFrame
    at: Column | str
    serial: Column | str


def aggregate_as_of(
    probes: Timeline,
    events: Timeline,
    keys: Sequence[str],
    *,
    inclusive: bool = True,
    **columns: RunningAggregate,
) -> DataFrame:
    """For each probe row, aggregate the earlier events with the same key, avoiding a range join.

    Events at exactly the probe's time are included if ``inclusive``. Null keys never match.
    """
    event_cols = [value.alias(f"_event_{name}") for name, (_, value) in columns.items()]

    def project_timeline(
        timeline: Timeline, tie_order: int, *extra_cols: Column
    ) -> DataFrame:
        sort_cols = (
            _to_column(timeline.at).alias("_at"),
            lit(tie_order).alias("_turn"),
        )
        return timeline.rows.select(
            *keys, *sort_cols, _to_column(timeline.serial).alias("_serial"), *extra_cols
        )

    probe_cols = [name for name in probes.rows.columns if name not in keys]
    merged = project_timeline(
        probes, 0, struct(*probe_cols).alias("_probe")
    ).unionByName(
        project_timeline(events, -1 if inclusive else 1, *event_cols).dropna(
            subset=list(keys)
        ),
        allowMissingColumns=True,
    )
    running_aggs = {
        name: (aggregate, col(f"_event_{name}"))
        for name, (aggregate, _) in columns.items()
    }
    aggregated = (
        OrderedGroups.of(merged, keys, ["_at", "_turn", "_serial"])
        .so_far(**running_aggs)
        .rows
    )
    return aggregated.filter(col("_turn") == 0).select(*keys, "_probe.*", *columns)


def collect_sorted_lists(
    rows: DataFrame, key: str, order: str, item: Column, name: str
) -> DataFrame:
    """Collect ``item`` into one sorted array per key, for outputs that must be a single list.

    ``item`` must sort consistently with ``order``. Slices are collected and sorted in parallel, so the
    task that writes the list only has to concatenate them.
    """
    return (
        OrderedGroups.of(rows.filter(col(key).isNotNull()), [key], [order])
        .sliced.groupBy(key, "_slice")
        .agg(sort_array(collect_list(item)).alias("items"))
        .groupBy(key)
        .agg(
            flatten(sort_array(collect_list(struct("_slice", "items")))["items"]).alias(
                name
            )
        )
    )


def collect_paginated_lists(
    rows: DataFrame, key: str, order: str, item: Column, page_size: int
) -> DataFrame:
    """Collect sorted ``items`` per key and 1-based ``page_no``, so that no task holds an entire list."""
    items = rows.filter(col(key).isNotNull()).select(key, order, item.alias("item"))
    numbered = with_row_number(items, [key], [order], "place")
    page_no = expr(f"(place - 1) DIV {page_size} + 1").alias("page_no")
    return numbered.groupBy(key, page_no).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _truncate_sort_key(rows: DataFrame, order: Sequence[Column | str]) -> Column:
    """Return the sort key as a bounded-size struct. Long strings are truncated and the fields after them are null."""
    fields, is_complete = [], lit(True)
    for field, (_, dtype) in zip(
        map(_to_column, order), rows.select(*order).dtypes, strict=True
    ):
        fields.append(
            when(
                is_complete,
                (
                    substring(field, 1, BOUNDARY_PREFIX_LENGTH)
                    if dtype == "string"
                    else field
                ),
            )
        )
        if dtype == "string":
            is_complete &= coalesce(length(field), lit(0)) < BOUNDARY_PREFIX_LENGTH
    return struct(*(field.alias(f"part{index}") for index, field in enumerate(fields)))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
