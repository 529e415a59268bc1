"""Tests that a hot key with a third of all rows is spread across tasks and that query plans avoid redundant work."""

import bisect
import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    inline,
    length,
    lit,
    md5,
    row_number,
    spark_partition_id,
    when,
)

from siloscope.jobs import records, reports
from siloscope.operators import envelopes, ordering, windows
from siloscope.operators.ordering import (
    SLICE_ROWS_SETTING,
    OrderedGroups,
    Timeline,
    aggregate_as_of,
    with_row_number,
)
from siloscope.operators.skew import BROADCAST_BYTES_SETTING, adaptive_join, lookup_join
from siloscope.plans import presence
from siloscope.session import overriding
from siloscope.sources.tables import InputTables
from tests.support import (
    START_S,
    collect_as_dicts,
    make_history_entry,
    get_executed_plan,
    values,
)

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one key and timestamp, and a fifth of the rest on the null key."""
    row_id = col("id")
    is_hot = row_id % 3 == 0
    key = when(is_hot, "hot").when(row_id % 5 != 0, (row_id % 997).cast("string"))
    with overriding(spark, {SLICE_ROWS_SETTING: "200"}):
        yield spark.range(ROW_COUNT).select(
            "id", key.alias("key"), when(is_hot, 7).otherwise(row_id % 11).alias("at")
        )


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet during the test so a job's query plans can be inspected."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *args, **kwargs: written_dfs.append(writer._df)
        or original_parquet(writer, *args, **kwargs),
    )
    return written_dfs


def test_hot_key_is_split_into_small_slices_despite_tied_timestamps(skewed):
    slice_sizes = values(
        OrderedGroups.of(skewed, ["key"], ["at", "id"])
        .sliced.groupBy("key", "_slice")
        .count(),
        "count",
    )
    assert sum(slice_sizes) == ROW_COUNT
    assert max(slice_sizes) < ROW_COUNT / 3 / 5


def test_slice_boundary_count_is_capped(skewed, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CUTS", 16)
    assert (
        OrderedGroups.of(skewed, ["key"], ["id"]).sliced.agg(F.max("_slice")).first()[0]
        <= 16
    )


def test_only_hot_keys_are_sliced_and_string_boundaries_are_truncated(skewed, written):
    long_text_df = skewed.withColumn(
        "text", concat(md5(col("at").cast("string")), lit("x" * 500), col("id") % 7)
    )
    order_cols = ["text", "id"]
    assert set(
        values(
            OrderedGroups.of(long_text_df, ["key"], order_cols).sliced.dropna(
                subset="_slice"
            ),
            "key",
        )
    ) == {"hot", None}
    assert (
        written[0].select(inline("_cuts")).agg(F.max(length("part0"))).first()[0]
        == ordering.BOUNDARY_PREFIX_LENGTH
    )
    expected_df = long_text_df.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(order_cols))
    )
    assert values(
        with_row_number(long_text_df, ["key"], order_cols, "rank"), "id", "rank"
    ) == values(expected_df, "id", "rank")


def test_chained_running_aggregates_do_not_recompute_earlier_steps(skewed, written):
    groups = OrderedGroups.of(skewed, ["key"], ["id"])
    for name in ("first", "second", "third"):
        groups = groups.so_far(**{name: (F.sum, col("at"))})
    plans = [get_executed_plan(df) for df in (*written, groups.rows)]
    assert sum(plan.count("Range (") for plan in plans) == 3
    assert max(plan.count("Window [") for plan in plans) == 1


def test_sliced_row_number_matches_window_function(skewed):
    expected_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("at", "id"))
    )
    assert values(
        with_row_number(skewed, ["key"], ["at", "id"], "rank"), "id", "rank"
    ) == values(expected_df, "id", "rank")


@pytest.mark.parametrize("inclusive", [True, False])
def test_aggregate_as_of_matches_binary_search(skewed, inclusive):
    probes_df = skewed.filter("id % 2 = 0")
    events_df = skewed.filter("id % 2 = 1")
    counts_df = aggregate_as_of(
        Timeline(probes_df, "at", "id"),
        Timeline(events_df, "at", "id"),
        ["key"],
        inclusive=inclusive,
        seen=(F.sum, lit(1)),
    )
    timestamps_by_key = {}
    for key, timestamp in values(events_df.dropna(), "key", "at"):
        timestamps_by_key.setdefault(key, []).append(timestamp)
    search = bisect.bisect_right if inclusive else bisect.bisect_left
    expected = [
        (row_id, search(timestamps_by_key.get(key, []), timestamp) or None)
        for row_id, key, timestamp in values(probes_df, "id", "key", "at")
    ]
    assert values(counts_df, "id", "seen") == expected


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, skewed):
    aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overriding(spark, aqe_conf):
        totals_df = (
            lookup_join(skewed, skewed.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.sum(col("id") / col("count")))
        )
        totals_df.collect()
        assert "skew=true" in get_executed_plan(totals_df)


def test_lookup_table_is_broadcast_only_below_size_limit(spark, skewed):
    lookup_df = skewed.select("key").distinct()
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "BroadcastHashJoin" in get_executed_plan(
            adaptive_join(skewed, lookup_df, "key", ["id"])
        )
        with overriding(spark, {BROADCAST_BYTES_SETTING: "1000"}):
            assert "Broadcast" not in get_executed_plan(
                adaptive_join(skewed, lookup_df, "key", ["id"])
            )


def test_hot_key_is_salted_above_broadcast_limit_without_aqe(spark, skewed):
    lookup_df = skewed.select("key").distinct()
    with overriding(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = adaptive_join(skewed, lookup_df, "key", ["id"]).withColumn(
            "task", spark_partition_id()
        )
        assert values(joined_df, "id") == values(skewed.dropna(), "id")
        assert max(values(joined_df.groupBy("task").count(), "count")) < ROW_COUNT / 6


def test_window_report_parses_once_and_shuffles_once(spark, data_dir):
    tables = InputTables(spark, data_dir)
    plan = get_executed_plan(
        windows.build_window_report(
            tables["sensor_history"], tables["devices"], tables["silos"]
        )
    )
    assert plan.count("from_json") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "stored_at" not in plan


def test_report_job_scans_payloads_once_and_history_twice(
    spark, data_dir, store, written
):
    reports.report_windows(InputTables(spark, data_dir), store)
    scans = [
        scan
        for df in written
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", get_executed_plan(df))
    ]
    assert (
        sum("epoch_s" in scan for scan in scans),
        sum("payload" in scan for scan in scans),
    ) == (2, 1)


def test_record_cycle_looks_up_only_late_readings_and_computes_alerts_once(
    tables, store, written
):
    tables.put(
        silos=[{"silo_id": 1, "company_id": 7, "max_temperature": 30}],
        devices=[{"device_id": "a", "silo_id": 1}],
        sensor_history=[
            make_history_entry("a", second, {"temperature": 35}, delay=60)
            for second in (0, 299, 300, 400)
        ],
    )
    records.record_cycle(tables, store, START_S + 300)
    written.clear()
    records.record_cycle(tables, store, START_S + 600)
    assert sum("format_string" in get_executed_plan(df) for df in written) == 1
    late_df, validated_df = (
        df
        for df in written
        if any("sensor_history" in path for path in df.inputFiles())
    )
    assert collect_as_dicts(late_df) == [{"device_id": "a", "epoch_s": START_S + 299}]
    assert "reason" in validated_df.columns
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*stored_at", get_executed_plan(validated_df)
            )
        )
        == 2
    )


def test_filtering_decoded_records_does_not_reparse_json(spark, data_dir):
    decoded_df = envelopes.decode(InputTables(spark, data_dir)["envelope_log"])
    filtered_df = decoded_df.filter("status = 'ok' AND epoch_s > 0 AND device_id <> ''")
    assert get_executed_plan(filtered_df).count("from_json") == get_executed_plan(
        decoded_df
    ).count("from_json")


def test_presence_pushes_down_filters_and_prunes_payload_column(spark, data_dir):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(presence.online_devices(spark, data_dir))
    assert "StringEndsWith(topic,/hello)" in plan
    assert "GreaterThanOrEqual(received_at" in plan
    assert "payload" not in plan


def test_pagination_preserves_all_hot_key_items_in_order(skewed):
    pages = sorted(
        ordering.collect_paginated_lists(skewed, "key", "id", col("id"), 300)
        .filter("key = 'hot'")
        .collect()
    )
    assert [item for page in pages for item in page["items"]] == list(
        range(0, ROW_COUNT, 3)
    )
    assert [len(page["items"]) for page in pages] == [300] * 33 + [100]
