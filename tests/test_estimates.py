"""Tests that approximate aggregations match exact results within their stated error bounds."""

import pytest

from siloscope.plans import estimates, telemetry_sql
from tests.support import collect_as_dicts, make_message, run_sql, values


def index_by_key(rows, *key_cols):
    return {tuple(row[name] for name in key_cols): row for row in rows}


def pair_by_key(estimated, exact, *key_cols):
    estimated, exact = index_by_key(
        collect_as_dicts(estimated), *key_cols
    ), index_by_key(exact.to_pylist(), *key_cols)
    assert estimated.keys() == exact.keys() != set()
    return [(estimated[key], exact[key]) for key in exact]


def assert_is_quantile(estimate, population, quantile, rank_error):
    assert estimate in population
    assert (
        sum(value < estimate for value in population)
        <= (quantile + rank_error) * len(population) + 1
    )
    assert (
        sum(value <= estimate for value in population)
        >= (quantile - rank_error) * len(population) - 1
    )


def test_active_devices(spark, data_dir):
    exact_sql = """
        SELECT period_kind, to_timestamp(epoch_s // seconds * seconds) AS period_start, count(*) AS entries,
               count(DISTINCT device_id) AS devices
        FROM sensor_history, (VALUES ('hour', 3600), ('day', 86400)) AS periods (period_kind, seconds) GROUP BY ALL"""
    approx_df = estimates.approx_active_devices(spark, data_dir)
    for estimate, exact in pair_by_key(
        approx_df, run_sql(data_dir, exact_sql), "period_kind", "period_start"
    ):
        assert estimate["entries"] == exact["entries"]
        assert estimate["approx_devices"] == pytest.approx(
            exact["devices"], rel=0.05, abs=2
        )


def test_condition_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT grain, measure_name, list(value) AS population
        FROM (UNPIVOT (SELECT device_id, temperature, humidity, co2_ppm FROM ({telemetry_sql.READINGS}))
              ON temperature, humidity, co2_ppm INTO NAME measure_name VALUE value)
        JOIN devices USING (device_id) JOIN silos USING (silo_id) WHERE isfinite(value) GROUP BY ALL"""
    approx_df = estimates.approx_condition_quantiles(spark, data_dir)
    for estimate, exact in pair_by_key(
        approx_df, run_sql(data_dir, exact_sql), "grain", "measure_name"
    ):
        assert estimate["n"] == len(exact["population"])
        for column, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_is_quantile(estimate[column], exact["population"], quantile, 0.005)


def test_ingest_delay(spark, data_dir):
    exact_sql = f"""
        SELECT log_partition, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, count(*) AS records,
               list((epoch_us(arrived_at) - epoch_s * 1000000) / 1e6) FILTER (status = 'ok') AS delays
        FROM ({telemetry_sql.DECODED_RECORDS}) GROUP BY ALL"""
    approx_df = estimates.approx_ingest_delay(spark, data_dir)
    for estimate, exact in pair_by_key(
        approx_df, run_sql(data_dir, exact_sql), "log_partition", "hour_start"
    ):
        assert (estimate["records"], estimate["bad_records"]) == (
            exact["records"],
            exact["records"] - len(exact["delays"]),
        )
        assert estimate["max_delay_s"] == max(exact["delays"])
        for percentile in (50, 95, 99):
            assert_is_quantile(
                estimate[f"p{percentile}_delay_s"],
                exact["delays"],
                percentile / 100,
                0.002,
            )


def test_finds_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark, tables):
    senders = [f"d{i}" for i in range(20_000)]
    senders[::3] = ["flood"] * len(senders[::3])
    senders[1::501], senders[2::1_200] = [""] * 40, ["modest"] * 17
    messages = [
        make_message(seq, f"devices/{sender}/{'data' if seq % 2 else 'hello'}", 0)
        for seq, sender in enumerate(senders)
    ]
    heavy_senders_df = estimates.approx_heavy_senders(
        spark,
        tables.put(raw_messages=[*messages, make_message(-1, "garden", 0)]).folder,
    )
    assert values(heavy_senders_df, *heavy_senders_df.columns) == [
        ("", 40, 20_000),
        ("flood", 6_667, 20_000),
    ]
