"""Tests for window statistics, the spoilage rule, alerts and sensor checks, using hand-computed cases."""

import json
import math
import statistics

import pytest
from pyspark.sql.functions import lit

from siloscope.operators import quality, risk, rollups, windows
from siloscope.operators.readings import parse_readings
from siloscope.plans import conditions, conditions_sql
from siloscope.registry.changes import parse_changes
from siloscope.registry.entities import METRICS
from tests.support import (
    START,
    START_S,
    assert_same_rows,
    at,
    collect_as_dicts,
    make_history_entry,
    make_dataframe,
    run_sql,
    values,
)


def report(spark, entries, silos, silo_by_device):
    devices = [
        {"device_id": device_id, "silo_id": silo_id}
        for device_id, silo_id in silo_by_device.items()
    ]
    tables = {"sensor_history": entries, "devices": devices, "silos": silos}
    return windows.build_window_report(
        *(make_dataframe(spark, name, rows) for name, rows in tables.items())
    )


def make_readings(spark, entries):
    return parse_readings(make_dataframe(spark, "sensor_history", entries))


def test_nan_zeroes_the_mean_and_counts_as_over_the_limit(spark):
    entries = [
        make_history_entry("a", 0, {"temperature": "NaN"}),
        make_history_entry("a", 1, {"temperature": 12}),
    ]
    columns = (
        "avg_temperature",
        "max_temperature",
        "min_temperature",
        "std_temperature",
        "pct_over_temp",
    )
    assert values(report(spark, entries, [], {"a": 1}), *columns) == [(0, 0, 12, 0, 50)]


def test_constant_series_has_zero_correlation_regardless_of_partitioning(spark):
    entries = [
        make_history_entry("a", second, {"temperature": 20.1, "humidity": second % 17})
        for second in range(250)
    ]
    entries.append(make_history_entry("a", 299, {"temperature": 30}))
    assert values(
        windows.compute_window_statistics(
            make_readings(spark, entries).repartition(23)
        ),
        "corr_temp_hum",
    ) == [0]


def test_windows_are_aligned_before_unix_epoch(spark):
    minute_stats_df = windows.compute_window_statistics(
        make_readings(spark, [make_history_entry("a", -START_S - 1, {})]),
        window_seconds=60,
    )
    assert values(minute_stats_df, "period_start") == [at(-START_S - 60)]


# Each case is ((temperature, humidity, CO2, temperature stddev), (branch, risk probability, risk category)).
RULE_CASES = [
    ((24.5, 72, 520, 1.2), (2, 0.8, "CRÍTICO")),
    ((26, 76, 600, 0), (1, 1.0, "CRÍTICO")),
    ((26, 76, 100, 0), (1, 0.55, "MODERADO")),
    ((26, 76, -900, 0), (1, 0.0, "BAIXO")),
    ((25, 76, 600, 0), (2, 0.8, "CRÍTICO")),
    ((21, 71, 400, 0), (2, 0.66, "ALTO")),
    ((18, 66, 400, 2.2), (3, 0.62, "ALTO")),
    ((18, 73, 400, 0), (4, 0.45, "MODERADO")),
    ((18, 70, 400, 2), (5, 0.1, "BAIXO")),
    ((0, 0, 0, 0), (5, 0.0, "BAIXO")),
    ((26, 76, 0, 0), (1, 0.85, "CRÍTICO")),
    ((math.nan, 73, None, math.inf), (4, 0.45, "MODERADO")),
]


def test_risk_rule_branches_and_thresholds(spark):
    input_cols = ("avg_temperature", "avg_humidity", "avg_co2_ppm", "std_temperature")
    output_cols = ("branch", "risk_probability", "risk_category")
    records = [
        {"metric_id": i, **dict(zip(input_cols, case))}
        for i, (case, _) in enumerate(RULE_CASES)
    ]
    expected = [
        {"metric_id": i, **dict(zip(output_cols, case))}
        for i, (_, case) in enumerate(RULE_CASES)
    ]
    assert_same_rows(
        collect_as_dicts(
            risk.with_rule_risk(make_dataframe(spark, "stored_metrics", records))
        ),
        expected,
    )


def test_extracts_all_spoilage_features(spark):
    record = {
        "avg_temperature": 24.5,
        "avg_humidity": 72,
        "avg_co2_ppm": 520,
        "std_temperature": 1.2,
    }
    record |= {"std_humidity": 3.5, "pct_over_temp": 30, "pct_over_hum": 45}
    features = risk.extract_spoilage_features(
        make_dataframe(spark, "stored_metrics", [record])
    ).first()
    assert list(features) == pytest.approx(
        [24.5, 72, 520, 0.882, 1.2, 3.5, 1.2, 0.45, 0.95, 0.135]
    )


def test_nested_and_adjacent_periods_merge_into_one_episode(spark):
    periods = [
        (0, 1000, 76),
        (100, 200, 76),
        (300, 400, 76),
        (1000, 1100, 76),
        (1100, 1200, 50),
        (1200, 1300, 76),
        (1400, 1300, 76),
    ]
    records = [
        {
            "metric_id": metric_id,
            "silo_id": 1,
            "period_start": at(start),
            "period_end": at(end),
            "avg_temperature": 26,
            "avg_humidity": humidity,
        }
        for metric_id, (start, end, humidity) in enumerate(periods)
    ]
    episodes_df = risk.find_high_risk_episodes(
        make_dataframe(spark, "stored_metrics", records)
    )
    assert values(episodes_df, "started_at", "duration_s", "records") == [
        (START, 1100, 4),
        (at(1200), 100, 1),
    ]


def test_stuck_run_spans_hours_and_gaps_but_ends_on_value_change(spark):
    def make_run(device_id, seconds, temperature=20):
        return [
            make_history_entry(device_id, second, {"temperature": temperature})
            for second in seconds
        ]

    entries = make_run("sparse", range(0, 40_000, 4_000)) + make_run(
        "sparse", [5], "nan"
    )
    entries += make_run("split", range(0, 6_000, 600)) + make_run("split", [1_800], 21)
    entries += make_run("blip", range(0, 6_000, 600)) + make_run("blip", [1_500], 21)
    entries += (
        make_run("inside", range(100, 430, 30))
        + make_run("inside", [0, 500], 21)
        + make_run("brief", range(300))
    )
    runs_df = quality.find_stuck_runs(make_readings(spark, entries))
    assert values(runs_df, "device_id", "run_start", "run_end", "readings") == [
        ("inside", at(100), at(400), 11),
        ("sparse", START, at(36_000), 10),
    ]


def test_pooled_stddev_is_numerically_stable(spark):
    temperatures = {
        f"d{device}": [1e7 + (device * i % 5) / 64 for i in range(1 + device)]
        for device in range(9)
    }
    entries = [
        make_history_entry(device_id, *second_and_payload)
        for device_id, series in temperatures.items()
        for second_and_payload in enumerate({"temperature": t} for t in series)
    ]
    devices_df = make_dataframe(
        spark,
        "devices",
        [
            {"device_id": device_id, "silo_id": 1}
            for device_id in [*temperatures, "blank"]
        ],
    )
    hourly_df = rollups.compute_hourly_rollup(
        make_readings(spark, [*entries, make_history_entry("blank", 0, {})]),
        devices_df,
        make_dataframe(spark, "silos", [{"silo_id": 1}]),
    )
    expected_stddev = pytest.approx(
        statistics.stdev(t for series in temperatures.values() for t in series),
        rel=1e-6,
    )
    assert values(hourly_df, "scope_kind", "device_count", "std_temperature") == [
        ("fleet", 10, expected_stddev),
        ("silo", 10, expected_stddev),
    ]


def test_window_report_round_trips_through_request_bodies(spark, data_dir):
    bodies_df = conditions.window_record_bodies(spark, data_dir)
    assert json.loads(bodies_df.first().body).keys() >= {
        "siloId",
        "averageAirQuality",
        "alertsCount",
        "spoilageRiskCategory",
    }
    request_cols = {
        "request_id": lit(0),
        "requested_at": lit(START),
        "verb": lit("POST"),
        "entity": lit("metrics"),
    }
    parsed_df = parse_changes(
        bodies_df.withColumns(request_cols).withColumnRenamed(
            "device_id", "target_key"
        ),
        METRICS,
        ["POST"],
    )
    expected_sql = f"""
        SELECT * EXCLUDE (device_id, reading_count, corr_hum_co2), device_id AS target_key
        FROM ({conditions_sql.WINDOW_REPORT})"""
    assert_same_rows(
        collect_as_dicts(parsed_df), run_sql(data_dir, expected_sql).to_pylist()
    )
