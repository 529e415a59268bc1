"""DuckDB SQL for the window report, its rollups and the sensor data quality checks."""

from siloscope.plans.spoilage_sql import (
    SCORED_RECORDS,
    finite_nonzero_or_null,
    with_rule_risk,
)
from siloscope.plans.telemetry_sql import (
    READINGS,
    json_kind,
    build_readings_sql,
    with_payload_fields,
)
from siloscope.sources.schemas import STATISTIC_COLUMNS

_PERIOD_START = "to_timestamp(floor(epoch_s / 300) * 300)"
STORAGE_DELAY = "(epoch_us(stored_at) - epoch_s * 1000000) / 1e6"


def _finite_or_zero(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, 0)"


def _stddev(column: str) -> str:
    """Build a sample standard deviation expression that returns 0 for NaN input, on which DuckDB would raise."""
    return f"coalesce(if(bool_and(isfinite({column})), stddev_samp({column}) FILTER (isfinite({column})), 0), 0)"


def _correlation(x_column: str, y_column: str) -> str:
    both_finite = f"isfinite({x_column} + {y_column})"
    return _finite_or_zero(
        f"if(bool_and({both_finite}), corr({x_column}, {y_column}) FILTER ({both_finite}), 0)"
    )


_STATISTICS = f"""
    to_timestamp(floor(min(epoch_s) / 300) * 300 + 300) AS period_end, count(*) AS reading_count,
    {_finite_or_zero("avg(temperature)")} AS avg_temperature, {_finite_or_zero("avg(humidity)")} AS avg_humidity,
    {_finite_or_zero("avg(co2_ppm)")} AS avg_co2_ppm,
    {_finite_or_zero("max(temperature)")} AS max_temperature, {_finite_or_zero("min(temperature)")} AS min_temperature,
    {_finite_or_zero("max(humidity)")} AS max_humidity, {_finite_or_zero("min(humidity)")} AS min_humidity,
    {_stddev("temperature")} AS std_temperature, {_stddev("humidity")} AS std_humidity,
    {_stddev("co2_ppm")} AS std_co2_ppm, {_correlation("temperature", "humidity")} AS corr_temp_hum,
    {_correlation("temperature", "co2_ppm")} AS corr_temp_co2, {_correlation("humidity", "co2_ppm")} AS corr_hum_co2"""


def build_report_sql(history_sql: str) -> str:
    """Build a query that aggregates sensor history into scored five-minute windows."""
    windows_sql = f"""
        SELECT device_id, {_PERIOD_START} AS period_start, silo_id, {_STATISTICS},
               count(*) FILTER (temperature > temp_limit) / count(*) * 100 AS pct_over_temp,
               count(*) FILTER (humidity > hum_limit) / count(*) * 100 AS pct_over_hum,
               100 - (0.3e0 * pct_over_temp + 0.3e0 * pct_over_hum + 0.4e0 * std_co2_ppm / 10) AS environment_score
        FROM ({build_readings_sql(history_sql)})
        JOIN (SELECT device_id, d.silo_id, if(s.silo_id IS NULL, 40, s.max_temperature) AS temp_limit,
                     if(s.silo_id IS NULL, 80, s.max_humidity) AS hum_limit
              FROM devices d LEFT JOIN silos s ON s.silo_id = d.silo_id WHERE d.silo_id <> 0) USING (device_id)
        GROUP BY device_id, period_start, silo_id"""
    return f"SELECT * EXCLUDE (branch) FROM ({with_rule_risk(windows_sql)})"


def build_statistics_sql(history_sql: str, *extra_aggregates: str) -> str:
    """Build a query for the statistics and any ``extra_aggregates`` per device and window."""
    return f"""
        SELECT device_id, {_PERIOD_START} AS period_start, {", ".join((_STATISTICS, *extra_aggregates))}
        FROM ({build_readings_sql(history_sql)}) GROUP BY device_id, period_start"""


WINDOW_STATISTICS = build_statistics_sql("FROM sensor_history")

WINDOW_REPORT = build_report_sql("FROM sensor_history")

WINDOW_CORRECTIONS = f"""
    WITH late AS (
        SELECT device_id, {_PERIOD_START} AS period_start, count(*) AS late_count, max({STORAGE_DELAY}) AS max_delay_s
        FROM sensor_history WHERE {STORAGE_DELAY} > 600 GROUP BY ALL
    )
    SELECT device_id, period_start, whole.silo_id, late_count, max_delay_s, whole.reading_count,
           whole.avg_temperature, whole.avg_humidity, whole.environment_score, whole.risk_category,
           timely.avg_temperature AS old_avg_temperature, timely.risk_category AS old_risk_category
    FROM late
    JOIN ({WINDOW_REPORT}) whole USING (device_id, period_start)
    LEFT JOIN ({build_report_sql(f"FROM sensor_history WHERE {STORAGE_DELAY} <= 600")}) timely
        USING (device_id, period_start)"""

HOURLY_CONDITIONS = f"""
    SELECT CASE grouping(silo_id, company_id) WHEN 1 THEN 'silo' WHEN 2 THEN 'company' ELSE 'fleet' END AS scope_kind,
           if(scope_kind = 'fleet', 0, coalesce(silo_id, company_id)) AS scope_id, hour_start,
           count(*) AS readings, count(DISTINCT device_id) AS device_count,
           avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
           avg(humidity) FILTER (isfinite(humidity)) AS avg_humidity,
           avg(co2_ppm) FILTER (isfinite(co2_ppm)) AS avg_co2_ppm,
           max(temperature) FILTER (isfinite(temperature)) AS max_temperature,
           stddev_samp(temperature) FILTER (isfinite(temperature)) AS std_temperature
    FROM (SELECT *, to_timestamp(floor(epoch_s / 3600) * 3600) AS hour_start FROM ({READINGS}))
    JOIN (SELECT device_id, silo_id, company_id FROM devices JOIN silos USING (silo_id)) USING (device_id)
    GROUP BY GROUPING SETS ((hour_start, silo_id), (hour_start, company_id), (hour_start))
    HAVING grouping(company_id) = 1 OR company_id IS NOT NULL"""

DAILY_CONDITIONS = f"""
    WITH periods AS (
        SELECT silo_id, period_start, count(*) AS n, bool_or(risk_category = 'CRÍTICO') AS is_critical,
               avg({finite_nonzero_or_null("avg_temperature")}) AS t, avg({finite_nonzero_or_null("avg_humidity")}) AS h,
               avg({finite_nonzero_or_null("avg_co2_ppm")}) AS c,
               max({finite_nonzero_or_null("max_temperature")}) AS max_t, min({finite_nonzero_or_null("min_temperature")}) AS min_t,
               max({finite_nonzero_or_null("max_humidity")}) AS max_h, min({finite_nonzero_or_null("min_humidity")}) AS min_h
        FROM ({SCORED_RECORDS})
        WHERE silo_id IS NOT NULL AND epoch_us(period_end) - epoch_us(period_start) = 300000000
        GROUP BY silo_id, period_start
    )
    SELECT silo_id, make_timestamp(epoch_us(period_start))::DATE AS report_date,
           sum(n)::BIGINT AS records, count(*) AS periods,
           avg(t) AS avg_temperature, avg(h) AS avg_humidity, avg(c) AS avg_co2_ppm,
           max(max_t) AS max_temperature, min(min_t) AS min_temperature,
           max(max_h) AS max_humidity, min(min_h) AS min_humidity, count(*) FILTER (is_critical) AS critical_periods
    FROM periods GROUP BY ALL"""

CO2_RISE_RATE = f"""
    SELECT device_id, to_timestamp(start_s) AS window_start, silo_id, count(*) AS readings,
           avg(co2_ppm) AS avg_co2_ppm, regr_slope(co2_ppm, (epoch_s - start_s) / 3600) AS ppm_per_hour
    FROM (SELECT *, (floor(epoch_s / 900) - unnest([0, 1, 2, 3])) * 900 AS start_s
          FROM ({READINGS}) WHERE co2_ppm IS NOT NULL)
    JOIN devices USING (device_id)
    WHERE silo_id <> 0
    GROUP BY device_id, start_s, silo_id HAVING max(epoch_s) - min(epoch_s) >= 300"""

RISKIEST_SILOS = f"""
    WITH exposure AS (
        SELECT silo_id, count(DISTINCT period_start) AS windows,
               count(DISTINCT period_start) FILTER (risk_category = 'CRÍTICO') AS critical_windows,
               count(DISTINCT period_start) FILTER (risk_category IN ('ALTO', 'CRÍTICO')) AS high_windows,
               max(risk_probability) AS peak_probability, min(environment_score) AS worst_score
        FROM ({WINDOW_REPORT}) GROUP BY silo_id
    )
    SELECT company_id,
           row_number() OVER (
               PARTITION BY company_id ORDER BY critical_windows DESC, high_windows DESC, silo_id)::INT AS risk_rank,
           silo_id, silo_name, windows, critical_windows, high_windows, peak_probability, worst_score
    FROM exposure JOIN silos USING (silo_id) WHERE company_id IS NOT NULL QUALIFY risk_rank <= 5"""

STATUS_BOARD = f"""
    WITH latest AS (
        FROM ({SCORED_RECORDS})
        QUALIFY row_number() OVER (PARTITION BY silo_id ORDER BY period_end DESC, metric_id DESC) = 1
    ), recent AS (
        FROM alerts WHERE epoch_us(created_at) > (SELECT epoch_us(max(created_at)) FROM alerts) - 86400000000
    )
    SELECT s.silo_id, silo_name, in_use, company_name, period_end, avg_temperature, avg_humidity,
           risk_probability, risk_category,
           (SELECT count(*) FROM devices d WHERE d.silo_id = s.silo_id) AS device_count,
           (SELECT count(*) FROM devices d WHERE d.silo_id = s.silo_id AND is_online) AS online_count,
           (SELECT count(*) FROM recent a WHERE a.silo_id = s.silo_id) AS alerts_24h,
           (SELECT count(*) FROM recent a WHERE a.silo_id = s.silo_id AND alert_level = 'critical') AS critical_24h,
           (SELECT max(a.created_at) FROM alerts a WHERE a.silo_id = s.silo_id) AS last_alert_at
    FROM silos s LEFT JOIN companies USING (company_id) LEFT JOIN latest ON latest.silo_id = s.silo_id"""

DATA_QUALITY = f"""
    SELECT device_id, count(*) AS readings, count(*) - count(temperature) AS null_temperature,
           count(*) - count(humidity) AS null_humidity, count(*) - count(co2_ppm) AS null_co2,
           count(*) FILTER (NOT isfinite(temperature) OR NOT isfinite(humidity)) AS non_finite,
           100 * count(*) FILTER (isfinite(temperature) AND isfinite(humidity) AND isfinite(co2_ppm)) / count(*)
               AS complete_pct,
           count(*) FILTER ({STORAGE_DELAY} > 600) AS late, max(nullif(gap, 0)) AS longest_silence_s
    FROM (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY device_id ORDER BY epoch_s) AS gap FROM ({READINGS}))
    GROUP BY device_id"""

STUCK_RUNS = f"""
    WITH seconds AS (
        SELECT device_id, ts, count(*) AS n, if(min(temperature) = max(temperature), min(temperature), NULL) AS value
        FROM ({READINGS}) WHERE isfinite(temperature) GROUP BY device_id, ts
    ), numbered AS (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts)
                  - row_number() OVER (PARTITION BY device_id, value ORDER BY ts) AS run
        FROM seconds
    )
    SELECT device_id, min(ts) AS run_start, max(ts) AS run_end, value AS temperature, sum(n)::BIGINT AS readings
    FROM numbered WHERE value IS NOT NULL GROUP BY device_id, value, run
    HAVING readings >= 10 AND epoch(run_end) - epoch(run_start) >= 300"""

SENSOR_DISAGREEMENT = f"""
    WITH means AS (
        SELECT silo_id, device_id, {_PERIOD_START} AS period_start, avg(temperature) AS mean
        FROM ({READINGS}) JOIN devices USING (device_id) WHERE isfinite(temperature) AND silo_id <> 0 GROUP BY ALL
    )
    SELECT silo_id, period_start, count(*) AS device_count, median(mean) AS median_temperature,
           first(device_id ORDER BY round(mean, 9) DESC, device_id) AS hottest_device_id,
           max(mean) AS hottest_temperature, max(mean) - min(mean) AS spread
    FROM means GROUP BY silo_id, period_start HAVING count(*) >= 2"""

PAYLOAD_FIELD_PROFILE = f"""
    SELECT member_name, {json_kind("value")} AS json_kind, count(*) AS entries,
           count(*) FILTER (json_type(TRY_CAST(payload AS JSON)) = 'VARCHAR') AS legacy_entries,
           count(DISTINCT device_id) AS device_count, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
    FROM (SELECT *, unnest(json_keys(members)) AS member_name, unnest(json_extract(members, '$.*')) AS value
          FROM ({with_payload_fields("FROM sensor_history")}))
    GROUP BY member_name, json_kind"""

_RECORD_STATISTIC_COLUMNS = ", ".join(f"r.{name}" for name in STATISTIC_COLUMNS)

# IDs are excluded because their values are unspecified for reported windows.
STORED_AND_REPORTED_RECORDS = f"""
    SELECT 'report' AS origin, device_id AS source_key, period_start, silo_id, silo_name,
           'company-' || company_id AS room, period_end, {_RECORD_STATISTIC_COLUMNS},
           environment_score, risk_probability, risk_category,
           coalesce(s.max_temperature <> 0 AND avg_temperature > s.max_temperature, false)::BIGINT
               AS temperature_alerts,
           coalesce(s.max_humidity <> 0 AND avg_humidity > s.max_humidity, false)::BIGINT AS humidity_alerts
    FROM ({WINDOW_REPORT}) r JOIN silos s USING (silo_id)
    UNION ALL
    SELECT 'stored', metric_id::VARCHAR, period_start, silo_id, silo_name, NULL, period_end, {_RECORD_STATISTIC_COLUMNS},
           NULL, NULL, NULL, 0, 0
    FROM stored_metrics r LEFT JOIN silos USING (silo_id)"""
