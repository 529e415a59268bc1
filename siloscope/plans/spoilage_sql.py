"""DuckDB SQL for rule-based spoilage risk scoring and the queries built on it."""


def finite_nonzero_or_null(column: str) -> str:
    """Build an expression that returns ``column`` if it is finite and nonzero, otherwise NULL."""
    return f"if(isfinite({column}) AND {column} <> 0, {column}, NULL)"


def _with_inputs(records_sql: str) -> str:
    return f"""
        SELECT *, coalesce({finite_nonzero_or_null("avg_temperature")}, 20) AS t, coalesce({finite_nonzero_or_null("avg_humidity")}, 50) AS h,
               coalesce({finite_nonzero_or_null("avg_co2_ppm")}, 400) AS c,
               coalesce({finite_nonzero_or_null("std_temperature")}, 0) AS st, coalesce({finite_nonzero_or_null("std_humidity")}, 0) AS sh,
               coalesce({finite_nonzero_or_null("pct_over_temp")}, 0) AS pt, coalesce({finite_nonzero_or_null("pct_over_hum")}, 0) AS ph
        FROM ({records_sql})"""


def with_rule_risk(records_sql: str) -> str:
    """Add the matched rule branch, risk probability and risk category to ``records_sql``."""
    return f"""
        SELECT * EXCLUDE (t, h, c, st, sh, pt, ph),
               CASE WHEN t > 25 AND h > 75 THEN 1 WHEN t > 20 AND h > 70 THEN 2
                    WHEN h > 65 AND st > 2 THEN 3 WHEN h > 70 THEN 4 ELSE 5 END AS branch,
               greatest(0, least(1, CASE branch
                   WHEN 1 THEN 0.85e0 + (c - 400) / 1000
                   WHEN 2 THEN least(0.8e0, 0.6e0 + (t - 20) * 0.05e0 + (h - 70) * 0.01e0)
                   WHEN 3 THEN least(0.65e0, 0.4e0 + st * 0.1e0)
                   WHEN 4 THEN least(0.55e0, 0.3e0 + (h - 70) * 0.05e0)
                   ELSE (h - 50) * 0.005e0 END)) AS risk_probability,
               CASE WHEN risk_probability >= 0.8e0 THEN 'CRÍTICO' WHEN risk_probability >= 0.6e0 THEN 'ALTO'
                    WHEN risk_probability >= 0.4e0 THEN 'MODERADO' ELSE 'BAIXO' END AS risk_category
        FROM ({_with_inputs(records_sql)})"""


def build_features_sql(records_sql: str, passthrough_columns: str) -> str:
    """Build a query that selects ``passthrough_columns`` and the ten model features."""
    return f"""
        SELECT {passthrough_columns}, t AS avg_temperature, h AS avg_humidity, c AS avg_co2_ppm,
               (t / 20) * (h / 100) AS temp_humidity_interaction, st AS temp_variability, sh AS humid_variability,
               greatest(0, (c - 400) / 100) AS co2_trend, ph / 100 AS consecutive_high_humidity_periods,
               greatest(0, t - 15) / 10 AS temp_elevation_from_safe,
               if(t > 21 AND h > 65, (pt / 100) * (ph / 100), 0) AS critical_zone_duration
        FROM ({_with_inputs(records_sql)})"""


SCORED_RECORDS = with_rule_risk("FROM stored_metrics")

HEURISTIC_RISK = f"""
    SELECT metric_id, silo_id, branch, risk_probability, risk_category, marker, advice
    FROM ({SCORED_RECORDS})
    JOIN (VALUES ('CRÍTICO', 'red', 'Act now: raise aeration and check the moisture of the grain.'),
                 ('ALTO', 'orange', 'Watch the silo continuously and consider aeration.'),
                 ('MODERADO', 'yellow', 'Adjust ventilation if needed.'),
                 ('BAIXO', 'green', 'Conditions are safe.')) AS legend (risk_category, marker, advice)
    USING (risk_category)"""

SPOILAGE_FEATURES = build_features_sql("FROM stored_metrics", "metric_id")

HIGH_RISK_EPISODES = f"""
    WITH periods AS (
        SELECT *, period_start > max(period_end) OVER (
            PARTITION BY silo_id ORDER BY period_start, metric_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_break
        FROM ({SCORED_RECORDS})
        WHERE silo_id IS NOT NULL AND period_end > period_start AND risk_category IN ('ALTO', 'CRÍTICO')
    ), numbered AS (
        SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY silo_id ORDER BY period_start, metric_id) AS episode
        FROM periods
    )
    SELECT silo_id, min(period_start) AS started_at, max(period_end) AS ended_at,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, count(*) AS records,
           count(*) FILTER (risk_category = 'CRÍTICO') AS critical_records, max(risk_probability) AS peak_probability
    FROM numbered GROUP BY silo_id, episode"""

RULE_EVALUATION = f"""
    WITH categories AS (
        SELECT risk_category, count(*) AS samples, count(*) FILTER (spoiled = 1) AS spoiled_samples,
               avg(spoiled) AS spoil_rate, avg(risk_probability) AS mean_probability,
               avg(pow(risk_probability - spoiled, 2)) AS squared_error
        FROM ({with_rule_risk("FROM spoilage_samples WHERE spoiled IN (0, 1)")}) GROUP BY risk_category
    )
    SELECT *, sum(spoiled_samples) OVER flagged / sum(samples) OVER flagged AS flag_precision,
           sum(spoiled_samples) OVER flagged / nullif(sum(spoiled_samples) OVER (), 0) AS flag_recall
    FROM categories WINDOW flagged AS (ORDER BY mean_probability DESC)"""
