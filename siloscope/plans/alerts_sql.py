"""DuckDB SQL equivalents of the alert queries."""

from siloscope.plans.conditions_sql import build_report_sql
from siloscope.plans.registry_sql import PATCHED_SILOS, build_insert_results_sql
from siloscope.plans.spoilage_sql import SCORED_RECORDS, finite_nonzero_or_null
from siloscope.plans.telemetry_sql import FORWARDED_MESSAGES
from siloscope.registry.entities import ALERTS, METRICS


def is_breach(mean_col: str, limit_col: str) -> str:
    """Build a SQL predicate that is true when the mean exceeds an enabled (non-null, non-zero) limit."""
    return f"coalesce({limit_col} <> 0 AND {mean_col} > {limit_col} AND NOT isnan({mean_col}), false)"


def build_alerts_sql(records_sql: str) -> str:
    """Build a query that returns one row per record and breached alert rule."""
    return " UNION ALL ".join(
        f"""SELECT r.*, '{measure}' AS alert_type, 'critical' AS alert_level, 'company-' || company_id AS room,
                   r.avg_{measure} AS current_value, s.max_{measure} AS limit_value
            FROM ({records_sql}) r JOIN silos s ON s.silo_id = r.silo_id
            WHERE {is_breach(f"r.avg_{measure}", f"s.max_{measure}")}"""
        for measure in ("temperature", "humidity")
    )


THRESHOLD_ALERTS = f"""
    SELECT metric_id, alert_type, silo_id, alert_level, current_value, limit_value, false AS email_sent,
           period_end AS created_at
    FROM ({build_alerts_sql("FROM stored_metrics")})"""

_FORWARDED_ENTRIES = f"SELECT DISTINCT device_id, epoch_s, doc::VARCHAR AS payload FROM ({FORWARDED_MESSAGES})"

ALERTS_FROM_MESSAGES = f"""
    SELECT device_id, period_start, alert_type, silo_id, room, alert_level, current_value, limit_value,
           risk_category, period_end AS created_at
    FROM ({build_alerts_sql(build_report_sql(_FORWARDED_ENTRIES))})"""

RECORD_RECEIPTS = f"""
    SELECT request_id, status, metric_id, silo_id, 'company-' || company_id AS room, period_start, period_end,
           avg_temperature, avg_humidity,
           if(status = 'stored', {is_breach("avg_temperature", "s.max_temperature")}, NULL) AS temperature_alert,
           if(status = 'stored', {is_breach("avg_humidity", "s.max_humidity")}, NULL) AS humidity_alert
    FROM ({build_insert_results_sql(METRICS, "no_silo", "stored")}) LEFT JOIN silos s USING (silo_id)"""

ALERT_RECEIPTS = f"""
    SELECT request_id, status, alert_id, silo_id, silo_name, 'company-' || company_id AS room, alert_type,
           alert_level, current_value, email_sent, message, r.created_at
    FROM ({build_insert_results_sql(ALERTS, "no_silo", "stored")}) r LEFT JOIN silos USING (silo_id)"""

ALERTS_BY_SILO = """
    SELECT alert_id, silo_id, silo_name,
           row_number() OVER (PARTITION BY silo_id ORDER BY a.created_at DESC, alert_id DESC) AS alert_rank,
           alert_type, alert_level, current_value, email_sent, message, a.created_at, a.updated_at
    FROM alerts a LEFT JOIN silos USING (silo_id)"""

RECENT_ALERTS = f"""
    SELECT silo_id, alert_rank::INT AS alert_rank, silo_name, alert_id, alert_type, alert_level, current_value,
           email_sent, message, created_at
    FROM ({ALERTS_BY_SILO}) WHERE silo_name IS NOT NULL AND alert_rank <= 5"""

COMPANY_EVENTS = """
    SELECT event_name, record_id, 'company-' || company_id AS room,
           row_number() OVER (PARTITION BY company_id ORDER BY e.created_at, event_name DESC, record_id) AS event_no,
           silo_id, silo_name, e.created_at
    FROM (SELECT 'newAlert' AS event_name, alert_id AS record_id, silo_id, created_at FROM alerts
          UNION ALL SELECT 'newDataProcess', metric_id, silo_id, created_at FROM stored_metrics) e
    JOIN silos USING (silo_id) WHERE company_id IS NOT NULL"""

_MEAN_COLUMN_BY_MEASURE = {
    "temperature": "avg_temperature",
    "humidity": "avg_humidity",
    "air_quality": "avg_co2_ppm",
}

LIMIT_BREACHES = " UNION ALL ".join(
    f"""SELECT silo_id, '{bound}_{measure}' AS limit_name, limit_value, count(excess) AS checked,
               count(*) FILTER (excess > 0) AS breaches, max(excess) FILTER (excess > 0) AS worst_excess,
               max(period_start) FILTER (excess > 0) AS last_breach_at
        FROM (SELECT silo_id, period_start, {finite_nonzero_or_null(f"s.{bound}_{measure}")} AS limit_value,
                     {sign} * ({finite_nonzero_or_null(mean_col)} - limit_value) AS excess
              FROM silos s LEFT JOIN stored_metrics USING (silo_id))
        WHERE limit_value IS NOT NULL GROUP BY silo_id, limit_value"""
    for measure, mean_col in _MEAN_COLUMN_BY_MEASURE.items()
    for bound, sign in (("max", 1), ("min", -1))
)

LIMIT_CHANGE_IMPACT = " UNION ALL ".join(
    f"""SELECT silo_id, '{measure}' AS alert_type, old_limit, new_limit, count(metric_id) AS records,
               count(*) FILTER ({is_breach(f"avg_{measure}", "old_limit")}) AS old_alerts,
               count(*) FILTER ({is_breach(f"avg_{measure}", "new_limit")}) AS new_alerts,
               new_alerts - old_alerts AS alert_change
        FROM (SELECT silo_id, s.max_{measure} AS old_limit, p.max_{measure} AS new_limit
              FROM silos s JOIN ({PATCHED_SILOS}) p USING (silo_id))
        LEFT JOIN stored_metrics USING (silo_id)
        WHERE old_limit IS DISTINCT FROM new_limit GROUP BY silo_id, old_limit, new_limit"""
    for measure in ("temperature", "humidity")
)

ALERT_BURSTS = """
    WITH gaps AS (
        SELECT *, epoch_us(created_at) - lag(epoch_us(created_at)) OVER (
            PARTITION BY silo_id, alert_type ORDER BY created_at, alert_id) AS gap
        FROM alerts WHERE silo_id IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 600000000) OVER (
            PARTITION BY silo_id, alert_type ORDER BY created_at, alert_id) AS burst
        FROM gaps
    )
    SELECT silo_id, alert_type, min(created_at) AS started_at, max(created_at) AS ended_at,
           first(alert_id ORDER BY created_at, alert_id) AS first_alert_id, count(*) AS alert_count,
           count(*) FILTER (alert_level = 'critical') AS critical_count,
           count(*) FILTER (NOT email_sent) AS unsent_count,
           max(current_value) FILTER (isfinite(current_value)) AS peak_value
    FROM numbered GROUP BY silo_id, alert_type, burst"""

ALERT_CONDITIONS = f"""
    WITH records AS (
        FROM ({SCORED_RECORDS}) QUALIFY metric_id = max(metric_id) OVER (PARTITION BY silo_id, period_end)
    )
    SELECT alert_id, a.silo_id, alert_type, a.created_at, metric_id, avg_temperature, avg_humidity, avg_co2_ppm,
           risk_category, (epoch_us(a.created_at) - epoch_us(period_end)) / 1e6 AS age_s
    FROM alerts a ASOF LEFT JOIN records r ON a.silo_id = r.silo_id AND a.created_at >= r.period_end"""
