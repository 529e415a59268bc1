"""DuckDB SQL for the expected output of the streaming services once all input is processed."""

from siloscope.plans.alerts_sql import build_alerts_sql, is_breach
from siloscope.plans.conditions_sql import (
    STORAGE_DELAY,
    build_report_sql,
    build_statistics_sql,
)
from siloscope.plans.presence_sql import HEARTBEATS, NOW_MICROS, build_transitions_sql
from siloscope.plans.registry_sql import (
    build_applied_patches_sql,
    build_patched_table_sql,
    build_insert_results_sql,
)
from siloscope.plans.telemetry_sql import (
    CHART_SERIES,
    ENVELOPES,
    FORWARDED_MESSAGES,
    json_kind,
    build_readings_sql,
    strict_json,
    to_epoch_seconds,
)
from siloscope.registry.entities import ALERTS, METRICS, SILOS

BRIDGED_ENVELOPES = f"""
    SELECT seq, device_id, epoch_s, {json_kind("doc")} AS payload_kind,
           json_object('device_id', device_id, 'payload', doc, 'timestamp', epoch_s)::VARCHAR AS envelope
    FROM ({FORWARDED_MESSAGES})"""

_RETAINED_ENTRIES = f"""
    SELECT device_id, epoch_s, payload, min(stored_at) AS stored_at, bool_and(is_new) AS is_new
    FROM (SELECT device_id, epoch_s, coalesce(json({strict_json("payload")})::VARCHAR, payload) AS payload,
                 stored_at, false AS is_new
          FROM sensor_history
          UNION ALL SELECT device_id, epoch_s, payload, arrived_at, true FROM ({ENVELOPES}))
    WHERE coalesce(epoch_s > (SELECT {to_epoch_seconds("max(arrived_at)")} FROM envelope_log) - 18000, true)
    GROUP BY ALL"""

INGESTED_HISTORY = f"""
    SELECT device_id, epoch_s, payload, stored_at, is_new, temperature, humidity
    FROM ({build_readings_sql(_RETAINED_ENTRIES)})"""

_LATEST_STATES = f"""
    FROM (SELECT device_id, 'history' AS origin, epoch_s, stored_at AS written_at, payload FROM sensor_history
          UNION ALL BY NAME
          SELECT device_id, 'log' AS origin, epoch_s, arrived_at AS written_at, payload, log_partition, log_offset
          FROM ({ENVELOPES}))
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY origin = 'log' DESC, written_at DESC,
                               log_partition DESC, log_offset DESC, epoch_s DESC, payload DESC) = 1"""

LAST_STATES = f"""
    SELECT device_id, 'device:last_state:' || device_id AS state_key, origin, epoch_s, written_at, payload,
           temperature, humidity
    FROM ({build_readings_sql(_LATEST_STATES)})"""

_DISTINCT_ENTRIES = (
    f"SELECT DISTINCT device_id, epoch_s, payload_kind, payload FROM ({ENVELOPES})"
)

DISTINCT_ENVELOPES = f"""
    SELECT device_id, epoch_s, payload_kind, payload, temperature, humidity
    FROM ({build_readings_sql(f"{_DISTINCT_ENTRIES} WHERE abs(delay_s) < 18000")})"""

DEVICE_FEED = f"""
    SELECT log_partition, log_offset, 'device-updates:' || device_id AS channel, device_id, epoch_s,
           json_object('device_id', device_id, 'payload', payload::JSON, 'timestamp', epoch_s)::VARCHAR AS message,
           (SELECT count(*) FROM api_requests
            WHERE verb = 'GET' AND entity = 'device_updates' AND target_key = device_id
              AND requested_at <= arrived_at) AS subscribers
    FROM ({ENVELOPES})"""

CHART_TAILS = f"""
    SELECT device_id,
           row_number() OVER (PARTITION BY device_id
               ORDER BY ts_ms DESC, temperature DESC NULLS LAST, humidity DESC NULLS LAST)::INT AS point_rank,
           ts_ms, temperature, humidity
    FROM ({CHART_SERIES}) QUALIFY point_rank <= 60"""

TIMELY_WINDOW_REPORT = build_report_sql(
    f"FROM sensor_history WHERE abs({STORAGE_DELAY}) <= 600"
)

_TIMELY_ENTRIES = f"{_DISTINCT_ENTRIES} WHERE abs(delay_s) <= 600"

# Window aggregates of the log before the registry join, including the readings needed for limit checks.
LOG_WINDOWS = f"""
    SELECT * EXCLUDE (corr_hum_co2)
    FROM ({build_statistics_sql(_TIMELY_ENTRIES, "list(temperature) AS temperature", "list(humidity) AS humidity")})"""

ALERTS_FROM_LOG = f"""
    SELECT device_id, period_start, alert_type, silo_id, room, reading_count, current_value, limit_value,
           period_end AS created_at
    FROM ({build_alerts_sql(build_report_sql(_TIMELY_ENTRIES))})"""

LIVE_LIMIT_ALERTS = " UNION ALL ".join(
    f"""FROM (SELECT r.request_id, '{measure}' AS alert_type, r.silo_id, r.avg_{measure} AS current_value,
                     if(p.request_id IS NULL, s.max_{measure}, TRY_CAST(p.doc ->> '{field}' AS DOUBLE)) AS limit_value,
                     p.request_id AS limit_request_id
              FROM ({build_insert_results_sql(METRICS, "no_silo", "stored")}) r
              JOIN silos s ON s.silo_id = r.silo_id
              ASOF LEFT JOIN (FROM ({build_applied_patches_sql(SILOS)}) WHERE json_exists(doc, '{field}')) p
                  ON p.silo_id = r.silo_id AND r.request_id > p.request_id)
        WHERE {is_breach("current_value", "limit_value")}"""
    for measure, field in (
        ("temperature", "maxTemperature"),
        ("humidity", "maxHumidity"),
    )
)

MERGED_ALERTS = build_patched_table_sql(
    ALERTS,
    "silo_id alert_type alert_level current_value email_sent message created_at",
    with_deletes=True,
)

BRIDGE_TRANSITIONS = build_transitions_sql(150, ">=")

SYNCED_REGISTRY = f"""
    SELECT device_id, silo_id, is_online AS was_online,
           (is_online OR received_at IS NOT NULL)
               AND coalesce({NOW_MICROS} - epoch_us(seen_at) <= 60000000, true) AS is_online,
           seen_at AS last_seen_at
    FROM (SELECT *, greatest(last_seen_at, received_at) AS seen_at
          FROM devices LEFT JOIN (FROM ({HEARTBEATS}) WHERE next IS NULL) USING (device_id))"""
