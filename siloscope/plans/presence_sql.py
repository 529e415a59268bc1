"""DuckDB SQL for the device presence and command queries."""

from siloscope.plans.telemetry_sql import build_messages_sql

START_MICROS = "(SELECT epoch_us(min(received_at)) FROM raw_messages)"
NOW_MICROS = "(SELECT epoch_us(max(received_at)) FROM raw_messages)"

HEARTBEATS = f"""
    SELECT *, lag(micros) OVER in_order AS previous, lead(micros) OVER in_order AS next
    FROM (SELECT DISTINCT device_id, received_at, micros FROM ({build_messages_sql("hello")}))
    WINDOW in_order AS (PARTITION BY device_id ORDER BY micros)"""


def build_transitions_sql(timeout_seconds: int, comparison_op: str) -> str:
    """Build a query for online and offline transitions, using ``comparison_op`` to test gaps against the timeout."""
    timeout_micros = timeout_seconds * 1_000_000
    return f"""
        SELECT device_id, received_at AS changed_at, 'online' AS new_state, received_at AS last_seen_at
        FROM ({HEARTBEATS}) WHERE previous IS NULL OR micros - previous {comparison_op} {timeout_micros}
        UNION ALL
        SELECT device_id, make_timestamptz(micros + {timeout_micros}), 'offline', received_at
        FROM ({HEARTBEATS}) WHERE coalesce(next, {NOW_MICROS}) - micros {comparison_op} {timeout_micros}"""


ONLINE_DEVICES = f"""
    SELECT device_id, received_at AS last_seen_at, ({NOW_MICROS} - micros) / 1e6 AS age_s, count(*) OVER () AS online_count
    FROM ({HEARTBEATS}) WHERE next IS NULL AND {NOW_MICROS} - micros < 150000000"""

REGISTRY_TRANSITIONS = f"""
    SELECT device_id, changed_at, new_state, silo_id FROM ({build_transitions_sql(60, ">")}) JOIN devices USING (device_id)"""

DEVICE_UPTIME = f"""
    WITH heard AS (
        SELECT device_id, count(*) FILTER (previous IS NULL OR micros - previous > 60000000) AS sessions,
               sum(least(60000000, coalesce(next, {NOW_MICROS}) - micros)) AS online,
               greatest(min(micros) - {START_MICROS}, max(coalesce(next, {NOW_MICROS}) - micros) - 60000000) AS outage
        FROM ({HEARTBEATS}) GROUP BY device_id
    )
    SELECT device_id, silo_id, coalesce(sessions, 0) AS sessions, coalesce(online, 0) / 1e6 AS online_s,
           coalesce(outage, {NOW_MICROS} - {START_MICROS}, 0) / 1e6 AS longest_outage_s,
           100 * coalesce(online, 0) / nullif({NOW_MICROS} - {START_MICROS}, 0) AS uptime_pct
    FROM devices LEFT JOIN heard USING (device_id)"""

COVERAGE_GAPS = f"""
    WITH marks AS (
        SELECT silo_id, micros FROM ({HEARTBEATS}) JOIN devices USING (device_id)
        UNION ALL SELECT silo_id, {NOW_MICROS} FROM silos
    ), gaps AS (
        SELECT silo_id, micros AS until,
               coalesce(lag(micros) OVER (PARTITION BY silo_id ORDER BY micros) + 60000000, {START_MICROS}) AS since
        FROM marks
    )
    SELECT silo_id, make_timestamptz(since) AS gap_start, make_timestamptz(until) AS gap_end,
           (until - since) / 1e6 AS gap_s, company_id,
           (SELECT count(*) FROM devices d WHERE d.silo_id = silos.silo_id) AS device_count
    FROM gaps JOIN silos USING (silo_id) WHERE in_use AND until - since >= 300000000"""

FLEET_TIMELINE = f"""
    WITH checks AS (
        SELECT unnest(generate_series(ceil({START_MICROS} / 6e7)::BIGINT, floor({NOW_MICROS} / 6e7)::BIGINT)) * 60000000 AS moment
    ), beats AS (
        SELECT *, device_id IN (SELECT device_id FROM devices) AS is_registered FROM ({HEARTBEATS})
    )
    SELECT make_timestamptz(moment) AS check_at, count(DISTINCT device_id) AS bridge_online,
           count(DISTINCT device_id) FILTER (NOT is_registered) AS unregistered_online,
           count(DISTINCT device_id) FILTER (is_registered AND moment - micros <= 60000000) AS registry_online
    FROM checks LEFT JOIN beats ON micros <= moment AND micros > moment - 150000000 GROUP BY moment"""

ROUTED_COMMANDS = f"""
    SELECT c.*, h.received_at AS last_seen_at,
           if(epoch_us(issued_at) - micros < 150000000, 'sent', 'offline') AS status,
           if(status = 'sent', 'devices/' || c.device_id || '/commands', NULL) AS topic
    FROM commands c ASOF LEFT JOIN ({HEARTBEATS}) h ON c.device_id = h.device_id AND c.issued_at >= h.received_at"""

RESPONSE_DELAYS = f"""
    SELECT command_id, c.device_id, command, issued_at, next_seq, received_at AS next_data_at,
           (epoch_us(received_at) - epoch_us(issued_at)) / 1e6 AS delay_s
    FROM (FROM ({ROUTED_COMMANDS}) WHERE status = 'sent') c
    ASOF LEFT JOIN (SELECT device_id, received_at, min(seq) AS next_seq FROM ({build_messages_sql("data")}) GROUP BY ALL) m
        ON c.device_id = m.device_id AND c.issued_at < m.received_at"""
