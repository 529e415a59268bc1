"""DuckDB SQL for the telemetry queries, plus fragments shared with other queries."""


def build_messages_sql(message_type: str) -> str:
    """Build a query for messages of one type, adding the device ID and the time in epoch microseconds."""
    return f"""
        SELECT *, split_part(topic, '/', 2) AS device_id, epoch_us(received_at) AS micros
        FROM raw_messages WHERE regexp_full_match(topic, 'devices/[^/]*/{message_type}')"""


def strict_json(text_expr: str) -> str:
    """Return SQL that parses JSON or yields null. Rejects bare nan/inf and trailing commas, which DuckDB allows."""
    masked_expr = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"if(regexp_matches({masked_expr}, '(?i)nan|inf|,\s*[\]}}]'), NULL, TRY_CAST({text_expr} AS JSON))"


def json_kind(json_expr: str) -> str:
    """Return SQL that maps a JSON value's type to the type name used by this library."""
    return f"""
        CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN 'string'
             WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(json_type({json_expr})) END"""


def to_epoch_seconds(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to epoch seconds, rounding down."""
    return f"floor(epoch_us({timestamp_expr}) / 1e6)::BIGINT"


def with_payload_fields(source_sql: str) -> str:
    """Add a ``members`` column with the payload parsed as a JSON object, unwrapping double-encoded JSON."""
    return f"""
        SELECT * EXCLUDE (outer_value, inner_value), if(json_type(inner_value) = 'OBJECT', inner_value, NULL) AS members
        FROM (SELECT *, {strict_json("payload")} AS outer_value,
                     if(json_type(outer_value) = 'VARCHAR', {strict_json("(outer_value ->> '$')")}, outer_value)
                         AS inner_value
              FROM ({source_sql}))"""


def _parse_measure(name: str) -> str:
    text = f"(members ->> '{name}')"
    return rf"""
        CASE {json_kind(f"members -> '{name}'")}
            WHEN 'number' THEN TRY_CAST({text} AS DOUBLE)
            WHEN 'boolean' THEN ({text} = 'true')::DOUBLE
            WHEN 'string' THEN if(
                regexp_full_match(lower(trim({text}, ' ')), '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|-?inf(inity)?'),
                TRY_CAST(trim({text}, ' ') AS DOUBLE), NULL)
        END AS {name}"""


def build_readings_sql(source_sql: str) -> str:
    """Build a query that adds the timestamp, parsed measurements and calibrated CO2 concentration."""
    return f"""
        SELECT *, make_timestamptz(epoch_s * 1000000) AS ts,
               CASE WHEN isfinite(mq_rs) AND mq_rs > 0
                    THEN round(pow(10, (log10(mq_rs / 1040) - 1.92e0) / -0.42e0), 2) END AS co2_ppm
        FROM (SELECT *, {_parse_measure("temperature")}, {_parse_measure("humidity")}, {_parse_measure("mq_rs")}
              FROM ({with_payload_fields(source_sql)}))"""


READINGS = build_readings_sql("FROM sensor_history")

TYPED_READINGS = f"SELECT device_id, ts, payload, temperature, humidity, mq_rs, co2_ppm FROM ({READINGS})"

DECODED_RECORDS = f"""
    WITH parsed AS (
        SELECT *, try(decode(record_value)) AS utf8, {strict_json("utf8")} AS doc
        FROM (SELECT DISTINCT log_partition, log_offset, record_value, arrived_at FROM envelope_log)
    ), judged AS (
        SELECT *, CASE
            WHEN record_value IS NOT NULL AND utf8 IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN json_type(doc, '$.device_id') NOT IN ('NULL', 'VARCHAR')
              OR json_type(doc, '$.timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
              OR TRY_CAST(doc ->> 'timestamp' AS HUGEINT) NOT BETWEEN 0 AND 253402300799 THEN 'bad_field'
            ELSE 'ok' END AS status,
            if(status = 'ok', coalesce(nullif((doc -> 'payload')::VARCHAR, 'null'), '{{}}'), NULL) AS payload
        FROM parsed
    )
    SELECT log_partition, log_offset, arrived_at, status,
           if(status = 'ok', coalesce(doc ->> 'device_id', 'unknown'), NULL) AS device_id,
           if(status = 'ok', coalesce(TRY_CAST(doc ->> 'timestamp' AS BIGINT), {to_epoch_seconds("arrived_at")}), NULL)
               AS epoch_s,
           {json_kind("payload")} AS payload_kind, payload
    FROM judged"""

ENVELOPES = f"""
    SELECT *, (epoch_us(arrived_at) - epoch_s * 1000000) / 1e6 AS delay_s
    FROM ({DECODED_RECORDS}) WHERE status = 'ok'"""

FORWARDED_MESSAGES = f"""
    SELECT seq, device_id, {to_epoch_seconds("received_at")} AS epoch_s, json({strict_json("payload")}) AS doc
    FROM ({build_messages_sql("data")}) WHERE doc IS NOT NULL"""

LEGACY_ENVELOPES = f"""
    WITH judged AS (
        SELECT *, {json_kind("doc -> 'mq_rs'")} AS kind, (doc -> 'mq_rs')::VARCHAR AS spelled,
               CASE WHEN kind = 'number' THEN TRY_CAST(spelled AS DOUBLE) WHEN spelled = 'true' THEN 1 END AS ohms,
               coalesce(spelled NOT IN ('null', 'false', '""', '[]', '{{}}'), false)
                   AND ohms IS DISTINCT FROM 0 AS enriched
        FROM ({FORWARDED_MESSAGES}) WHERE json_type(doc) = 'OBJECT'
    )
    SELECT seq, device_id, epoch_s, enriched,
           CASE WHEN enriched THEN if(ohms > 0, round(116.6020682e0 * pow(ohms / 5500, -2.7690348537e0), 2), NULL)
                WHEN {json_kind("doc -> 'co2_ppm'")} = 'number' THEN TRY_CAST(doc ->> 'co2_ppm' AS DOUBLE)
           END AS co2_ppm,
           (len(json_keys(doc)) + (enriched AND NOT json_exists(doc, 'co2_ppm'))::INT)::INT AS member_count
    FROM judged"""

DEVICE_LAST_STATE = f"""
    SELECT device_id, log_partition, log_offset, epoch_s, payload, temperature, humidity,
           count(*) OVER (PARTITION BY device_id) AS updates,
           max(epoch_s) OVER (PARTITION BY device_id) > epoch_s AS is_stale
    FROM ({build_readings_sql(ENVELOPES)})
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY arrived_at DESC, log_partition DESC, log_offset DESC) = 1"""

SUBSCRIBED_UPDATES = f"""
    SELECT log_partition, log_offset, arrived_at, device_id, epoch_s, temperature, humidity
    FROM ({build_readings_sql(ENVELOPES)})
    WHERE EXISTS (FROM api_requests WHERE verb = 'GET' AND entity = 'device_updates'
                                      AND target_key = device_id AND requested_at <= arrived_at)"""

_LAST_STORED_SECOND = (
    f"(SELECT {to_epoch_seconds('max(stored_at)')} FROM sensor_history)"
)

RECENT_HISTORY = f"""
    SELECT *, to_timestamp(floor(epoch_s / 3600) * 3600) AS hour_start
    FROM sensor_history WHERE epoch_s >= {_LAST_STORED_SECOND} - 300"""

RETENTION_REPORT = f"""
    SELECT device_id, count(*) FILTER (NOT stays) AS removed, count(*) FILTER (stays) AS kept,
           min(epoch_s) FILTER (stays) AS oldest_kept_s, max(epoch_s) FILTER (stays) AS newest_kept_s
    FROM (SELECT *, epoch_s > {_LAST_STORED_SECOND} - 18000 AS stays FROM sensor_history)
    GROUP BY device_id"""

DEVICE_HISTORY_SERIES = """
    SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY epoch_s, payload) AS entry_no,
           'device:history:' || device_id AS history_key, epoch_s, payload
    FROM sensor_history"""

DEVICE_MAPPING_STATUS = """
    SELECT h.device_id,
           CASE WHEN d.device_id IS NULL THEN 'unregistered'
                WHEN coalesce(d.silo_id, 0) = 0 THEN 'unassigned'
                WHEN s.silo_id IS NULL THEN 'silo_missing'
                ELSE 'ready' END AS status,
           d.silo_id, count(*) AS entries, min(epoch_s) AS first_epoch_s, max(epoch_s) AS last_epoch_s
    FROM sensor_history h
    LEFT JOIN devices d ON d.device_id = h.device_id
    LEFT JOIN silos s ON s.silo_id = d.silo_id
    GROUP BY ALL"""

_CHART_CANDIDATES = f"""
    SELECT device_id, 'history' AS origin, epoch_s, payload FROM sensor_history
    UNION ALL SELECT device_id, 'live', epoch_s, payload FROM ({ENVELOPES})"""

CHART_SERIES = f"""
    SELECT device_id, origin, epoch_s * 1000 AS ts_ms, temperature, humidity
    FROM ({build_readings_sql(_CHART_CANDIDATES)})
    WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
      AND list_has_all(json_keys(members), ['temperature', 'humidity'])"""
