"""Declared schemas of the input tables. Timestamps are UTC; units are degrees Celsius, % humidity and CO2 ppm."""

_AUDIT_COLUMNS_DDL = "created_at TIMESTAMP, updated_at TIMESTAMP"

SCHEMAS = {
    # Telemetry at its three stages: raw messages, the envelope log, and stored history.
    "raw_messages": "seq BIGINT, topic STRING, payload STRING, received_at TIMESTAMP",
    "envelope_log": (
        "log_offset BIGINT, log_partition INT, record_key BINARY, record_value BINARY, arrived_at TIMESTAMP"
    ),
    "sensor_history": "device_id STRING, epoch_s BIGINT, payload STRING, stored_at TIMESTAMP",
    "commands": "command_id BIGINT, device_id STRING, command STRING, issued_at TIMESTAMP",
    # The six stored tables.
    "companies": (
        f"company_id BIGINT, company_name STRING, cnpj STRING, description STRING, address STRING, "
        f"{_AUDIT_COLUMNS_DDL}"
    ),
    "users": (
        f"user_id BIGINT, company_id BIGINT, user_name STRING, email STRING, password_hash STRING, "
        f"user_role STRING, mfa BOOLEAN, mfa_secret STRING, mfa_enabled_at TIMESTAMP, {_AUDIT_COLUMNS_DDL}"
    ),
    "silos": (
        f"silo_id BIGINT, company_id BIGINT, silo_name STRING, description STRING, grain STRING, "
        f"in_use BOOLEAN, max_temperature DOUBLE, min_temperature DOUBLE, max_humidity DOUBLE, "
        f"min_humidity DOUBLE, max_air_quality DOUBLE, min_air_quality DOUBLE, {_AUDIT_COLUMNS_DDL}"
    ),
    "devices": (
        f"device_id STRING, silo_id BIGINT, device_name STRING, is_online BOOLEAN, last_seen_at TIMESTAMP, "
        f"{_AUDIT_COLUMNS_DDL}"
    ),
    "alerts": (
        f"alert_id BIGINT, silo_id BIGINT, alert_type STRING, alert_level STRING, current_value DOUBLE, "
        f"email_sent BOOLEAN, message STRING, {_AUDIT_COLUMNS_DDL}"
    ),
    "stored_metrics": (
        "metric_id BIGINT, silo_id BIGINT, period_start TIMESTAMP, period_end TIMESTAMP, "
        "avg_temperature DOUBLE, avg_humidity DOUBLE, avg_co2_ppm DOUBLE, max_temperature DOUBLE, "
        "min_temperature DOUBLE, max_humidity DOUBLE, min_humidity DOUBLE, std_temperature DOUBLE, "
        "std_humidity DOUBLE, std_co2_ppm DOUBLE, pct_over_temp DOUBLE, pct_over_hum DOUBLE, "
        "corr_temp_hum DOUBLE, corr_temp_co2 DOUBLE, created_at TIMESTAMP"
    ),
    # Labelled windows for the spoilage model, and pending management API requests.
    "spoilage_samples": (
        "sample_id BIGINT, silo_id BIGINT, observed_at TIMESTAMP, avg_temperature DOUBLE, "
        "avg_humidity DOUBLE, avg_co2_ppm DOUBLE, std_temperature DOUBLE, std_humidity DOUBLE, "
        "pct_over_temp DOUBLE, pct_over_hum DOUBLE, spoiled INT"
    ),
    "api_requests": (
        "request_id BIGINT, requested_at TIMESTAMP, verb STRING, entity STRING, target_key STRING, "
        "body STRING"
    ),
}

# Columns added to period records when this library scores or ingests them. They are optional in input tables.
SCORE_COLUMNS = ("environment_score", "risk_probability", "risk_category")


def column_types(table: str) -> dict[str, str]:
    """Map each declared column of ``table`` to its lowercase SQL type, in column order."""
    return dict(column.lower().split() for column in SCHEMAS[table].split(","))


# Columns of a period record that hold summary statistics of its readings.
STATISTIC_COLUMNS = tuple(
    name
    for name, data_type in column_types("stored_metrics").items()
    if data_type == "double"
)
