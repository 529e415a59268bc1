"""Route incoming device messages by topic and wrap data messages in envelopes for the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    map_concat,
    map_filter,
    pmod,
    to_json,
    unix_seconds,
    when,
)

from siloscope.functions import json_values, routing
from siloscope.functions.calibration import LEGACY_BASELINE_OHMS, legacy_co2_ppm
from siloscope.operators.projection import compute_once

LOG_PARTITIONS = 12

# Values of mq_rs, besides zero, that the legacy bridge treats as "no gas sensor".
_EMPTY_GAS_VALUES = ("null", "false", '""', "[]", "{}")


def filter_device_messages(messages: DataFrame, *kinds: str) -> DataFrame:
    """Keep messages on ``devices/<id>/<kind>`` for any of ``kinds`` and add their ``device_id``."""
    topic = col("topic")
    matches_topic = lit(False)
    for kind in kinds:
        matches_topic |= routing.is_topic(topic, kind)
    return messages.filter(matches_topic).withColumn(
        "device_id", routing.device_id_from_topic(topic)
    )


def get_heartbeats(messages: DataFrame) -> DataFrame:
    """Return heartbeats, identified by topic alone. Payloads are ignored and data messages do not count."""
    return filter_device_messages(messages, routing.HELLO).select(
        "device_id", "received_at", "seq"
    )


def build_envelopes(messages: DataFrame) -> DataFrame:
    """Add an ``envelope`` to each data message, or a rejection ``reason`` if its payload cannot be forwarded."""
    validated = compute_once(
        filter_device_messages(messages, routing.DATA),
        _json=json_values.as_sent(col("payload")),
    )
    return _with_envelope(validated, col("_json"), col("_json"), "not_json").drop(
        "_json"
    )


def build_legacy_envelopes(
    messages: DataFrame, baseline_ohms: float = LEGACY_BASELINE_OHMS
) -> DataFrame:
    """Like ``build_envelopes``, but for the legacy format, which encodes an object payload as a JSON string.

    A payload with a gas reading is ``enriched``: its ``co2_ppm`` field is set to the estimate, or to
    null if the reading is not a positive number.
    """
    fields = col("_members")
    reading = col("_reading")
    ohms = when(reading == "true", 1.0).when(
        json_values.is_number(reading), reading.cast("double")
    )
    co2_estimate = legacy_co2_ppm(col("_ohms"), baseline_ohms).cast("variant")
    enriched_fields = map_concat(
        map_filter(fields, lambda name, _: name != "co2_ppm"),
        create_map(lit("co2_ppm"), co2_estimate),
    )
    has_reading = (
        reading.isNotNull()
        & ~reading.isin(*_EMPTY_GAS_VALUES)
        & ~col("_ohms").eqNullSafe(0.0)
    )
    payload_json = json_values.quote(
        to_json(when(col("enriched"), enriched_fields).otherwise(fields))
    )
    parsed = (
        compute_once(
            filter_device_messages(messages, routing.DATA),
            _members=json_values.members(col("payload")),
        )
        .withColumn("_reading", to_json(fields["mq_rs"]))
        .withColumn("_ohms", ohms)
        .withColumn("enriched", has_reading)
    )
    return _with_envelope(parsed, payload_json, fields, "not_json_object").drop(
        "_members", "_reading", "_ohms"
    )


def _with_envelope(
    messages: DataFrame, payload_json: Column, parsed: Column, parse_error_reason: str
) -> DataFrame:
    """Add ``envelope`` and ``reason``. The timestamp is the receive time, because sensor clocks are unreliable."""
    envelope = serialize_envelope(
        col("device_id"), payload_json, unix_seconds("received_at")
    )
    is_empty = coalesce(col("payload"), lit("")) == ""
    reason = when(is_empty, "no_payload").when(parsed.isNull(), parse_error_reason)
    return messages.withColumns({"envelope": envelope, "reason": reason})


def serialize_envelope(
    device_id: Column, payload_json: Column, epoch_s: Column
) -> Column:
    """Serialize an envelope to the JSON format used by the log and the device channels."""
    return json_values.build_json_object(
        device_id=json_values.quote(device_id),
        payload=payload_json,
        timestamp=epoch_s.cast("string"),
    )


def rejected_messages(envelopes: DataFrame) -> DataFrame:
    """Return the rejected data messages in their original form, with the rejection reason."""
    return envelopes.filter(col("reason").isNotNull()).select(
        "seq", "topic", "payload", "received_at", "reason"
    )


def to_log_records(
    envelopes: DataFrame,
    *extra_cols: str,
    partitions: int = LOG_PARTITIONS,
    keyed: bool = True,
) -> DataFrame:
    """Convert envelopes to ``envelope_log`` records, using the message's ``seq`` as the offset.

    Keyed records are partitioned by device, preserving per-device order; unkeyed records are spread by ``seq``.
    """
    key = col("device_id") if keyed else lit(None)
    return envelopes.filter(col("reason").isNull()).select(
        col("seq").alias("log_offset"),
        pmod(F.hash("device_id" if keyed else "seq"), lit(partitions)).alias(
            "log_partition"
        ),
        key.cast("binary").alias("record_key"),
        col("envelope").cast("binary").alias("record_value"),
        col("received_at").alias("arrived_at"),
        *extra_cols,
    )
