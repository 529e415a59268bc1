"""Decode the envelope log and derive each device's latest state and live updates."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    substring_index,
    try_parse_json,
    try_validate_utf8,
    unix_seconds,
    when,
    xxhash64,
)

from siloscope.functions import json_values, plain_json, routing
from siloscope.operators.messages import serialize_envelope
from siloscope.operators.ordering import Timeline, aggregate_as_of
from siloscope.operators.projection import compute_once
from siloscope.operators.readings import with_measures
from siloscope.operators.skew import lookup_join
from siloscope.session import built_once
from siloscope.sources.scratch import materialize
from siloscope.sources.tables import repartition_small_scan

# Defaults for envelopes with a missing device ID or payload.
UNKNOWN_DEVICE = "unknown"
EMPTY_PAYLOAD = "{}"

# The last second of the year 9999.
_MAX_EPOCH_S = 253_402_300_799

# Pre-filter for string payloads. Also matches Unicode escapes that could encode the "payload" field name.
_MAY_HAVE_STRING_PAYLOAD = r'"payload"\s*:\s*"|\\u00[67]'

# Matches the envelope format the bridges write, which can skip JSON parsing. Group 1 captures the payload.
_FAST_PATH_ENVELOPE_PATTERN = (
    rf'\A\{{"device_id": ?+{plain_json.UNESCAPED_STRING_PATTERN}, ?+"payload": ?+({plain_json.CANONICAL_VALUE_PATTERN}), ?+'
    r'"timestamp": ?+[1-9]\d{0,10}+\}\z'
)

# Captures the raw payload of a minified envelope with up to 16 scalar fields on either side of it.
_SCALAR_FIELD_PATTERN = (
    rf'{json_values.STRING}:(?:{json_values.STRING}|[^,"{{}}\[\]]++)'
)
_RAW_PAYLOAD_PATTERN = rf'(?s)\A\{{(?:{_SCALAR_FIELD_PATTERN},){{0,16}}?"payload":(.*?)(?:,{_SCALAR_FIELD_PATTERN}){{0,16}}+\}}\z'

_DECODE_RESULT_FIELDS = ("status", "device_id", "epoch_s", "payload")

LOG_POSITION_COLUMNS = ("log_partition", "log_offset")


def find_duplicate_offsets(log: DataFrame) -> DataFrame:
    """Return redelivered log positions with their duplicate count, ``surplus``. Only the positions are shuffled."""
    return materialize(
        log.groupBy(*LOG_POSITION_COLUMNS)
        .agg((count("*") - 1).alias("surplus"))
        .filter("surplus > 0")
    )


def deduplicate_batch(records: DataFrame) -> DataFrame:
    """Deduplicate records in a single pass with a full shuffle. Suitable for a streaming micro-batch."""
    first_arrived_at = F.min("arrived_at").alias("arrived_at")
    return records.groupBy(*records.drop("record_key", "arrived_at").columns).agg(
        first_arrived_at
    )


def deduplicate_log(log: DataFrame) -> DataFrame:
    """Deduplicate a full log, aggregating only the redelivered records."""
    duplicate_offsets = find_duplicate_offsets(log)
    unique_records = _repartition_log(log).join(
        duplicate_offsets, list(LOG_POSITION_COLUMNS), "left_anti"
    )
    return unique_records.unionByName(
        deduplicate_batch(
            lookup_join(log, duplicate_offsets, LOG_POSITION_COLUMNS, "left_semi")
        )
    )


def _repartition_log(log: DataFrame) -> DataFrame:
    """Repartition a small scan, such as a single-file log. Only worthwhile on the branch that is fully decoded."""
    return repartition_small_scan(log.drop("record_key"), "envelope_log")


def decode(records: DataFrame) -> DataFrame:
    """Add each record's ``status`` and, if it is 'ok', the envelope fields with defaults applied.

    The other statuses are 'not_utf8', 'not_json', 'not_object' and 'bad_field'. ``payload`` is the original
    JSON text, minified. Its numbers and escapes are re-serialized only if the envelope has additional nested
    fields or dozens of scalar fields.
    """
    decode_columns = _build_decode_columns()
    for name, expr in decode_columns.items():
        records = records.withColumn(name, expr)
    return (
        compute_once(records, _outcome=col("_outcome"))
        .select("*", "_outcome.*")
        .drop(*decode_columns)
    )


@built_once
def _build_decode_columns() -> dict[str, Column]:
    text = col("_text")
    fast_path_payload = col("_usual_payload")
    fast_path_result = _build_decode_result(
        "ok",
        substring_index(substring_index(text, '"', 4), '"', -1),
        btrim(substring_index(text, ":", -1), lit(" }")).cast("bigint"),
        plain_json.compact(fast_path_payload),
    )
    parsed = json_values.fields(
        text, "device_id VARIANT, timestamp VARIANT, payload STRING"
    )
    return {
        "_text": try_validate_utf8(col("record_value").cast("string")),
        "_usual_payload": regexp_extract(text, _FAST_PATH_ENVELOPE_PATTERN, 1),
        "_found": when(fast_path_payload == "", parsed),
        "_outcome": when(fast_path_payload != "", fast_path_result).otherwise(
            _parse_envelope(text, col("_found"))
        ),
    }


def _parse_envelope(text: Column, parsed: Column) -> Column:
    device_id = parsed["device_id"]
    timestamp = parsed["timestamp"]
    payload = parsed["payload"]

    # Parsing the payload as STRING preserves field order but unquotes strings, so re-parse to detect those.
    payload_type = schema_of_variant(
        json_values.fields(text, "payload VARIANT")["payload"]
    )
    is_string = text.rlike(_MAY_HAVE_STRING_PAYLOAD) & (payload_type == "STRING")
    reserialized = when(is_string, json_values.quote(payload)).otherwise(payload)
    raw_payload = regexp_extract(json_values.minify_json(text), _RAW_PAYLOAD_PATTERN, 1)
    envelope = _build_decode_result(
        "ok",
        coalesce(device_id.try_cast("string"), lit(UNKNOWN_DEVICE)),
        coalesce(timestamp.try_cast("bigint"), unix_seconds("arrived_at")),
        when(payload.isNull(), EMPTY_PAYLOAD)
        .when(json_values.is_valid(raw_payload), raw_payload)
        .otherwise(reserialized),
    )
    is_valid_device_id = _is_missing_or_null(device_id) | (
        schema_of_variant(device_id) == "STRING"
    )
    is_valid_timestamp = _is_missing_or_null(timestamp) | (
        (schema_of_variant(timestamp) == "BIGINT")
        & timestamp.try_cast("bigint").between(0, _MAX_EPOCH_S)
    )
    return (
        when(parsed.isNotNull() & is_valid_device_id & is_valid_timestamp, envelope)
        .when(parsed.isNotNull(), _build_decode_result("bad_field"))
        .when(
            text.isNull() & col("record_value").isNotNull(),
            _build_decode_result("not_utf8"),
        )
        .when(
            json_values.is_object(text) | try_parse_json(text).isNull(),
            _build_decode_result("not_json"),
        )
        .otherwise(_build_decode_result("not_object"))
    )


def _build_decode_result(status: str, *fields: Column) -> Column:
    return struct(
        *(
            lit(value).alias(name)
            for name, value in zip_longest(_DECODE_RESULT_FIELDS, [status, *fields])
        )
    )


def _is_missing_or_null(field: Column) -> Column:
    return field.isNull() | is_variant_null(field)


def get_valid_envelopes(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded envelopes."""
    return decoded.filter(col("status") == "ok").select(
        *LOG_POSITION_COLUMNS, "arrived_at", "device_id", "epoch_s", "payload"
    )


def get_quarantined_records(decoded: DataFrame) -> DataFrame:
    """Return the records that failed to decode, with their original bytes and the failure reason."""
    reason = col("status").alias("reason")
    return decoded.filter(col("status") != "ok").select(
        *LOG_POSITION_COLUMNS, "arrived_at", "record_value", reason
    )


def extract_envelopes(log: DataFrame) -> DataFrame:
    """Return the log's valid envelopes, with redeliveries deduplicated."""
    return get_valid_envelopes(decode(deduplicate_log(log)))


def last_state(log: DataFrame) -> DataFrame:
    """Return each device's latest envelope by arrival, flagged ``is_stale`` if an earlier one has a newer event time.

    Redeliveries cannot change which envelope is latest, so they are only subtracted from ``updates``.
    """
    duplicates = deduplicate_batch(
        lookup_join(log, find_duplicate_offsets(log), LOG_POSITION_COLUMNS, "inner")
    )
    weighted = (
        _repartition_log(log).withColumn("surplus", lit(-1)).unionByName(duplicates)
    )
    latest = F.max(struct("arrived_at", *LOG_POSITION_COLUMNS, "epoch_s", "payload"))
    is_stale = F.max("epoch_s") > latest["epoch_s"]
    by_device = decode(weighted).filter(col("status") == "ok").groupBy("device_id")
    states = by_device.agg(
        latest.alias("last"),
        (-F.sum("surplus")).alias("updates"),
        is_stale.alias("is_stale"),
    )
    return with_measures(states.select("device_id", "last.*", "updates", "is_stale"))


def states_from_history(history: DataFrame) -> DataFrame:
    """Convert history entries to candidate states for ``get_latest_states``."""
    null_position = lit(None).cast("int").alias("log_partition"), lit(None).cast(
        "bigint"
    ).alias("log_offset")
    return _build_candidate_states(
        history.select("*", *null_position), "history", "stored_at"
    )


def states_from_log(envelopes: DataFrame) -> DataFrame:
    """Convert envelopes to candidate states for ``get_latest_states``."""
    return _build_candidate_states(envelopes, "log", "arrived_at")


def _build_candidate_states(
    df: DataFrame, origin: str, written_at_col: str
) -> DataFrame:
    source_cols = lit(origin).alias("origin"), col(written_at_col).alias("written_at")
    return df.select(
        "device_id", *source_cols, *LOG_POSITION_COLUMNS, "epoch_s", "payload"
    )


def get_latest_states(candidates: DataFrame) -> DataFrame:
    """Return one state per device, preferring the log over history and then the latest write.

    The output has the candidate schema and can be merged again. Merging is order-independent and idempotent.
    """
    # Structs compare field by field, and 'log' sorts after 'history'.
    precedence = struct(
        "origin", "written_at", *LOG_POSITION_COLUMNS, "epoch_s", "payload"
    )
    return (
        candidates.groupBy("device_id")
        .agg(F.max(precedence).alias("state"))
        .select("device_id", "state.*")
    )


def device_updates(envelopes: DataFrame, *extra_cols: str) -> DataFrame:
    """Route every envelope, including resends, to its device's live channel. ``extra_cols`` are passed through."""
    return envelopes.select(
        *LOG_POSITION_COLUMNS,
        "arrived_at",
        routing.device_channel("device_id").alias("channel"),
        "device_id",
        "epoch_s",
        serialize_envelope(col("device_id"), col("payload"), col("epoch_s")).alias(
            "message"
        ),
        *extra_cols,
    )


def filter_subscribed_envelopes(
    envelopes: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Keep the envelopes that arrived at or after their device's first subscription."""
    first_subscriptions = subscriptions.groupBy("device_id").agg(
        F.min("requested_at").alias("opened_at")
    )
    joined = lookup_join(envelopes, first_subscriptions, "device_id", "inner")
    return joined.filter(col("arrived_at") >= col("opened_at")).select(
        *envelopes.columns
    )


def get_subscriptions(requests: DataFrame) -> DataFrame:
    """Return the requests that subscribe to a device's live channel. Subscriptions never expire."""
    return requests.filter(
        (col("verb") == "GET") & (col("entity") == "device_updates")
    ).select("request_id", "requested_at", col("target_key").alias("device_id"))


def with_subscriber_count(updates: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count the subscriptions to each update's device that were active when it arrived."""
    with_counts = aggregate_as_of(
        Timeline(updates, "arrived_at", xxhash64(*LOG_POSITION_COLUMNS)),
        Timeline(subscriptions, "requested_at", "request_id"),
        ["device_id"],
        subscribers=(F.sum, lit(1)),
    )
    return with_counts.fillna(0, ["subscribers"])
