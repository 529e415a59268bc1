"""Parse semi-structured sensor payloads into typed readings. Malformed payloads yield nulls, not dropped rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    isnotnull,
    lit,
    timestamp_seconds,
    to_json,
    unix_micros,
    when,
)

from siloscope.functions import json_values, plain_json
from siloscope.functions.calibration import BASELINE_OHMS, co2_ppm
from siloscope.functions.times import MICROS_PER_SECOND
from siloscope.operators.projection import compute_once
from siloscope.session import built_once

# Payload fields used for analytics: °C, % humidity, and gas-sensor resistance in ohms.
CLIMATE_MEASURES = ("temperature", "humidity")
MEASURES = (*CLIMATE_MEASURES, "mq_rs")

# Readings stored with a longer delay than this are excluded from the live report.
ALLOWED_DELAY_SECONDS = 600

# Matches a quoted number. A plain cast would also accept values such as "1d" and "0x1p3".
_NUMERIC_STRING_PATTERN = r'(?i)\A" *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|nan|-?inf(?:inity)?) *+"\z'


def with_measures(
    df: DataFrame, names: Sequence[str] = CLIMATE_MEASURES, only_complete: bool = False
) -> DataFrame:
    """Extract the fields in ``names`` from the JSON ``payload`` column and add them as doubles.

    The payload must be a JSON object or a string-encoded object; anything else is treated as having no fields.
    With ``only_complete``, keep only rows where every field is present, even if its value is null or invalid.
    """
    projections, measure_cols, is_complete = _build_measure_expressions(*names)
    for projection in projections:
        df = df.withColumns(projection)
    if only_complete:
        df = (
            compute_once(df, _is_complete=is_complete)
            .filter("_is_complete")
            .drop("_is_complete")
        )
    return compute_once(df, **measure_cols).drop(*chain.from_iterable(projections))


@built_once
def _build_measure_expressions(
    *names: str,
) -> tuple[list[dict[str, Column]], dict[str, Column], Column]:
    json_text = col("_text")
    is_plain = col("_is_plain")
    parsed = json_values.fields(
        json_text, ", ".join(f"{name} VARIANT" for name in names)
    )
    raw_fields = {
        f"_{name}": when(
            is_plain, plain_json.extract_member(json_text, name)
        ).otherwise(to_json(f"_parsed.{name}"))
        for name in names
    }
    projections = [
        {"_text": json_values.unquote(col("payload"))},
        {"_is_plain": plain_json.is_searchable(json_text, names)},
        {"_parsed": when(~is_plain, parsed)},
        raw_fields,
    ]
    measure_cols = {name: _parse_measure(col(f"_{name}")) for name in names}
    return projections, measure_cols, reduce(and_, map(isnotnull, raw_fields))


def _parse_measure(raw_value: Column) -> Column:
    """Cast JSON numbers and numeric strings to double, booleans to 1 or 0, and anything else to null."""
    return (
        when(json_values.is_number(raw_value), raw_value.cast("double"))
        .when(raw_value.isin("true", "false"), (raw_value == "true").cast("double"))
        .when(
            raw_value.rlike(_NUMERIC_STRING_PATTERN),
            btrim(raw_value, lit('" ')).cast("double"),
        )
    )


def parse_readings(
    entries: DataFrame, baseline_ohms: float = BASELINE_OHMS
) -> DataFrame:
    """Add ``ts``, the three measures and ``co2_ppm`` to rows that have ``epoch_s`` and ``payload``.

    CO₂ is always calibrated here; any estimate included in the payload is ignored.
    """
    return with_measures(entries, MEASURES).withColumns(_derived_columns(baseline_ohms))


@built_once
def _derived_columns(baseline_ohms: float) -> dict[str, Column]:
    return {
        "ts": timestamp_seconds("epoch_s"),
        "co2_ppm": co2_ppm(col("mq_rs"), baseline_ohms),
    }


def delay_seconds(arrival_col: str) -> Column:
    """Return the seconds from event time (``epoch_s``) to arrival; negative if the sender's clock runs ahead."""
    return (
        unix_micros(arrival_col) - col("epoch_s") * MICROS_PER_SECOND
    ) / MICROS_PER_SECOND
