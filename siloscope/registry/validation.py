"""Validate request bodies against their entity's schema. Types are not coerced: "5" is not a number."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_keys,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from siloscope.functions import json_values
from siloscope.functions.times import parse_iso_time
from siloscope.operators.projection import compute_once
from siloscope.registry.entities import ENTITIES
from siloscope.session import built_once

# No whitespace, exactly one "@", and a domain of at least two labels.
_EMAIL_PATTERN = r"(?U)\A[^\s@]++@[^\s@.]++(?:\.[^\s@.]++)++\z"

_FIELD_RULE_SCHEMA = "STRUCT<kind: STRING, choices: ARRAY<STRING>, required: BOOLEAN, nullable: BOOLEAN, is_parent: BOOLEAN>"


def _build_request_schema_map() -> Column:
    """Build one constant map of all request schemas, so validation cost scales only with a body's field count."""
    schemas = {
        entity.name: {
            field.name: {
                "kind": field.kind,
                "choices": field.choices,
                "required": field.required,
                "nullable": not field.required and field.default is None,
                "is_parent": entity.is_parent_member(field),
            }
            for field in entity.members
        }
        for entity in ENTITIES
    }
    return from_json(
        lit(json.dumps(schemas)), f"MAP<STRING, MAP<STRING, {_FIELD_RULE_SCHEMA}>>"
    )


def with_validation_errors(requests: DataFrame) -> DataFrame:
    """Add the ``members`` (parsed body fields), ``is_valid`` and ``problems`` columns. A DELETE is always valid.

    ``problems`` is 'body' if the body is not a JSON object. Otherwise it holds the sorted, comma-separated names
    of fields that are unknown, of the wrong type, null but not nullable, or required but missing from a POST.
    """
    body_fields, errors = _build_validation_columns()
    validated_df = compute_once(
        compute_once(requests, members=body_fields), problems=errors
    )
    return validated_df.withColumns(
        {"is_valid": size("problems") == 0, "problems": array_join("problems", ",")}
    )


@built_once
def _build_validation_columns() -> tuple[Column, Column]:
    verb = col("verb")
    body_fields = col("members")
    schema = try_element_at(_build_request_schema_map(), col("entity"))

    def with_rule_and_kind(entry: Column) -> Column:
        rule = try_element_at(schema, entry["key"])
        kind = json_values.variant_kind(entry["value"])
        return entry.withField("rule", rule).withField("kind", kind)

    def is_invalid_field(field: Column) -> Column:
        rule = field["rule"]
        kind = field["kind"]
        text = field["value"].try_cast("string")
        is_valid = (
            when(
                kind == "null",
                rule["nullable"] | (rule["is_parent"] & (verb == "PATCH")),
            )
            .when(kind != "string", rule["kind"] == kind)
            .when(rule["kind"] == "time", parse_iso_time(text).isNotNull())
            .when(rule["kind"] == "email", text.rlike(_EMAIL_PATTERN))
            .when(
                rule["kind"] == "string",
                rule["choices"].isNull() | array_contains(rule["choices"], text),
            )
        )
        return ~coalesce(is_valid, lit(False))

    required_fields = map_keys(
        map_filter(schema, lambda _, rule: rule["required"] & (verb == "POST"))
    )
    invalid_fields = F.filter(
        transform(map_entries(body_fields), with_rule_and_kind), is_invalid_field
    )["key"]
    error_fields = sort_array(
        concat(invalid_fields, array_except(required_fields, map_keys(body_fields)))
    )
    errors = (
        when(verb == "DELETE", array())
        .when(body_fields.isNull(), lit(["body"]))
        .otherwise(error_fields)
    )
    return json_values.members(col("body")), errors


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return the POST and PATCH requests for known entities, with ``problems`` and ``is_valid`` added."""
    has_schema = col("verb").isin("POST", "PATCH") & col("entity").isin(
        [entity.name for entity in ENTITIES]
    )
    return with_validation_errors(requests.filter(has_schema)).drop("members")
