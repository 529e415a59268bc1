"""Fast path for typical sensor payloads that skips the JSON parser, which otherwise dominates a job's cost.

A plain object has no escapes or arrays, at most one level of nested objects, and at most one space after a
separator. A regex match proves that text has this form and is valid JSON; anything else falls back to the parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace, substring_index, when

UNESCAPED_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'

_SCALAR_PATTERN = (
    rf"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+|{UNESCAPED_STRING_PATTERN}|true|false|null"
)

# Scalars that round-trip through the parser unchanged: short decimals and ASCII strings without spaces.
_FRACTION_PATTERN = r"\.\d{1,6}+(?<!\d0)"
_CANONICAL_SCALAR_PATTERN = rf'(?:-?+[1-9]\d{{0,6}}+|0(?!\.000))(?:{_FRACTION_PATTERN})?+|"[!#-\[\]-~]*+"|true|false|null'
_CANONICAL_STRING_PATTERN = r'"(?:[ !#-\[\]-~]++|\\")*+"'


def _build_object_pattern(
    scalar_pattern: str, nested_key_pattern: str = r"\w++"
) -> str:
    def build_pattern(key_pattern: str, value_pattern: str) -> str:
        member_pattern = f'"{key_pattern}": ?+(?:{value_pattern})'
        return rf"\{{{member_pattern}(?:, ?+{member_pattern})*+\}}"

    return build_pattern(
        r"\w++", f"{scalar_pattern}|{build_pattern(nested_key_pattern, scalar_pattern)}"
    )


# Matches a string or plain object that is already in canonical form, apart from spaces between tokens.
CANONICAL_VALUE_PATTERN = (
    f"{_build_object_pattern(_CANONICAL_SCALAR_PATTERN)}|{_CANONICAL_STRING_PATTERN}"
)


def compact(canonical_json: Column) -> Column:
    """Minify text matching ``CANONICAL_VALUE_PATTERN``. Strings inside a matching object never contain spaces."""
    return when(
        canonical_json.startswith("{"), replace(canonical_json, lit(" "))
    ).otherwise(canonical_json)


def is_searchable(text: Column, keys: Sequence[str]) -> Column:
    """Check whether the text is a plain object in which none of ``keys`` appears in a nested object."""
    nested_key_pattern = rf'(?!(?:{"|".join(keys)})")\w++'
    return text.rlike(
        rf"\A{_build_object_pattern(_SCALAR_PATTERN, nested_key_pattern)}\z"
    )


def extract_member(searchable_json: Column, key: str) -> Column:
    """Extract the raw JSON value of the last occurrence of ``key``, or null if it is absent.

    A string or object is truncated at its first comma, but the result is still recognisably non-numeric.
    """
    key_token = f'"{key}":'
    value = substring_index(substring_index(searchable_json, key_token, -1), ",", 1)
    return when(searchable_json.contains(key_token), btrim(value, lit(" }")))
