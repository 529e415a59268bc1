"""Strict parsing, validation and serialization of JSON whose schema is not known in advance."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    md5,
    regexp_replace,
    reverse,
    schema_of_variant,
    size,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from siloscope.functions import plain_json

# Regex that matches any JSON string literal.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

_CORRUPT_RECORD_COLUMN = "_broken_json"
_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# JSON value types and the characters that each can start with.
_FIRST_CHARS_BY_KIND = {
    "object": "{",
    "string": '"',
    "number": "-0123456789",
    "boolean": "tf",
    "null": "n",
    "array": "[",
}
_KIND_BY_FIRST_CHAR = ", ".join(
    f"'{char}', '{name}'"
    for name, chars in _FIRST_CHARS_BY_KIND.items()
    for char in chars
)

# JSON value types, keyed by the first three letters of a variant's SQL type.
_KIND_BY_TYPE = (
    "'DEC', 'number', 'BIG', 'number', 'STR', 'string', 'BOO', 'boolean', "
    "'OBJ', 'object', 'VOI', 'null', 'ARR', 'array', 'DOU', 'number'"
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once however often ``func`` references it, even inside a conditional branch."""
    return transform(array(value), func)[0]


def _first_non_space_char(text: Column) -> Column:
    is_padded = F.ascii(text) <= ord(" ")
    return substring(when(is_padded, btrim(text, lit(" \t\r\n"))).otherwise(text), 1, 1)


def kind(text: Column) -> Column:
    """Return the type of valid JSON text: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    return try_element_at(
        expr(f"map({_KIND_BY_FIRST_CHAR})"), _first_non_space_char(text)
    )


def variant_kind(value: Column) -> Column:
    """Return the JSON type of a variant, using the same names as ``kind``."""
    return try_element_at(
        expr(f"map({_KIND_BY_TYPE})"), substring(schema_of_variant(value), 1, 3)
    )


def is_object(text: Column) -> Column:
    """Check whether the text starts like a JSON object, without validating it."""
    return _first_non_space_char(text) == "{"


def is_string(text: Column) -> Column:
    """Check whether the text starts like a JSON string, without validating it."""
    return _first_non_space_char(text) == '"'


def is_number(text: Column) -> Column:
    """Check whether the text is a JSON number. Assumes valid JSON without leading whitespace."""
    first_char_code = F.ascii(text)
    return first_char_code.between(ord("0"), ord("9")) | (first_char_code == ord("-"))


def quote(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal."""
    return to_json(text.cast("variant"))


def _wrap_in_array(text: Column) -> Column:
    """Parse the text as the elements of an array, since ``from_json`` cannot parse top-level scalars."""
    return from_json(
        concat(lit("["), text, lit("]")), "array<string>", _STRICT_PARSE_OPTIONS
    )


def compact(text: Column) -> Column:
    """Normalize JSON to a compact canonical form, preserving key order; null if invalid."""

    def serialize(values: Column) -> Column:
        value = get(values, 0)
        serialized = when(is_string(text), quote(value)).otherwise(
            coalesce(value, lit("null"))
        )
        return when(size(values) == 1, serialized)

    is_canonical = text.rlike(rf"\A(?:{plain_json.CANONICAL_VALUE_PATTERN})\z")
    return when(is_canonical, plain_json.compact(text)).otherwise(
        bind_once(_wrap_in_array(text), serialize)
    )


def minify_json(valid_json: Column) -> Column:
    """Strip whitespace between the tokens of valid JSON, leaving numbers and escape sequences unchanged."""
    return regexp_replace(valid_json, rf"({STRING})|[ \t\r\n]++", "$1")


def is_valid(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value.

    The parser ignores trailing content, so it must also reach an appended sentinel that the input cannot forge.
    """
    sentinel = md5(text)
    values = _wrap_in_array(concat(text, lit(',"'), sentinel, lit('"')))
    return get(values, 1).eqNullSafe(sentinel) & text.isNotNull()


def as_sent(text: Column) -> Column:
    """Minify JSON while preserving its original number formats and escape sequences; null if invalid."""
    is_canonical = text.rlike(rf"\A(?:{plain_json.CANONICAL_VALUE_PATTERN})\z")
    return when(is_canonical, plain_json.compact(text)).when(
        is_valid(text), minify_json(text)
    )


def unquote(text: Column) -> Column:
    """Decode a JSON string literal, returning any other text unchanged."""
    return when(is_string(text), try_parse_json(text).cast("string")).otherwise(text)


def fields(text: Column, schema: str) -> Column:
    """Parse the ``schema`` fields of a JSON object into a struct; null for any other text, never a partial result."""
    parsed = from_json(
        when(is_object(text), text),
        f"{schema}, {_CORRUPT_RECORD_COLUMN} STRING",
        _STRICT_PARSE_OPTIONS,
    )
    return bind_once(
        parsed, lambda struct: when(struct[_CORRUPT_RECORD_COLUMN].isNull(), struct)
    )


def members(text: Column) -> Column:
    """Parse a JSON object into a map of variants, preserving key order; null for any other text.

    Looking up a missing key returns SQL null, while a JSON null returns a variant null. For duplicate
    keys, the last value is kept.
    """

    def deduplicate_keys(member_map: Column) -> Column:
        keys = map_keys(member_map)
        deduped_entries = F.filter(
            map_entries(member_map),
            lambda entry, index: array_position(reverse(keys), entry["key"])
            == size(member_map) - index,
        )
        has_duplicates = size(array_distinct(keys)) < size(member_map)
        return when(has_duplicates, map_from_entries(deduped_entries)).otherwise(
            member_map
        )

    parsed = from_json(
        when(is_object(text), text), "map<string, variant>", _STRICT_PARSE_OPTIONS
    )
    return bind_once(parsed, deduplicate_keys)


def build_json_object(**serialized_values: Column) -> Column:
    """Build a JSON object from values that are already serialized as JSON."""
    parts, separator = [], "{"
    for name, text in serialized_values.items():
        parts += [lit(f'{separator}"{name}":'), text]
        separator = ","
    return concat(*parts, lit("}"))


def document(*columns: Column | str) -> Column:
    """Serialize the columns as a JSON object, with explicit nulls and UTC timestamps."""
    return to_json(F.struct(*columns), _JSON_WRITE_OPTIONS)
