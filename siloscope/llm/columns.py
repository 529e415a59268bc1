"""Column expressions for text, shared by the operators that run without Python UDFs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, so that lambdas in ``func`` do not recompute it per element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def map_sliding_windows(
    items: Column, width: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(*window)`` to each sliding window of ``width`` items. Shorter input gives an empty array."""

    def map_windows(bound_items: Column) -> Column:
        first_items = F.slice(
            bound_items, 1, greatest(size(bound_items) - width + 1, lit(0))
        )
        return transform(
            first_items,
            lambda first, i: func(
                first, *(bound_items[i + offset] for offset in range(1, width))
            ),
        )

    return bind_once(items, map_windows)
