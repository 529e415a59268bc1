"""Helpers for handling null, NaN and infinite measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN (which Spark orders above infinity); null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def finite_or_default(value: Column, default: float = 0.0) -> Column:
    """Return the value if it is finite, otherwise ``default``."""
    return when(is_finite(value), value).otherwise(default)


def null_if_missing(value: Column) -> Column:
    """Replace zero and non-finite values with null. Stored records and silo limits also use 0 to mean "missing"."""
    return when(is_finite(value) & (value != 0), value)
