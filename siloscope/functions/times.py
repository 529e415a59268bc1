"""Timestamp arithmetic and parsing. Calculations are epoch-based, so hour and day boundaries are in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    lpad,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division, which also handles negative (pre-1970) epoch values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period that contains ``timestamp``."""
    return floor_div(unix_seconds(timestamp), period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned period that contains ``timestamp``."""
    epoch_s = unix_seconds(timestamp)
    return timestamp_seconds(epoch_s - pmod(epoch_s, lit(period_seconds)))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def from_micros(micros: int | None) -> Column:
    """Build a timestamp literal. Timestamps are passed to Python as epoch microseconds to avoid time zone shifts."""
    return timestamp_micros(lit(micros).cast("bigint"))


# ISO 8601 date and time, with optional fractional seconds and an optional UTC offset.
_ISO_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.f][Z|±hh:mm]``, assuming UTC if there is no offset; null if invalid."""
    as_utc = concat(regexp_extract(text, _ISO_TIME_PATTERN, 1), lit("Z")).try_cast(
        "timestamp"
    )
    offset = lpad(regexp_extract(text, _ISO_TIME_PATTERN, 2), 6, "+00:00").cast(
        "interval hour to minute"
    )
    return timestamp_micros(
        unix_micros(as_utc)
        - offset.cast("bigint") * (SECONDS_PER_MINUTE * MICROS_PER_SECOND)
    )
