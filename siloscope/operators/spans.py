"""The time range covered by a table. Jobs derive the current time from their data, so runs are reproducible."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from siloscope.functions.times import from_micros


@dataclass(frozen=True)
class TimeRange:
    """The earliest (``first``) and latest (``last``) timestamps of a DataFrame, in epoch microseconds; None if empty."""

    first: int | None
    last: int | None

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str) -> TimeRange:
        return cls(
            *df.agg(
                unix_micros(F.min(timestamp_col)), unix_micros(F.max(timestamp_col))
            ).first()
        )

    @property
    def start(self) -> Column:
        return from_micros(self.first)

    @property
    def end(self) -> Column:
        return from_micros(self.last)

    def advance(self, high_watermark: int | None) -> int | None:
        """Return a stream's ``high_watermark`` after processing this range. It never decreases."""
        return max(
            (micros for micros in (high_watermark, self.last) if micros is not None),
            default=None,
        )

    def reaches_back_to(self, high_watermark: int | None) -> bool:
        return (
            high_watermark is not None
            and self.first is not None
            and self.first <= high_watermark
        )
