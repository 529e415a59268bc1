"""Standardise columns using their mean and sample standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_samp, struct, when


class ColumnStats(NamedTuple):
    """A column's mean and sample standard deviation."""

    column: str
    mean: float | None
    std: float

    @property
    def standardised(self) -> Column:
        """The column's z-score, or 0 for a constant column."""
        return (col(self.column) - self.mean) / self.std if self.std else lit(0.0)


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> list[ColumnStats]:
    """Compute the mean and sample standard deviation of each column.

    Constant columns get a standard deviation of exactly 0; dividing by rounding error would create a spurious signal.
    """
    moments = (
        struct(
            avg(name), when(F.max(name) > F.min(name), stddev_samp(name)).otherwise(0.0)
        )
        for name in columns
    )
    return [
        ColumnStats(name, *values)
        for name, values in zip(columns, df.agg(*moments).first(), strict=True)
    ]
