"""Projections that prevent the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters reuse the computed values.

    Predicate pushdown inlines a projected expression into the filter once per reference, which would
    parse each payload many times. Spark cannot push these filters below a generator.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_cols, inline(array(computed)))
