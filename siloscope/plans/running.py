"""Run a job or service and expose its output for querying."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from siloscope.sources.store import TableStore
from siloscope.sources.tables import InputTables


def run_job(
    spark: SparkSession, data_dir: str, job: Callable[..., None], *args
) -> TableStore:
    """Run ``job(tables, store, *args)`` against a scratch store and return the store."""
    store = TableStore.scratch(spark)
    job(InputTables(spark, data_dir), store, *args)
    return store
