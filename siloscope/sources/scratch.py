"""Checkpointing and caching for intermediate results, resilient to executor loss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from siloscope.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, falling back to /tmp on the default file system."""
    spark_context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark_context.getCheckpointDir()
    ):
        return checkpoint_dir
    default_fs = spark_context._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:") and not re.fullmatch(
        r"local(\[.*\])?", spark_context.master
    ):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return f"{default_fs.removesuffix('/')}/tmp"


def scratch_folder(spark: SparkSession) -> str:
    """Create a checkpoint subdirectory that is deleted when the ``scratch_scope`` or application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    scratch_dir, cleanup = HadoopFileSystem(
        spark, checkpoint_dir
    ).make_temporary_folder(checkpoint_dir)
    if scope := _scratch_scope.get():
        scope.callback(cleanup)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in this context on exit, so they do not accumulate in a service."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing ``rows`` to a scratch directory, which also gives Spark accurate size statistics.

    The data is read back with ``spark`` if given, otherwise with the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for repeated or concurrent use, and unpersist on exit. Lost blocks are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
