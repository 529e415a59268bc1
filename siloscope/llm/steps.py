"""Shared Spark helpers for materializing intermediate tables and sampling training data."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from siloscope.session import overriding
from siloscope.sources.scratch import scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Small row groups, with size checks starting at the first row, bound reader and writer memory for very wide rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write's shuffle files are deleted once the write completes."""
    return overriding(spark, _SHUFFLE_CLEANUP_CONF)


def stored(df: DataFrame, output_dir: str | None = None, **options: str) -> DataFrame:
    """Truncate lineage by checkpointing ``df`` as Parquet in shared scratch storage, which survives executor loss."""
    spark = df.sparkSession
    path = f"{output_dir or scratch_folder(spark)}/rows"
    with shuffle_cleanup(spark):
        df.write.options(**{**_PARQUET_OPTIONS, **options}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    output_dir = scratch_folder(spark)
    with scratch_scope():
        return stored(compute(), output_dir)


def compute_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Return the number of groups needed for each to fit in a task, but at least the shuffle partition count."""
    return max(
        -(-total_size // group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labelled documents as (doc_id, draw, label, text).

    ``labels`` has doc_id and label; rows with a null in either are ignored. If an id has several labels or texts,
    the minimum is used. The sample consists of the documents with the lowest ``draw``, a hash of the id.
    """
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "draw", "label").agg(
        F.min("text").alias("text")
    )
