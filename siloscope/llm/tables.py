"""Readers for the corpus tables, stored in a single directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siloscope.sources.tables import repartition_small_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus (doc_id, text, lang, source, n_chars), partitioned across all cores even for a single file."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "documents")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels as (doc_id, label), where 1 means high quality and 0 means low quality."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
