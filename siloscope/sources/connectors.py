"""Adapters for a live envelope log in Kafka and for stored tables in a SQL database.

Both require their connector JAR on Spark's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from siloscope.sources.schemas import column_types

# Maps envelope log column names to those used by Spark's Kafka connector.
_KAFKA_COLUMN_MAPPING = {
    "log_offset": "offset",
    "log_partition": "partition",
    "record_key": "key",
    "record_value": "value",
    "arrived_at": "timestamp",
}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``envelope_log`` schema."""
    return records.select(
        *(
            col(kafka_name).alias(log_name)
            for log_name, kafka_name in _KAFKA_COLUMN_MAPPING.items()
        )
    )


def to_kafka_records(log_df: DataFrame) -> DataFrame:
    """Select the key and value of log records; the broker assigns the partition, offset and timestamp."""
    return log_df.select(
        col("record_key").alias("key"), col("record_value").alias("value")
    )


def stream_kafka_log(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream envelopes from a Kafka topic. A new consumer starts at the latest offsets by default.

    Each batch reads every partition to its latest offset, so a lagging partition cannot fall behind the watermark.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def publish_kafka_log(
    log_df: DataFrame, bootstrap_servers: str, topic: str, checkpoint_location: str
) -> StreamingQuery:
    """Stream log records to a Kafka topic with at-least-once delivery; consumers deduplicate them."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "checkpointLocation": checkpoint_location,
    }
    return (
        to_kafka_records(log_df).writeStream.format("kafka").options(**options).start()
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in schema order and cast them to their declared types."""
    return df.select(
        *(col(name).cast(data_type) for name, data_type in column_types(table).items())
    )


def read_jdbc_table(
    spark: SparkSession, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a stored table over JDBC.

    ``options`` are Spark JDBC options: ``url``, credentials, and ``partitionColumn`` with its bounds to read a
    large table in parallel.
    """
    return conform_to_schema(
        spark.read.format("jdbc").options(**{"dbtable": table, **options}).load(), table
    )


def append_jdbc_table(df: DataFrame, table: str, options: Mapping[str, str]) -> None:
    """Append rows to a stored table over JDBC."""
    conform_to_schema(df, table).write.format("jdbc").options(
        **{"dbtable": table, **options}
    ).mode("append").save()
