"""Read the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siloscope.sources.schemas import SCHEMAS, SCORE_COLUMNS, column_types
from siloscope.sources.store import TableStore

# A scan with at least this many input splits has enough parallelism that a shuffle is not worthwhile.
_MIN_INPUT_SPLITS = 6


class SchemaMismatchError(ValueError):
    """Raised when a table's files do not match the declared columns and types."""


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables, stored in ``folder`` as ``<name>.parquet`` (a file or a directory of files).

    ``stores`` chains jobs by mapping table names to store locations. These tables are read from the store's
    latest commit instead, including any score columns. Every read refreshes the file listing, so a periodic
    job or a running service picks up changes.
    """

    spark: SparkSession
    folder: str
    stores: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.stores:
            df = TableStore(self.spark, self.stores[name]).read(name)
            return df.select(
                *column_types(name),
                *(column for column in SCORE_COLUMNS if column in df.columns),
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def parallel(self, name: str) -> DataFrame:
        """Read a table whose rows are expensive to process, repartitioning so even a single file uses all cores."""
        return repartition_small_scan(self[name], name)

    def checked(self, name: str) -> DataFrame:
        """Read a table, raising ``SchemaMismatchError`` if its files do not match the declared schema.

        A plain read would fill missing columns with nulls and silently drop extra ones.
        """
        if name not in self.stores:
            actual_types = dict(
                self.spark.read.option("mergeSchema", "true")
                .parquet(self._path(name))
                .dtypes
            )
            expected_types = column_types(name)
            mismatches = [
                f"{column} is {actual_types.get(column, 'absent')}, expected {expected_types.get(column, 'absent')}"
                for column in {**expected_types, **actual_types}
                if actual_types.get(column) != expected_types.get(column)
            ]
            if mismatches:
                raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
        return self[name]

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"


def repartition_small_scan(df: DataFrame, name: str) -> DataFrame:
    """Repartition a scan of table ``name`` across the cluster if it has too few input splits.

    Rows are partitioned by id. Sensor history is partitioned by device and five-minute bucket, so that
    windows still benefit from map-side aggregation.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(parallelism, _MIN_INPUT_SPLITS):
        return df
    partition_keys = (
        ["device_id", expr("epoch_s DIV 300")]
        if name == "sensor_history"
        else df.columns[:1]
    )
    return df.repartition(parallelism, *partition_keys)


def stream_table(
    spark: SparkSession,
    name: str,
    input_dir: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive under ``input_dir`` using the schema of table ``name``.

    By default each batch reads all new files. ``files_per_batch`` splits a backlog by file modification time,
    which does not match row order, so a service that closes windows should read it within ``holding_clock``.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        timeZone="UTC", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(str(input_dir), file_format)
