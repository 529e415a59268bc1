"""A table store that commits changes to a job's output tables atomically.

Plain Parquet has no transactions, and overwriting a folder loses its data if the job fails midway. So every
write goes to a new folder, and one small commit file then lists the folders that make up each table::

    <root>/<table>/commit=v3-1f2e9a/[hour=483790/]part-*.parquet
    <root>/_commits/0000000003.json

The commit file also holds the job's progress (a cursor, a batch id), so progress is saved atomically with
the data. A store has one writer at a time. That writer deletes only the folders that it wrote itself, once
they have been replaced and the grace period has elapsed; see ``TableStore.unused_folders`` for the rest.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import Counter
from collections.abc import Callable, Container, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from siloscope.session import run_concurrently
from siloscope.sources.files import HadoopFileSystem
from siloscope.sources.scratch import scratch_folder

# ``TableStore.commit``, possibly wrapped so that it also marks a stage or a batch as complete.
Commit = Callable[..., None]

# How long a reader may keep using a version after it has been replaced.
GRACE_SECONDS_SETTING = "spark.siloscope.graceSeconds"
_DEFAULT_GRACE_SECONDS = 1_800


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table. ``supersedes`` holds the partitions to overwrite; ``None`` means all.

    ``visible`` is a SQL predicate applied to subsequent reads. It filters out non-matching rows without
    rewriting their files.
    """

    table: str
    rows: DataFrame
    partition_by: str | None
    supersedes: Container[int] | None
    visible: str | None = None


def replace(table: str, df: DataFrame, partition_by: str | None = None) -> TableWrite:
    """Build a write that overwrites the table with ``df``, optionally partitioned by a non-null integer column."""
    return TableWrite(table, df, partition_by, None)


def append(table: str, df: DataFrame, partition_by: str | None = None) -> TableWrite:
    """Build a write that appends ``df`` to the table."""
    return TableWrite(table, df, partition_by, ())


def replace_partitions(
    table: str, df: DataFrame, partition_by: str, partitions: Container[int]
) -> TableWrite:
    """Build a write that drops ``partitions`` and appends ``df``; other partitions keep their files."""
    return TableWrite(table, df, partition_by, partitions)


def collect_partition_values(df: DataFrame, partition_by: str) -> set[int]:
    """Collect the distinct partition values of ``df`` to the driver.

    Partitions are hours, days or buckets, so the result stays small regardless of row count.
    """
    return {row[0] for row in df.select(partition_by).distinct().collect()}


class TableStore:
    """Reads and writes the tables under ``root``, as of the latest commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._commits = f"{self.root}/_commits"
        self._written: set[str] = set()
        self._replaced_at: dict[str, float] = {}
        self._state = {"version": 0, "tables": {}, "progress": {}}
        if commit_files := self._files.names(self._commits):
            self._state = json.loads(
                self._files.read_text(f"{self._commits}/{commit_files[-1]}")
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch folder, which lasts for the application's lifetime."""
        return cls(spark, scratch_folder(spark))

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def progress(self) -> dict[str, Any]:
        return dict(self._state["progress"])

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    def folders(self, table: str) -> list[str]:
        """Return the folders that make up ``table``, relative to the root."""
        return list(self._state["tables"][table]["folders"]) if table in self else []

    def partitions(self, table: str) -> set[int]:
        """Return the partition values present in ``table``."""
        return {_parse_partition_value(folder) for folder in self.folders(table)} - {
            None
        }

    def read(self, table: str, partitions: Container[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``partitions`` without listing files in the others."""
        if table not in self:
            raise KeyError(
                f"{self.root} has no table {table}, only: {', '.join(self.tables) or 'none'}"
            )
        return self._scan(table, self._state["tables"][table], partitions)

    def commit(
        self,
        *writes: TableWrite,
        progress: dict[str, Any] | None = None,
        derive: Callable[[dict[str, DataFrame]], Iterable[TableWrite]] | None = None,
        verify: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> None:
        """Stage at most one write per table, then publish them atomically along with ``progress``.

        ``derive`` and ``verify`` receive the staged tables before they are visible to readers. ``derive`` returns
        additional writes for the same commit, and ``verify`` raises to abort it.
        """
        version = self.version + 1
        commit_dir = f"commit=v{version}-{uuid.uuid4().hex[:12]}"
        staged = dict(
            run_concurrently(
                self.spark, lambda write: self._write(write, commit_dir), writes
            )
        )
        if derive:
            derived_writes = derive(
                {
                    table: self._scan(table, metadata)
                    for table, metadata in staged.items()
                }
            )
            staged.update(
                run_concurrently(
                    self.spark,
                    lambda write: self._write(write, commit_dir),
                    derived_writes,
                )
            )
        if verify:
            verify(
                {
                    table: self._scan(table, metadata)
                    for table, metadata in staged.items()
                }
            )
        state = {
            "version": version,
            "tables": {**self._state["tables"], **staged},
            "progress": {**self._state["progress"], **(progress or {})},
        }
        self._files.publish_text(
            self._commits, f"{version:010d}.json", json.dumps(state)
        )
        self._state = state
        self._free_replaced_folders()

    def compact(self) -> None:
        """Rewrite every partition, or unpartitioned table, that appends have fragmented across multiple folders."""
        writes = []
        for table, metadata in self._state["tables"].items():
            fragmented = {
                value
                for value, count in Counter(
                    map(_parse_partition_value, metadata["folders"])
                ).items()
                if count > 1
            }
            if fragmented:
                df = self.read(table, fragmented).hint(
                    "rebalance", *filter(None, [metadata["partition_by"]])
                )
                writes.append(
                    TableWrite(table, df, metadata["partition_by"], fragmented)
                )
        if writes:
            self.commit(*writes)

    def unused_folders(self) -> list[str]:
        """List folders that were replaced or never committed, for cleanup once no job is running."""
        unused = []
        for table in self.tables:
            active_folders = set(self.folders(table))
            for commit_dir in self._files.names(f"{self.root}/{table}"):
                folders = self._partition_folders(f"{table}/{commit_dir}") or [
                    f"{table}/{commit_dir}"
                ]
                unused += [
                    f"{self.root}/{folder}"
                    for folder in folders
                    if folder not in active_folders
                ]
        return unused

    def _free_replaced_folders(self) -> None:
        active_folders = {
            folder for table in self.tables for folder in self.folders(table)
        }
        now = time.monotonic()
        grace_seconds = float(
            self.spark.conf.get(GRACE_SECONDS_SETTING, str(_DEFAULT_GRACE_SECONDS))
        )
        for folder in self._written - active_folders:
            if now - self._replaced_at.setdefault(folder, now) >= grace_seconds:
                self._written.remove(folder)
                del self._replaced_at[folder]
                commit_path = "/".join(folder.split("/")[:2])
                has_siblings = any(
                    other.startswith(f"{commit_path}/") for other in self._written
                )
                self._files.remove_own_folder(
                    f"{self.root}/{folder if has_siblings else commit_path}"
                )

    def _write(self, write: TableWrite, commit_dir: str) -> tuple[str, dict[str, Any]]:
        folder = f"{write.table}/{commit_dir}"
        write.rows.write.parquet(
            f"{self.root}/{folder}", partitionBy=write.partition_by
        )
        added_folders = (
            self._partition_folders(folder) if write.partition_by else [folder]
        )
        retained_folders = [
            existing_folder
            for existing_folder in self.folders(write.table)
            if write.supersedes is not None
            and _parse_partition_value(existing_folder) not in write.supersedes
        ]
        self._written.update(added_folders or [folder])
        previous_metadata = (
            {}
            if write.supersedes is None
            else self._state["tables"].get(write.table, {})
        )
        return write.table, {
            "schema": write.rows.schema.toNullable().jsonValue(),
            "partition_by": write.partition_by,
            "visible": write.visible or previous_metadata.get("visible"),
            "folders": retained_folders + added_folders,
        }

    def _partition_folders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.names(f"{self.root}/{folder}")
            if "=" in name
        ]

    def _scan(
        self,
        table: str,
        metadata: dict[str, Any],
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        paths = [
            f"{self.root}/{folder}"
            for folder in metadata["folders"]
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return (
            reader.parquet(*paths)
            .select(*schema.names)
            .filter(metadata.get("visible") or "true")
        )


def _parse_partition_value(folder: str) -> int | None:
    _table, _commit, *partition = folder.split("/")
    return int(partition[0].partition("=")[2]) if partition else None
