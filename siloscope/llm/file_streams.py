"""Stream files of any size to tasks as bytes, using Spark's built-in readers.

A file is represented as consecutive rows in one partition and is reassembled by joining their ``content`` with line
feeds. A small file is a single row. A large file has one row per line, so a task holds one batch of lines at a time.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id


def read_file_chunks(
    spark: SparkSession, input_dir: str, max_whole_file_bytes: int
) -> DataFrame:
    """Read all files under ``input_dir`` as (path, content) rows for use with ``open_files``.

    Files larger than ``max_whole_file_bytes`` lose their trailing line feed and are decompressed if Spark recognizes
    the file extension.
    """
    path = col("_metadata.file_path").alias("path")
    is_large = col("_metadata.file_size") > max_whole_file_bytes
    is_gzip = col("_metadata.file_name").endswith(".gz")
    files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    lines = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True).filter(
        is_large
    )
    content = col("value").cast("binary").alias("content")

    # Spark reads a gzip file in a single task. Other files are read as splits, so their line order must be restored.
    sort_columns = col("_metadata.file_block_start").alias(
        "split"
    ), monotonically_increasing_id().alias("line_no")
    split_lines = lines.filter(~is_gzip).select(path, content, *sort_columns)
    sorted_lines = (
        split_lines.repartition("path")
        .sortWithinPartitions("path", "split", "line_no")
        .select("path", "content")
    )
    small_files = files.filter(~is_large).select(path, "content")
    gzip_lines = lines.filter(is_gzip).select(path, content)
    return small_files.union(gzip_lines).union(sorted_lines)


def open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader]]:
    """Yield (path, byte stream) for each file in a partition of ``read_file_chunks``.

    Advancing to the next file discards the unread part of the current one.
    """
    for path, chunks in groupby(_pieces(batches), key=lambda chunk: chunk[0]):
        yield path, io.BufferedReader(_ChunkReader(content for _, content in chunks))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        for path, (start, end) in zip(
            runs.values.to_pylist(), pairwise([0, *runs.run_ends.to_pylist()])
        ):
            yield path, b"\n".join(
                batch["content"][start:end].to_numpy(zero_copy_only=False)
            )


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        if (chunk := next(self._pieces, None)) is None:
            return 0
        self._current = io.BytesIO(b"\n" + chunk)
        return self._current.readinto(buffer)
