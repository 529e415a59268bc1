"""Split a corpus into blocks of a few megabytes for multi-pass operators.

Blocks are written to shared storage once, so every pass and every retried task sees the same rows in the same
order. This gives each document, line or byte an *address* (block id and index within the block) that is unique
even when ids are null or duplicated. Passes exchange addresses and counts while the text stays compressed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siloscope.llm.kernels.arrays import (
    as_binary,
    sizes_to_offsets,
    from_binary,
    run_start_mask,
)
from siloscope.llm.steps import compute_group_count, stored

BLOCK_BYTES_SETTING = "spark.siloscope.textBlockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20

# An address packs the input partition id, the block number within the partition and the index within the block.
_BLOCK_BITS = 14
_INDEX_BITS = 28

_ROW_OVERHEAD_BYTES = 32
_BLOCKS_PER_SHARD = 1

Columns = Mapping[str, object]


def encode_addresses(block_id: int, indexes: np.ndarray) -> np.ndarray:
    return (block_id << _INDEX_BITS) + indexes.astype(np.int64)


def decode_indexes(addresses_in_block: pa.ChunkedArray) -> np.ndarray:
    return addresses_in_block.to_numpy() & ((1 << _INDEX_BITS) - 1)


def decode_block_id(address_col: str) -> Column:
    return shiftright(address_col, _INDEX_BITS).alias("block")


def with_positional_names(docs: DataFrame) -> DataFrame:
    """Rename all columns except doc_id and text by position to avoid name collisions, and cast text to string."""
    names = (
        name if name in ("doc_id", "text") else f"column_{position}"
        for position, name in enumerate(docs.columns)
    )
    return docs.toDF(*names).withColumn("text", col("text").cast("string"))


def make_table_builder(
    schema: str | StructType,
) -> Callable[[Columns | None], pa.Table]:
    """Return a function that builds an Arrow table with ``schema`` from named columns, or an empty one from None."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: (
        arrow_schema.empty_table()
        if columns is None
        else pa.table(dict(columns), arrow_schema)
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized slices in which ``column`` exceeds ``max_bytes`` by less than one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        if total_bytes := int(sizes.sum()):
            slice_starts = np.flatnonzero(
                run_start_mask(
                    (np.cumsum(sizes) - sizes)
                    * -(-total_bytes // max_bytes)
                    // total_bytes
                )
            )
            for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
                yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TextBlocks:
    """Rows with a ``text`` column, stored in ``count`` blocks. A text value is never split and can be up to 256 MB."""

    table: DataFrame
    count: int

    @classmethod
    def write(cls, rows: DataFrame) -> TextBlocks:
        block_bytes = int(
            rows.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        serialized = rows.mapInArrow(
            lambda batches: _serialize_blocks(batches, block_bytes),
            "block long, payload binary",
        )
        table = stored(serialized, compression="none")
        return cls(table, table.count())

    def map(
        self, func: Callable[[int, pa.RecordBatch], Columns | None], schema: str
    ) -> DataFrame:
        """Call ``func(block_id, rows)`` for each block."""
        build_table = make_table_builder(schema)

        def process_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(
                    batch["block"].to_pylist(), batch["payload"]
                ):
                    yield from build_table(
                        func(block_id, _deserialize_block(payload))
                    ).to_batches()

        return self.table.mapInArrow(process_blocks, schema)

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], Columns | None],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup with ``side_input`` on its ``block`` column and call ``func(block_id, rows, side_rows)`` per block."""
        build_table = make_table_builder(schema)

        def process_block(serialized: pa.Table, side_rows: pa.Table) -> pa.Table:
            return build_table(
                func(
                    serialized["block"][0].as_py(),
                    _deserialize_block(serialized["payload"][0]),
                    side_rows,
                )
            )

        return (
            self.table.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def corpus_counts(
        self, count_keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Compute the corpus-wide count of every key in each block.

        ``count_keys(rows)`` returns a block's distinct 64-bit hashes in ascending order, and their local counts.
        Hashes are range-partitioned into shards. Each shard sums the partial counts and returns the totals in each
        block's key order, so keys are not shuffled back. Even a hot key is sent to its shard only once per block.

        The result is a side input for ``map_with``, to be read with ``decode_corpus_counts``. Each row also has its
        shard's ``total`` count and ``present``, the number of keys with a count above zero.
        """
        num_shards = compute_group_count(
            self.table.sparkSession, self.count, _BLOCKS_PER_SHARD
        )

        def compute_partial_counts(block_id: int, rows: pa.RecordBatch) -> Columns:
            keys, counts = count_keys(rows)
            shard_ids = (keys >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)
            shard_starts = np.flatnonzero(run_start_mask(shard_ids))
            return {
                "shard": shard_ids[shard_starts].astype(np.int32),
                "block": np.full(len(shard_starts), block_id),
                "keys": as_binary(keys, shard_starts),
                "counts": as_binary(counts.astype(np.int32), shard_starts),
            }

        schema = "shard int, block long, counts binary, total long, present long"
        build_table = make_table_builder(schema)
        partial_counts = self.map(
            compute_partial_counts, "shard int, block long, keys binary, counts binary"
        )
        return stored(
            partial_counts.groupBy("shard").applyInArrow(
                lambda group: build_table(_aggregate_key_counts(group)), schema
            )
        )


def decode_corpus_counts(encoded_counts: pa.Table) -> np.ndarray:
    """Decode the corpus-wide counts of one block's keys, in the order ``count_keys`` returned the keys."""
    return from_binary(encoded_counts.sort_by("shard")["counts"], np.int64)


def _aggregate_key_counts(partial_counts: pa.Table) -> Columns:
    _, key_indexes = np.unique(
        from_binary(partial_counts["keys"], np.int64), return_inverse=True
    )
    totals = np.bincount(
        key_indexes, from_binary(partial_counts["counts"], np.int32)
    ).astype(np.int64)
    return {
        "shard": partial_counts["shard"],
        "block": partial_counts["block"],
        "counts": as_binary(
            totals[key_indexes],
            sizes_to_offsets(pc.binary_length(partial_counts["keys"]).to_numpy() // 8)[
                :-1
            ],
        ),
        "total": np.full(len(partial_counts), totals.sum()),
        "present": np.full(len(partial_counts), np.count_nonzero(totals)),
    }


def _serialize_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_number, rows in enumerate(split_batches_by_size(batches, block_bytes)):
        if block_number >> _BLOCK_BITS or rows["text"].nbytes >> _INDEX_BITS:
            raise ValueError(
                f"a partition may hold {1 << _BLOCK_BITS} blocks, and a text {1 << _INDEX_BITS} bytes"
            )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_batch(rows)
        yield pa.record_batch(
            {
                "block": [first_block_id + block_number],
                "payload": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_block(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
