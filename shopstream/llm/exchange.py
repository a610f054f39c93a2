"""Shuffle per-token records as compressed blocks, partitioned by hash range.

One Spark row per record would be several times the size of the text. Instead, each task sorts the
records of a slice by their 64-bit ``key`` and emits one compressed block per key range.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shopstream.llm.batches import (
    SLICE_BYTES,
    iter_runs,
    slice_batches,
    sort_order,
    top_bits,
)

_BLOCK_SCHEMA = "prefix BIGINT, records BIGINT, block BINARY"


@dataclass(frozen=True)
class Exchange:
    """Partitions records of a structured ``dtype`` by the leading ``bits`` of their key.

    Each shuffle partitions by at most ``fan_bits`` additional bits, which keeps blocks large.
    Higher shard counts take one more shuffle for every ``fan_bits``. Before each of these, the
    optional ``combine`` function partially aggregates the sorted records grouped so far.
    """

    dtype: np.dtype
    bits: int
    combine: Callable[[np.ndarray], np.ndarray] | None = None
    slice_bytes: int = SLICE_BYTES
    fan_bits: int = 10

    def run(
        self,
        docs: DataFrame,
        map_fn: Callable[[pa.RecordBatch], np.ndarray],
        reduce_fn: Callable[[int, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to slices of ``docs``, then ``reduce_fn`` to each key-sorted shard."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, self.slice_bytes):
                yield from self._pack(
                    _sort_by_key(map_fn(batch)), self.fan_bits
                ).to_batches()

        def reduce_shard(blocks: pa.Table) -> pa.Table:
            return reduce_fn(blocks["prefix"][0].as_py(), self._unpack(blocks))

        blocks = docs.mapInArrow(map_partition, _BLOCK_SCHEMA)
        for prefix_bits in range(self.fan_bits, self.bits, self.fan_bits):
            blocks = self._refine(blocks, prefix_bits)
        return blocks.groupBy("prefix").applyInArrow(reduce_shard, schema)

    def _refine(self, blocks: DataFrame, prefix_bits: int) -> DataFrame:
        """Salt each key range into roughly shard-sized groups and split them by a longer prefix."""

        def split_blocks(group: pa.Table) -> pa.Table:
            records = self._unpack(group)
            combined = self.combine(records) if self.combine else records
            return self._pack(combined, prefix_bits + self.fan_bits)

        salt = pmod(xxhash64("block"), lit(2 ** (self.bits - prefix_bits)))
        return (
            blocks.withColumn("lane", salt)
            .groupBy("prefix", "lane")
            .applyInArrow(split_blocks, _BLOCK_SCHEMA)
        )

    def _pack(self, records: np.ndarray, bits: int) -> pa.Table:
        """Pack sorted records into one block per key prefix, byte-transposed to compress better."""
        codec = pa.Codec("zstd", 1)
        rows = records.view(np.uint8).reshape(-1, self.dtype.itemsize)
        blocks = [
            {
                "prefix": prefix,
                "records": row_slice.stop - row_slice.start,
                "block": codec.compress(rows[row_slice].T.copy(), asbytes=True),
            }
            for prefix, row_slice in iter_runs(
                top_bits(records["key"], min(bits, self.bits))
            )
        ]
        return pa.Table.from_pylist(blocks)

    def _unpack(self, blocks: pa.Table) -> np.ndarray:
        codec = pa.Codec("zstd")
        width = self.dtype.itemsize
        sizes = blocks["records"].to_pylist()
        rows = np.empty((sum(sizes), width), np.uint8)
        start = 0
        for size, block in zip(sizes, blocks["block"]):
            byte_planes = np.frombuffer(
                codec.decompress(block.as_buffer(), size * width), np.uint8
            )
            rows[start : start + size] = byte_planes.reshape(width, size).T
            start += size
        return _sort_by_key(rows.reshape(-1).view(self.dtype))


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    keys = np.ascontiguousarray(records["key"])
    return (
        records if (keys[:-1] <= keys[1:]).all() else records.take(sort_order(keys)[0])
    )
