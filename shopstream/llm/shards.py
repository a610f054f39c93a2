"""Sharded, read-only NumPy arrays in shared storage, written and memory-mapped by Spark tasks.

Keys are partitioned into shards by the leading bits of their 64-bit hash. The arrays never pass
through the driver, which keeps only a file name per shard.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import shiftrightunsigned

from shopstream.llm.batches import iter_runs, sort_order, top_bits
from shopstream.plans.lineage import fresh_folder
from shopstream.sinks.files import Files

Arrays = dict[str, np.ndarray]

# Schema of the metadata row that a task returns after writing a shard.
RECEIPT = "shard BIGINT, file STRING, bytes BIGINT"

# Spark config key for the maximum total shard size, in bytes, to copy to each executor's disk.
COPY_BYTES = "spark.shopstream.shardCopyBytes"
_DEFAULT_COPY_BYTES = 32 * 2**30

_MOST_MAPPED = 8192
_MOST_FETCHED = 32


def shard_bits(num_keys: int, keys_per_shard: int) -> int:
    """Return the number of hash prefix bits needed to limit shards to about ``keys_per_shard``."""
    return (max(math.ceil(num_keys / keys_per_shard), 1) - 1).bit_length()


def shard_of(key_hash: Column, bits: int) -> Column:
    """Return the shard id for a 64-bit hash."""
    return shiftrightunsigned(shiftrightunsigned(key_hash, 1), 63 - bits)


def shard_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return the fully qualified shard directory, defaulting to a new one in shared storage."""
    path = path or fresh_folder(spark)
    return Files(spark, path).qualified(path)


def write_shard(folder: str, shard: int, arrays: Arrays, **metadata) -> pa.Table:
    """Write a shard from within a task and return its ``RECEIPT`` columns plus any ``metadata``.

    Each attempt writes a unique file, so partial output from a lost executor is never read.
    """
    name = f"{shard}-{uuid.uuid4().hex}.arrow"
    columns = {
        key: pa.LargeListArray.from_arrays([0, len(a)], a) for key, a in arrays.items()
    }
    batch = pa.record_batch(columns)
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as sink:
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
    return pa.Table.from_pylist(
        [{"shard": shard, "file": name, "bytes": batch.nbytes, **metadata}]
    )


def collect_receipts(receipts_df: DataFrame) -> list[Row]:
    """Run a shard-writing job, collect its metadata and clean up its now unused shuffle files."""
    rdd = receipts_df.rdd
    receipts = rdd.collect()
    rdd.cleanShuffleDependencies(blocking=True)
    return receipts


@dataclass(frozen=True)
class Shards:
    """The shard files of one table. Tasks lazily open only the shards their keys hash to.

    Shards on a mounted file system are memory-mapped in place. For other stores, if the total size
    is within ``COPY_BYTES``, Spark copies them once to each executor to be memory-mapped there.
    Otherwise tasks fetch shards on demand and keep a small cache.
    """

    folder: str
    bits: int
    files: dict[int, str]
    is_copied: bool = False
    _opened: dict[int, Arrays] = field(default_factory=dict, repr=False, compare=False)

    @staticmethod
    def of(spark: SparkSession, folder: str, bits: int, receipts: Sequence) -> "Shards":
        """Make the shards listed in ``receipts`` available to the session's tasks."""
        limit = int(spark.conf.get(COPY_BYTES, str(_DEFAULT_COPY_BYTES)))
        is_copied = (
            not _is_mounted(folder) and 0 < sum(r["bytes"] for r in receipts) <= limit
        )
        if is_copied:
            for receipt in receipts:
                spark.sparkContext.addFile(f"{folder}/{receipt['file']}")
        return Shards(
            folder, bits, {r["shard"]: r["file"] for r in receipts}, is_copied
        )

    def route(self, hashes: np.ndarray) -> Iterator[tuple[Arrays, np.ndarray]]:
        """Yield each matching shard with the indices of its hashes, sorted by hash."""
        order, sorted_hashes = sort_order(hashes)
        return ((shard, order[span]) for shard, span in self.parts(sorted_hashes))

    def parts(self, sorted_hashes: np.ndarray) -> Iterator[tuple[Arrays, slice]]:
        """Yield each matching shard with its slice of the hashes, which must be sorted by shard."""
        for shard, span in iter_runs(top_bits(sorted_hashes, self.bits)):
            if shard in self.files:
                yield self._open(shard), span

    def _open(self, shard: int) -> Arrays:
        if shard not in self._opened:
            is_mapped = self.is_copied or _is_mounted(self.folder)
            if len(self._opened) >= (_MOST_MAPPED if is_mapped else _MOST_FETCHED):
                # Access is cyclic, so evict the newest entry: it will be the last one needed again.
                self._opened.popitem()
            batch = pa.ipc.open_file(self._content(self.files[shard])).get_batch(0)
            self._opened[shard] = {
                key: batch[key].values.to_numpy() for key in batch.schema.names
            }
        return self._opened[shard]

    def _content(self, name: str) -> pa.Buffer:
        if self.is_copied:
            source = pa.memory_map(SparkFiles.get(name))
        else:
            filesystem, path = _resolve_filesystem(self.folder)
            source = filesystem.open_input_file(f"{path}/{name}")
        with source:
            return source.read_buffer()


def _is_mounted(folder: str) -> bool:
    return folder.startswith("file:")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if _is_mounted(folder):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)
