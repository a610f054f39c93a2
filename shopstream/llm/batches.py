"""Executor-side text helpers: size-bounded Arrow batches and vectorized word hashing in NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

# Bytes of text per Arrow batch sent by Spark, and per slice processed by the task. An oversized
# text gets its own slice. Intermediate arrays use roughly 40 times the size of a slice.
BATCH_BYTES = 3 * 2**20
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless it is already configured.

    Spark's default suits narrow rows. With full documents it uses several hundred megabytes of
    off-heap memory per task.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def per_text(
    func: Callable[..., dict], schema: str, *inputs: Column, size: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of the inputs in an Arrow UDF and return a struct column.

    The first input must be a non-null string or binary column. Each slice holds about ``size``
    bytes of it.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slice_by_bytes(batch, batch.field(0), size):
                fields = func(*batch_slice.flatten())
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    udf = arrow_udf(process_batches, schema).asNondeterministic()
    return udf(
        struct(*[column.alias(f"input_{index}") for index, column in enumerate(inputs)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``size`` bytes of ``text``."""
    for batch in batches:
        yield from _slice_by_bytes(batch, batch["text"], size)


def _slice_by_bytes(batch, texts: pa.Array, size: int) -> Iterator:
    byte_offsets = offsets(pc.binary_length(texts).to_numpy() + 1)
    num_slices = max(round(byte_offsets[-1] / size), 1)
    for _, row_slice in iter_runs(byte_offsets[:-1] * num_slices // byte_offsets[-1]):
        yield batch[row_slice]
    # Release unused memory, or Arrow's pool and NumPy's heap each retain their peak allocation.
    pa.default_memory_pool().release_unused()


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each text.

    Words are read eight bytes at a time from one buffer to avoid creating a Python object per word.
    """
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    buffer = b" ".join([b"", *raw_texts, b" " * 8]).lower()
    data = np.frombuffer(buffer, np.uint8)
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(is_space[:-1] != is_space[1:])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", buffer, strides=1)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes at each position, mixed with the word's remaining length."""
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        return mix64(chunks ^ remaining_bytes.view(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunks)
    chunk_offsets = 8 * (
        1
        + np.arange(len(word_idx))
        - np.repeat(offsets(extra_chunks)[:-1], extra_chunks)
    )
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, np.diff(
        starts.searchsorted(offsets(pc.binary_length(texts).to_numpy() + 1))
    )


def sort_order(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort 64-bit hashes in ascending order, and the sorted hashes.

    Sorting values is several times faster than argsort, so the indices are packed into the low
    bits. Collisions in the remaining bits are rare, and a second sort fixes any misordering.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[:-1] <= sorted_hashes[1:]).all():
        return order, sorted_hashes
    fixup_order = np.argsort(sorted_hashes, kind="stable")
    return order[fixup_order], sorted_hashes[fixup_order]


def group_order(hashes: np.ndarray, num_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``sort_order``, but only guarantee ordering by the leading ``num_bits`` bits.

    For up to 16 bits this takes one counting sort, which also makes most duplicate hashes adjacent.
    """
    if num_bits > 16:
        return sort_order(hashes)
    order = np.argsort(top_bits(hashes, 16).astype(np.uint16), kind="stable")
    return order, hashes.take(order)


def enable_heap_reuse() -> None:
    """Make the C allocator reuse memory between slices to avoid repeated page faults.

    The allocator adapts its thresholds to the largest block freed so far, up to 32 MB.
    """
    np.empty(31 * 2**20, np.uint8)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * _GOLDEN_RATIO % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the leading ``num_bits`` bits of 64-bit hashes as indices."""
    return (hashes >> 1 >> 63 - num_bits).view(np.int64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    starts = np.empty(len(sizes) + 1, np.int64)
    starts[0], starts[1:] = 0, sizes
    return np.cumsum(starts, out=starts)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Iterate over runs of equal integers as ``(value, slice)`` pairs."""
    starts = np.flatnonzero(run_starts(values)).tolist()
    return zip(values[starts].tolist(), map(slice, starts, [*starts[1:], len(values)]))


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest unsigned dtype that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
