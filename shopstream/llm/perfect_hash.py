"""A minimal perfect hash of one shard's 128-bit keys, using about five bits per key.

Keys are hashed into a bit array. Keys that do not collide set their bit, and colliding keys are
rehashed into the next, smaller level. A key's index is its rank, the number of set bits before its
own (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", SEA 2017).
"""

import numpy as np

from shopstream.llm.batches import mix64, downcast_counts, offsets
from shopstream.llm.shards import Arrays

_KEYS_PER_WORD = 32


def build(high: np.ndarray, low: np.ndarray) -> Arrays:
    """Build the hash for one or more distinct keys, given as their high and low 64-bit halves."""
    levels = []
    while len(high):
        n_words = len(high) // _KEYS_PER_WORD + 1
        positions = _bit_positions(high, low, len(levels), n_words)
        is_unique = np.bincount(positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
        high = high[~is_unique[positions]]
        low = low[~is_unique[positions]]
    bits = np.concatenate(levels)
    return {
        "bits": bits,
        "bits_before": downcast_counts(offsets(np.bitwise_count(bits))),
        "level_starts": offsets([len(level) for level in levels]),
    }


def index_of(table: Arrays, high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Map each of the n stored keys to a unique index in [0, n). Unknown keys also map into it."""
    indices = np.zeros(len(high), np.int64)
    pending = np.arange(len(high))
    starts = table["level_starts"].tolist()
    for level, (start, end) in enumerate(zip(starts, starts[1:])):
        positions = _bit_positions(high[pending], low[pending], level, end - start)
        word_idx = start + (positions >> 6)
        mask = np.uint64(1) << (positions & 63).view(np.uint64)
        bits = table["bits"][word_idx]
        is_set = bits & mask != 0
        rank = table["bits_before"][word_idx].astype(np.int64) + np.bitwise_count(
            bits & (mask - 1)
        )
        indices[pending[is_set]] = rank[is_set]
        pending = pending[~is_set]
        if not len(pending):
            break
    return indices


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, n_words: int
) -> np.ndarray:
    return (mix64(mix64(high, level) ^ low) % (64 * n_words)).view(np.int64)
