"""A static binary fuse filter over one shard's 64-bit keys, using about nine bits per key.

Each key maps to one slot in each of three consecutive segments, and the slots are assigned so that
those three bytes XOR to its fingerprint. There are no false negatives, and the false positive rate
is 1/256 (Graf and Lemire, "Binary fuse filters: fast and smaller than xor filters", JEA 2022).
"""

import math
from itertools import count

import numpy as np

from shopstream.llm.batches import mix64
from shopstream.llm.shards import Arrays


def build(keys: np.ndarray) -> Arrays:
    """Build a filter from ``keys``, which may contain duplicates."""
    keys = np.unique(keys)
    # Segment length and slots per key follow the published sizing formulas.
    num_keys = max(len(keys), 2)
    segment_length = 2 ** min(int(math.log(num_keys, 3.33) + 2.25), 18)
    capacity = num_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, num_keys))
    for seed in count():
        num_segments = max(math.ceil(capacity / segment_length) - 2, 1) + seed // 4
        slots, fingerprints = _slots_and_fingerprints(
            keys, seed, segment_length, num_segments
        )
        table = np.zeros((num_segments + 2) * segment_length, np.uint8)
        if (rounds := _peel(slots, len(table))) is not None:
            for key_indices, key_slots in reversed(rounds):
                table[key_slots] = fingerprints[key_indices] ^ np.bitwise_xor.reduce(
                    table[slots[:, key_indices]]
                )
            return {
                "table": table,
                "shape": np.array([seed, segment_length, num_segments]),
            }


def may_contain(arrays: Arrays, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False means the key is definitely absent."""
    slots, fingerprints = _slots_and_fingerprints(keys, *arrays["shape"].tolist())
    return np.bitwise_xor.reduce(arrays["table"][slots]) == fingerprints


def _slots_and_fingerprints(
    keys: np.ndarray, seed: int, length: int, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices, with shape ``(3, len(keys))``, and each key's fingerprint."""
    first_segment = mix64(keys, 2 * seed) % num_segments
    hashes = mix64(keys, 2 * seed + 1)
    slots = [
        (first_segment + i) * length + (hashes >> 18 * i) % length for i in range(3)
    ]
    return np.stack(slots).view(np.int64), (hashes >> 56).astype(np.uint8)


def _peel(
    slots: np.ndarray, num_slots: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Repeatedly remove keys that are the only key in one of their slots.

    Returns the key indices and slots peeled in each round, or None if any keys remain.
    """
    remaining = slots.shape[1]
    degrees = np.bincount(slots.ravel(), minlength=num_slots)
    index_sums = np.zeros(num_slots, np.int64)
    np.add.at(index_sums, slots.ravel(), np.tile(np.arange(remaining), 3))
    rounds = []
    singleton_slots = np.flatnonzero(degrees == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            index_sums[singleton_slots], return_index=True
        )
        rounds.append((key_indices, singleton_slots[first_indices]))
        updated_slots = slots[:, key_indices].ravel()
        np.subtract.at(degrees, updated_slots, 1)
        np.subtract.at(index_sums, updated_slots, np.tile(key_indices, 3))
        singleton_slots = updated_slots[degrees[updated_slots] == 1]
        remaining = remaining - len(key_indices)
    return None if remaining else rounds
