"""Build word shingle sets and compute their exact Jaccard similarity within a task."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shopstream.llm.batches import hash_words, mix64, offsets, segment_ids, run_starts

# Maximum number of cells of the set-by-shingle incidence matrix to multiply at once.
_MAX_CELLS_PER_CHUNK = 2**22


class ShingleSets(NamedTuple):
    """Flattened shingle sets: 64-bit ``tokens``, sorted within each set, and the set ``sizes``."""

    tokens: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size in ``words`` and the Jaccard ``threshold`` at which two texts match."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingles. A text below the shingle size forms one shingle."""
        hashes, counts = hash_words(texts)
        text_ids = segment_ids(counts)
        remaining = offsets(counts)[1:][text_ids] - np.arange(len(hashes))
        shingles = mix64(hashes)
        for step in range(1, self.words):
            shingles = mix64(shingles + np.roll(hashes, -step) * (remaining > step))
        is_complete = (remaining >= self.words) | (remaining == counts[text_ids])
        shingles = shingles[is_complete]
        text_ids = text_ids[is_complete]
        is_first = run_starts(text_ids)
        for text_shingles in np.split(shingles, np.flatnonzero(is_first)):
            text_shingles.sort()
        is_first |= run_starts(shingles)
        return ShingleSets(
            shingles[is_first], np.bincount(text_ids[is_first], minlength=len(counts))
        )

    def matches(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise match mask and Jaccard similarities for a bounded number of sets."""
        overlap = intersection_sizes(sets)
        union = sets.sizes[:, None] + sets.sizes - overlap
        numer, denom = self.ratio
        return (denom * overlap >= numer * union) & (overlap > 0), overlap / np.maximum(
            union, 1
        )


def intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products over shared tokens."""
    _, token_ids, doc_freq = np.unique(
        sets.tokens, return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    mask = is_shared[token_ids]
    row_idx = segment_ids(sets.sizes)[mask]
    col_idx = offsets(is_shared)[token_ids[mask]]
    overlap = np.zeros((len(sets.sizes),) * 2, np.int64)
    num_cols = int(is_shared.sum())
    chunk_width = max(_MAX_CELLS_PER_CHUNK // len(overlap), 1)
    for start in range(0, num_cols, chunk_width):
        in_chunk = (col_idx >= start) & (col_idx < start + chunk_width)
        incidence = np.zeros(
            (len(overlap), min(chunk_width, num_cols - start)), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap, sets.sizes)
    return overlap
