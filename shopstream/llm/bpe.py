"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

A text is split into pre-tokens by a regex. Within each, the adjacent pair of symbols whose joined
bytes have the lowest rank is merged, leftmost first, until no pair has a rank. The distinct
pre-tokens of a slice of texts share one linked list, whose pairs are queued in a ``RankQueue`` and
merged one rank at a time. A very long pre-token thus costs no more per byte than a short one.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
Training code memory-maps this layout, and it is much cheaper than an array column.
"""

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from shopstream.llm.batches import (
    BATCH_BYTES,
    limit_arrow_batch_size,
    offsets,
    segment_ids,
    per_text,
    iter_runs,
)
from shopstream.llm.columns import text_or_empty, with_fields

# The published pre-tokenization pattern of the 50,000-entry byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODED_SCHEMA = "n_tokens BIGINT, token_ids BINARY"
_DECODED_SCHEMA = "decoded BINARY"


class RankQueue:
    """Priority queue of positions with one bucket per rank, indexed by a three-level bitmap.

    Each bit of a 64-bit leaf marks a non-empty bucket, each branch bit a non-empty leaf, and each
    root bit a non-empty branch. Finding the lowest rank takes three find-first-set operations.
    """

    def __init__(self, num_ranks: int):
        self._ranks = num_ranks
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._leaves = [0] * (num_ranks // 64 + 1)
        self._branches = [0] * (num_ranks // 4096 + 1)
        self._root = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue positions by rank, ignoring out-of-range ranks. Safe to call while draining."""
        order = np.flatnonzero(ranks < self._ranks)
        order = order[ranks[order].argsort()]
        positions = positions[order]
        for rank, rank_slice in iter_runs(ranks[order]):
            self._buckets.setdefault(rank, []).append(positions[rank_slice])
            self._leaves[rank // 64] |= 1 << rank % 64
            self._branches[rank // 4096] |= 1 << rank // 64 % 64
            self._root |= 1 << rank // 4096

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with all its positions until the queue is empty."""
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = 64 * branch + _lowest_set_bit(self._branches[branch])
            rank = 64 * leaf + _lowest_set_bit(self._leaves[leaf])
            self._leaves[leaf] ^= 1 << rank % 64
            if not self._leaves[leaf]:
                self._branches[branch] ^= 1 << leaf % 64
            if not self._branches[branch]:
                self._root ^= 1 << branch
            yield rank, np.concatenate(self._buckets.pop(rank))


class Tokenizer:
    """Byte-level BPE tokenizer without special tokens. A token's merge rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        # Sentinel id, one past the last, that separates pre-tokens and marks pairs without a rank.
        self._none = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(tokens_by_rank.get, range(self._none)), pa.binary())
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pattern = pattern
        pairs = [
            (ranks[token[:split_idx]] << 32 | ranks[token[split_idx:]], rank)
            for token, rank in ranks.items()
            for split_idx in range(1, len(token))
            if token[:split_idx] in ranks and token[split_idx:] in ranks
        ]
        self._pairs, pair_ranks = np.array(
            [*sorted(pairs), (2**62, self._none)]
        ).T.copy()
        self._pair_ranks = pair_ranks.astype(np.int32)

    @staticmethod
    def load(
        filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Tokenizer":
        """Load a file of base64 tokens and ranks. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return Tokenizer(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    def encode(self, texts: pa.Array) -> dict:
        """Encode a slice of texts, returning ``n_tokens`` and packed ``token_ids``."""
        pre_tokens, counts = self._split(texts)
        ids = self._merge(pre_tokens.dictionary).take(pre_tokens.indices)
        text_offsets = ids.offsets.to_numpy()[offsets(counts)].astype(np.int64)
        ids_per_text = np.split(
            ids.values.to_numpy().astype(_TOKEN_ID_DTYPE), text_offsets[1:-1]
        )
        return {
            "n_tokens": np.diff(text_offsets),
            "token_ids": pa.array(map(np.ndarray.tobytes, ids_per_text)),
        }

    def decode(self, token_ids: pa.Array) -> dict:
        """Decode a slice of packed token ids, returning the ``decoded`` bytes."""
        counts, remainders = np.divmod(
            pc.binary_length(token_ids).to_numpy(), _TOKEN_ID_DTYPE.itemsize
        )
        if remainders.any():
            raise ValueError("token_ids must hold whole 32-bit integers")
        ids = np.frombuffer(b"".join(token_ids.to_pylist()), _TOKEN_ID_DTYPE)
        tokens = self._tokens.take(pa.array(ids, mask=ids >= self._none))
        return {
            "decoded": pc.binary_join(
                pa.ListArray.from_arrays(offsets(counts), tokens), b""
            )
        }

    def round_trip(self, texts: pa.Array) -> dict:
        """Encode and then decode texts, returning the fields from both steps."""
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
        """Return the dictionary-encoded pre-tokens of all texts, and their count per text."""
        pre_tokenize = regex.compile(self._pattern).findall
        raw_texts = texts.cast(pa.binary()).to_pylist()
        pre_tokens = [
            pa.array(pre_tokenize(text.decode(errors="replace")), pa.binary())
            for text in raw_texts
        ]
        return pa.concat_arrays(pre_tokens).dictionary_encode(), list(
            map(len, pre_tokens)
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token.

        A queued position is stale if its symbol was consumed by a merge, or if the pair that now
        starts there has a different rank.
        """
        symbols = self._laid_out(pre_tokens)
        pa.default_memory_pool().release_unused()
        positions = np.arange(len(symbols), dtype=np.int32)
        next_pos, prev_pos = positions + 1, positions - 1
        pair_ranks = self._rank_of(symbols, np.roll(symbols, -1))
        queue = RankQueue(self._none)
        queue.push(pair_ranks, positions)

        for rank, queued_pos in queue.drain():
            valid_pos = np.sort(queued_pos[pair_ranks[queued_pos] == rank])
            if not len(valid_pos):
                continue
            merge_pos = _leftmost_non_overlapping(valid_pos, next_pos)
            left, right = prev_pos[merge_pos], next_pos[next_pos[merge_pos]]
            left_symbols = symbols[left]
            adjacent_idx = 1 + np.flatnonzero(right[:-1] == merge_pos[1:])
            left[adjacent_idx], left_symbols[adjacent_idx] = (
                merge_pos[adjacent_idx - 1],
                rank,
            )
            new_ranks = self._rank_of(left_symbols, rank), self._rank_of(
                rank, symbols[right]
            )
            if (has_lower_rank := np.minimum(*new_ranks) < rank).any():
                # If the vocabulary was not trained merge by merge, a new pair may take priority.
                num_merges = has_lower_rank.argmax() + 1
                merge_pos, left, right, *new_ranks = (
                    values[:num_merges]
                    for values in (merge_pos, left, right, *new_ranks)
                )
                deferred_pos = valid_pos[valid_pos > merge_pos[-1]]
                queue.push(pair_ranks[deferred_pos], deferred_pos)

            symbols[next_pos[merge_pos]] = pair_ranks[next_pos[merge_pos]] = -1
            symbols[merge_pos], next_pos[merge_pos], prev_pos[right] = (
                rank,
                right,
                merge_pos,
            )
            pair_ranks[merge_pos], pair_ranks[left] = new_ranks[1], new_ranks[0]
            queue.push(np.concatenate(new_ranks), np.concatenate([left, merge_pos]))

        symbols = symbols[symbols >= 0].astype(np.int32)
        separators = np.flatnonzero(symbols == self._none)
        return pa.ListArray.from_arrays(
            separators - np.arange(len(separators)), np.delete(symbols, separators)
        )

    def _laid_out(self, pre_tokens: pa.Array) -> np.ndarray:
        """Flatten pre-tokens into one array of byte ids, delimited by the sentinel id.

        A pre-token that is already in the vocabulary is represented by its own token id.
        """
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        with_placeholders = pc.if_else(vocab_ids.is_valid(), b" ", pre_tokens)
        sizes = pc.binary_length(with_placeholders).to_numpy()
        data = np.frombuffer(
            b"".join(with_placeholders.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = np.full(len(data) + len(sizes) + 1, self._none)
        symbols[np.arange(len(data)) + segment_ids(sizes) + 1] = self._byte_ids[data]
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        symbols[offsets(sizes + 1)[:-1][in_vocab] + 1] = (
            vocab_ids.drop_null().to_numpy()
        )
        return symbols

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._none
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each full text, adding ``n_tokens`` and packed ``token_ids`` without a shuffle.

    Null or empty text has no tokens. Invalid UTF-8 bytes are replaced with U+FFFD. Rows are encoded
    independently, so duplicate rows get identical results.
    """
    return _apply_per_text(docs, tokenizer.encode, _ENCODED_SCHEMA, text_or_empty())


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is empty for null or empty input, and null if any id is not in the vocabulary.
    """
    return _apply_per_text(
        df, tokenizer.decode, _DECODED_SCHEMA, coalesce("token_ids", lit(b""))
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    return _apply_per_text(
        docs,
        tokenizer.round_trip,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        text_or_empty(),
    )


def _apply_per_text(
    df: DataFrame, func: Callable, schema: str, input_col: Column
) -> DataFrame:
    # Each slice iterates over every rank it uses, so larger slices amortize that overhead.
    return with_fields(
        limit_arrow_batch_size(df), per_text(func, schema, input_col, size=BATCH_BYTES)
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _leftmost_non_overlapping(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other pair, leftmost first, where pairs overlap (e.g. a repeated letter)."""
    overlaps = next_pos[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(index * np.append(True, ~overlaps))
    return positions[(index - run_start) % 2 == 0]
