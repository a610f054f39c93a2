"""An n-gram model with interpolated modified Kneser-Ney smoothing, for perplexity filtering.

A text is tokenized into its words, with A to Z lowercased, plus one end token. Rare n-grams are not
pruned. The formulas follow Chen and Goodman, "An empirical study of smoothing techniques for
language modeling", 1998.

Each order takes one pass over the texts and one shuffle of hashes, starting with the highest. Lower
orders need continuation counts: how many *distinct* longer n-grams end or start with each n-gram.
To get these, each occurrence of a longer n-gram looks up its count c in the table just built and
contributes 1/c, which sums to one per distinct n-gram. Words are never shuffled and nothing is
grouped by context, so frequent words cause no skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from shopstream.llm.batches import (
    BATCH_BYTES,
    group_order,
    hash_words,
    limit_arrow_batch_size,
    mix64,
    downcast_counts,
    offsets,
    per_text,
    enable_heap_reuse,
    run_starts,
    sort_order,
    top_bits,
)
from shopstream.llm.columns import text_or_empty, with_fields
from shopstream.llm.exchange import Exchange
from shopstream.llm.shards import (
    RECEIPT,
    Arrays,
    Shards,
    collect_receipts,
    shard_bits,
    shard_folder,
    write_shard,
)

# Counts stored per n-gram. ``adjusted`` is the number of distinct preceding tokens, or the raw count
# at the highest order. The rest describe the n-grams that extend it by one token: the sum of their
# adjusted counts, and how many have an adjusted count of 1, 2 and 3+.
_COUNT_FIELDS = ("count", "adjusted", "extensions", "once", "twice", "more")

# Hashes of the start and end tokens, and the multiplier for the polynomial n-gram hash.
_START, _END, _FACTOR = mix64(np.arange(3)) | 1
_BUCKET_BITS = 16
_BYTES_PER_TOKEN = 6
# Used when the corpus is too small or too uniform to give valid discount estimates.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order, stored as sorted hash arrays.

    Each shard indexes its buckets by leading hash bits and stores only the next 32 bits of each
    hash, for a false positive rate of about one in 400 million. Unigrams keep all 64 bits. Counts
    are dictionary-encoded: each hash has a code for one of the shard's few distinct count tuples.
    """

    shards: Shards
    distinct: int
    occurrences: int
    adjusted_total: int
    count_of_counts: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The Kneser-Ney discounts for adjusted counts of 0, 1, 2 and 3+."""
        n = np.array(self.count_of_counts, float)
        if n.all():
            counts = np.arange(1, 4)
            estimates = (
                counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
            )
            if (estimates > 0).all():
                return np.append(0, estimates)
        return np.append(0, _FALLBACK_DISCOUNTS)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix with one row per ``_COUNT_FIELDS`` entry, and each hash's column index.

        Unseen hashes map to column 0, which is all zeros.
        """
        order, grouped_hashes = group_order(hashes, self.shards.bits)
        is_first = run_starts(grouped_hashes)
        lookup_keys = grouped_hashes.compress(is_first)
        key_codes = np.zeros(len(lookup_keys), np.int32)
        count_chunks = [np.zeros((1, len(_COUNT_FIELDS)))]
        next_code = 1
        for shard, key_slice in self.shards.parts(lookup_keys):
            positions, is_found = _search_shard(
                shard, lookup_keys[key_slice] << self.shards.bits
            )
            shard_counts = shard["tallies"].reshape(-1, len(_COUNT_FIELDS))
            shard_codes = shard["codes"].take(positions, mode="clip").astype(np.intp)
            is_used = np.zeros(len(shard_counts), bool)
            is_used[shard_codes] = True
            key_codes[key_slice] = (
                next_code + offsets(is_used).take(shard_codes)
            ) * is_found
            count_chunks.append(shard_counts.compress(is_used, axis=0))
            next_code += len(count_chunks[-1])
        codes = np.empty(len(hashes), np.int32)
        codes[order] = key_codes.take(offsets(is_first[1:]))
        return np.concatenate(count_chunks).T.copy(), codes.astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with one table per order, starting with unigrams."""

    tables: tuple[NgramTable, ...]

    def probabilities(self, tokens: "_Tokens") -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability given its context, and its count in the training data.

        All out-of-vocabulary words share one additional vocabulary entry.
        """
        unigrams = self.tables[0]
        n1, n2 = unigrams.count_of_counts[:2]
        # All unigrams share the empty context.
        context_stats = np.array(
            [[unigrams.adjusted_total, n1, n2, unigrams.distinct - n1 - n2]]
        ).T
        context_codes = 0
        probs = 1 / (unigrams.distinct + 1)
        for table, hashes in zip(self.tables, tokens.ngrams()):
            (count, adjusted, *extension_stats), codes = table.look_up(hashes)
            if table is unigrams:
                unigram_counts = count.take(codes)
            discounts, (total, *count_of_counts) = table.discounts, context_stats
            discounted = adjusted - discounts[np.minimum(adjusted, 3).astype(np.intp)]
            # An unseen context backs off entirely to the lower order.
            backoff_mass = sum(map(np.multiply, discounts[1:], count_of_counts)) + (
                total == 0
            )
            probs = discounted.take(codes) + backoff_mass.take(context_codes) * probs
            probs /= np.maximum(total, 1).take(context_codes)
            context_stats = extension_stats
            context_codes = np.roll(codes, 1)
        return probs, unigram_counts


class _Tokens:
    """Flattened token hashes for a batch. Each text begins with a start token that is not scored."""

    def __init__(self, texts: pa.Array):
        enable_heap_reuse()
        word_hashes, n_words = hash_words(texts)
        bounds = offsets(n_words + 2)
        self.starts = bounds[:-1]
        self.per_text = n_words + 1
        self.is_predicted = np.ones(bounds[-1], bool)
        self.is_predicted[self.starts] = False
        self.hashes = np.where(self.is_predicted, _END, _START)
        self.hashes[self.is_predicted & np.roll(self.is_predicted, -1)] = word_hashes

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield hashes of the n-grams ending at each token for n = 1, 2, ..., with start padding."""
        hashes = self.hashes
        while True:
            yield hashes
            prev_hashes = hashes
            hashes = np.empty_like(hashes)
            np.multiply(prev_hashes[:-1], _FACTOR, out=hashes[1:])
            hashes += self.hashes
            hashes[self.starts] = _START

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's predicted tokens."""
        return np.add.reduceat(np.where(self.is_predicted, values, 0), self.starts)


def train(
    docs: DataFrame, order: int = 3, keys_per_shard: int = 2**20
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order`` and writing them to the shared folder.

    A null or empty text is a single end token. Duplicate rows are counted separately. A model
    trained on an empty corpus has only the unknown word and gives every token probability 1.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, got {order}")
    texts = limit_arrow_batch_size(docs).select(text_or_empty().alias("text"))
    estimated_tokens = (
        texts.agg(F.sum(octet_length("text") / _BYTES_PER_TOKEN + 2)).first()[0] or 0
    )
    tables = []
    for length in range(order, 0, -1):
        higher_order = tables[0] if tables else None
        tables.insert(
            0,
            _count_ngrams(
                texts,
                length,
                higher_order,
                shard_bits(estimated_tokens, keys_per_shard),
            ),
        )
    return LanguageModel(tuple(tables))


def with_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's ``score`` (total log10 probability) and per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (the number of tokens seen in training) and ``base_score``,
    a baseline from a unigram model with add-one smoothing. A null or empty text is a single end
    token. Scoring needs no shuffle, and duplicate rows get identical scores.
    """
    unigrams = model.tables[0]

    def score_texts(texts: pa.Array) -> dict:
        tokens = _Tokens(texts)
        probs, counts = model.probabilities(tokens)
        log_probs = tokens.total(np.log10(probs))
        baseline_probs = (counts + 1) / (unigrams.occurrences + unigrams.distinct + 1)
        return {
            "n_tokens": tokens.per_text,
            "n_known": tokens.total(counts > 0),
            "base_score": tokens.total(np.log10(baseline_probs)),
            "score": log_probs,
            "perplexity": 10 ** (-log_probs / tokens.per_text),
        }

    schema = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, perplexity DOUBLE"
    scores = per_text(score_texts, schema, text_or_empty(), size=BATCH_BYTES)
    return with_fields(limit_arrow_batch_size(docs), scores)


def _count_ngrams(
    texts: DataFrame, length: int, higher_order: NgramTable | None, bits: int
) -> NgramTable:
    folder = shard_folder(texts.sparkSession)
    fields = _COUNT_FIELDS if higher_order else _COUNT_FIELDS[:1]
    # Single precision is enough for a slice's partial sums, but unigram counts must be exact.
    field_dtypes = [np.float64 if length == 1 else np.float32] + [np.float32] * len(
        _COUNT_FIELDS
    )
    record_dtype = np.dtype([("key", np.uint64), *zip(fields, field_dtypes)])
    hash_dtype = np.dtype(np.uint64 if length == 1 else np.uint32)
    unused_bits = max(64 - bits - _BUCKET_BITS - 8 * hash_dtype.itemsize, 0)

    def sum_by_key(keys: np.ndarray, contributions: Iterable[np.ndarray]) -> np.ndarray:
        """Sum the contributions into one record per distinct key. ``keys`` must be sorted."""
        is_first = run_starts(keys)
        group_ids = offsets(is_first[1:])
        records = np.empty(group_ids[-1] + 1, record_dtype)
        records["key"] = keys.compress(is_first)
        for field, weights in zip(fields, contributions):
            records[field] = np.bincount(group_ids, weights)
        return records

    def map_batch(batch: pa.RecordBatch) -> np.ndarray:
        tokens = _Tokens(batch["text"])
        ngrams = islice(tokens.ngrams(), length - 1, None)
        order, keys = sort_order(next(ngrams) >> unused_bits << unused_bits)
        contributions = (
            _count_contributions(next(ngrams), order, higher_order)
            if higher_order
            else []
        )
        return sum_by_key(keys, chain([tokens.is_predicted.take(order)], contributions))

    def combine(records: np.ndarray) -> np.ndarray:
        return sum_by_key(records["key"], (records[field] for field in fields))

    def reduce_shard(shard_id: int, records: np.ndarray) -> pa.Table:
        enable_heap_reuse()
        keys = np.ascontiguousarray(records["key"])
        is_first = run_starts(keys)
        group_ids = offsets(is_first[1:])
        count_matrix = np.zeros((len(_COUNT_FIELDS), group_ids[-1] + 1), np.int64)
        for row, field in enumerate(fields if higher_order else ["count", "count"]):
            count_matrix[row] = np.rint(np.bincount(group_ids, records[field]))
        count, adjusted = count_matrix[:2]
        return write_shard(
            folder,
            shard_id,
            _build_shard_arrays(
                keys.compress(is_first) << bits, count_matrix, hash_dtype
            ),
            totals=[int(values.sum()) for values in (count > 0, count, adjusted)],
            count_of_counts=[int((adjusted == k).sum()) for k in range(1, 5)],
        )

    schema = f"{RECEIPT}, totals ARRAY<BIGINT>, count_of_counts ARRAY<BIGINT>"
    exchange = Exchange(record_dtype, bits, combine, BATCH_BYTES)
    receipts = collect_receipts(exchange.run(texts, map_batch, reduce_shard, schema))
    return NgramTable(
        Shards.of(texts.sparkSession, folder, bits, receipts),
        *[sum(receipt.totals[i] for receipt in receipts) for i in range(3)],
        tuple(
            sum(receipt.count_of_counts[i] for receipt in receipts) for i in range(4)
        ),
    )


def _count_contributions(
    hashes: np.ndarray, order: np.ndarray, higher_order: NgramTable
) -> Iterator[np.ndarray]:
    """Yield higher-order contributions to each field except ``count``, for positions in ``order``."""
    (count, adjusted, *_), codes = higher_order.look_up(hashes)
    weights = (count > 0) / np.maximum(count, 1)
    next_codes = np.roll(codes, -1).take(order)
    yield weights.take(codes.take(order))
    for values in (adjusted, adjusted == 1, adjusted == 2, adjusted > 2):
        yield (weights * values).take(next_codes)


def _build_shard_arrays(
    keys: np.ndarray, count_matrix: np.ndarray, hash_dtype: np.dtype
) -> Arrays:
    """Build a shard's arrays from sorted keys whose shard prefix has already been shifted out."""
    digest = sum(
        map(
            np.multiply,
            mix64(np.arange(len(count_matrix))),
            count_matrix.view(np.uint64),
        )
    )
    codes = pa.array(digest).dictionary_encode().indices.to_numpy()
    column_by_code = np.empty(codes.max() + 1, np.int64)
    column_by_code[codes] = np.arange(len(codes))
    bucket_sizes = np.bincount(top_bits(keys, _BUCKET_BITS), minlength=2**_BUCKET_BITS)
    return {
        "bucket_starts": downcast_counts(offsets(bucket_sizes)),
        "hashes": _remainders(keys, hash_dtype),
        "codes": downcast_counts(codes),
        "tallies": count_matrix[:, column_by_code].T.ravel(),
    }


def _remainders(keys: np.ndarray, hash_dtype: np.dtype) -> np.ndarray:
    return (keys << _BUCKET_BITS >> 64 - 8 * hash_dtype.itemsize).astype(hash_dtype)


def _search_shard(shard: Arrays, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search in each key's bucket. Return the positions and a match mask."""
    hashes = shard["hashes"]
    starts = shard["bucket_starts"]
    buckets = top_bits(keys, _BUCKET_BITS)
    targets = _remainders(keys, hashes.dtype)
    positions = starts.take(buckets).astype(np.intp)
    last = starts[1:].take(buckets).astype(np.intp) - 1
    is_nonempty = positions <= last
    for step in reversed(range(int((last - positions).max(initial=0)).bit_length())):
        positions += (
            hashes.take(np.minimum(positions + 2**step, last)) <= targets
        ) * 2**step
    positions = np.minimum(positions, last)
    return positions, is_nonempty & (hashes.take(positions) == targets)
