"""Generate Jaccard join candidates, with no false negatives, by partitioning the shingle space.

Two similar sets differ in at most h tokens. Tokens are hashed into segments, whose number depends
on the set's size band. Every set indexes its segments and their single-token deletions. It then
probes its own band and the one below, allocating a budget of h + 1 probes across its segments: one
probe finds the sets that match a segment exactly, and two also find those that differ in it by one
token. By the pigeonhole principle, a set that matches no probe differs in more than h tokens.
Probes are allocated to minimise the expected number of candidates (Deng, Li, Wen and Feng, "An
efficient partition based method for exact set similarity joins", PVLDB 2015).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from shopstream.llm.batches import (
    mix64,
    offsets,
    segment_ids,
    run_starts,
    slice_batches,
)
from shopstream.llm.exchange import Exchange
from shopstream.llm.shards import shard_bits
from shopstream.llm.shingles import ShingleSets, SimilarityConfig

# Role flags of a document in a bucket. A pair is a candidate if one probes and the other is indexed.
INDEXED, PROBES = 1, 2
_SCATTERED = 4

_RECORD_DTYPE = np.dtype([("key", np.uint64), ("doc_id", np.int64), ("role", np.uint8)])
_RECORDS_PER_TOKEN = 1.6
# Bits in a bucket id, in addition to its shard bits. Collisions only add candidates.
_BUCKET_ID_BITS = 40

# Number of one-byte slots in the table of sampled shingle frequencies.
_SLOTS = 2**22


def find_buckets(
    docs: DataFrame,
    similarity: SimilarityConfig,
    n_tokens: int,
    sample_rate: float,
    records_per_shard: int,
) -> DataFrame:
    """Return the ``doc_id`` and ``role`` of each member of every candidate ``bucket``.

    ``n_tokens`` is the approximate shingle count of ``docs``. Nearly all buckets are singletons and
    are dropped in the shuffle; the rest include their ``size`` and their minimum id as ``anchor``.
    Buckets estimated to be too large for one shard are salted by document id, and all their members
    are returned with a null ``size`` and ``anchor``.
    """
    bits = shard_bits(n_tokens * _RECORDS_PER_TOKEN, records_per_shard)
    unused_bits = max(64 - bits - _BUCKET_ID_BITS, 0)
    skew_threshold = records_per_shard // 16
    levels = docs.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(docs, similarity, sample_rate)
    )

    def toggle_salt(records: np.ndarray) -> np.ndarray:
        """Return the keys, XOR-salting flagged ones by document id. A second call removes the salt."""
        keys = records["key"].copy()
        flagged = np.flatnonzero(records["role"] & _SCATTERED)
        keys[flagged] ^= mix64(records["doc_id"][flagged].view(np.uint64))
        return keys >> unused_bits << unused_bits

    def emit_records(batch: pa.RecordBatch) -> np.ndarray:
        sets = similarity.sets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        records = np.concatenate(
            [*signatures(sets, doc_ids, similarity, levels.value, skew_threshold)]
        )
        records["key"] = toggle_salt(records)
        return records

    def reduce_shard(_: int, records: np.ndarray) -> pa.Table:
        is_first = run_starts(records["key"])
        records = records[
            ~(is_first & np.roll(is_first, -1)) | (records["role"] >= _SCATTERED)
        ]
        starts = np.flatnonzero(run_starts(records["key"]))
        doc_ids = records["doc_id"]
        sizes = np.diff(starts, append=len(records))
        min_ids = np.minimum.reduceat(doc_ids, starts)
        has_both_roles = (
            np.bitwise_or.reduceat(records["role"], starts) % _SCATTERED
            == INDEXED | PROBES
        )
        has_pair = has_both_roles & (min_ids < np.maximum.reduceat(doc_ids, starts))
        is_salted = records["role"] >= _SCATTERED
        members = {
            "bucket": toggle_salt(records).view(np.int64),
            "doc_id": doc_ids,
            "role": (records["role"] % _SCATTERED).astype(np.int32),
            "size": pa.array(np.repeat(sizes, sizes), mask=is_salted),
            "anchor": pa.array(np.repeat(min_ids, sizes), mask=is_salted),
        }
        return pa.table(members).filter(is_salted | np.repeat(has_pair, sizes))

    schema = "bucket BIGINT, doc_id BIGINT, role INT, size BIGINT, anchor BIGINT"
    return Exchange(_RECORD_DTYPE, bits).run(docs, emit_records, reduce_shard, schema)


def _estimate_frequency_levels(
    docs: DataFrame, similarity: SimilarityConfig, sample_rate: float
) -> np.ndarray:
    """Estimate the log2 document frequency (the level) of the most frequent shingle in each slot.

    This is only a heuristic for choosing probes. At most the top eighth of the slots are non-zero.
    """

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"token": similarity.sets(batch["text"]).tokens.view(np.int64)}
            )

    sample = (
        docs.select("text")
        .sample(sample_rate, seed=0)
        .mapInArrow(emit_shingles, "token BIGINT")
    )
    repeated_tokens = sample.groupBy("token").count().filter("count > 1")
    slot_counts = (
        repeated_tokens.groupBy(pmod("token", lit(_SLOTS)))
        .agg(F.max("count"))
        .toArrow()
    )
    slots, counts = (column.to_numpy() for column in slot_counts.columns)
    most_frequent = np.argsort(counts)[-_SLOTS // 8 :]
    levels = np.zeros(_SLOTS, np.uint8)
    levels[slots[most_frequent]] = np.log2(counts[most_frequent] / sample_rate)
    return levels


def signatures(
    sets: ShingleSets,
    doc_ids: np.ndarray,
    similarity: SimilarityConfig,
    levels: np.ndarray,
    skew_threshold: int,
) -> Iterator[np.ndarray]:
    """Yield index and probe records, flagging buckets estimated to exceed ``skew_threshold`` sets."""
    numerator, denominator = similarity.ratio
    # Each band ends at the largest size that can match its smallest, so matching sets are at most
    # one band apart.
    upper_bounds = [0]
    while upper_bounds[-1] < sets.sizes.max(initial=0):
        upper_bounds.append((upper_bounds[-1] + 1) * denominator // numerator)
    upper_bounds, bands = np.array(upper_bounds), np.searchsorted(
        upper_bounds, sets.sizes
    )
    token_levels = levels[(sets.tokens % len(levels)).view(np.int64)]

    for band, base_role in ((bands, INDEXED), (np.maximum(bands - 1, 0), 0)):
        can_match = (band > 0) & (
            denominator * upper_bounds[band] >= numerator * sets.sizes
        )
        band_max = upper_bounds[band][can_match]
        sizes = sets.sizes[can_match]
        token_mask = np.repeat(can_match, sets.sizes)
        counts = band_max * (denominator - numerator) // numerator + 1
        segments = _Segments(
            ShingleSets(sets.tokens[token_mask], sizes),
            token_levels[token_mask],
            band_max,
            counts,
        )
        # A set probes for matches up to its own size; larger matches find it with their own probes.
        max_distance = (
            (sizes + np.minimum(sizes, band_max))
            * (denominator - numerator)
            // (denominator + numerator)
        )
        probe_counts = segments.allocate(max_distance + 1)
        yield from segments.records(
            probe_counts, doc_ids[can_match], base_role, skew_threshold
        )


class _Segments:
    """Sets split into ``counts`` segments each, as partitioned for the band ending at ``band_max``.

    A segment's signature is the sum of its tokens and a seed, so deleting a token is a subtraction.
    Its frequency level is that of its rarest token, which every set sharing the segment contains.
    """

    # The frequency level of an empty segment, which any number of sets may share.
    _EMPTY = 63

    def __init__(
        self,
        sets: ShingleSets,
        token_levels: np.ndarray,
        band_max: np.ndarray,
        counts: np.ndarray,
    ):
        starts = offsets(counts)
        set_idx = segment_ids(sets.sizes)
        self.tokens = sets.tokens
        self.owner = segment_ids(counts)
        self.first = starts[:-1]
        # Tokens are sorted and segments are hash ranges, so each segment is contiguous.
        self.of_token = starts[set_idx] + (
            (sets.tokens >> 32).view(np.int64) * counts[set_idx] >> 32
        )
        self.sizes = np.bincount(self.of_token, minlength=starts[-1])
        self.sums = mix64(
            (band_max[self.owner] << 32) + np.arange(starts[-1]) - starts[self.owner]
        )
        np.add.at(self.sums, self.of_token, self.tokens)

        self.level = self._least(token_levels, slice(None))
        segment_level = self.level[self.of_token]
        is_rarest = token_levels == segment_level
        is_unique_rarest = is_rarest & (
            np.bincount(self.of_token, is_rarest)[self.of_token] == 1
        )
        # A segment's level after deleting its rarest token, and after deleting each token in turn.
        self.worst_level = self._least(token_levels, ~is_unique_rarest)
        self.level_without = np.where(
            is_unique_rarest, self.worst_level[self.of_token], segment_level
        )

    def _least(self, token_levels: np.ndarray, selector) -> np.ndarray:
        min_levels = np.full(len(self.sizes), self._EMPTY, np.uint8)
        np.minimum.at(min_levels, self.of_token[selector], token_levels[selector])
        return min_levels

    def allocate(self, budgets: np.ndarray) -> np.ndarray:
        """Allocate each set's probe budget at minimum cost, with up to two probes per segment.

        The cost is the log of the expected candidate count, with a tie-breaking penalty for short
        segments. A second probe always costs more than the first, so greedy selection is optimal.
        """
        first_cost = 4 * self.level.astype(np.int64) + np.maximum(3 - self.sizes, 0)
        second_cost = (
            4 * self.worst_level.astype(np.int64) + np.maximum(4 - self.sizes, 0) + 2
        )
        set_idx = np.repeat(self.owner, 2)
        order = np.argsort(
            set_idx << 9 | np.column_stack([first_cost, second_cost]).ravel(),
            kind="stable",
        )
        is_selected = np.arange(len(order)) - 2 * self.first[set_idx] < budgets[set_idx]
        return np.bincount(order[is_selected] // 2, minlength=len(self.sizes))

    def records(
        self,
        probe_counts: np.ndarray,
        doc_ids: np.ndarray,
        base_role: int,
        skew_threshold: int,
    ) -> Iterator[np.ndarray]:
        """Yield records, indexing full segments and single-token deletions under separate seeds."""
        segments = np.arange(len(self.sizes))
        has_fuzzy_probe = probe_counts == 2
        full_segments = self.sums, segments, self.level
        deletions = (
            self.sums[self.of_token] - self.tokens,
            self.of_token,
            self.level_without,
        )
        for seed, (sums, segment, level), roles in (
            (0, full_segments, base_role | PROBES * (probe_counts > 0)),
            (0, deletions, PROBES * has_fuzzy_probe),
            (1, full_segments, PROBES * has_fuzzy_probe),
            (1, deletions, np.full(len(segments), base_role)),
        ):
            role = roles.astype(np.uint8)[segment]
            indices = np.flatnonzero(role)
            records = np.empty(len(indices), _RECORD_DTYPE)
            records["key"], records["doc_id"] = (
                mix64(sums[indices], seed),
                doc_ids[self.owner][segment[indices]],
            )
            records["role"] = role[indices] + _SCATTERED * (
                level[indices] >= skew_threshold.bit_length()
            )
            yield records
