"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shopstream.llm import jaccard_join, pigeonhole
from shopstream.llm.jaccard_join import TuningConfig
from shopstream.llm.shingles import ShingleSets, SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    lower,
    numbered,
    generate_words,
    words,
)
from tests.support.frames import make_dataframe, collect_sorted_tuples

# Forces many shards, scattering of every frequent shingle, and blocks of about eight documents.
SMALL_SHARD_TUNING = TuningConfig(
    sample_rate=1.0, records_per_shard=200, shingles_per_block=2048
)


def shingles(text, size):
    tokens = words(lower(text))
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + size]) for start in starts)


def compute_expected_pairs(texts, similarity):
    sets = [shingles(text, similarity.words) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    threshold = Fraction(str(similarity.threshold))
    return sets, [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]


def compute_expected_components(texts, similarity):
    sets, edges = compute_expected_pairs(texts, similarity)
    labels = list(range(len(texts)))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in range(len(texts))]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randrange(2)] = [f"new{rng.random()}"] * rng.randrange(2)
    return tokens


def generate_near_duplicates(seed):
    """Generate edit chains near the threshold, a near-duplicate cluster and texts sharing a prefix."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 4, 5, 9, 12, 20, 24, 40, 70, 150, 400):
        tokens = generate_words(rng, length)
        for _ in range(6):
            texts.append(
                " ".join(
                    tokens := apply_random_edits(
                        rng, tokens, rng.randrange(2 + length // 35)
                    )
                )
            )
    base = generate_words(rng, 70)
    prefix = generate_words(rng, 40)
    texts += [
        " ".join(apply_random_edits(rng, base, rng.randrange(5))) for _ in range(70)
    ]
    texts += [
        " ".join(prefix + generate_words(rng, rng.randrange(30))) for _ in range(30)
    ]
    texts += EDGE_CASE_TEXTS * 2 + [text.upper() for text in texts[:5]]
    rng.shuffle(texts)
    return texts


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("similarity", "tuning"),
    [
        (SimilarityConfig(4, 0.85), TuningConfig()),
        (SimilarityConfig(4, 0.85), SMALL_SHARD_TUNING),
        (SimilarityConfig(), SMALL_SHARD_TUNING),
    ],
)
def test_components_match_brute_force(spark, harsh, similarity, tuning):
    texts = generate_near_duplicates(similarity.words)
    docs_df = numbered(harsh if similarity == SimilarityConfig() else spark, texts)
    actual = collect_sorted_tuples(
        jaccard_join.assign_components(docs_df, similarity, tuning)
    )
    assert actual == compute_expected_components(texts, similarity)


@pytest.mark.concurrent
def test_similar_pairs_and_representatives_match_brute_force(spark):
    texts = generate_near_duplicates(7)
    similarity = SimilarityConfig(3, 0.7)
    pairs_df, members_df = jaccard_join.similar_pairs(
        numbered(spark, texts), similarity, SMALL_SHARD_TUNING
    )
    sets, expected_pairs = compute_expected_pairs(texts, similarity)
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert collect_sorted_tuples(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    assert collect_sorted_tuples(pairs_df) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected_pairs
        if (representatives[a], representatives[b]) == (a, b)
    ]


@pytest.mark.concurrent
def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    tokens = [f"w{n}" for n in range(23)]
    long_text = generate_words(random.Random(1), 150_000)
    rows = [
        # Sharing 17 of 20 shingles is exactly at the threshold; 14 of 17 is below it.
        (3, " ".join(tokens)),
        (-(2**63), " ".join(tokens[:20])),
        (1, " ".join(tokens[:17])),
        (8, " ".join(long_text)),
        (7, " ".join(long_text[9000:])),
    ]
    rows += [(4, "twice"), (4, "twice"), (None, "twice"), (5, None), (6, None)]
    docs_df = add_extra_columns(
        make_dataframe(spark, "doc_id BIGINT, text STRING", rows),
        "component_id",
        "row",
        "key",
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df, SimilarityConfig(4, 0.85))
    assert [doc_id for (doc_id,) in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
    ]
    assert deduped_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduped_df, "component_id", "row", "key")


@pytest.mark.concurrent
def test_empty_input_returns_no_components(spark):
    assert jaccard_join.assign_components(numbered(spark, [])).isEmpty()


def test_large_near_duplicate_cluster_has_bounded_replication(spark, monkeypatch):
    rng = random.Random(2)
    original_compare = jaccard_join._SimilaritySearch.compare
    row_counts = []

    def compare_spy(search, assignments_df, spanning):
        row_counts.append(assignments_df.count())
        return original_compare(search, assignments_df, spanning)

    monkeypatch.setattr(jaccard_join._SimilaritySearch, "compare", compare_spy)
    base = generate_words(rng, 140)
    docs_df = numbered(
        spark, [" ".join(apply_random_edits(rng, base, 1)) for _ in range(3000)]
    )
    result_df = jaccard_join.assign_components(
        docs_df, tuning=TuningConfig(shingles_per_block=2**13)
    )
    assert collect_sorted_tuples(result_df.select("component_id").distinct()) == [(0,)]
    assert sum(row_counts) < 3 * 3000


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.85, 0.97, 1.0])
def test_sets_at_the_threshold_always_share_a_bucket(threshold):
    rng, similarity, hash_arrays = (
        np.random.default_rng(0),
        SimilarityConfig(1, threshold),
        [],
    )
    numerator, denominator = similarity.ratio
    for union_size in [*range(1, 120), *rng.integers(1, 600, 200)]:
        hashes = rng.integers(2**64, size=union_size, dtype=np.uint64)
        diff_size = union_size * (denominator - numerator) // denominator
        left_only = rng.choice([0, diff_size // 2, rng.integers(diff_size + 1)])
        hash_arrays += [
            np.sort(hashes[: union_size - diff_size + left_only]),
            np.sort(hashes[left_only:]),
        ]
    sets = ShingleSets(
        np.concatenate(hash_arrays), np.array([len(arr) for arr in hash_arrays])
    )
    levels = rng.integers(12, size=64, dtype=np.uint8)

    indexed = defaultdict(set)
    probed = defaultdict(set)
    for records in pigeonhole.signatures(
        sets, np.arange(len(hash_arrays)), similarity, levels, 16
    ):
        for key, doc_id, role in records.tolist():
            bucket = key, role > pigeonhole.INDEXED | pigeonhole.PROBES
            indexed[doc_id] |= {bucket} if role & pigeonhole.INDEXED else set()
            probed[doc_id] |= {bucket} if role & pigeonhole.PROBES else set()
    for a in range(0, len(hash_arrays), 2):
        assert indexed[a] & probed[a + 1] or indexed[a + 1] & probed[a]
