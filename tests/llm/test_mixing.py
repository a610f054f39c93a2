"""Test source targets against iterative reallocation, and the knapsack against brute force."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from shopstream.llm import mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    words,
)
from tests.support.frames import make_dataframe, collect_sorted_tuples

DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def compute_expected_targets(sizes, weights, share=1.0, max_epochs=3):
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in sizes
            if source not in capped_targets
        }
        scale = (share * sum(sizes.values()) - sum(capped_targets.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            source
            for source in uncapped_weights
            if uncapped_weights[source] * scale > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        capped_targets |= {source: max_epochs * sizes[source] for source in over_cap}


def assign_cyclic_weights(sources):
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}


def corpus():
    rng = random.Random(0)
    counts = {"big": 900, "Z": 60, "é": 2, "\uffee": 50, "😀": 80, "": 70, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [("w " * rng.choice([7, rng.randrange(300)]), source) for source in sources]
    # Keep the longest text shorter than the rest of its source combined, so all targets can be met.
    rows += [(text, "odd") for text in EDGE_CASE_TEXTS] + [
        (None, "blank"),
        ("w " * 60_000, "big"),
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)] + [
        (None, "twice", "Z")
    ] * 2


@pytest.mark.concurrent
@pytest.mark.parametrize(
    ("weights", "share"), [(None, 1.0), ({"big": 2, None: 0.5}, 0.2), ({"Z": 1}, 9)]
)
def test_each_source_meets_target_regardless_of_partitioning(
    spark, harsh, weights, share
):
    rows = corpus()
    sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    expected_targets = compute_expected_targets(
        sizes, weights or assign_cyclic_weights(sizes), share
    )
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    actual, actual_reordered = (
        collect_sorted_tuples(
            mixing.plan_mix(docs_df, weights or mixing.cycling_weights(1, 2, 3), share),
            *columns,
        )
        for docs_df in (
            make_dataframe(spark, DOCS_SCHEMA, rows),
            make_dataframe(harsh, DOCS_SCHEMA, rows[::-1]),
        )
    )
    assert actual == actual_reordered and len(actual) == len(rows)
    for _, source, size, source_size, target, copies in actual:
        assert (source_size, target) == pytest.approx(
            (sizes[source], expected_targets[source])
        )
        assert 0 <= copies <= 3
        sampled_sizes[source] += size * copies
    assert all(
        abs(sampled_sizes[source] - expected_targets[source]) <= 0.5 for source in sizes
    )


@pytest.mark.concurrent
def test_mix_upsamples_rare_source_and_sample_depends_on_seed(spark):
    rows = [(0, "one", "rare")] + [(doc_id, "one", "common") for doc_id in range(1, 40)]
    docs_df = add_extra_columns(
        make_dataframe(spark, DOCS_SCHEMA, rows), "size", "row", "copies"
    )
    weights = {"rare": 1, "common": 1}
    first_df, second_df = (
        mixing.mix_sources(docs_df, weights, 0.5, seed=seed) for seed in (0, 1)
    )
    assert sorted(Counter(collect_sorted_tuples(first_df, "doc_id")).values()) == [
        1
    ] * 17 + [3]
    assert collect_sorted_tuples(first_df, "doc_id") != collect_sorted_tuples(
        second_df, "doc_id"
    )
    assert_extra_columns_preserved(first_df, "size", "row", "copies")
    assert mixing.mix_sources(docs_df.limit(0), {}).isEmpty()


@pytest.mark.parametrize("seed", range(10))
def test_fit_budget_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(40, 4, replace=False))
    counts = rng.integers(1, 5, 4)
    subset_sums = {lengths @ choice for choice in product(*map(range, counts + 1))}
    for budget in range(lengths @ counts):
        selected_counts = mixing.fit_budget(lengths, counts, budget)
        assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
        assert abs(lengths @ selected_counts - budget) == min(
            abs(total - budget) for total in subset_sums
        )


def test_fit_budget_is_exact_and_preserves_length_distribution_for_large_source():
    lengths = np.arange(20, 5000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = mixing.fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(
        np.full(len(lengths), 1 / 3), rel=1e-3
    )


@pytest.mark.parametrize(
    ("budget", "best"), [(100_000, 70_000), (113_000, 150_000), (160_000, 160_000)]
)
def test_fit_budget_selects_oversized_document_when_closer_to_budget(budget, best):
    lengths = np.array([100, 150_000])
    assert lengths @ mixing.fit_budget(lengths, np.array([700, 1]), budget) == best
