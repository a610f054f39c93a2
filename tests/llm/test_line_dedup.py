"""Test line deduplication against a pure-Python reference, and its minimal perfect hash."""

import random
from collections import Counter

import numpy as np
import pytest

from shopstream.llm import line_dedup, perfect_hash
from shopstream.llm.columns import WHITESPACE
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    lower,
    numbered,
    generate_words,
)
from tests.support.frames import collect_sorted_tuples


def compute_expected_line_dedup(texts, corpus, min_docs):
    def normalize(line):
        return lower(line.strip(WHITESPACE))

    doc_counts = Counter(
        k for text in corpus for k in set(map(normalize, (text or "").split("\n"))) if k
    )
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_docs
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def pages(seed):
    rng = random.Random(seed)
    formatters = [str, str, str.upper, " {}\r".format, "{}\n".format, "{}\xa0".format]
    texts = [
        "\n".join(rng.choice(formatters)(w) for w in generate_words(rng, 8, 400))
        for _ in range(150)
    ]
    return [*texts, *EDGE_CASE_TEXTS * 4, "only here\n" * 400_000]


@pytest.mark.concurrent
def test_index_is_reusable_across_thresholds_and_new_documents(harsh):
    corpus = pages(0)
    index = line_dedup.index_lines(numbered(harsh, corpus), keys_per_shard=16)
    for texts, min_docs in [(corpus, 10), (corpus, 5), (corpus, 4), (pages(1), 1)]:
        result_df = line_dedup.drop_shared_lines(
            numbered(harsh, texts), min_docs, index
        )
        assert collect_sorted_tuples(result_df) == list(
            compute_expected_line_dedup(texts, corpus, min_docs)
        )


@pytest.mark.concurrent
def test_preserves_extra_columns_and_does_not_shuffle_text(spark):
    docs_df = add_extra_columns(
        numbered(spark, ["ten"] * 10 + ["nine"] * 9), "n_lines", "high"
    )
    result_df = line_dedup.drop_shared_lines(docs_df)
    assert (
        collect_sorted_tuples(result_df, "text", "n_dropped")
        == [("", 1)] * 10 + [("nine", 0)] * 9
    )
    assert_extra_columns_preserved(result_df, "high")
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert line_dedup.drop_shared_lines(numbered(spark, [])).isEmpty()


@pytest.mark.parametrize("count", [1, 2, 33, 256, 100_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high, low = np.random.default_rng(count).integers(
        2**64, size=(2, count), dtype=np.uint64
    )
    high[: count // 2] = high[0]
    table = perfect_hash.build(high, low)
    assert sorted(perfect_hash.index_of(table, high, low)) == list(range(count))
    assert perfect_hash.index_of(table, low, high).max() < count
    assert sum(array.nbytes for array in table.values()) < 0.7 * count + 200
