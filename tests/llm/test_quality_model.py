"""Test the factorisation machine's scoring, training and edge-case handling."""

import random
from itertools import combinations

import numpy as np
import pytest

from shopstream.llm import quality_model
from shopstream.llm.quality_model import SparseFeatures, QualityModel, TrainingConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    add_extra_columns,
    numbered,
    generate_words,
)
from tests.support.frames import make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def scores(docs_df, model):
    scored_df = docs_df.withColumn("score", quality_model.score(docs_df, model))
    return [score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")]


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = QualityModel(rng.normal(size=9), rng.normal(0, 0.3, (4, 9)))
    ids = np.array([0, 2, 5, 8])
    values = rng.random(4)
    terms = [model.factors[:, feature] * value for feature, value in zip(ids, values)]
    logit = model.weights[ids] @ values + sum(a @ b for a, b in combinations(terms, 2))
    probabilities, _ = model.forward(SparseFeatures(np.array([4]), ids, values))
    assert probabilities == pytest.approx([1 / (1 + np.exp(-logit))])


def test_learns_interaction_between_word_and_metadata(spark):
    rng = random.Random(0)
    cases = [
        (rng.choice(["cat", "dog"]), rng.choice(["blog", None])) for _ in range(400)
    ]
    docs_df = make_dataframe(
        spark,
        "doc_id BIGINT, text STRING, site STRING",
        [(n, *c) for n, c in enumerate(cases)],
    )
    true_labels = [(word == "cat") == (site == "blog") for word, site in cases]
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, enumerate(map(int, true_labels[:300]))
    )
    model = quality_model.train(docs_df, labels_df, metadata=["site"])
    assert [score >= 0.5 for score in scores(docs_df, model)][300:] == true_labels[300:]


def test_edge_case_scores_are_independent_of_partitioning(spark, harsh):
    texts = [*EDGE_CASE_TEXTS * 2, " ".join(generate_words(random.Random(1), 200_000))]
    label_rows = [
        (0, 0),
        (0, 1),
        (4, 1),
        (5, None),
        (6, 7),
        (None, 1),
        (len(texts) - 1, 1),
        (99, 0),
    ]
    results = []
    for session in (spark, harsh):
        docs_df = add_extra_columns(numbered(session, texts), "label", "ids", "score")
        model = quality_model.train(
            docs_df.union(docs_df),
            make_dataframe(session, LABELS_SCHEMA, label_rows),
            how=TrainingConfig(steps=9),
        )
        results.append(scores(docs_df, model))
    assert results[0] == results[1] and all(0 < score < 1 for score in results[0])
    assert results[0][0] == results[0][1] == results[0][len(EDGE_CASE_TEXTS)]


def test_scores_default_to_half_without_training_examples(spark):
    docs_df = numbered(spark, ["a b", None])
    labels_df = make_dataframe(spark, LABELS_SCHEMA, [(0, 1)])
    empty_model = quality_model.train(docs_df.limit(0), labels_df)
    assert (
        scores(docs_df, empty_model) == [0.5, 0.5]
        and scores(docs_df.limit(0), empty_model) == []
    )
    capped_model = quality_model.train(
        docs_df, labels_df, how=TrainingConfig(max_entries=3)
    )
    assert scores(docs_df, capped_model) == [0.5, 0.5]
