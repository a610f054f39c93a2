"""Test the n-gram model against a pure-Python modified Kneser-Ney implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from shopstream.llm import language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    lower,
    numbered,
    generate_words,
    words,
)
from tests.support.frames import collect_sorted_tuples

pytestmark = pytest.mark.concurrent

START, END = 0, 1


def ngrams(text, order):
    tokens = [START] * (order - 1) + words(lower(text)) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in ngrams(text, order))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.followers = defaultdict(list)
        self.discounts = {}
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
            n, discounts = Counter(counts.values()), [0]
            if all(n[count] for count in range(1, 5)):
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        backoff_prob = self.chance(ngram[1:])
        next_counts = self.followers.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = self.counts[len(ngram)][ngram]
        total_discount = sum(
            discounts[min(next_count, 3)] for next_count in next_counts
        )
        return (count - discounts[min(count, 3)] + total_discount * backoff_prob) / sum(
            next_counts
        )

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in ngrams(text, self.order))


def generate_texts(seed, count):
    rng = random.Random(seed)
    return [" ".join(generate_words(rng, rng.randrange(60), 300)) for _ in range(count)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = generate_texts(1, 120) + EDGE_CASE_TEXTS * 2
    eval_texts = train_texts + generate_texts(2, 30) + ["never seen before"]
    model = language_model.train(
        numbered(spark, train_texts), order, keys_per_shard=1500
    )
    actual = (
        language_model.with_scores(numbered(spark, eval_texts), model)
        .orderBy("doc_id")
        .collect()
    )

    reference = ReferenceLanguageModel(train_texts, order)
    counts = Counter(ngram for text in train_texts for ngram in ngrams(text, 1))
    assert model.tables[0].occurrences == counts.total()
    assert [table.discounts.tolist() for table in model.tables] == [
        pytest.approx(reference.discounts[length]) for length in range(1, order + 1)
    ]
    for row, text in zip(actual, eval_texts, strict=True):
        token_counts = [counts[ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference.score(text)), rel=1e-9
        )


def test_trains_on_long_text_with_skewed_word_frequencies(harsh):
    rng = random.Random(3)
    long_text = " ".join(
        rng.choice([word, word, "the"]) for word in generate_words(rng, 900_000, 12)
    )
    texts = [long_text, *generate_texts(4, 20)]
    model = language_model.train(numbered(harsh, texts))
    actual = collect_sorted_tuples(
        language_model.with_scores(numbered(harsh, texts[1:]), model), "doc_id", "score"
    )
    reference = ReferenceLanguageModel(texts, 3)
    assert [score for _, score in actual] == pytest.approx(
        [reference.score(t) for t in texts[1:]]
    )


def test_outperforms_unigram_baseline_on_held_out_text(spark):
    rng = random.Random(5)
    phrases = [" ".join(generate_words(rng, 6)) for _ in range(40)]
    texts = [" ".join(rng.choices(phrases, k=8)) for _ in range(60)]
    model = language_model.train(numbered(spark, texts[:50]))
    held_out_df = add_extra_columns(numbered(spark, texts[50:]), "score", "key")
    scored_df = language_model.with_scores(held_out_df, model)
    assert all(row.score > row.base_score / 2 for row in scored_df.collect())
    assert_extra_columns_preserved(scored_df, "key")


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = language_model.train(numbered(spark, []))
    scored_df = language_model.with_scores(numbered(spark, ["a b", None]), model)
    actual = collect_sorted_tuples(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    )
    assert actual == [(1, 0, 0, 0), (3, 0, 0, 0)]
    assert language_model.with_scores(numbered(spark, []), model).isEmpty()
