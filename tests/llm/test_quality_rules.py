"""Test text metrics against a pure-Python reference, and rule cascade ordering and filtering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, raise_error, repeat, sha2

from shopstream.llm import quality_rules
from shopstream.llm.quality_rules import RuleEstimate, Rule
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    numbered,
    generate_words,
    words,
)
from tests.support.frames import collect_sorted_tuples

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.mark.concurrent
def test_text_metrics_match_python_reference(spark):
    rng, alphabet = random.Random(0), [
        "a",
        "b",
        "A",
        "1",
        "#",
        "😀",
        "\x01",
        " ",
        " ",
        "\n",
        "\r",
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(alphabet, k=n)) for n in range(0, 600, 5)
    ]
    texts.append(" ".join(generate_words(rng, 120_000)))
    result_df = quality_rules.with_text_metrics(
        add_extra_columns(numbered(spark, texts), "n_words", "words")
    )
    assert collect_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_expected_metrics(t)) for n, t in enumerate(texts)
    ]
    assert_extra_columns_preserved(result_df, "words")


@pytest.mark.concurrent
def test_default_rules_reject_low_quality_text_and_keep_prose(spark):
    tokens = generate_words(random.Random(1), 90, 10**5)
    lines = [" ".join(tokens[i : i + 15]) for i in range(0, 90, 15)]
    cases = {
        None: "\n".join(lines),
        "too_short": None,
        "repeated_phrases": " ".join(lines * 2),
        "odd_word_length": " ".join(word * 4 for word in tokens),
        "symbols": " | ".join(tokens),
        "shouting": " ".join(tokens).upper(),
        "repeated_lines": "\n".join([" ".join(tokens), *["menu"] * 5]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
        "filler": " ".join(["Lorem ipsum", *tokens]),
    }
    docs_df = add_extra_columns(numbered(spark, cases.values()), "kept", "count")
    result_df = quality_rules.apply_rules(docs_df)
    expected = [(doc_id, reason, reason is None) for doc_id, reason in enumerate(cases)]
    assert collect_sorted_tuples(result_df, "doc_id", "rejected_by", "kept") == expected
    assert_extra_columns_preserved(result_df, "count")
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.concurrent
def test_cascade_short_circuits_and_handles_empty_rules_or_input(spark):
    reject_all_rule = Rule("all", lambda text: length(text) >= 0)
    raising_rule = Rule("fails", lambda text: raise_error(text).isNull())
    reason = quality_rules.first_rejection(
        [RuleEstimate(rule, 0, 0) for rule in (reject_all_rule, raising_rule)]
    )
    assert (
        collect_sorted_tuples(
            numbered(spark, ["a", None]).select(reason.alias("reason"))
        )
        == [("all",)] * 2
    )
    assert collect_sorted_tuples(
        quality_rules.apply_rules(numbered(spark, [None]), []), "kept"
    ) == [(True,)]
    assert quality_rules.apply_rules(numbered(spark, [])).isEmpty()


def test_cascade_orders_rules_by_rejections_per_unit_cost(spark):
    def slow_predicate(text):
        return (sha2(repeat(text, 10**6), 512) != "") & text.isin("a", "b")

    rules = [
        Rule("slow", slow_predicate),
        Rule("idle", lambda text: text == "z"),
        Rule("fast", lambda text: text == "a"),
    ]
    plan = quality_rules.plan_cascade(numbered(spark, "aabc" * 400), rules)
    actual = [(estimate.rule.name, estimate.rejected) for estimate in plan]
    assert actual == [("fast", 0.5), ("slow", 0.5), ("idle", 0)]
