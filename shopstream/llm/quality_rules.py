"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

A document is kept if no rule rejects it, so rule order affects only the cost. The order is chosen
greedily on a sample: the next rule is always the one that rejects the most remaining documents per
unit of time (Babu et al., "Adaptive ordering of pipelined stream filters", SIGMOD 2004).
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    left,
    lit,
    ltrim,
    octet_length,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shopstream.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    count_matches,
    let,
    text_or_empty,
    with_fields,
    remove_whitespace,
    words,
)
from shopstream.plans.lineage import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower bound on a rule's cost, as a fraction of the baseline scan time.
_TIMING_NOISE = 0.05
_SAMPLED_PER_TASK = 600


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate over non-null text. A null result does not reject."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows that pass earlier rules."""

    rule: Rule
    seconds: float
    rejected: float


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return let(_non_blank_lines(text), _count_duplicates).cast("long")


def count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent, so a text of n words takes O(n log n) time and no shuffle.
    Hashes are sorted first for speed, and strings are built only for trigrams whose hashes match.
    """

    def count_covered_words(items: Column) -> Column:
        trigrams = transform(
            _candidate_repeat_starts(items),
            lambda i: concat_ws(
                " ", items[i], items[i + 1], items[i + 2], i.cast("string")
            ),
        )
        starts = let(sort_array(trigrams), _starts_of_repeats)
        positions = flatten(transform(starts, lambda i: array(i, i + 1, i + 2)))
        return when(size(items) > 3, size(array_distinct(positions))).otherwise(0)

    return let(tokens, count_covered_words).cast("long")


def _candidate_repeat_starts(items: Column) -> Column:
    """Return the start indices of trigrams that share a 32-bit hash with another trigram."""

    def pack_hash_and_start(i: Column) -> Column:
        return shiftleft(xxhash64(items[i], items[i + 1], items[i + 2]), 32) + i

    def keep_duplicate_hashes(entries: Column) -> Column:
        def has_duplicate_hash(entry: Column, i: Column) -> Column:
            prev_xor, next_xor = (
                entry.bitwiseXOR(get(entries, i + step)) for step in (-1, 1)
            )
            return (shiftright(prev_xor, 32) == 0) | (shiftright(next_xor, 32) == 0)

        return F.filter(entries, has_duplicate_hash)

    hashed = sort_array(
        transform(sequence(lit(0), size(items) - 3), pack_hash_and_start)
    )
    return transform(
        let(hashed, keep_duplicate_hashes),
        lambda x: x.bitwiseAND(2**31 - 1).cast("int"),
    )


def _starts_of_repeats(entries: Column) -> Column:
    """Return the start indices of repeated trigrams, given sorted "w1 w2 w3 start" strings."""

    def keep_duplicates(trigrams: Column) -> Column:
        return F.filter(
            entries,
            lambda _, i: trigrams[i].isin(get(trigrams, i - 1), get(trigrams, i + 1)),
        )

    repeats = let(
        transform(entries, lambda entry: substring_index(entry, " ", 3)),
        keep_duplicates,
    )
    return transform(repeats, lambda entry: substring_index(entry, " ", -1).cast("int"))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _has_abnormal_word_length(text: Column) -> Column:
    mean_length = try_divide(
        F.length(remove_whitespace(text)), count_matches(text, WORD_PATTERN)
    )
    return let(mean_length, lambda length: ~length.between(2, 15))


def _repeats_phrases(text: Column) -> Column:
    return let(
        words(text), lambda tokens: 2 * count_repeated_words(tokens) > size(tokens)
    )


def _repeats_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text),
        lambda lines: _count_duplicates(lines) > 0.5 * size(lines),
    )


def _is_bullet(line: Column) -> Column:
    return left(ltrim(line, lit(WHITESPACE)), lit(1)).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return let(trimmed, lambda x: x.endswith("...") | x.endswith("…"))


def _line_share_exceeds(
    predicate: Callable[[Column], Column], max_ratio: float
) -> Callable[[Column], Column]:
    def exceeds_ratio(lines: Column) -> Column:
        return size(F.filter(lines, predicate)) > max_ratio * size(lines)

    return lambda text: let(_non_blank_lines(text), exceeds_ratio)


def _matches_per_word_exceed(
    pattern: str, max_ratio: float
) -> Callable[[Column], Column]:
    def exceeds_ratio(text: Column) -> Column:
        n_matches = count_matches(text, pattern)
        return let(
            n_matches,
            lambda n: (n > 0) & (n > max_ratio * count_matches(text, WORD_PATTERN)),
        )

    return exceeds_ratio


# Minimum requirements for any training text.
BASE_RULES = (
    Rule("too_short", lambda text: count_matches(text, WORD_PATTERN) < 50),
    Rule("repeated_phrases", _repeats_phrases),
)
# Heuristics for non-prose content: menus, markup, all-caps text and placeholder text.
STYLE_RULES = (
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("symbols", _matches_per_word_exceed(SYMBOL_PATTERN, 0.1)),
    Rule("shouting", _matches_per_word_exceed(r"\p{Lu}{2,}+", 0.5)),
    Rule("repeated_lines", _repeats_lines),
    Rule("bullet_lines", _line_share_exceeds(_is_bullet, 0.9)),
    Rule("cut_off_lines", _line_share_exceeds(_ends_with_ellipsis, 0.3)),
    Rule("filler", lambda text: text.rlike("[Ll]orem [Ii]psum")),
)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add text metric columns, which are all 0 for a null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (see ``count_duplicate_lines``) and ``n_repeat_words`` (see
    ``count_repeated_words``).
    """
    text = text_or_empty()

    def compute_metrics(tokens: Column) -> Column:
        return struct(
            size(tokens).cast("long").alias("n_words"),
            F.length(concat_ws("", tokens)).cast("long").alias("word_chars"),
            count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
            count_duplicate_lines(text).alias("n_dup_lines"),
            count_repeated_words(tokens).alias("n_repeat_words"),
        )

    return with_fields(docs, let(words(text), compute_metrics))


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000
) -> list[RuleEstimate]:
    """Time each rule on about ``sample_rows`` texts and order the rules by rejections per second.

    Rules that reject no additional rows come last, cheapest first. Empty input keeps the given order.
    """
    n_docs = docs.count()
    if n_docs == 0 or not rules:
        return [RuleEstimate(rule, 0.0, 0.0) for rule in rules]
    texts = docs.select(text_or_empty().alias("text")).sample(
        min(sample_rows / n_docs, 1.0), seed=0
    )
    # Use few partitions so that task startup overhead does not dominate the timings.
    sample = materialize(texts.repartition(sample_rows // _SAMPLED_PER_TASK + 1))
    predicates = [rule.rejects(col("text")).eqNullSafe(True) for rule in rules]
    # This pass also warms up the JVM, so the rules are compiled before they are timed.
    remaining = sample.groupBy(array(*predicates)).count().collect()
    baseline = min(_time_rule(sample, octet_length("text") > 0) for _ in range(2))
    costs = {
        i: max(_time_rule(sample, predicate) - baseline, _TIMING_NOISE * baseline)
        for i, predicate in enumerate(predicates)
    }

    plan = []
    while costs:
        n_rejected = {i: sum(n for fails, n in remaining if fails[i]) for i in costs}
        best = max(costs, key=lambda i: (n_rejected[i] / costs[i], -costs[i]))
        rejection_rate = n_rejected[best] / max(sum(n for _, n in remaining), 1)
        plan.append(RuleEstimate(rules[best], costs.pop(best), rejection_rate))
        remaining = [(fails, n) for fails, n in remaining if not fails[best]]
    return plan


def _time_rule(sample: DataFrame, predicate: Column) -> float:
    start_time = time.perf_counter()
    sample.select(predicate).write.format("noop").mode("append").save()
    return time.perf_counter() - start_time


def first_rejection(plan: Sequence[RuleEstimate]) -> Column:
    """Return the name of the first rule that rejects ``text``, or null. Later rules are skipped."""
    reasons = [
        when(step.rule.rejects(text_or_empty()), step.rule.name) for step in plan
    ]
    return coalesce(*reasons, lit(None).cast("string"))


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by`` in a single pass over the full texts, without a shuffle.

    Rows are evaluated independently, so duplicates get the same result. The default rules reject a
    null or empty text as too short. If several rules would reject a text, ``rejected_by`` depends
    on the measured rule order; ``kept`` never does.
    """
    reason = first_rejection(plan_cascade(docs, rules, sample_rows))
    return docs.withColumn("rejected_by", reason).withColumn(
        "kept", isnull("rejected_by")
    )
