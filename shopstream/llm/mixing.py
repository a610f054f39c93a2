"""Mix sources by weight, matching target word counts as closely as whole documents allow.

Each source's target is first filled with full epochs. For the remainder, documents are counted by
exact length, a bounded knapsack sets a quota per length, and a seeded ordering selects the
documents. Only the length histogram is gathered in a single task, and a source of n words has fewer
than sqrt(2n) + 1 distinct lengths.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shopstream.llm.columns import (
    WORD_PATTERN,
    count_matches,
    temp_column_name,
    flatten_struct,
    text_or_empty,
)
from shopstream.llm.shards import shard_bits, shard_of
from shopstream.plans.lineage import stage
from shopstream.plans.settings import get_shuffle_partitions

Weights = Mapping[str | None, float] | Column

# Words of each budget reserved for the knapsack. The rest is sampled proportionally by length.
_KNAPSACK_WORDS = 2**15
_STRIPES_PER_PARTITION = 4


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, ``source_size``, its source's ``target`` and ``copies``.

    The total budget, ``share`` times the corpus word count, is split across sources by weight. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. ``weights`` is either a mapping from ``source`` to weight (0 for missing sources) or an
    expression over a table with one row per ``source``.

    Null is treated as its own source. Texts without words get no copies. Duplicate rows count as
    separate documents. The result is deterministic for a seed and input, regardless of partitioning.
    """
    temp_name = temp_column_name()
    plan_struct = struct("size", "source_size", "target", "copies").alias(temp_name)
    return flatten_struct(
        _plan(docs, weights, share, max_epochs, seed).select("row.*", plan_struct),
        temp_name,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` by the number of ``copies`` that ``plan_mix`` assigns it."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _plan(docs, weights, share, max_epochs, seed)
        .select("row", repeats)
        .select("row.*")
    )


def _plan(
    docs: DataFrame, weights: Weights, share: float, max_epochs: int, seed: int
) -> DataFrame:
    """Build the mix plan with two scans and one shuffle of the ``row`` fields used downstream."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    # Stripes are ranges of the seeded hash. They spread common lengths over all tasks to avoid skew.
    bits = shard_bits(
        _STRIPES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession), 1
    )
    rows = docs.select(
        struct("*").alias("row"),
        struct(col("source").alias("source")).alias("origin"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ).withColumn("stripe", shard_of(col("draw"), bits))
    stripe_keys = ["origin", "size", "stripe"]

    stripes = stage(rows.groupBy(*stripe_keys).agg(F.count("*").alias("docs")))
    length_counts = stripes.groupBy("origin", "size").agg(F.sum("docs").alias("docs"))
    targets = _compute_targets(length_counts, _as_column(weights), share, max_epochs)
    quotas = _compute_quotas(length_counts.join(targets, "origin"), seed)
    cumulative_docs = F.sum("docs").over(
        Window.partitionBy("origin", "size").orderBy("stripe")
    )
    stripes = stripes.join(quotas, ["origin", "size"])
    stripes = stripes.withColumn("quota", col("quota") - cumulative_docs + col("docs"))

    is_sampled = row_number().over(
        Window.partitionBy(*stripe_keys).orderBy("draw")
    ) <= col("quota")
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0)
    return rows.join(stripes, stripe_keys, "left").withColumn("copies", copies)


def cycling_weights(*cycle: float) -> Column:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*map(lit, cycle))[source_idx % len(cycle)]


def _as_column(weights: Weights) -> Column:
    if isinstance(weights, Column):
        return weights
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    cases = [
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def _compute_targets(
    length_counts: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target by water-filling over one row per source.

    Sources reach their cap in order of cap per unit weight. Assuming that all preceding sources are
    capped gives each source a candidate level in words per unit weight; the maximum is the true one.
    """
    sources = length_counts.groupBy("origin").agg(
        expr("sum(size * docs) AS source_size")
    )
    sources = sources.withColumn("source", col("origin.source"))
    sources = sources.withColumn("weight", weight.cast("double"))
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    fill_order = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    all_sources = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_caps = (
        F.sum(cap).over(fill_order.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    prior_weight = (
        F.sum(weight).over(fill_order.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    remaining = share * F.sum("source_size").over(all_sources) - prior_caps
    level = when(
        weight > 0,
        try_divide(remaining, F.sum(weight).over(all_sources) - prior_weight),
    )
    target = least(cap, weight * zeroifnull(F.max("level").over(all_sources)))
    sources = sources.withColumn("level", level)
    return sources.select("origin", "source_size", target.alias("target"))


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute the full ``epochs`` and the ``quota`` of extra documents per source and length."""

    def compute_source_quotas(source: pa.Table) -> pa.Table:
        source = source.sort_by("size")
        source_size = source["source_size"][0].as_py()
        target = source["target"][0].as_py()
        epochs, budget = divmod(round(target), max(source_size, 1))
        quota = fit_budget(
            source["size"].to_numpy(), source["docs"].to_numpy(), budget, seed
        )
        source = source.drop_columns("docs").append_column("quota", pa.array(quota))
        return source.append_column("epochs", pa.array(np.full(len(quota), epochs)))

    new_columns = {name: lit(None).cast("long") for name in ("quota", "epochs")}
    schema = length_counts.drop("docs").withColumns(new_columns).schema
    return length_counts.groupBy("origin").applyInArrow(compute_source_quotas, schema)


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return the document quota per length for ``budget`` words. ``lengths`` must be ascending."""
    quotas = np.zeros(len(lengths), np.int64)
    total_words = int(lengths @ counts)
    bulk_budget = max(budget - _KNAPSACK_WORDS, 0)
    carry = 0
    remaining = budget
    shorter_doc_words = total_words
    # Sample the same fraction of every length, carrying the remainder to the next shorter length.
    for i in np.flatnonzero(lengths)[::-1]:
        length, count = int(lengths[i]), int(counts[i])
        carry = carry + bulk_budget * length * count
        shorter_doc_words = shorter_doc_words - length * count
        n_docs = min(max(carry, 0) // (length * total_words), count)
        # Round up for a very long document if all shorter ones together cannot cover the shortfall.
        shortfall = remaining - n_docs * length - shorter_doc_words
        overshoot = (n_docs + 1) * length - remaining
        n_docs += (
            length > _KNAPSACK_WORDS
            and n_docs < count
            and shortfall > max(overshoot, 0)
        )
        quotas[i], carry, remaining = (
            n_docs,
            carry - n_docs * length * total_words,
            remaining - n_docs * length,
        )
    return quotas + _solve_bounded_knapsack(
        lengths, counts - quotas, max(remaining, 0), seed
    )


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the counts whose word total is closest to ``budget``, preferring the lower on a tie.

    Each count is binary-split into items of 1, 2, 4, ... documents, which can sum to any smaller
    count. Items are tried in seeded random order, to avoid length bias, until the budget is met
    exactly.
    """
    items = []
    for i in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)):
        remaining = min(int(counts[i]), 2 * budget // int(lengths[i]))
        item = 1
        while remaining:
            items.append(
                (i, min(item, remaining), min(item, remaining) * int(lengths[i]))
            )
            remaining = remaining - min(item, remaining)
            item = 2 * item

    table_size = min(2 * budget, sum(n_words for _, _, n_words in items)) + 1
    reachable = np.zeros(table_size, bool)
    last_item = np.zeros(table_size, np.int32)
    reachable[0] = True
    for item in np.random.default_rng(seed).permutation(len(items)):
        n_words = items[item][2]
        new_sums = n_words + np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:])
        reachable[new_sums], last_item[new_sums] = True, item
        if budget < table_size and reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    quotas = np.zeros(len(lengths), np.int64)
    remaining_words = sums[np.argmin(np.abs(sums - budget))]
    while remaining_words:
        i, n_docs, n_words = items[last_item[remaining_words]]
        quotas[i] += n_docs
        remaining_words -= n_words
    return quotas
