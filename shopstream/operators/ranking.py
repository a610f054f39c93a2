"""Top-N rankings, ranking changelogs and leaderboard formatting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    flatten,
    format_string,
    inline,
    lag,
    lit,
    pmod,
    row_number,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from shopstream.functions.time import format_utc
from shopstream.operators.windows import SlidingWindows, sum_per_window
from shopstream.plans.settings import get_window_group_limit, get_shuffle_partitions
from shopstream.plans.sizing import repartition_for_growth


def top_n(
    df: DataFrame, groups: Sequence[str], key_col: str, n: int, score: str = "cnt"
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``score``, with a one-based ``rank``.

    Ties are broken by ascending ``key_col``. Spark applies the limit in every task before the
    shuffle, so a group's task receives only each partition's top rows. If ``n`` exceeds the
    threshold for that optimization, groups are first salted and pre-ranked across many tasks.
    """
    if n > get_window_group_limit(df.sparkSession):
        num_salts = 8 * math.isqrt(get_shuffle_partitions(df.sparkSession))
        salted_window = Window.partitionBy(
            *groups, pmod(xxhash64(key_col), lit(num_salts))
        )
        local_rank = row_number().over(salted_window.orderBy(desc(score), key_col))
        df = (
            df.withColumn("_place", local_rank)
            .filter(col("_place") <= n)
            .drop("_place")
        )
    rank_window = Window.partitionBy(*groups).orderBy(desc(score), key_col)
    other_cols = [name for name in df.columns if name not in groups]
    return (
        df.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= n)
        .select(*groups, col("rank").cast("long"), *other_cols)
    )


def top_n_per_window(
    panes: DataFrame,
    key_col: str,
    windows: SlidingWindows,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` keys by ``cnt`` in each sliding window and group."""
    totals = sum_per_window(panes, [*groups, key_col], windows)
    return top_n(totals, ["window_end", *groups], key_col, n)


def build_ranking_changelog(
    ranking: DataFrame, updates: DataFrame, key_col: str, n: int
) -> DataFrame:
    """Return the retractions (``is_add`` false) and additions each step makes to ``ranking``.

    ``updates`` has the new ``cnt`` of every window and key that increased in step ``as_of``. Counts
    never decrease, so a ranked key was in the top ``n`` of the step that last updated it. A
    window's task therefore receives at most ``n`` rows per step, regardless of traffic.
    """
    top_updates = top_n(updates, ["window_end", "as_of"], key_col, n)
    steps = (
        repartition_for_growth(
            top_updates.unionByName(ranking, allowMissingColumns=True), "window_end"
        )
        .groupBy("window_end", "as_of")
        .agg(
            collect_list(struct((-col("cnt")).alias("fewer"), key_col)).alias(
                "climbers"
            )
        )
    )
    step_window = Window.partitionBy("window_end").orderBy(asc_nulls_first("as_of"))
    sorted_history = sort_array(flatten(collect_list("climbers").over(step_window)))
    keys = col("so_far")[key_col]
    negated_counts = col("so_far")["fewer"]

    def build_rank_row(key: Column, index: Column) -> Column:
        cnt = -element_at(negated_counts, array_position(keys, key).cast("int"))
        rank = (index + 1).cast("long")
        return struct(rank.alias("rank"), key.alias(key_col), cnt.alias("cnt"))

    retracted = array_except("before", "after")
    added = array_except("after", "before")
    changes = stack(lit(2), lit(False), retracted, lit(True), coalesce(added, "after"))
    return (
        steps.withColumn("so_far", sorted_history)
        .withColumn(
            "after", transform(F.slice(array_distinct(keys), 1, n), build_rank_row)
        )
        .withColumn("before", lag("after").over(step_window))
        .filter(col("as_of").isNotNull())
        .select("as_of", "window_end", changes.alias("is_add", "places"))
        .select("as_of", "is_add", "window_end", inline("places"))
    )


def format_leaderboard(ranking: DataFrame, key_col: str) -> DataFrame:
    """Format a ``report`` per window: its end in UTC, then ``No <rank>: <key> = <count>`` lines."""
    line = format_string("No %s: %s = %s", "rank", key_col, "cnt")
    lines = sort_array(collect_list(struct("rank", line.alias("line"))))["line"]
    heading = concat(format_utc("window_end"), lit(".0"))
    return ranking.groupBy("window_end").agg(
        concat_ws("\n", heading, lines).alias("report")
    )
