"""Prune keys that cannot be in the top N of any sliding window, keeping results exact.

Most items and URLs are in the long tail, and ranking spends most of its time computing their counts
for every overlapping window. Bounds derived from coarse counts avoid this work, following Cao and
Wang, "Efficient top-k query calculation in distributed networks", PODC 2004.

Time is split into buckets of half a window. A window fully contains one bucket and lies within that
bucket and its two neighbors. The contained bucket's top keys therefore give a lower bound on the
window's top-N threshold, and a key's total over the three buckets is an upper bound on its count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
    xxhash64,
)

from shopstream.functions.time import floor_to
from shopstream.operators.ranking import top_n, top_n_per_window
from shopstream.operators.windows import SlidingWindows, merge_panes
from shopstream.plans.settings import SHORTLIST_BYTES, get_setting
from shopstream.plans.sizing import estimate_bytes
from shopstream.plans.skew import LookupTable

# Number of candidates per bucket. The last one's count is an upper bound for all other keys.
NUM_TOP_CANDIDATES = 200


def top_n_with_pruning(
    panes: DataFrame,
    key_col: str,
    windows: SlidingWindows,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Run ``top_n_per_window``, pruning large inputs first.

    ``panes`` may be unmerged and should be cheap to read twice.
    """
    merged = merge_panes(
        prune_if_large(panes, key_col, windows, n, groups), [*groups, key_col]
    )
    return top_n_per_window(merged, key_col, windows, n, groups)


def prune_if_large(
    panes: DataFrame,
    key_col: str,
    windows: SlidingWindows,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Apply ``prune_panes`` if the input is large enough to justify the extra pass."""
    if estimate_bytes(panes) * windows.overlap < get_setting(
        panes.sparkSession, SHORTLIST_BYTES
    ):
        return panes
    return prune_panes(panes, key_col, windows, n, groups)


def prune_panes(
    panes: DataFrame,
    key_col: str,
    windows: SlidingWindows,
    n: int,
    groups: Sequence[str] = (),
    num_candidates: int = NUM_TOP_CANDIDATES,
) -> DataFrame:
    """Return the panes that can affect the top ``n`` of each window and group.

    ``cnt`` must be positive. Where counts are too uniform for the bounds to exclude any key, all
    panes are kept.
    """
    bucket_s = math.ceil(windows.overlap / 2) * windows.slide_s
    # Panes in bucket k have their last window end in [k, k + bucket_s). Windows ending in
    # (k - bucket_s, k] fully contain the bucket, except for late panes excluded from some of them.
    bucket = floor_to(col("last_end") - windows.size_s, bucket_s) + windows.size_s
    bucketed = panes.withColumn("_cell", bucket)
    in_all_windows = col("first_end") <= col("_cell") - bucket_s + windows.slide_s
    counts = bucketed.groupBy(*groups, "_cell", key_col).agg(
        F.sum("cnt").alias("cnt"),
        F.sum(when(in_all_windows, col("cnt")).otherwise(0)).alias("sure"),
    )

    def explode_neighborhood(center: str) -> Column:
        return explode(
            sequence(col(center) - bucket_s, col(center) + bucket_s, lit(bucket_s))
        )

    candidates = _with_bounds(
        top_n(counts, [*groups, "_cell"], key_col, num_candidates),
        groups,
        n,
        num_candidates,
    )
    per_middle = Window.partitionBy(*groups, "middle")
    per_key = Window.partitionBy(*groups, "middle", key_col)
    bounds = {
        "bar": expr("max(if(_cell = middle, bar, 0))").over(per_middle),
        "unlisted": expr("sum(if(rank = 1, cutoff, 0))").over(per_middle),
        "lead": expr("sum(cnt - cutoff)").over(per_key),
    }
    candidate_sets = (
        candidates.withColumn("middle", explode_neighborhood("_cell"))
        .withColumns(bounds)
        .filter("unlisted + lead >= bar")
        .select(
            *groups,
            key_col,
            "unlisted",
            "bar",
            explode_neighborhood("middle").alias("_cell"),
        )
        .groupBy(*groups, "_cell")
        .agg(
            expr("any(unlisted >= greatest(bar, 1))").alias("_undecided"),
            collect_set(xxhash64(key_col)).alias("_listed"),
        )
    )
    is_pruned = ~col("_undecided") & ~array_contains("_listed", xxhash64(key_col))
    lookup = LookupTable(candidate_sets, [*groups, "_cell"])
    if not lookup.is_broadcast:
        # Identical panes would all get the same salt, so merge them before the shuffle.
        bucketed = merge_panes(panes, [*groups, key_col]).withColumn("_cell", bucket)
    return (
        lookup.join(bucketed, "left")
        .filter(~is_pruned.eqNullSafe(True))
        .select(panes.columns)
    )


def _with_bounds(
    candidates: DataFrame, groups: Sequence[str], n: int, num_candidates: int
) -> DataFrame:
    """Add each bucket's count bounds.

    ``bar`` is a lower bound for its top ``n`` keys, and ``cutoff`` is an upper bound for keys that
    are not candidates.
    """
    per_bucket = Window.partitionBy(*groups, "_cell")
    min_top_count = expr(f"min(if(rank <= {n}, sure, NULL))").over(per_bucket)
    threshold = when(count("*").over(per_bucket) >= n, min_top_count).otherwise(0)
    cutoff = expr(f"max(if(rank = {num_candidates}, cnt, 0))").over(per_bucket)
    return candidates.withColumns({"bar": threshold, "cutoff": cutoff})
