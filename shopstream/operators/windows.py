"""Counts in tumbling and sliding event-time windows.

Windows are half-open, start at multiples of the slide since the epoch, and are identified by
``window_end`` in epoch seconds. Empty windows produce no rows.

Sliding windows are computed from *panes*. A pane is a row of keys, ``first_end``, ``last_end`` and
additive measures that contribute to every window in that inclusive range. Events are reduced to
panes before any shuffle and no shuffle contains a row per window, so 720 overlapping windows
shuffle no more data than 2.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    rand,
    sequence,
    stack,
    struct,
    unix_seconds,
    when,
    window,
    xxhash64,
)

from shopstream.functions.filters import any_of, all_not_null
from shopstream.functions.time import floor_to, period_end
from shopstream.plans.sizing import repartition_for_growth

# Number of unmerged panes sorted per task. A key is hot if its event count reaches an eighth of this.
_PANES_PER_TASK = 2**17
_HOT_KEY_MIN_EVENTS = _PANES_PER_TASK // 8
_MAX_HOT_KEYS = 10_000
_SAMPLE_EVERY = 1024


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``size_s`` seconds that start every ``slide_s``; neither has to divide the other."""

    size_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if self.size_s <= 0 or self.slide_s <= 0:
            raise ValueError(f"size and slide must be positive, got {self}")

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain a single event."""
        return math.ceil(self.size_s / self.slide_s)

    def first_end(self, ts: Column | str = "ts") -> Column:
        """Return the first window end after ``ts``."""
        return (
            floor_to(unix_seconds(ts) - self.size_s, self.slide_s)
            + self.slide_s
            + self.size_s
        )

    def last_end(self, ts: Column | str = "ts") -> Column:
        """Return the end of the last window that starts at or before ``ts``."""
        return floor_to(unix_seconds(ts), self.slide_s) + self.size_s

    def pane(self) -> list[Column]:
        """Return the ``first_end`` and ``last_end`` of the windows that contain a row's ``ts``."""
        return [self.first_end().alias("first_end"), self.last_end().alias("last_end")]


def tumbling_aggregate(
    events: DataFrame, keys: Sequence[str], size_s: int, *aggregates: Column
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by key and tumbling window on ``ts``."""
    events = events.filter(all_not_null("ts"))
    if not events.isStreaming:
        return events.groupBy(period_end("ts", size_s).alias("window_end"), *keys).agg(
            *aggregates
        )
    # Spark can evict state behind a watermark only when grouping by its built-in window type.
    totals = events.groupBy(window("ts", f"{size_s} seconds"), *keys).agg(*aggregates)
    return totals.select(
        unix_seconds("window.end").alias("window_end"), *totals.columns[1:]
    )


def tumbling_count(events: DataFrame, keys: Sequence[str], size_s: int) -> DataFrame:
    """Count rows per tumbling window and key as ``cnt``. Null keys are included."""
    return tumbling_aggregate(events, keys, size_s, count("*").alias("cnt"))


def events_to_panes(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Convert each event to its own pane with a ``cnt`` of 1."""
    unit_count = lit(1).cast("long").alias("cnt")
    return events.filter(all_not_null("ts")).select(*keys, *windows.pane(), unit_count)


def merge_panes(panes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the measures of panes that have the same key and window range."""
    sums = [F.sum(name).alias(name) for name in _get_measure_columns(panes, keys)]
    return panes.groupBy(*keys, "first_end", "last_end").agg(*sums)


def count_panes(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Aggregate events into merged panes with the measure ``cnt``."""
    return merge_panes(events_to_panes(events, keys, windows), keys)


def sliding_count(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    long_tail: bool = False,
) -> DataFrame:
    """Count rows per sliding window and key as ``cnt``. Null keys are included.

    Merging panes costs an extra shuffle, which is wasted on keys that rarely repeat within a slide.
    Set ``long_tail`` if most keys may be that sparse and the events are cheap to rescan. The events
    are then sampled eagerly, and merging is limited to hot keys if that shuffles less data.
    """
    sparse_keys = (
        _find_sparse_keys(events, keys, windows) if long_tail and keys else None
    )
    if sparse_keys is None:
        return sum_per_window(count_panes(events, keys, windows), keys, windows)
    is_sparse, sparse_event_count = sparse_keys
    hot_panes = count_panes(events.filter(~is_sparse), keys, windows)
    panes = hot_panes.union(events_to_panes(events.filter(is_sparse), keys, windows))
    return sum_per_window(
        panes, keys, windows, min_tasks=sparse_event_count // _PANES_PER_TASK
    )


def sliding_count_distinct(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows, member: Column
) -> DataFrame:
    """Compute exact distinct counts per sliding window and key.

    Returns the row count ``cnt``, the number of rows with a non-null ``member`` as ``member_cnt``,
    and the distinct count ``members``. Each pane counts its member only in windows not covered by
    that member's previous pane, which turns the distinct count into a sum. A member has at most two
    panes per slide, regardless of its event volume.
    """
    member_panes = (
        events.filter(all_not_null("ts"))
        .groupBy(*keys, member.alias("_member"), *windows.pane())
        .agg(count("*").alias("cnt"))
    )
    window_spec = Window.partitionBy(*keys, "_member").orderBy("last_end", "first_end")
    first_uncovered_end = greatest(
        "first_end", lag("last_end").over(window_spec) + windows.slide_s
    )
    has_member = all_not_null("_member").cast("long")
    zero = lit(0).cast("long")
    row_counts = [col("first_end"), col("cnt"), has_member * col("cnt"), zero]
    distinct_counts = [col("_unclaimed"), zero, zero, has_member]
    stacked = stack(lit(2), *row_counts, *distinct_counts).alias(
        "first_end", "cnt", "member_cnt", "members"
    )
    panes = member_panes.withColumn("_unclaimed", first_uncovered_end).select(
        *keys, "last_end", stacked
    )
    return sum_per_window(merge_panes(panes, keys), keys, windows)


def sum_per_window(
    panes: DataFrame, keys: Sequence[str], windows: SlidingWindows, min_tasks: int = 1
) -> DataFrame:
    """Sum each pane measure per window and key, omitting rows where all totals are zero."""
    return explode_windows(
        sum_overlapping_panes(panes, keys, windows, min_tasks), windows
    )


def cumulative_counts(
    initial_panes: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
) -> DataFrame:
    """Return the running ``cnt`` per window and key at each ``as_of`` that updates it.

    ``increments`` holds the merged panes for each ``as_of``, and ``initial_panes`` holds those from
    before the first one.
    """
    panes = initial_panes.unionByName(increments, allowMissingColumns=True)
    exploded_df = explode_windows(
        repartition_for_growth(panes, *keys, growth=windows.overlap), windows
    )
    window_spec = Window.partitionBy(*keys, "window_end").orderBy(
        asc_nulls_first("as_of")
    )
    running_count = F.sum("cnt").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_last_in_step = all_not_null("as_of") & ~lead("as_of").over(
        window_spec
    ).eqNullSafe(col("as_of"))
    counts = exploded_df.withColumns(
        {"cnt": running_count, "_ends_step": is_last_in_step}
    )
    return counts.filter("_ends_step").drop("_ends_step")


def sum_overlapping_panes(
    panes: DataFrame, keys: Sequence[str], windows: SlidingWindows, min_tasks: int = 1
) -> DataFrame:
    """Sum overlapping panes into disjoint panes, each a range of windows with equal totals.

    Each pane emits a positive delta at its first window and a negative delta after its last, so a
    key's totals are running sums of the deltas. Time is split into blocks of a few window lengths
    that are summed independently. With merged panes, this bounds the group size even for hot keys.
    """
    measures = _get_measure_columns(panes, keys)
    slide = windows.slide_s
    block_size_s = 8 * windows.overlap * slide

    def get_block_start(end_col: str) -> Column:
        return floor_to(col(end_col) - windows.size_s, block_size_s) + windows.size_s

    def make_delta(window_end: Column, sign: int) -> Column:
        return struct(
            window_end.alias("_at"),
            *[(sign * col(name)).alias(name) for name in measures],
        )

    blocks = sequence(
        get_block_start("first_end"), get_block_start("last_end"), lit(block_size_s)
    )
    start_delta = make_delta(greatest("first_end", "_block"), 1)
    end_delta = make_delta(
        least(col("last_end") + slide, col("_block") + block_size_s), -1
    )
    block_panes = panes.filter("first_end <= last_end").withColumn(
        "_block", explode(blocks)
    )
    block_panes = repartition_for_growth(
        block_panes, *keys, "_block", growth=windows.overlap, min_tasks=min_tasks
    )
    deltas = block_panes.select(*keys, "_block", inline(array(start_delta, end_delta)))
    window_spec = Window.partitionBy(*keys, "_block").orderBy("_at")
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    disjoint_panes = deltas.select(
        *keys,
        col("_at").alias("first_end"),
        (lead("_at").over(window_spec) - slide).alias("last_end"),
        *[F.sum(name).over(running_frame).alias(name) for name in measures],
    )
    has_nonzero_total = any_of(col(name) != 0 for name in measures)
    return disjoint_panes.filter(
        (col("first_end") <= col("last_end")) & has_nonzero_total
    )


def explode_windows(panes: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each pane into one row per ``window_end`` that it covers."""
    window_ends = sequence("first_end", "last_end", lit(windows.slide_s))
    return panes.select(explode(window_ends).alias("window_end"), "*").drop(
        "first_end", "last_end"
    )


def _find_sparse_keys(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> tuple[Column, int] | None:
    """Return a predicate matching the keys that are not hot, and their estimated event count.

    Returns None if merging would at least halve those rows, which justifies its shuffle. Events and
    panes are sampled in a single pass. The sample only selects a plan and never affects results.
    """
    key_hash = xxhash64(*keys)
    pane_hash = xxhash64(*keys, "first_end", "last_end")
    flagged_df = events_to_panes(events, keys, windows).select(
        key_hash.alias("key"),
        (rand(seed=0) < 1 / _SAMPLE_EVERY).alias("is_drawn"),
        when(pane_hash % _SAMPLE_EVERY == 0, pane_hash).alias("pane"),
    )
    sample_counts = (
        flagged_df.filter(col("is_drawn") | all_not_null("pane"))
        .rollup("key")
        .agg(
            count_if("is_drawn").alias("events"),
            approx_count_distinct("pane").alias("panes"),
        )
        .filter(isnull("key") | (col("events") * _SAMPLE_EVERY >= _HOT_KEY_MIN_EVENTS))
        .orderBy(all_not_null("key"), desc("events"))
        .take(1 + _MAX_HOT_KEYS)
    )
    if not sample_counts:
        return None
    total, *hot_keys = sample_counts
    sparse_event_count = total.events - sum(row.events for row in hot_keys)
    sparse_pane_count = total.panes - sum(row.panes for row in hot_keys)
    if sparse_event_count >= 2 * sparse_pane_count:
        return None
    return (
        ~key_hash.isin([row.key for row in hot_keys]),
        sparse_event_count * _SAMPLE_EVERY,
    )


def _get_measure_columns(panes: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in panes.columns if name not in (*keys, "first_end", "last_end")
    ]
