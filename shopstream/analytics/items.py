"""Trending item analytics based on item view events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    row_number,
    zeroifnull,
)

from shopstream.analytics.ads import DAILY_CAP, ClickCap, cap_breaches
from shopstream.functions.filters import is_view, all_not_null
from shopstream.functions.time import HOUR, MINUTE
from shopstream.operators.changes import compute_changelog
from shopstream.operators.joins import prefilter_by_time
from shopstream.operators.ranking import top_n
from shopstream.operators.shortlist import top_n_with_pruning
from shopstream.operators.windows import (
    SlidingWindows,
    count_panes,
    events_to_panes,
    sliding_count,
    tumbling_aggregate,
    tumbling_count,
)
from shopstream.plans.lineage import materialize
from shopstream.plans.skew import LookupTable

# Rank the five most viewed items over a one-hour window sliding every five minutes.
ITEM_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)
TOP_ITEMS = 5


def item_views(behavior: DataFrame) -> DataFrame:
    """Return view events with a non-null ``item_id``, including repeated and anonymous views."""
    return behavior.filter(is_view() & all_not_null("item_id"))


def view_panes(
    behavior: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Pre-aggregate views into pane counts per item."""
    return count_panes(item_views(behavior), ["item_id"], windows)


def view_counts(
    behavior: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, long_tail: bool = False
) -> DataFrame:
    """Count views per sliding window and item. ``long_tail`` is passed to ``sliding_count``."""
    return sliding_count(item_views(behavior), ["item_id"], windows, long_tail)


def hot_items(
    behavior: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Return the ``n`` most viewed items in each sliding window."""
    panes = events_to_panes(item_views(behavior), ["item_id"], windows)
    return top_n_with_pruning(panes, "item_id", windows, n)


def hot_items_by_category(
    behavior: DataFrame, size_s: int = HOUR, n: int = TOP_ITEMS
) -> DataFrame:
    """Rank the top items per category and tumbling window by unique viewers, to ignore reloads."""
    views = item_views(behavior).filter(all_not_null("user_id", "category_id"))
    measures = [count_distinct("user_id").alias("uv"), count("*").alias("cnt")]
    item_stats = tumbling_aggregate(
        views, ["category_id", "item_id"], size_s, *measures
    )
    return top_n(item_stats, ["window_end", "category_id"], "item_id", n, score="uv")


def exclude_click_fraud(
    behavior: DataFrame, clicks: DataFrame, cap: ClickCap = DAILY_CAP
) -> DataFrame:
    """Drop all of a user's events on days when that user exceeded the ad click cap."""
    join_keys = ["user_id", "click_date"]
    blacklist = LookupTable(
        cap_breaches(clicks, cap).select(*join_keys).distinct(), join_keys
    )
    dated_events = behavior.withColumn("click_date", cap.day())
    return blacklist.join(dated_events, "left_anti").select(*behavior.columns)


def ranking_streaks(
    ranking: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Return each item's streaks of consecutive ranked windows, with best rank and peak count."""
    row_num = (
        row_number()
        .over(Window.partitionBy("item_id").orderBy("window_end"))
        .cast("long")
    )
    return (
        ranking.withColumn("streak", col("window_end") - row_num * windows.slide_s)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def view_spikes(
    behavior: DataFrame, factor: int = 5, min_views: int = 5, lookback_hours: int = 24
) -> DataFrame:
    """Find hours in which an item's views exceed ``factor`` times its trailing hourly average."""
    hourly_counts = tumbling_count(item_views(behavior), ["item_id"], HOUR)
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    views = col("cnt")
    lookback = item_window.rangeBetween(-lookback_hours * HOUR, -1)
    return hourly_counts.withColumn(
        "prior_cnt", zeroifnull(F.sum(views).over(lookback))
    ).filter(
        (views >= min_views) & (lookback_hours * views > factor * col("prior_cnt"))
    )


def ranking_changes(
    old_events: DataFrame,
    new_events: DataFrame,
    windows: SlidingWindows = ITEM_WINDOWS,
    n: int = TOP_ITEMS,
) -> DataFrame:
    """Return the ranking changelog produced by appending ``new_events`` to ``old_events``.

    Only old views that can share a window with a new view are shuffled. Windows at the boundary of
    that subset are equally incomplete before and after, so they produce no changes.
    """
    new_panes = materialize(view_panes(new_events, windows))
    old_views = item_views(old_events).withColumn("last_end", windows.last_end())
    overlapping = prefilter_by_time(
        old_views, new_panes, [], col("last_end"), windows.size_s
    )
    old_panes = materialize(view_panes(overlapping, windows))
    shared_panes = old_panes.withColumn("is_after", explode(lit([False, True])))
    panes = shared_panes.unionByName(new_panes.withColumn("is_after", lit(True)))
    ranks = top_n_with_pruning(panes, "item_id", windows, n, groups=["is_after"])
    before = ranks.filter("NOT is_after")
    after = ranks.filter("is_after")
    return compute_changelog(before.drop("is_after"), after.drop("is_after"))
