"""SQL interface for trending items: two named views and a ranking query that runs on either."""

from typing import Literal

from pyspark.sql import DataFrame

from shopstream.analytics.items import ITEM_WINDOWS, TOP_ITEMS, item_views, view_counts
from shopstream.operators.shortlist import prune_if_large
from shopstream.operators.windows import SlidingWindows, events_to_panes

View = Literal["item_events", "item_window_counts"]

_VIEW_PANES = """(
        SELECT item_id, 1L AS cnt,
            second - pmod(second - {size_s}, {slide_s}) + {slide_s} AS first_end,
            second - pmod(second, {slide_s}) + {size_s} AS last_end
        FROM (SELECT *, unix_seconds(ts) AS second FROM item_events)
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
    )"""

# Window counts for top-n candidates. Each pane emits a positive delta at its first window and a
# negative delta after its last, so an item's count is constant between consecutive deltas. An item
# outranked by n others over the same window range cannot be in the top n of any of those windows.
# Only n rows per range are therefore exploded into windows, regardless of item cardinality.
_TOP_CANDIDATE_COUNTS = """
WITH panes AS (
    SELECT item_id, first_end, last_end, sum(cnt) AS cnt
    FROM {views}
    WHERE first_end <= last_end
    GROUP BY ALL
), steps AS (
    SELECT item_id, stack(2, first_end, cnt, last_end + {slide_s}, -cnt) AS (first_end, step)
    FROM panes
), runs AS (
    SELECT item_id, first_end, lead(first_end) OVER in_order - {slide_s} AS last_end,
        sum(step) OVER in_order AS cnt
    FROM steps
    WINDOW in_order AS (PARTITION BY item_id ORDER BY first_end)
), placed_runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY first_end, last_end ORDER BY cnt DESC, item_id) AS place
    FROM runs
    WHERE first_end <= last_end AND cnt > 0
)
SELECT explode(sequence(first_end, last_end, {slide_s})) AS window_end, item_id, cnt
FROM placed_runs
WHERE place <= {n}
"""

_RANKING = """
SELECT window_end, CAST(place AS BIGINT) AS rank, item_id, cnt
FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS place
    FROM {counts}
)
WHERE place <= {n}
"""


def build_views(
    behavior: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> dict[View, DataFrame]:
    """Return the event and window count DataFrames, keyed by view name."""
    return {
        "item_events": behavior.select("item_id", "behavior", "ts"),
        "item_window_counts": view_counts(behavior, windows),
    }


def register_views(behavior: DataFrame, windows: SlidingWindows = ITEM_WINDOWS) -> None:
    """Register ``item_events`` and ``item_window_counts`` as temporary views."""
    for name, df in build_views(behavior, windows).items():
        df.createOrReplaceTempView(name)


def ranking_sql(
    view: View = "item_events",
    windows: SlidingWindows = ITEM_WINDOWS,
    n: int = TOP_ITEMS,
) -> str:
    """Build a SQL query that selects the top ``n`` items per window from the named view."""
    counts_source = view
    if view == "item_events":
        panes_sql = _VIEW_PANES.format(size_s=windows.size_s, slide_s=windows.slide_s)
        counts_sql = _TOP_CANDIDATE_COUNTS.format(
            views=panes_sql, slide_s=windows.slide_s, n=n
        )
        counts_source = f"({counts_sql})"
    return _RANKING.format(counts=counts_source, n=n)


def rank_view(
    view: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, n: int = TOP_ITEMS
) -> DataFrame:
    """Compute the ``ranking_sql`` result from either view's DataFrame. Both yield the same rows.

    With many items the event view is faster, because items that cannot reach the top ``n`` are
    pruned before aggregation.
    """
    spark = view.sparkSession
    if "cnt" not in view.columns:
        panes = events_to_panes(item_views(view), ["item_id"], windows)
        counts_sql = _TOP_CANDIDATE_COUNTS.format(
            views="{views}", slide_s=windows.slide_s, n=n
        )
        view = spark.sql(counts_sql, views=prune_if_large(panes, "item_id", windows, n))
    return spark.sql(_RANKING, counts=view, n=n)
