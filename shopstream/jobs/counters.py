"""Streaming counters that can run indefinitely because they keep state only for open windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from shopstream.analytics import pages
from shopstream.analytics.ads import DAILY_CAP
from shopstream.analytics.pages import (
    DROPPED_REQUEST_SCHEMA,
    PAGE_LATENESS_POLICY,
    PAGE_WINDOWS,
    LatenessPolicy,
)
from shopstream.functions.filters import is_view
from shopstream.functions.time import DAY, HOUR, period_end, shift
from shopstream.operators.windows import SlidingWindows
from shopstream.streaming.clock import OrderedBatch, process_feeds_in_order
from shopstream.streaming.expiry import ExpiringCounts
from shopstream.streaming.runner import Runner

# Timestamps have second precision, so the first one past a window's end is one second later.
_BOUNDARY_MARGIN_S = 1


def expiring_counts(
    run: Runner,
    source: str,
    *,
    windows: SlidingWindows = PAGE_WINDOWS,
    patience: LatenessPolicy = PAGE_LATENESS_POLICY,
    utc_offset_s: int = DAILY_CAP.utc_offset_s,
    min_steps: int = 1,
) -> dict[str, ExpiringCounts]:
    """Count page requests per window, views per hour and ad clicks per day, with bounded state.

    Windows close as their own feed's event time advances, never at end of input. Final counts are
    evicted from state and written to ``page_windows``, ``hourly_views`` and ``daily_clicks``. Late
    views and clicks append extra rows, which readers must sum. A page request is excluded from
    closed windows, and goes to ``late_requests`` if all its windows are closed. Returns the counts
    by feed.
    """
    run.pin(
        "expiring_counts", windows=windows, patience=patience, utc_offset_s=utc_offset_s
    )
    click_keys = {"user_id": "BIGINT", "ad_id": "BIGINT"}
    requests = ExpiringCounts(
        run, "page_windows", {"url": "STRING"}, windows, patience.total_s
    )
    views = ExpiringCounts(
        run, "hourly_views", {}, SlidingWindows(HOUR, HOUR), _BOUNDARY_MARGIN_S
    )
    clicks = ExpiringCounts(
        run, "daily_clicks", click_keys, SlidingWindows(DAY, DAY), _BOUNDARY_MARGIN_S
    )
    late_requests = run.append_table("late_requests", DROPPED_REQUEST_SCHEMA)

    def count_requests(batch: OrderedBatch, step_id: int) -> None:
        access_log = batch.clocked()
        late_requests.append(
            pages.find_dropped_requests(access_log, windows, patience), step_id
        )
        panes = pages.request_panes(access_log, windows, patience).drop("on_time_cnt")
        requests.add(panes, step_id, batch.clock_after)

    def count_views(batch: OrderedBatch, step_id: int) -> None:
        panes = _to_single_event_panes(
            batch.rows.filter(is_view()), period_end("ts", HOUR)
        )
        views.add(panes, step_id, batch.clock_after)

    def count_clicks(batch: OrderedBatch, step_id: int) -> None:
        day_end = period_end(shift("ts", utc_offset_s), DAY) - utc_offset_s
        clicks.add(
            _to_single_event_panes(batch.rows, day_end, *click_keys),
            step_id,
            batch.clock_after,
        )

    handlers = {"access": count_requests, "behavior": count_views, "ad": count_clicks}
    process_feeds_in_order(run, source, handlers, min_steps)
    return {"access": requests, "behavior": views, "ad": clicks}


def _to_single_event_panes(
    events: DataFrame, window_end: Column, *keys: str
) -> DataFrame:
    """Map each event to a pane with a count of 1 in the single window ending at ``window_end``."""
    count_col = lit(1).cast("long").alias("cnt")
    return events.select(
        *keys, window_end.alias("first_end"), window_end.alias("last_end"), count_col
    )
