"""Arrival-order watermarks and late data handling for sliding windows.

Spark's built-in watermark advances once per micro-batch, so the rows it drops depend on batch
sizes. Here each row's watermark is derived from the rows that arrived before it (those with a
smaller ``seq``), which gives the same results live, after a restart and in a backfill.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack

from shopstream.functions.time import shift
from shopstream.operators.windows import SlidingWindows
from shopstream.plans.timeline import Timeline, max_aggregate

# Watermark delay for time-ordered feeds: only rows strictly before the max event time are late.
ASCENDING_DELAY_S = 0.001


def with_max_event_time(events: DataFrame) -> DataFrame:
    """Add ``clock``: the maximum ``ts`` among earlier arrivals, or null if there is none."""
    return (
        Timeline.of(events, [], ["seq"]).preceding(clock=max_aggregate(col("ts"))).rows
    )


def watermark(delay_s: float) -> Column:
    """Return the watermark at the time each row arrived. Requires the ``clock`` column."""
    return shift("clock", -delay_s)


def is_behind_watermark(delay_s: float) -> Column:
    """Check whether ``ts`` is at or before the row's watermark. False if either is null."""
    return coalesce(col("ts") <= watermark(delay_s), lit(False))


def first_open_window_end(windows: SlidingWindows, grace_s: float) -> Column:
    """Return the end of the row's first window that was still open when it arrived.

    A window closes when the max event time is ``grace_s`` past its end, where ``grace_s`` is the
    watermark delay plus the allowed lateness.
    """
    return greatest(windows.first_end(), windows.first_end(watermark(grace_s)))


def all_windows_closed(windows: SlidingWindows, grace_s: float) -> Column:
    """Check whether all of the row's windows had closed when it arrived."""
    return first_open_window_end(windows, grace_s) > windows.last_end()


def build_lateness_panes(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    delay_s: float,
    lateness_s: float,
) -> DataFrame:
    """Aggregate events with a ``clock`` column into panes with on-time and final counts.

    ``on_time_cnt`` is a window's count when the watermark reached its end, and ``cnt`` is its
    count once the allowed lateness had also expired.
    """
    arrivals = events.groupBy(
        *keys,
        first_open_window_end(windows, delay_s).alias("_on_time"),
        first_open_window_end(windows, delay_s + lateness_s).alias("_allowed"),
        windows.last_end().alias("_last"),
    ).count()
    last_late_end = least(col("_on_time") - windows.slide_s, "_last")
    on_time = [col("_on_time"), col("_last"), col("count"), col("count")]
    late = [col("_allowed"), last_late_end, lit(0).cast("long"), col("count")]
    panes = stack(lit(2), *on_time, *late).alias(
        "first_end", "last_end", "on_time_cnt", "cnt"
    )
    return arrivals.select(*keys, panes).filter(col("first_end") <= col("last_end"))
