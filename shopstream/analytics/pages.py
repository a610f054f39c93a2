"""Page traffic and navigation analytics based on the web server's access log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    lit,
    stack,
    struct,
    when,
)

from shopstream.functions.filters import is_page_request, all_not_null
from shopstream.functions.time import HOUR, MINUTE, shift
from shopstream.operators import lateness
from shopstream.operators.graphs import page_rank
from shopstream.operators.shortlist import top_n_with_pruning
from shopstream.operators.windows import (
    SlidingWindows,
    events_to_panes,
    sliding_count,
    tumbling_aggregate,
    sum_per_window,
)
from shopstream.plans.lineage import materialize
from shopstream.plans.timeline import Timeline, total


@dataclass(frozen=True)
class LatenessPolicy:
    """Watermark delay and allowed lateness for a window.

    A window is first emitted when the maximum event time is ``delay_s`` past its end. Late requests
    can update it for another ``lateness_s``.
    """

    delay_s: float
    lateness_s: float

    def __post_init__(self) -> None:
        if self.delay_s < 0 or self.lateness_s < 0:
            raise ValueError(f"delay and lateness must not be negative, got {self}")

    @property
    def total_s(self) -> float:
        """Seconds of event time from a window's end until it is finalized."""
        return self.delay_s + self.lateness_s


# Rank the top three URLs over a ten-minute window sliding every five seconds, with a one-second
# watermark delay and one minute of allowed lateness.
PAGE_WINDOWS = SlidingWindows(10 * MINUTE, 5)
TOP_PAGES = 3
PAGE_LATENESS_POLICY = LatenessPolicy(delay_s=1, lateness_s=MINUTE)

# Output schema of ``find_dropped_requests``.
DROPPED_REQUEST_SCHEMA = "seq BIGINT, ip STRING, user_id STRING, url STRING, ts TIMESTAMP, watermark_ts TIMESTAMP"


def view_counts(log: DataFrame, windows: SlidingWindows = PAGE_WINDOWS) -> DataFrame:
    """Count page requests per sliding window and URL, regardless of lateness."""
    return sliding_count(log.filter(is_page_request()), ["url"], windows)


def hot_pages(
    log: DataFrame, windows: SlidingWindows = PAGE_WINDOWS, n: int = TOP_PAGES
) -> DataFrame:
    """Return the ``n`` most requested URLs in each sliding window, regardless of lateness."""
    panes = events_to_panes(log.filter(is_page_request()), ["url"], windows)
    return top_n_with_pruning(panes, "url", windows, n)


def log_with_arrival_clock(log: DataFrame) -> DataFrame:
    """Add the arrival ``clock``. Asset requests only advance it, so their URLs are set to null."""
    return lateness.with_max_event_time(
        log.withColumn("url", when(is_page_request(), col("url")))
    )


def request_panes(
    log: DataFrame,
    windows: SlidingWindows = PAGE_WINDOWS,
    policy: LatenessPolicy = PAGE_LATENESS_POLICY,
) -> DataFrame:
    """Build panes with ``on_time_cnt`` and ``cnt`` per URL.

    ``log`` must be the full log with its arrival ``clock``, which asset requests also advance.
    """
    requests = log.filter(is_page_request())
    return lateness.build_lateness_panes(
        requests, ["url"], windows, policy.delay_s, policy.lateness_s
    )


def counts_with_lateness(
    log: DataFrame,
    windows: SlidingWindows = PAGE_WINDOWS,
    policy: LatenessPolicy = PAGE_LATENESS_POLICY,
) -> DataFrame:
    """Return the initial count and the final count after late updates, per window and URL.

    ``log`` must include the arrival ``clock`` column.
    """
    return sum_per_window(request_panes(log, windows, policy), ["url"], windows)


def find_dropped_requests(
    log: DataFrame,
    windows: SlidingWindows = PAGE_WINDOWS,
    policy: LatenessPolicy = PAGE_LATENESS_POLICY,
) -> DataFrame:
    """Return page requests that were too late for all their windows, with the arrival watermark.

    ``log`` must include the arrival ``clock`` column.
    """
    is_too_late = lateness.all_windows_closed(windows, policy.total_s)
    dropped = log.filter(is_page_request() & is_too_late)
    watermark = lateness.watermark(policy.delay_s).alias("watermark_ts")
    return dropped.select("seq", "ip", "user_id", "url", "ts", watermark)


def versioned_panes(panes: DataFrame) -> DataFrame:
    """Unpivot ``request_panes`` into ``first`` and ``final`` versions, each with its ``cnt``."""
    versions = stack(lit(2), lit("first"), "on_time_cnt", lit("final"), "cnt")
    unpivoted = panes.select(
        "url", "first_end", "last_end", versions.alias("version", "cnt")
    )
    return unpivoted.filter("cnt > 0")


def rank_revisions(ranks: DataFrame) -> DataFrame:
    """Return each window's ranks whose URL or count changed from the first to the final version."""
    pivot_columns = [
        F.max(when(col("version") == version, col(name))).alias(f"{version}_{name}")
        for version in ("first", "final")
        for name in ("url", "cnt")
    ]
    pivoted = ranks.groupBy("window_end", "rank").agg(*pivot_columns)
    return pivoted.filter("NOT (first_url <=> final_url AND first_cnt <=> final_cnt)")


def lateness_trade_off(
    log: DataFrame,
    candidates_s: Sequence[int] = (0, 10, 60, 300, 900),
    windows: SlidingWindows = PAGE_WINDOWS,
    delay_s: float = PAGE_LATENESS_POLICY.delay_s,
) -> DataFrame:
    """For each allowed lateness, count requests included in all, some or none of their windows.

    ``log`` must include the arrival ``clock`` column.
    """
    outcomes = []
    for lateness_s in candidates_s:
        first_open = lateness.first_open_window_end(windows, delay_s + lateness_s)
        misses_some = first_open > windows.first_end()
        misses_all = first_open > windows.last_end()
        outcomes.append(
            struct(
                lit(lateness_s).cast("long").alias("lateness_s"),
                count_if(~misses_some).alias("fully_counted"),
                count_if(misses_some & ~misses_all).alias("partly_counted"),
                count_if(misses_some & misses_all).alias("lost"),
            )
        )
    totals = log.filter(is_page_request()).agg(array(*outcomes).alias("outcomes"))
    return totals.select(inline("outcomes"))


def heavy_hitters(log: DataFrame, share: float = 0.01, size_s: int = HOUR) -> DataFrame:
    """Find the most frequent URLs per tumbling window using a fixed-size frequent-items sketch.

    Every URL with more than ``share`` of the window's ``total`` is reported, and none with less
    than half of that. The sketch is sized to keep the error in ``cnt`` within a fifth of ``share``,
    so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    # The sketch overcounts by at most 3.5 / max_tracked of the total.
    top_k = int(2 / share) + 1
    max_tracked = int(20 / share) + 1
    sketch = call_function("approx_top_k", col("url"), lit(top_k), lit(max_tracked))
    requests = log.filter(is_page_request())
    window_stats = tumbling_aggregate(
        requests, [], size_s, sketch.alias("top"), count("*").alias("total")
    )
    candidates = window_stats.select(
        "window_end", inline("top").alias("url", "cnt"), "total"
    )
    return candidates.filter(col("cnt") >= 0.75 * share * col("total"))


def count_page_transitions(log: DataFrame, max_gap_s: float = 30 * MINUTE) -> DataFrame:
    """Count same-IP page transitions, with each one's ``share`` of its source page's total."""
    requests = log.filter(is_page_request() & all_not_null("ip"))
    with_previous = (
        Timeline.of(requests, ["ip"]).lag(struct("url", "ts"), "previous").rows
    )
    is_transition = (col("url") != col("previous.url")) & (
        col("ts") <= shift("previous.ts", max_gap_s)
    )
    transitions = (
        with_previous.filter(is_transition)
        .groupBy(col("previous.url").alias("from_url"), col("url").alias("to_url"))
        .agg(count("*").alias("cnt"))
    )
    by_page = Timeline.of(materialize(transitions), ["from_url"], ["to_url"])
    with_totals = by_page.overall(departures=total(col("cnt"))).rows
    return with_totals.withColumn("share", col("cnt") / col("departures")).drop(
        "departures"
    )


def compute_page_rank(log: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each URL over the page transition graph."""
    edges = count_page_transitions(log).withColumnsRenamed(
        {"from_url": "source", "to_url": "target"}
    )
    return page_rank(edges, damping).withColumnRenamed("node", "url")
