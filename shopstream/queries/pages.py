"""Queries for trending pages, late requests and navigation."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import pages
from shopstream.functions.filters import is_page_request
from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import trending
from shopstream.operators.ranking import format_leaderboard
from shopstream.queries import sql
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table

_IS_PAGE_REQUEST = """http_method = 'GET' AND s IS NOT NULL
    AND NOT (url LIKE '%.css' OR url LIKE '%.js' OR url LIKE '%.png' OR url LIKE '%.ico')"""


def _read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def _requests_sql(access_log: str) -> str:
    """Build SQL for page requests with the ``watermark`` at arrival, floored to seconds."""
    return f"""(
    SELECT *, {sql.seconds("clock")} - 1 AS watermark FROM {sql.clocked(access_log)}
    WHERE {_IS_PAGE_REQUEST})"""


def _lateness_counts_sql(requests: str) -> str:
    return f"""
SELECT window_end, url,
    count(*) FILTER (watermark IS NULL OR watermark < window_end) AS on_time_cnt, count(*) AS cnt
FROM {requests}, {_WINDOWS} WHERE watermark IS NULL OR watermark < window_end + 60 GROUP BY ALL"""


_WINDOWS = sql.windows(600, 5)
_REQUESTS = _requests_sql(sql.with_epoch_times("access_log"))


def filter_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views: GET requests, excluding static assets."""
    return timestamps_to_epoch_seconds(
        _read_access_log(spark, data_dir).filter(is_page_request())
    )


FILTER_PAGE_REQUESTS_SQL = (
    f"{sql.select_rows(sql.with_epoch_times('access_log'))} WHERE {_IS_PAGE_REQUEST}"
)


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per page and ten-minute window (five-second slide), including late ones."""
    return pages.view_counts(_read_access_log(spark, data_dir))


PAGE_VIEW_COUNTS_SQL = f"""
SELECT window_end, url, count(*) AS cnt FROM {_REQUESTS}, {_WINDOWS} GROUP BY ALL
"""


def hot_pages_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three pages by archived views per ten-minute window (five-second slide)."""
    return pages.hot_pages(_read_access_log(spark, data_dir))


HOT_PAGES_TOPN_SQL = sql.top(PAGE_VIEW_COUNTS_SQL, "url", 3)


def leaderboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top three pages as one text report per window."""
    return format_leaderboard(hot_pages_topn(spark, data_dir), "url")


LEADERBOARD_REPORT_SQL = f"""
SELECT window_end,
    strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S.0') || chr(10)
        || string_agg('No ' || rank || ': ' || url || ' = ' || cnt, chr(10) ORDER BY rank) AS report
FROM ({HOT_PAGES_TOPN_SQL}) GROUP BY window_end
"""


def allowed_lateness_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time page counts and final counts after one minute of allowed lateness."""
    return pages.counts_with_lateness(
        pages.log_with_arrival_clock(_read_access_log(spark, data_dir))
    )


ALLOWED_LATENESS_COUNTS_SQL = _lateness_counts_sql(_REQUESTS)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page requests that exceeded the allowed lateness for all of their windows."""
    return timestamps_to_epoch_seconds(
        pages.find_dropped_requests(
            pages.log_with_arrival_clock(_read_access_log(spark, data_dir))
        )
    )


LATE_EVENTS_SQL = f"""
SELECT seq, ip, user_id, url, s AS ts, watermark AS watermark_ts
FROM {_REQUESTS}, {_WINDOWS} GROUP BY ALL HAVING watermark >= max(window_end) + 60
"""


def lateness_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fully counted, partly counted and dropped requests per allowed-lateness setting."""
    return pages.lateness_trade_off(
        pages.log_with_arrival_clock(_read_access_log(spark, data_dir))
    )


LATENESS_TUNING_SQL = f"""
WITH candidates AS (SELECT unnest([0, 10, 60, 300, 900])::BIGINT AS lateness_s),
misses AS (
    SELECT lateness_s, seq, count(*) FILTER (watermark >= window_end + lateness_s) AS missed
    FROM {_REQUESTS}, {_WINDOWS}, candidates GROUP BY ALL)
SELECT lateness_s, count(*) FILTER (missed = 0) AS fully_counted,
    count(*) FILTER (missed BETWEEN 1 AND 119) AS partly_counted,
    count(*) FILTER (missed = 120) AS lost
FROM candidates LEFT JOIN misses USING (lateness_s) GROUP BY ALL
"""


def page_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines and return page counts before and after late-data updates."""
    return run_job(spark, data_dir, trending.page_counts, "feed_lines")


PAGE_COUNTS_JOB_SQL = _lateness_counts_sql(_requests_sql(sql.valid_feed("access")))


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the access log feed lines and return the final top three pages per window."""
    return run_job(spark, data_dir, trending.hot_pages, "feed_lines")


HOT_PAGES_JOB_SQL = f"""
SELECT window_end, rank, url, cnt FROM ({sql.top(PAGE_COUNTS_JOB_SQL, "url", 3)})
"""


def hot_pages_revision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published page ranking entries that were revised by late requests."""
    return run_job(spark, data_dir, trending.hot_page_revisions, "access_log")


HOT_PAGES_REVISION_STREAM_SQL = f"""
WITH counts AS ({ALLOWED_LATENESS_COUNTS_SQL}),
published AS ({sql.top("FROM counts WHERE on_time_cnt > 0", "url", 3, score="on_time_cnt")}),
corrected AS ({sql.top("FROM counts", "url", 3)})
SELECT window_end, rank, p.url AS first_url, p.on_time_cnt AS first_cnt,
    c.url AS final_url, c.cnt AS final_cnt
FROM corrected c LEFT JOIN published p USING (window_end, rank)
WHERE first_url IS DISTINCT FROM final_url OR first_cnt IS DISTINCT FROM final_cnt
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition counts and probabilities."""
    return pages.count_page_transitions(_read_access_log(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT lag(url) OVER visit AS from_url, url AS to_url, us - lag(us) OVER visit AS pause
    FROM {_REQUESTS} WHERE ip IS NOT NULL WINDOW visit AS (PARTITION BY ip ORDER BY us, seq)),
moves AS (
    SELECT from_url, to_url, count(*) AS cnt
    FROM steps WHERE from_url <> to_url AND pause <= 1800000000 GROUP BY ALL)
SELECT *, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share FROM moves
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages with PageRank over the page transition graph."""
    return pages.compute_page_rank(_read_access_log(spark, data_dir))


def page_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with about 1% or more of an hour's requests, using bounded memory."""
    return pages.heavy_hitters(_read_access_log(spark, data_dir))
