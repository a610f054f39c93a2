"""Queries for page views (PV) and unique visitors (UV)."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import traffic
from shopstream.functions.filters import is_view
from shopstream.functions.time import HOUR, timestamps_to_epoch_seconds
from shopstream.jobs import traffic as jobs
from shopstream.operators import windows
from shopstream.queries import sql
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")


def _hourly_sql(agg_expr: str, views_sql: str) -> str:
    return (
        f"SELECT {sql.HOUR_END} AS window_end, {agg_expr} FROM {views_sql} GROUP BY ALL"
    )


def _bit_position_sql(num_bits: int | str) -> str:
    char_codes = "[ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')]"
    return f"list_reduce({char_codes}, lambda h, code: (h * 61 + code) % {num_bits}, 0::BIGINT)"


_VISITS = f"(FROM {sql.VIEWS} WHERE user_id IS NOT NULL)"
_BITMAP_UV = f"count(DISTINCT {_bit_position_sql(2**29)}) AS uv"


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter behavior events to page views."""
    return timestamps_to_epoch_seconds(
        _read_behavior(spark, data_dir).filter(is_view())
    )


FILTER_PAGE_VIEWS_SQL = sql.select_rows(sql.VIEWS)


def tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category and behavior in hourly tumbling windows."""
    return windows.tumbling_count(
        _read_behavior(spark, data_dir), ["category_id", "behavior"], HOUR
    )


TUMBLING_COUNT_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, category_id, behavior, count(*) AS cnt
FROM {sql.with_epoch_times("behavior_events")} WHERE s IS NOT NULL GROUP BY ALL
"""


def pv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views over the full archive."""
    return traffic.page_views(_read_behavior(spark, data_dir))


def pv_hourly_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views with a salted two-stage aggregation to avoid skew."""
    return traffic.page_views_salted(_read_behavior(spark, data_dir))


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views by running the streaming job on the raw feed lines."""
    return run_job(spark, data_dir, jobs.page_views, "feed_lines")


PV_HOURLY_SQL = PV_HOURLY_SALTED_SQL = _hourly_sql("count(*) AS cnt", sql.VIEWS)
PAGE_VIEWS_JOB_SQL = _hourly_sql("count(*) AS cnt", sql.FEED_VIEWS)


def uv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact hourly unique visitors over the full archive."""
    return traffic.count_visitors(
        traffic.distinct_period_visitors(_read_behavior(spark, data_dir))
    )


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact hourly unique visitors by running the streaming job on the raw feed lines."""
    return run_job(spark, data_dir, jobs.unique_visitors, "feed_lines")


UV_HOURLY_SQL = _hourly_sql("count(DISTINCT user_id) AS uv", _VISITS)
UNIQUE_VISITORS_JOB_SQL = _hourly_sql("count(DISTINCT user_id) AS uv", sql.FEED_VIEWS)


def uv_hourly_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors over the full archive using a bitmap of hashed user IDs."""
    return traffic.count_bitmap_visitors(
        traffic.visitor_bitmaps(_read_behavior(spark, data_dir))
    )


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors by running the streaming bitmap job on the raw feed lines."""
    return run_job(spark, data_dir, jobs.unique_visitors_bitmap, "feed_lines")


UV_HOURLY_BITMAP_SQL = _hourly_sql(_BITMAP_UV, _VISITS)
UNIQUE_VISITORS_BITMAP_JOB_SQL = _hourly_sql(_BITMAP_UV, sql.FEED_VIEWS)


def uv_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's running bitmap count, with one row per page view that increments it."""
    return timestamps_to_epoch_seconds(
        traffic.running_visitors(_read_behavior(spark, data_dir))
    )


UV_RUNNING_SQL = f"""
WITH hashed AS (
    SELECT *, {sql.HOUR_END} AS window_end, {_bit_position_sql(2**29)} AS bit FROM {_VISITS}),
firsts AS (FROM hashed QUALIFY seq = min(seq) OVER (PARTITION BY window_end, bit))
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY seq) AS uv, seq, s AS ts
FROM firsts
"""


def uv_bitmap_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact hourly unique visitors with estimates at four bitmap sizes."""
    return traffic.bitmap_accuracy(_read_behavior(spark, data_dir))


UV_BITMAP_ACCURACY_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, bitmap_bits, count(DISTINCT user_id) AS exact_uv,
    count(DISTINCT {_bit_position_sql("bitmap_bits")}) AS bitmap_uv,
    (exact_uv - bitmap_uv) / exact_uv AS undercount
FROM {_VISITS}, (SELECT 1::BIGINT << unnest([10, 16, 22, 29]) AS bitmap_bits) GROUP BY 1, 2
"""


def traffic_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors in one-hour windows sliding every five minutes."""
    return traffic.sliding_traffic(_read_behavior(spark, data_dir))


TRAFFIC_SLIDING_SQL = f"""
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM {sql.VIEWS}, {sql.windows(3600, 300)} GROUP BY ALL
"""


def traffic_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw feed lines into the stored hourly PV and UV counts and return the result."""
    return run_job(
        spark, data_dir, jobs.merge_hourly_traffic, "behavior_events", "feed_lines"
    )


TRAFFIC_HOURLY_MERGE_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM (
    SELECT user_id, s, false AS is_new FROM {sql.VIEWS}
    UNION ALL SELECT user_id, s, true FROM {sql.FEED_VIEWS})
GROUP BY 1
"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitor retention by first-visit cohort."""
    return traffic.retention(_read_behavior(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
WITH days AS (SELECT DISTINCT user_id, {sql.utc_date("s")} AS day FROM {_VISITS}),
cohorts AS (SELECT user_id, min(day) AS cohort_date FROM days GROUP BY ALL),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_date, day - cohort_date AS days_later, count(*) AS uv, cohort_size,
    uv / cohort_size AS retention
FROM days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_date) GROUP BY 1, 2, 4
"""


def uv_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall unique visitors from stored hourly sketches."""
    sketches_df = run_job(spark, data_dir, jobs.visitor_sketches, "behavior_events")
    return traffic.roll_up_sketches(sketches_df)


def new_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors and estimate how many are new using a stored Bloom filter."""
    return run_job(spark, data_dir, jobs.new_visitors, "behavior_events")
