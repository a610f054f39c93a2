"""Ad click queries: daily click cap, billable click counts and the fraud blacklist."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import ads
from shopstream.functions.time import MINUTE, timestamps_to_epoch_seconds
from shopstream.jobs import ads as jobs
from shopstream.operators import windows
from shopstream.queries import sql
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def _numbered_sql(clicks: str, order: str = "us, seq") -> str:
    return f"""(
    SELECT *, {sql.CLICK_DATE} AS click_date,
        row_number() OVER (PARTITION BY user_id, ad_id, click_date ORDER BY {order}) AS click_no
    FROM {clicks} WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND s IS NOT NULL)"""


def _by_province_sql(numbered_clicks: str) -> str:
    return f"""
SELECT window_end, province, count(*) AS cnt
FROM {numbered_clicks}, {sql.windows(3600, 300)} WHERE click_no <= 100 GROUP BY ALL"""


# Archived clicks with click_date and click_no, the row number per user, ad and date.
NUMBERED_CLICKS = _numbered_sql(sql.with_epoch_times("ad_clicks"))


def sliding_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw clicks per ad in 25-minute windows sliding every ten minutes."""
    sliding_windows = windows.SlidingWindows(25 * MINUTE, 10 * MINUTE)
    return windows.sliding_count(
        _read_clicks(spark, data_dir), ["ad_id"], sliding_windows
    )


SLIDING_COUNT_SQL = f"""
SELECT window_end, ad_id, count(*) AS cnt
FROM {sql.with_epoch_times("ad_clicks")}, {sql.windows(1500, 600)} GROUP BY ALL
"""


def ad_click_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable clicks: the first 100 per user, ad and day."""
    return timestamps_to_epoch_seconds(
        ads.billable_clicks(_read_clicks(spark, data_dir))
    )


AD_CLICK_CAP_SQL = f"""
SELECT seq, user_id, ad_id, province, city, s AS ts FROM {NUMBERED_CLICKS} WHERE click_no <= 100
"""


def ad_blacklist_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day, for the first click that exceeds the cap."""
    return timestamps_to_epoch_seconds(
        ads.blacklist_warnings(_read_clicks(spark, data_dir))
    )


AD_BLACKLIST_WARNINGS_SQL = f"""
SELECT user_id, ad_id, click_date, seq, s AS ts, 'click over 100 times' AS message
FROM {NUMBERED_CLICKS} WHERE click_no = 101
"""


def ad_click_cap_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cap in arrival order, marking each click as passed, warned or dropped."""
    return run_job(spark, data_dir, jobs.cap_clicks_live, "ad_clicks")


AD_CLICK_CAP_LIVE_SQL = f"""
SELECT seq, user_id, ad_id, click_date, click_no,
    CASE WHEN click_no <= 100 THEN 'passed' WHEN click_no = 101 THEN 'warned'
        ELSE 'dropped' END AS status
FROM {_numbered_sql(sql.with_epoch_times("ad_clicks"), order="seq")}
"""


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived billable clicks by province in one-hour windows sliding every five minutes."""
    return ads.clicks_by_province(_read_clicks(spark, data_dir))


def ad_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines and count billable clicks per province and one-hour sliding window."""
    return run_job(spark, data_dir, jobs.ad_province, "feed_lines")


AD_CLICKS_BY_PROVINCE_SQL = _by_province_sql(NUMBERED_CLICKS)
AD_PROVINCE_JOB_SQL = _by_province_sql(_numbered_sql(sql.valid_feed("ad")))


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five ads by billable clicks per province and one-hour sliding window."""
    return ads.top_ads_by_province(_read_clicks(spark, data_dir))


TOP_ADS_BY_PROVINCE_SQL = sql.top(
    f"""
    SELECT window_end, province, ad_id, count(*) AS cnt
    FROM {NUMBERED_CLICKS}, {sql.windows(3600, 300)} WHERE click_no <= 100 GROUP BY ALL
    """,
    "ad_id",
    5,
    groups="window_end, province",
)


def ad_fraud_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily billable and dropped clicks by city, by province and in total."""
    return ads.fraud_rollup(_read_clicks(spark, data_dir))


AD_FRAUD_ROLLUP_SQL = f"""
SELECT click_date, geo_level, CASE WHEN geo_level <> 'total' THEN province END AS province,
    CASE WHEN geo_level = 'city' THEN city END AS city,
    count(*) FILTER (click_no <= 100) AS passed, count(*) FILTER (click_no > 100) AS dropped,
    count(DISTINCT user_id) FILTER (click_no > 100) AS capped_users
FROM {NUMBERED_CLICKS}, (SELECT unnest(['city', 'province', 'total']) AS geo_level)
GROUP BY 1, 2, 3, 4
"""


def ad_blacklist_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed lines into the stored click-fraud blacklist and return the result."""
    return run_job(spark, data_dir, jobs.merge_blacklist, "ad_clicks", "feed_lines")


AD_BLACKLIST_MERGE_SQL = f"""
WITH clicks AS (
    SELECT user_id, ad_id, s, true AS is_old FROM {NUMBERED_CLICKS}
    UNION ALL SELECT user_id, ad_id, s, false FROM {sql.valid_feed("ad")}),
listed AS (
    SELECT user_id, ad_id, {sql.CLICK_DATE} AS day, count(*) - 100 AS dropped,
        greatest(count(*) FILTER (is_old) - 100, 0) AS dropped_before
    FROM clicks GROUP BY 1, 2, 3 HAVING dropped > 0)
SELECT user_id, ad_id, min(day) AS first_date, max(day) AS last_date, count(*) AS listed_days,
    sum(dropped)::BIGINT AS dropped_clicks,
    CASE sum(dropped_before) WHEN 0 THEN 'inserted' WHEN sum(dropped) THEN 'unchanged'
        ELSE 'updated' END AS merge_action
FROM listed GROUP BY 1, 2
"""
