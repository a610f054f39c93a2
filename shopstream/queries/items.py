"""Trending item queries."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import items
from shopstream.analytics.item_views_sql import rank_view, register_views
from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import trending
from shopstream.queries import sql
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table
from shopstream.sources.feeds import BEHAVIOR, parse_lines


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_events")


def _counts_sql(views: str) -> str:
    return f"""
SELECT window_end, item_id, count(*) AS cnt
FROM {views}, {sql.windows(3600, 300)} WHERE item_id IS NOT NULL GROUP BY ALL"""


def top_items_sql(views: str) -> str:
    """Build SQL for the top five items per one-hour sliding window in a relation of view events."""
    return sql.top(_counts_sql(views), "item_id", 5)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in one-hour windows sliding every five minutes."""
    return items.view_counts(_read_behavior(spark, data_dir), long_tail=True)


ITEM_VIEW_COUNTS_SQL = _counts_sql(sql.VIEWS)


def hot_items_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by archived views in one-hour windows sliding every five minutes."""
    return items.hot_items(_read_behavior(spark, data_dir))


HOT_ITEMS_TOPN_SQL = top_items_sql(sql.VIEWS)


def event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived events through the ``item_events`` SQL view."""
    register_views(_read_behavior(spark, data_dir))
    return timestamps_to_epoch_seconds(spark.table("item_events"))


EVENT_VIEW_SQL = (
    f"SELECT item_id, behavior, s AS ts FROM {sql.with_epoch_times('behavior_events')}"
)


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items per one-hour sliding window in SQL over ``item_events``."""
    register_views(_read_behavior(spark, data_dir))
    return rank_view(spark.table("item_events"))


def hot_items_ranked_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items per one-hour sliding window in SQL over ``item_window_counts``."""
    register_views(_read_behavior(spark, data_dir))
    return rank_view(spark.table("item_window_counts"))


HOT_ITEMS_SQL_SQL = HOT_ITEMS_RANKED_VIEW_SQL = HOT_ITEMS_TOPN_SQL


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire behavior topic and return the final item ranking."""
    return run_job(
        spark,
        data_dir,
        trending.hot_items,
        "behavior_topic",
        starting_offsets="earliest",
    )


HOT_ITEMS_JOB_SQL = f"""
WITH feed_lines AS (SELECT msg_offset AS seq, 'behavior' AS feed, line FROM {sql.MESSAGES})
{top_items_sql(sql.FEED_VIEWS)}
"""


def hot_items_retract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item ranking's add and retract messages for every five minutes of broker time."""
    return run_job(
        spark,
        data_dir,
        trending.hot_item_messages,
        "behavior_topic",
        starting_offsets="earliest",
    )


HOT_ITEMS_RETRACT_STREAM_SQL = f"""
WITH feed_lines AS (
    SELECT {sql.floor_to(sql.seconds("epoch_us(broker_ts)"), 300)} + 300 AS seq,
        'behavior' AS feed, line
    FROM {sql.MESSAGES}),
views AS (
    SELECT seq AS arrival, window_end, item_id FROM {sql.FEED_VIEWS}, {sql.windows(3600, 300)}),
steps AS (
    SELECT *, lead(as_of) OVER (PARTITION BY window_end ORDER BY as_of) AS next_step
    FROM (SELECT DISTINCT window_end, arrival AS as_of FROM views)),
counts AS (
    SELECT as_of, next_step, window_end, item_id, count(*) AS cnt
    FROM steps JOIN views USING (window_end) WHERE arrival <= as_of GROUP BY ALL),
rankings AS ({sql.top("FROM counts", "item_id", 5, groups="as_of, next_step, window_end")}),
later AS (SELECT * EXCLUDE (next_step) FROM rankings),
earlier AS (
    SELECT next_step AS as_of, window_end, rank, item_id, cnt
    FROM rankings WHERE next_step IS NOT NULL)
SELECT as_of, false AS is_add, * EXCLUDE (as_of) FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT as_of, true, * EXCLUDE (as_of) FROM (FROM later EXCEPT FROM earlier)
"""


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL item ranking job on the behavior feed lines."""
    return run_job(spark, data_dir, trending.hot_items_sql, "feed_lines")


HOT_ITEMS_SQL_JOB_SQL = top_items_sql(sql.FEED_VIEWS)


def ranking_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adds and retractions that update the archived ranking with new feed events."""
    new_events = parse_lines(
        read_table(spark, data_dir, "feed_lines"), BEHAVIOR, on_error="drop"
    )
    return items.ranking_changes(_read_behavior(spark, data_dir), new_events)


RANKING_CHANGELOG_SQL = f"""
WITH earlier AS ({HOT_ITEMS_TOPN_SQL}),
later AS ({top_items_sql(f"({sql.VIEWS} UNION ALL BY NAME {sql.FEED_VIEWS})")})
SELECT false AS is_add, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT true, * FROM (FROM later EXCEPT FROM earlier)
"""


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items by distinct viewers per category and hour."""
    return items.hot_items_by_category(_read_behavior(spark, data_dir))


HOT_ITEMS_BY_CATEGORY_SQL = sql.top(
    f"""
    SELECT {sql.HOUR_END} AS window_end, category_id, item_id,
        count(DISTINCT user_id) AS uv, count(*) AS cnt
    FROM {sql.VIEWS}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL GROUP BY ALL
    """,
    "item_id",
    5,
    groups="window_end, category_id",
    score="uv",
)


def hot_items_without_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items, excluding views from users who exceeded the ad click cap that day."""
    clicks = read_table(spark, data_dir, "ad_clicks")
    return items.hot_items(
        items.exclude_click_fraud(_read_behavior(spark, data_dir), clicks)
    )


HOT_ITEMS_WITHOUT_FRAUD_SQL = f"""
WITH blacklist AS (
    SELECT user_id, ad_id, {sql.CLICK_DATE} AS day FROM {sql.with_epoch_times("ad_clicks")}
    WHERE ad_id IS NOT NULL GROUP BY ALL HAVING count(*) > 100),
honest AS (
    FROM (SELECT *, {sql.CLICK_DATE} AS day FROM {sql.VIEWS})
    ANTI JOIN blacklist USING (user_id, day))
{top_items_sql("honest")}
"""


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive windows in which an item ranked in the top five."""
    return items.ranking_streaks(hot_items_topn(spark, data_dir))


HOT_ITEM_STREAKS_SQL = f"""
WITH starts AS (
    SELECT *, window_end - lag(window_end) OVER in_order IS DISTINCT FROM 300 AS is_start
    FROM ({HOT_ITEMS_TOPN_SQL}) WINDOW in_order AS (PARTITION BY item_id ORDER BY window_end)),
streaks AS (
    SELECT *, max(window_end) FILTER (is_start) OVER so_far AS first_window_end
    FROM starts WINDOW so_far AS (PARTITION BY item_id ORDER BY window_end))
SELECT item_id, first_window_end, max(window_end) AS last_window_end, count(*) AS window_count,
    min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM streaks GROUP BY ALL
"""


def item_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an item's views exceeded five times its trailing 24-hour average."""
    return items.view_spikes(_read_behavior(spark, data_dir))


ITEM_VIEW_SPIKES_SQL = f"""
WITH hourly AS (
    SELECT {sql.HOUR_END} AS window_end, item_id, count(*) AS cnt
    FROM {sql.VIEWS} WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT h.window_end, h.item_id, h.cnt, coalesce(sum(p.cnt), 0)::BIGINT AS prior_cnt
FROM hourly h LEFT JOIN hourly p
    ON p.item_id = h.item_id AND h.window_end - p.window_end BETWEEN 3600 AND 86400
GROUP BY ALL HAVING h.cnt >= 5 AND 24 * h.cnt > 5 * prior_cnt
"""
