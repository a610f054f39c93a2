"""Queries for maintenance jobs: archive loading, SQL views and counter expiry."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shopstream.analytics.feed_health import archive_inventory
from shopstream.analytics.item_views_sql import ranking_sql
from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import archive, counters
from shopstream.plans.sizing import scale_shuffle_partitions
from shopstream.queries import sql
from shopstream.queries.items import top_items_sql
from shopstream.queries.pages import PAGE_COUNTS_JOB_SQL
from shopstream.queries.support import execute_job
from shopstream.sinks.tables import ARCHIVE_BATCH
from shopstream.sources.archive import FEED_TO_TABLE
from shopstream.sources.views import run_statement


def archive_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed lines into the archive and summarize each table by event date."""
    tables = execute_job(
        spark, data_dir, archive.load_archive, "feed_lines", typed=data_dir
    )
    is_added = col("batch") != ARCHIVE_BATCH
    inventory_dfs = []
    for name, table in tables.items():
        events_df = (
            table.read_with_batch().withColumn("is_added", is_added).drop("batch")
        )
        # Size the shuffle for the distinct count, whose tasks may together hold the entire table.
        scale_shuffle_partitions(events_df)
        inventory_dfs.append(
            archive_inventory(events_df).select(lit(name).alias("table_name"), "*")
        )
    return timestamps_to_epoch_seconds(reduce(DataFrame.union, inventory_dfs))


ARCHIVE_LOAD_JOB_SQL = "UNION ALL".join(f"""
SELECT '{name}' AS table_name, {sql.utc_date("s")} AS event_date, sum(copies)::BIGINT AS row_count,
    sum(added)::BIGINT AS added_rows, count(*) AS distinct_events, min(s) AS first_ts,
    max(s) AS last_ts
FROM (
    SELECT * EXCLUDE (seq, is_added), count(*) AS copies, count(is_added) AS added
    FROM (FROM {sql.with_epoch_times(name)} UNION ALL BY NAME SELECT *, 1 AS is_added FROM {sql.valid_feed(feed)})
    GROUP BY ALL)
GROUP BY ALL
""" for feed, name in FEED_TO_TABLE.items())


def sql_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking query in a new session against the stored view of archive and feed events."""
    events_table = execute_job(
        spark, data_dir, archive.load_item_events, "feed_lines", "behavior_events"
    )
    return run_statement(spark, events_table.path.rpartition("/")[0], ranking_sql())


SQL_STATEMENT_JOB_SQL = top_items_sql(
    f"({sql.VIEWS} UNION ALL BY NAME {sql.FEED_VIEWS})"
)


def state_expiry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize expired and active counters per period after three micro-batches of each feed."""
    counts_by_feed = execute_job(
        spark, data_dir, counters.expiring_counts, "feed_lines", min_steps=3
    )
    status_dfs = [
        df.select(
            lit(feed).alias("feed"), "period_end", lit(status).alias("status"), "cnt"
        )
        for feed, counts in counts_by_feed.items()
        for status, df in [("freed", counts.freed()), ("live", counts.live())]
    ]
    by_period = reduce(DataFrame.union, status_dfs).groupBy(
        "feed", "period_end", "status"
    )
    return by_period.agg(count("*").alias("counters"), F.sum("cnt").alias("cnt"))


def _periods_sql(feed: str, counts_sql: str, wait_s: int = 0) -> str:
    return f"""
SELECT '{feed}' AS feed, window_end AS period_end,
    if((SELECT max(s) FROM {sql.valid_feed(feed)}) > window_end + {wait_s}, 'freed', 'live') AS status,
    count(*) AS counters, sum(cnt)::BIGINT AS cnt
FROM ({counts_sql}) GROUP BY window_end
"""


_HOURLY_VIEWS = f"""
SELECT {sql.HOUR_END} AS window_end, count(*) AS cnt FROM {sql.FEED_VIEWS} GROUP BY ALL"""
_DAILY_CLICKS = f"""
SELECT {sql.floor_to("s + 28800", 86400)} + 57600 AS window_end, user_id, ad_id, count(*) AS cnt
FROM {sql.valid_feed("ad")} GROUP BY ALL"""

STATE_EXPIRY_JOB_SQL = f"""
{_periods_sql("access", PAGE_COUNTS_JOB_SQL, wait_s=60)}
UNION ALL {_periods_sql("behavior", _HOURLY_VIEWS)}
UNION ALL {_periods_sql("ad", _DAILY_CLICKS)}
"""
