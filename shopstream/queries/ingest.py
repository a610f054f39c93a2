"""Feed ingestion, validation and audit queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from shopstream.analytics import feed_health
from shopstream.analytics.logins import LOGIN_DELAY_S
from shopstream.jobs import ingest, topics
from shopstream.plans.lineage import fresh_folder
from shopstream.queries import sql
from shopstream.queries.support import execute_job, run_job
from shopstream.sources.archive import read_table
from shopstream.sources.feeds import FEEDS


def _ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return run_job(
        spark, data_dir, ingest.ingest, "feed_lines", feed=feed, on_error="drop"
    )


def _ingest_sql(feed: str) -> str:
    return sql.select_rows(sql.valid_feed(feed))


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid behavior lines into a typed table."""
    return _ingest(spark, data_dir, "behavior")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid access log lines into a typed table."""
    return _ingest(spark, data_dir, "access")


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid ad click lines into a typed table."""
    return _ingest(spark, data_dir, "ad")


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid login lines into a typed table."""
    return _ingest(spark, data_dir, "login")


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid order lines into a typed table."""
    return _ingest(spark, data_dir, "order")


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid receipt lines into a typed table."""
    return _ingest(spark, data_dir, "receipt")


INGEST_BEHAVIOR_SQL = _ingest_sql("behavior")
INGEST_ACCESS_LOG_SQL = _ingest_sql("access")
INGEST_AD_CLICKS_SQL = _ingest_sql("ad")
INGEST_LOGINS_SQL = _ingest_sql("login")
INGEST_ORDER_EVENTS_SQL = _ingest_sql("order")
INGEST_RECEIPTS_SQL = _ingest_sql("receipt")


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid lines from all feeds, each with its rejection reason."""
    return run_job(spark, data_dir, ingest.quarantine, "feed_lines").drop("label")


QUARANTINE_LINES_SQL = f"""
SELECT seq, feed, 'unknown_feed' AS reason, line FROM feed_lines WHERE feed NOT IN {tuple(FEEDS)}
""" + "".join(
    f"UNION ALL SELECT seq, feed, reason, line FROM {sql.parsed_feed(feed)} WHERE reason IS NOT NULL\n"
    for feed in FEEDS
)


def behavior_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish behavior lines to a topic directory and read them back."""
    topic_dir = fresh_folder(spark)
    published = run_job(
        spark, data_dir, topics.publish_behavior, "feed_lines", destination=topic_dir
    )
    payload = col("payload").cast("string")
    return published.select(col("msg_offset").alias("seq"), "topic", "msg_key", payload)


BEHAVIOR_PUBLISH_JOB_SQL = """
SELECT seq, 'hotitems' AS topic, NULL::VARCHAR AS msg_key, line AS payload
FROM feed_lines WHERE feed = 'behavior'
"""


def topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deduplicated messages from the behavior topic as text lines."""
    output = execute_job(
        spark,
        data_dir,
        topics.ingest_topic,
        "behavior_topic",
        starting_offsets="earliest",
    )
    return (
        output.read()
        .withColumn("broker_ms", unix_millis("broker_ts"))
        .drop("broker_ts")
    )


TOPIC_INGEST_SQL = f"""
SELECT * EXCLUDE (broker_ts), {sql.floor_to("epoch_us(broker_ts)", 1000)} // 1000 AS broker_ms
FROM {sql.MESSAGES}
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered messages per topic partition."""
    return feed_health.offset_audit(read_table(spark, data_dir, "behavior_topic"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS messages, count(*) - messages AS replayed,
    sum(gap)::BIGINT AS missing, count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap
FROM (
    SELECT *, greatest(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS gap
    FROM behavior_topic WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset))
GROUP BY partition_id
"""


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return behavior events that arrived out of event-time order."""
    return feed_health.find_out_of_order_events(
        read_table(spark, data_dir, "behavior_events")
    )


WATERMARK_ASCENDING_SQL = f"""
SELECT seq, {sql.floor_to("us", 1000)} // 1000 AS ts_ms,
    {sql.floor_to("clock", 1000)} // 1000 - 1 AS watermark_ms
FROM {sql.clocked(sql.with_epoch_times("behavior_events"))} WHERE us <= clock - 1000
"""


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each login with the watermark at its arrival and a late-event flag."""
    return feed_health.with_arrival_watermarks(
        read_table(spark, data_dir, "logins"), LOGIN_DELAY_S
    )


WATERMARK_BOUNDED_SQL = f"""
SELECT seq, {sql.floor_to("us", 1000)} // 1000 AS ts_ms,
    {sql.floor_to("clock", 1000)} // 1000 - 3000 AS watermark_ms,
    coalesce(us <= clock - 3000000, false) AS is_late
FROM {sql.clocked(sql.with_epoch_times("logins"))}
"""
