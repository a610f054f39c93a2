"""Order lifecycle queries, from creation to payment or timeout."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import orders
from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import orders as jobs
from shopstream.queries import sql
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table

# Archived order events with a non-null order ID and timestamp.
ORDER_EVENTS = f"(FROM {sql.with_epoch_times('order_events')} WHERE order_id IS NOT NULL AND s IS NOT NULL)"


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def _outcomes_sql(events: str) -> str:
    return f"""
SELECT c.seq AS create_seq, c.order_id, if(count(p.s) > 0, 'paid', 'timeout') AS status,
    c.s AS create_ts, min(p.s) AS pay_ts, if(count(p.s) > 0, NULL, c.s + 900) AS timeout_ts
FROM (FROM {events} WHERE event_type = 'create') c
LEFT JOIN (FROM {events} WHERE event_type = 'pay') p
    ON p.order_id = c.order_id AND (p.us, p.seq) > (c.us, c.seq) AND p.us - c.us < 900000000
GROUP BY c.seq, c.order_id, c.s"""


def _milestones_sql(events: str) -> str:
    return f"""(
    SELECT order_id, min(us) FILTER (event_type = 'create') AS created,
        min(us) FILTER (event_type = 'pay') AS paid
    FROM {events} WHERE event_type IN ('create', 'pay') GROUP BY order_id)"""


def _status_sql(events: str) -> str:
    return f"""
SELECT order_id, {sql.seconds("created")} AS create_ts, {sql.seconds("paid")} AS pay_ts,
    CASE WHEN paid IS NULL THEN 'timeout'
        WHEN created IS NULL OR paid < created THEN 'pay_without_create'
        WHEN paid - created < 900000000 THEN 'paid' ELSE 'paid_late' END AS status
FROM {_milestones_sql(events)}"""


def order_paid_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived create events followed by a payment within 15 minutes."""
    paid = orders.create_outcomes(_read_events(spark, data_dir)).filter(
        "status = 'paid'"
    )
    return timestamps_to_epoch_seconds(paid.drop("status", "timeout_ts"))


ORDER_PAID_IN_TIME_SQL = f"""
SELECT * EXCLUDE (status, timeout_ts) FROM ({_outcomes_sql(ORDER_EVENTS)}) WHERE status = 'paid'
"""


def order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived create events not followed by a payment within 15 minutes."""
    unpaid = orders.create_outcomes(_read_events(spark, data_dir)).filter(
        "status = 'timeout'"
    )
    return timestamps_to_epoch_seconds(unpaid.drop("status", "pay_ts"))


ORDER_TIMEOUTS_SQL = f"""
SELECT * EXCLUDE (status, pay_ts) FROM ({_outcomes_sql(ORDER_EVENTS)}) WHERE status = 'timeout'
"""


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines and return each create event with its payment or timeout."""
    return run_job(spark, data_dir, jobs.order_timeout, "feed_lines")


ORDER_TIMEOUT_JOB_SQL = _outcomes_sql(sql.valid_feed("order"))


def order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archived order as paid, paid late, timed out or paid without a create event."""
    return timestamps_to_epoch_seconds(
        orders.order_status(_read_events(spark, data_dir))
    )


def order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines and return each order's current status."""
    return run_job(spark, data_dir, jobs.order_status, "feed_lines").drop("label")


ORDER_STATUS_SQL = _status_sql(ORDER_EVENTS)
ORDER_STATUS_JOB_SQL = _status_sql(sql.valid_feed("order"))


def order_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed lines into the stored order statuses and return the result."""
    return run_job(
        spark, data_dir, jobs.merge_order_status, "order_events", "feed_lines"
    )


ORDER_STATUS_MERGE_SQL = f"""
SELECT merged.*, archived.status AS previous_status
FROM ({_status_sql(f"({ORDER_EVENTS} UNION ALL BY NAME {sql.valid_feed('order')})")}) merged
LEFT JOIN ({ORDER_STATUS_SQL}) archived USING (order_id)
"""


def order_status_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses as emitted by the streaming job, without later corrections."""
    statuses = run_job(
        spark, data_dir, jobs.order_verdicts_live, "order_events", end_of_input=True
    )
    return statuses.drop("label")


def order_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly order counts by outcome and payment latency percentiles."""
    return orders.payment_stats(_read_events(spark, data_dir))


ORDER_PAYMENT_STATS_SQL = f"""
WITH waits AS (
    SELECT {sql.seconds("created")} AS s, {sql.seconds("paid - created")} AS wait
    FROM {_milestones_sql(ORDER_EVENTS)} WHERE created IS NOT NULL),
hours AS (
    SELECT {sql.HOUR_END} AS window_end, count(*) AS created,
        count(*) FILTER (wait BETWEEN 0 AND 899) AS paid,
        count(*) FILTER (wait >= 900) AS paid_late,
        count(*) FILTER (wait < 0) AS paid_before_create, count(*) FILTER (wait IS NULL) AS unpaid,
        list(wait ORDER BY wait) FILTER (wait >= 0) AS sorted_waits
    FROM waits GROUP BY 1)
SELECT * EXCLUDE (sorted_waits), sorted_waits[(len(sorted_waits) + 1) // 2] AS median_wait_s,
    sorted_waits[(95 * len(sorted_waits) + 99) // 100] AS p95_wait_s
FROM hours
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders awaiting payment at each minute."""
    return orders.open_backlog(_read_events(spark, data_dir))


OPEN_ORDER_BACKLOG_SQL = f"""
SELECT instant // 1000000 AS minute_ts, count(*) AS open_orders
FROM {_milestones_sql(ORDER_EVENTS)},
    UNNEST(range({sql.floor_to("created", 60_000_000)}, created + 900000000, 60000000))
        AS minutes(instant)
WHERE instant >= created AND (paid IS NULL OR instant < paid) GROUP BY ALL
"""
