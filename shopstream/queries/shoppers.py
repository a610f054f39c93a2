"""Queries for per-user behavior and alerts."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import shoppers
from shopstream.jobs import shoppers as jobs
from shopstream.jobs.alerts import labeled_alerts
from shopstream.queries import sql
from shopstream.queries.ads import AD_BLACKLIST_WARNINGS_SQL, NUMBERED_CLICKS
from shopstream.queries.logins import LOGIN_FAIL_PAIRS_SQL
from shopstream.queries.orders import ORDER_TIMEOUTS_SQL
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table

_EVENTS = f"(FROM {sql.with_epoch_times('behavior_events')} WHERE s IS NOT NULL)"
_USER_ITEM_EVENTS = (
    f"(FROM {_EVENTS} WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"
)


def behavior_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events in the behavior stream."""
    return run_job(spark, data_dir, jobs.deduplicate, "behavior_events")


BEHAVIOR_DEDUP_STREAM_SQL = f"""
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, s AS ts
FROM {_EVENTS} GROUP BY user_id, item_id, category_id, behavior, s, us
"""


def visitor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events and count page views and purchases per session."""
    return run_job(spark, data_dir, jobs.visitor_sessions, "behavior_events")


VISITOR_SESSIONS_STREAM_SQL = f"""
WITH paused AS (
    SELECT *, us - lag(us) OVER (PARTITION BY user_id ORDER BY us) AS pause
    FROM {_EVENTS} WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY us) AS visit
    FROM paused)
SELECT user_id, min(s) AS start_ts, max(s) AS end_ts, count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit
"""


def cart_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items added to a cart but not purchased within 15 minutes."""
    return run_job(spark, data_dir, jobs.cart_timeout, "behavior_events")


CART_TIMEOUT_STREAM_SQL = f"""
SELECT seq AS cart_seq, user_id, item_id, s AS cart_ts, s + 900 AS timeout_ts
FROM {_USER_ITEM_EVENTS} c WHERE behavior = 'cart' AND NOT EXISTS (
    FROM {_USER_ITEM_EVENTS} b
    WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id
        AND (b.us, b.seq) > (c.us, c.seq) AND b.us - c.us < 900000000)
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per item at each stage of the ordered funnel: view, add to cart, purchase."""
    return shoppers.purchase_funnel(read_table(spark, data_dir, "behavior_events"))


PURCHASE_FUNNEL_SQL = f"""
WITH journeys AS (
    SELECT item_id, string_agg(behavior, ' ' ORDER BY us, seq) AS steps
    FROM {_USER_ITEM_EVENTS} WHERE behavior IN ('pv', 'cart', 'buy') GROUP BY user_id, item_id)
SELECT item_id, count(*) AS viewers, count(*) FILTER (steps LIKE '%pv%cart%') AS carters,
    count(*) FILTER (steps LIKE '%pv%cart%buy%') AS buyers
FROM journeys WHERE steps LIKE '%pv%' GROUP BY ALL
"""


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user who exceeded the click limit or triggered a login alert."""
    table_names = ("ad_clicks", "logins", "behavior_events")
    return shoppers.risk_profiles(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


USER_RISK_PROFILE_SQL = f"""
SELECT user_id, count(*) FILTER (click_no = 101) AS click_warnings,
    count(*) FILTER (click_no > 100) AS dropped_clicks, count(last_seq) AS login_alerts,
    count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buys
FROM (
    SELECT user_id, click_no FROM {NUMBERED_CLICKS}
    UNION ALL BY NAME SELECT user_id, last_seq FROM ({LOGIN_FAIL_PAIRS_SQL})
    UNION ALL BY NAME SELECT user_id, behavior FROM {_EVENTS})
GROUP BY user_id HAVING click_warnings > 0 OR login_alerts > 0
"""


def labeled_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the click, login and order alerts into one labeled table."""
    return run_job(
        spark, data_dir, labeled_alerts, "ad_clicks", "logins", "order_events"
    )


LABELED_ALERTS_STREAM_SQL = f"""
SELECT 'blacklist' AS label, seq AS source_seq, user_id AS subject_id, ts AS alert_ts
FROM ({AD_BLACKLIST_WARNINGS_SQL})
UNION ALL SELECT 'login_fail', last_seq, user_id, last_fail_ts FROM ({LOGIN_FAIL_PAIRS_SQL})
UNION ALL SELECT 'order_timeout', create_seq, order_id, timeout_ts FROM ({ORDER_TIMEOUTS_SQL})
"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs bought by the same users, with confidence and lift for recommendations."""
    return shoppers.bought_together(read_table(spark, data_dir, "behavior_events"))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH buys AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (SELECT DISTINCT user_id, item_id FROM behavior_events WHERE behavior = 'buy')
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
pairs AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_buyers, a.n AS buyers,
        b.n AS other_buyers
    FROM buys a JOIN buys b ON a.user_id = b.user_id AND a.item_id != b.item_id GROUP BY ALL)
SELECT *, shared_buyers / buyers AS confidence,
    shared_buyers * (SELECT count(DISTINCT user_id) FROM buys) / (buyers * other_buyers) AS lift
FROM pairs WHERE shared_buyers >= 2
"""
