"""App marketing campaign queries."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import marketing
from shopstream.functions.filters import is_campaign_event
from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import marketing as jobs
from shopstream.queries import sql
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table

_EVENTS = f"(FROM {sql.with_epoch_times('marketing_events')} WHERE s IS NOT NULL)"


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_events")


def filter_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign events, excluding uninstalls."""
    return timestamps_to_epoch_seconds(
        _read_events(spark, data_dir).filter(is_campaign_event())
    )


FILTER_PROMOTIONS_SQL = (
    f"{sql.select_rows(_EVENTS)} WHERE behavior IS DISTINCT FROM 'UNINSTALL'"
)


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaign events per channel, behavior and one-hour window (five-second slide)."""
    return marketing.counts_by_channel(_read_events(spark, data_dir))


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream campaign events and count them per channel, behavior and one-hour sliding window."""
    return run_job(spark, data_dir, jobs.marketing_by_channel, "marketing_events")


MARKETING_BY_CHANNEL_SQL = MARKETING_BY_CHANNEL_JOB_SQL = f"""
SELECT window_end, channel, behavior, count(*) AS cnt
FROM {_EVENTS}, {sql.windows(3600, 5)} WHERE behavior IS DISTINCT FROM 'UNINSTALL' GROUP BY ALL
"""


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count campaign events across all channels per one-hour window (five-second slide)."""
    return marketing.total_counts(_read_events(spark, data_dir))


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream campaign events and count them across all channels per one-hour sliding window."""
    return run_job(spark, data_dir, jobs.marketing_total, "marketing_events")


MARKETING_TOTAL_SQL = MARKETING_TOTAL_JOB_SQL = f"""
SELECT window_end, 'total' AS channel, 'total' AS behavior, sum(cnt)::BIGINT AS cnt
FROM ({MARKETING_BY_CHANNEL_SQL}) GROUP BY window_end
"""


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices that click, download, install and uninstall, per first-touch channel."""
    return marketing.campaign_funnel(_read_events(spark, data_dir))


MARKETING_FUNNEL_SQL = f"""
WITH journeys AS (
    SELECT first(channel ORDER BY us, seq) FILTER (behavior = 'Click') AS first_channel,
        string_agg(behavior[1], '' ORDER BY us, seq) AS steps
    FROM {_EVENTS}
    WHERE user_id IS NOT NULL AND behavior IN ('Click', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')
    GROUP BY user_id)
SELECT first_channel AS channel, count(*) AS clicked,
    count(*) FILTER (steps LIKE '%C%D%') AS downloaded,
    count(*) FILTER (steps LIKE '%C%D%I%') AS installed,
    count(*) FILTER (steps LIKE '%C%D%I%U%') AS uninstalled
FROM journeys WHERE steps LIKE '%C%' GROUP BY ALL
"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to its device's last click within a one-hour lookback window."""
    return marketing.attribute_installs(_read_events(spark, data_dir))


INSTALL_ATTRIBUTION_SQL = f"""
WITH touches AS (SELECT *, {sql.floor_to("us", 1000)} // 1000 AS ms FROM {_EVENTS})
SELECT i.seq AS install_seq, i.user_id, i.ms AS install_ms,
    c.seq AS click_seq, c.channel AS click_channel, c.ms AS click_ms
FROM (FROM touches WHERE behavior = 'INSTALL') i
LEFT JOIN (FROM touches WHERE behavior = 'Click') c
    ON c.user_id = i.user_id AND c.us BETWEEN i.us - 3600000000 AND i.us
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY c.us DESC, c.seq DESC) = 1
"""
