"""Login attack detection queries."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import logins
from shopstream.functions.filters import is_failure
from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import logins as jobs
from shopstream.operators import sequences
from shopstream.queries import sql
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table

_ATTEMPTS = f"(FROM {sql.with_epoch_times('logins')} WHERE user_id IS NOT NULL AND s IS NOT NULL)"

# Login attempts from the feed that arrived within the three-second watermark delay.
ON_TIME_ATTEMPTS = f"""(
    FROM {sql.clocked(sql.valid_feed("login"))} WHERE clock IS NULL OR clock - us < 3000000)"""


def _read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "logins")


def _consecutive_failures_sql(attempts: str, length: int) -> str:
    return f"""(
    SELECT user_id, first(seq) OVER run AS first_seq, seq AS last_seq, min(s) OVER run AS first_ts,
        s AS last_ts, us - min(us) OVER run AS took
    FROM {attempts}
    WINDOW run AS (PARTITION BY user_id ORDER BY us, seq ROWS {length - 1} PRECEDING)
    QUALIFY count(*) FILTER (login_state = 'fail') OVER run = {length})"""


def _pairs_sql(attempts: str) -> str:
    return f"""
SELECT user_id, last_seq, first_ts AS first_fail_ts, last_ts AS last_fail_ts,
    2::BIGINT AS fail_count, 'login fail in 2 seconds' AS message
FROM {_consecutive_failures_sql(attempts, 2)} WHERE took <= 2000000"""


def _streaks_sql(attempts: str) -> str:
    return f"""
SELECT user_id, last_seq, first_ts AS first_fail_ts, last_ts AS last_fail_ts,
    3::BIGINT AS fail_count, 'login fail 3 times' AS message
FROM {_consecutive_failures_sql(attempts, 3)} WHERE took < 5000000"""


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two consecutive failed logins within two seconds in the archive."""
    return timestamps_to_epoch_seconds(logins.fail_pairs(_read_logins(spark, data_dir)))


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed lines and detect two consecutive failed logins."""
    return run_job(spark, data_dir, jobs.login_fail_pairs, "feed_lines")


LOGIN_FAIL_PAIRS_SQL = _pairs_sql(_ATTEMPTS)
LOGIN_FAIL_PAIRS_JOB_SQL = _pairs_sql(sql.valid_feed("login"))


def login_fail_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins within five seconds in the archive."""
    return timestamps_to_epoch_seconds(
        logins.fail_streaks(_read_logins(spark, data_dir))
    )


def login_fail_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins in the stream, dropping events 3+ seconds late."""
    return run_job(spark, data_dir, jobs.login_fail_streaks, "feed_lines")


LOGIN_FAIL_STREAKS_SQL = _streaks_sql(_ATTEMPTS)
LOGIN_FAIL_STREAKS_JOB_SQL = _streaks_sql(ON_TIME_ATTEMPTS)


def strict_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect three consecutive failed logins within three seconds via ``match_strict_sequence``."""
    attempts = _read_logins(spark, data_dir)
    steps = [is_failure()] * 3
    return timestamps_to_epoch_seconds(
        sequences.match_strict_sequence(attempts, ["user_id"], steps, within_s=3)
    )


STRICT_SEQUENCE_SQL = f"""
SELECT * EXCLUDE (took) FROM {_consecutive_failures_sql(_ATTEMPTS, 3)} WHERE took < 3000000
"""


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two-second intervals with at least two failed logins and no canceling event."""
    return timestamps_to_epoch_seconds(
        logins.fail_bursts(_read_logins(spark, data_dir))
    )


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of failed logins in the stream, dropping events 3+ seconds late."""
    return run_job(spark, data_dir, jobs.login_fail_bursts, "feed_lines")


def login_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins that immediately follow consecutive failures."""
    return timestamps_to_epoch_seconds(
        logins.detect_account_takeovers(_read_logins(spark, data_dir))
    )


LOGIN_TAKEOVER_ALERTS_SQL = f"""
WITH attempts AS (
    SELECT *, count(*) FILTER (login_state IS DISTINCT FROM 'fail') OVER (
        PARTITION BY user_id ORDER BY us, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS run
    FROM {_ATTEMPTS}),
runs AS (
    SELECT user_id, run, count(*) AS fail_count, min(s) AS first_fail_ts, max(s) AS last_fail_ts,
        max(us) AS last_us
    FROM attempts WHERE login_state = 'fail' GROUP BY ALL)
SELECT seq AS success_seq, user_id, ip, s AS success_ts, fail_count, first_fail_ts, last_fail_ts
FROM attempts JOIN runs USING (user_id, run)
WHERE login_state = 'success' AND fail_count >= 3 AND us - last_us <= 60000000
"""


def login_ip_spray(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IPs with failed logins on five or more accounts in a one-hour sliding window."""
    return logins.detect_password_spraying(_read_logins(spark, data_dir))


LOGIN_IP_SPRAY_SQL = f"""
SELECT window_end, ip, count(*) AS attempts, count(*) FILTER (login_state = 'fail') AS failures,
    count(DISTINCT user_id) FILTER (login_state = 'fail') AS failed_users
FROM {_ATTEMPTS}, {sql.windows(3600, 300)} WHERE ip <> '' GROUP BY ALL HAVING failed_users >= 5
"""


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack rings linked by failed logins from shared IPs."""
    return logins.find_attack_rings(_read_logins(spark, data_dir))
