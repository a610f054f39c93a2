"""Account attack detection based on login attempts.

Each user's attempts are ordered by ``ts``, then ``seq``. Any state other than ``fail``, including
null, ends a failure streak.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shopstream.functions.filters import is_failure, all_not_null
from shopstream.functions.time import HOUR, MINUTE, micros, shift
from shopstream.operators.graphs import connected_components
from shopstream.operators.sequences import match_strict_sequence
from shopstream.operators.spans import MIN_TIME, compute_spans
from shopstream.operators.windows import SlidingWindows, sliding_count_distinct
from shopstream.plans.lineage import materialize
from shopstream.plans.skew import LookupTable
from shopstream.plans.timeline import Timeline, max_aggregate, total

# Alert on two failures within two seconds, or three within five seconds. Login events may arrive
# up to three seconds out of order.
PAIR_GAP_S = 2
BURST_SIZE = 2
STREAK_LENGTH = 3
STREAK_WITHIN_S = 5
LOGIN_DELAY_S = 3

SPRAY_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)


def fail_pairs(logins: DataFrame, gap_s: float = PAIR_GAP_S) -> DataFrame:
    """Return an alert for each pair of consecutive failures at most ``gap_s`` apart."""
    pairs = match_strict_sequence(
        logins, ["user_id"], [is_failure()] * 2, gap_s, inclusive=True
    )
    return _build_alerts(pairs, lit(2), lit(f"login fail in {gap_s:g} seconds"))


def fail_streaks(
    logins: DataFrame, length: int = STREAK_LENGTH, within_s: float = STREAK_WITHIN_S
) -> DataFrame:
    """Return an alert whenever ``length`` consecutive failures occur in less than ``within_s``."""
    streaks = match_strict_sequence(
        logins, ["user_id"], [is_failure()] * length, within_s
    )
    return _build_alerts(streaks, lit(length), lit(f"login fail {length} times"))


def fail_bursts(
    logins: DataFrame, span_s: float = PAIR_GAP_S, min_fails: int = BURST_SIZE
) -> DataFrame:
    """Return an alert for each span of ``span_s`` seconds with at least ``min_fails`` failures.

    Spans start at a failure and do not overlap. Any non-failure attempt within a span cancels it.
    """
    return burst_alerts(failure_spans(logins, span_s), span_s, min_fails)


def failure_spans(logins: DataFrame, span_s: float = PAIR_GAP_S) -> DataFrame:
    """Group all attempts into spans, with times in microseconds. Only failures keep a span open."""
    event_time = unix_micros("ts")
    deadline = when(is_failure(), event_time + micros(span_s)).otherwise(MIN_TIME)
    span_columns = {"kind": is_failure(), "clock": event_time, "deadline": deadline}
    attempts = logins.filter(all_not_null("user_id", "ts")).withColumns(span_columns)
    return compute_spans(attempts, "user_id", longest_wait=micros(span_s))


def burst_alerts(spans: DataFrame, span_s: float, min_fails: int) -> DataFrame:
    """Return alerts for uncancelled ``failure_spans`` with at least ``min_fails`` failures."""
    bursts = (
        spans.filter(col("kind") & ~col("closed") & (col("size") >= min_fails))
        .withColumn("first_ts", timestamp_micros("clock"))
        .withColumn("last_ts", timestamp_micros("last_clock"))
    )
    message = format_string(f"login fail in {span_s:g}s for %s times", "size")
    return _build_alerts(bursts, col("size"), message)


def detect_account_takeovers(
    logins: DataFrame, min_fails: int = 3, within_s: float = MINUTE
) -> DataFrame:
    """Find successful logins at most ``within_s`` after ``min_fails`` or more failures in a row."""
    is_streak_start = is_failure() & ~col("previous.failed").eqNullSafe(True)
    attempts = (
        Timeline.of(logins.filter(all_not_null("user_id", "ts")), ["user_id"])
        .preceding(fails=total(is_failure()))
        .lag(struct(is_failure().alias("failed"), "ts"), "previous")
        .preceding(run=max_aggregate(when(is_streak_start, struct("fails", "ts"))))
        .rows.withColumn("fail_count", col("fails") - col("run.fails"))
    )
    return attempts.filter(
        (col("login_state") == "success")
        & col("previous.failed")
        & (col("fail_count") >= min_fails)
        & (col("ts") <= shift("previous.ts", within_s))
    ).select(
        col("seq").alias("success_seq"),
        "user_id",
        "ip",
        col("ts").alias("success_ts"),
        "fail_count",
        col("run.ts").alias("first_fail_ts"),
        col("previous.ts").alias("last_fail_ts"),
    )


def detect_password_spraying(
    logins: DataFrame, windows: SlidingWindows = SPRAY_WINDOWS, min_users: int = 5
) -> DataFrame:
    """Find windows in which an IP had failed logins on at least ``min_users`` distinct accounts."""
    failed_user = when(is_failure(), col("user_id"))
    totals = sliding_count_distinct(
        _filter_known_user_and_ip(logins), ["ip"], windows, failed_user
    )
    return totals.filter(col("members") >= min_users).withColumnsRenamed(
        {"cnt": "attempts", "member_cnt": "failures", "members": "failed_users"}
    )


def find_attack_rings(logins: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by failed logins from a shared IP.

    Return each account with its ring's id (the smallest user id), account count and IP count.
    """
    failed_logins = _filter_known_user_and_ip(logins).filter(is_failure())
    user_ips = materialize(failed_logins.select("user_id", "ip").distinct())
    # Link each IP's users to one anchor user to connect them without generating all pairs.
    anchors = LookupTable(
        user_ips.groupBy("ip").agg(F.min("user_id").alias("anchor")), ["ip"]
    )
    edges = anchors.join(user_ips)
    components = connected_components(edges.select("user_id", "anchor").toDF("a", "b"))

    # Count each IP only for its anchor user to avoid double counting.
    anchored_ip_count = count_if(col("user_id") == col("anchor")).alias("ips")
    users = edges.groupBy("user_id").agg(anchored_ip_count)
    members = materialize(
        users.join(
            components.withColumnRenamed("node", "user_id"), "user_id", "left"
        ).withColumn("component", coalesce("component", "user_id"))
    )
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_users"),
        F.sum("ips").alias("ring_ips"),
    )
    labeled = LookupTable(rings, ["component"]).join(members)
    return labeled.select("user_id", "ring_id", "ring_users", "ring_ips")


def _filter_known_user_and_ip(logins: DataFrame) -> DataFrame:
    return logins.filter(all_not_null("user_id") & (col("ip") != ""))


def _build_alerts(matches: DataFrame, fail_count: Column, message: Column) -> DataFrame:
    return matches.select(
        "user_id",
        "last_seq",
        col("first_ts").alias("first_fail_ts"),
        col("last_ts").alias("last_fail_ts"),
        fail_count.cast("long").alias("fail_count"),
        message.alias("message"),
    )
