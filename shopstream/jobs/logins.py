"""Streaming jobs that raise failed-login alerts from login logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_micros

from shopstream.analytics import logins
from shopstream.analytics.logins import (
    BURST_SIZE,
    LOGIN_DELAY_S,
    PAIR_GAP_S,
    STREAK_LENGTH,
    STREAK_WITHIN_S,
)
from shopstream.functions.time import micros, shift
from shopstream.operators.changes import initial_changelog, compute_changelog
from shopstream.operators.lateness import is_behind_watermark
from shopstream.plans.lineage import materialize
from shopstream.plans.skew import LookupTable
from shopstream.sinks.tables import UpsertTable
from shopstream.sources.feeds import LOGIN
from shopstream.streaming.clock import OrderedBatch, process_feed_in_order
from shopstream.streaming.deadlines import DeadlineBuffer
from shopstream.streaming.revisions import Detector, maintain_detections
from shopstream.streaming.runner import Runner

_ATTEMPT_SCHEMA = "seq BIGINT, user_id BIGINT, login_state STRING, ts TIMESTAMP"


def login_fail_pairs(
    run: Runner, source: str, *, gap_s: float = PAIR_GAP_S
) -> UpsertTable:
    """Maintain ``alerts`` for two consecutive failures at most ``gap_s`` seconds apart.

    Attempts are ordered by event time, so a late one can raise an alert, or retract one by falling
    between its two failures.
    """
    run.pin("login_fail_pairs", gap_s=gap_s)
    alerts = _alerts_table(run)
    attempts = run.events(source, LOGIN).drop("ip")
    detector = Detector(partial(logins.fail_pairs, gap_s=gap_s), ["user_id"], gap_s)
    maintain_detections(run, "attempts", attempts, detector, alerts)
    return alerts


def login_fail_streaks(
    run: Runner,
    source: str,
    *,
    length: int = STREAK_LENGTH,
    within_s: float = STREAK_WITHIN_S,
    delay_s: float = LOGIN_DELAY_S,
) -> UpsertTable:
    """Maintain ``alerts`` for ``length`` consecutive failures within ``within_s`` seconds.

    Events may be out of order by less than the watermark delay ``delay_s``; later arrivals are
    dropped. Only the last few seconds of attempts are therefore kept in state between steps.
    """
    run.pin("login_fail_streaks", length=length, within_s=within_s, delay_s=delay_s)
    alerts = _alerts_table(run)
    state = run.carry_over("unsettled", _ATTEMPT_SCHEMA)
    detect = partial(logins.fail_streaks, length=length, within_s=within_s)

    def update_alerts(batch: OrderedBatch, step_id: int) -> None:
        previous = state.read_batch(step_id - 1)
        attempts = _append_on_time_attempts(previous, batch, delay_s)
        # Future attempts can only extend or break streaks that start after this cutoff.
        cutoff = lit(batch.clock_after) - micros(delay_s + within_s)
        state.append(attempts.filter(unix_micros("ts") >= cutoff), step_id)
        streaks = detect(attempts)
        alerts.apply(
            (
                compute_changelog(detect(previous), streaks)
                if step_id
                else initial_changelog(streaks)
            ),
            step_id,
        )

    process_feed_in_order(run, "alerts", source, LOGIN, update_alerts)
    return alerts


def login_fail_bursts(
    run: Runner,
    source: str,
    *,
    span_s: float = PAIR_GAP_S,
    min_fails: int = BURST_SIZE,
    delay_s: float = LOGIN_DELAY_S,
) -> UpsertTable:
    """Maintain ``alerts`` for spans with at least ``min_fails`` failures and no other attempts.

    Each span starts at a failure. Events may be out of order by less than the watermark delay
    ``delay_s``; later arrivals are dropped. Only the last few seconds of attempts are therefore
    kept in state between steps.
    """
    run.pin("login_fail_bursts", span_s=span_s, min_fails=min_fails, delay_s=delay_s)
    alerts = _alerts_table(run)
    state = run.carry_over("unsettled", _ATTEMPT_SCHEMA)
    deadline_buffer = DeadlineBuffer(
        run, "alerts", alerts, shift("first_fail_ts", span_s + delay_s)
    )

    def update_alerts(batch: OrderedBatch, step_id: int) -> None:
        previous = state.read_batch(step_id - 1)
        attempts = _append_on_time_attempts(previous, batch, delay_s)
        spans = materialize(logins.failure_spans(attempts, span_s))

        watermark = lit(batch.clock_after) - micros(delay_s)
        pending_spans = spans.filter(greatest("clock", "deadline") > watermark).groupBy(
            "user_id"
        )
        starts = LookupTable(
            pending_spans.agg(F.min(struct("clock", "seq")).alias("start")), ["user_id"]
        )
        position = struct(unix_micros("ts").alias("clock"), "seq")
        state.append(starts.join(attempts).filter(position >= col("start")), step_id)

        bursts = logins.burst_alerts(spans, span_s, min_fails)
        if step_id == 0:
            changes = initial_changelog(bursts)
        else:
            changes = compute_changelog(
                logins.fail_bursts(previous, span_s, min_fails), bursts
            )
        deadline_buffer.apply(changes, batch.rows, step_id)

    process_feed_in_order(run, "alerts", source, LOGIN, update_alerts)
    return alerts


def _append_on_time_attempts(
    previous: DataFrame, batch: OrderedBatch, delay_s: float
) -> DataFrame:
    return materialize(
        previous.union(
            batch.clocked()
            .filter(~is_behind_watermark(delay_s))
            .select(previous.columns)
        )
    )


def _alerts_table(run: Runner) -> UpsertTable:
    return run.upsert_table(
        "alerts",
        "user_id BIGINT, last_seq BIGINT, first_fail_ts TIMESTAMP, last_fail_ts TIMESTAMP, "
        "fail_count BIGINT, message STRING",
        key=["last_seq"],
    )
