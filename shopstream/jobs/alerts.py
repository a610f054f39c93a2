"""Run the click, login and order detectors and write to a single alert table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopstream.analytics.ads import DAILY_CAP, ClickCap
from shopstream.analytics.logins import PAIR_GAP_S, fail_pairs
from shopstream.analytics.orders import (
    PAY_TIMEOUT_S,
    create_outcomes,
    filter_creates_and_pays,
)
from shopstream.jobs.ads import EarliestClicks
from shopstream.sinks.tables import LabeledTable
from shopstream.sources.archive import SCHEMAS
from shopstream.streaming.revisions import Detector, maintain_detections
from shopstream.streaming.runner import Runner

_ALERT_COLUMNS = ["source_seq", "subject_id", "alert_ts"]
_SCHEMA = "source_seq BIGINT, subject_id BIGINT, alert_ts TIMESTAMP"


def labeled_alerts(
    run: Runner,
    clicks: str,
    logins: str,
    orders: str,
    *,
    cap: ClickCap = DAILY_CAP,
    gap_s: float = PAIR_GAP_S,
    timeout_s: int = PAY_TIMEOUT_S,
) -> LabeledTable:
    """Maintain ``alerts`` for click fraud, failed logins and order timeouts.

    Reads three typed event streams. Each alert holds the triggering event's sequence number, the
    user or order ID, and a timestamp.
    """
    run.pin("labeled_alerts", cap=cap, gap_s=gap_s, timeout_s=timeout_s)
    table = LabeledTable(run.spark, f"{run.output}/alerts")
    click_state = EarliestClicks(run, cap)
    blacklist, login_fail, order_timeout = (
        table.create(label, _SCHEMA, key=["source_seq"])
        for label in ("blacklist", "login_fail", "order_timeout")
    )

    def write_click_alerts(batch: DataFrame, batch_id: int) -> None:
        warned = click_state.add(batch, batch_id).filter("status = 'warned'")
        alerts = warned.select("is_add", "seq", "user_id", "ts").toDF(
            "is_add", *_ALERT_COLUMNS
        )
        blacklist.apply(alerts, batch_id)

    def detect_failures(attempts: DataFrame) -> DataFrame:
        pairs = fail_pairs(attempts, gap_s)
        return pairs.select("last_seq", "user_id", "last_fail_ts").toDF(*_ALERT_COLUMNS)

    def detect_timeouts(events: DataFrame) -> DataFrame:
        unpaid = create_outcomes(events, timeout_s).filter("status = 'timeout'")
        return unpaid.select("create_seq", "order_id", "timeout_ts").toDF(
            *_ALERT_COLUMNS
        )

    run.each_batch(
        "clicks", run.stream(clicks, SCHEMAS["ad_clicks"]), write_click_alerts
    )
    attempts = run.stream(logins, SCHEMAS["logins"]).drop("ip")
    maintain_detections(
        run,
        "attempts",
        attempts,
        Detector(detect_failures, ["user_id"], gap_s),
        login_fail,
    )
    events = filter_creates_and_pays(run.stream(orders, SCHEMAS["order_events"])).drop(
        "tx_id"
    )
    timeout_detector = Detector(
        detect_timeouts, ["order_id"], timeout_s, due=col("alert_ts")
    )
    maintain_detections(run, "order_events", events, timeout_detector, order_timeout)
    return table
