"""Match payments to receipts using the order and receipt logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from shopstream.analytics import payments
from shopstream.analytics.payments import (
    JOIN_TIMEOUTS,
    RECONCILE_TIMEOUTS,
    MatchTimeouts,
)
from shopstream.functions.time import shift
from shopstream.sinks.tables import UpsertTable
from shopstream.sources.feeds import ORDER, RECEIPT
from shopstream.streaming.revisions import Detector, maintain_detections
from shopstream.streaming.runner import Runner

_PAIR_SCHEMA = (
    "tx_id STRING, pay_seq BIGINT, order_id BIGINT, pay_ts TIMESTAMP, "
    "receipt_seq BIGINT, pay_channel STRING, receipt_ts TIMESTAMP"
)
_PAIR_KEY = ["pay_seq", "receipt_seq"]


def reconcile(
    run: Runner,
    orders: str,
    receipts: str,
    *,
    waits: MatchTimeouts = RECONCILE_TIMEOUTS,
) -> UpsertTable:
    """Maintain ``reconciliation``: matched pairs, unmatched payments and unmatched receipts.

    The table is partitioned by status. An unmatched row is emitted when its timeout expires or the
    input ends. It is retracted if a match arrives afterwards, however late.
    """
    run.pin("reconcile", waits=waits)
    schema = f"status STRING, {_PAIR_SCHEMA}"
    table = run.upsert_table("reconciliation", schema, _PAIR_KEY, label="status")
    ledger = payments.ledger(run.events(orders, ORDER), run.events(receipts, RECEIPT))
    detect = partial(payments.reconcile, waits=waits)
    max_gap_s = max(waits.pay_s, waits.receipt_s)
    timeout_ts = coalesce(
        shift("pay_ts", waits.pay_s), shift("receipt_ts", waits.receipt_s)
    )
    deadline = when(col("status") != "matched", timeout_ts)
    maintain_detections(
        run, "ledger", ledger, Detector(detect, ["tx_id"], max_gap_s, deadline), table
    )
    return table


def join_payments(
    run: Runner,
    orders: str,
    receipts: str,
    *,
    lower_s: float = -JOIN_TIMEOUTS.receipt_s,
    upper_s: float = JOIN_TIMEOUTS.pay_s,
) -> UpsertTable:
    """Interval-join payments to receipts within the given time bounds and write ``pairs``.

    Events are matched no matter how late they arrive.
    """
    run.pin("join_payments", lower_s=lower_s, upper_s=upper_s)
    table = run.upsert_table("pairs", _PAIR_SCHEMA, _PAIR_KEY)
    streams = run.events(orders, ORDER), run.events(receipts, RECEIPT).filter(
        "tx_id != ''"
    )

    def match_pairs(ledger: DataFrame) -> DataFrame:
        return payments.matching_pairs(*payments.split_ledger(ledger), lower_s, upper_s)

    detector = Detector(match_pairs, ["tx_id"], reach_s=max(abs(lower_s), abs(upper_s)))
    maintain_detections(run, "ledger", payments.ledger(*streams), detector, table)
    return table
