"""Reconciliation of the shop's payments with the provider's receipts.

Most functions take a *ledger*, the union of payments and receipts. A *gap* is the receipt timestamp
minus the payment timestamp. Unmatched rows are detected from the nearest preceding and following
counterparts, without enumerating pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shopstream.analytics import orders
from shopstream.functions.filters import is_payment, all_not_null
from shopstream.functions.time import date_at, micros, shift, whole_seconds_between
from shopstream.operators.joins import interval_join
from shopstream.plans.lineage import materialize
from shopstream.plans.skew import LookupTable
from shopstream.plans.timeline import Timeline, max_aggregate, least


@dataclass(frozen=True)
class MatchTimeouts:
    """Inclusive timeouts, in seconds, for a payment to match a later receipt and vice versa."""

    pay_s: float
    receipt_s: float

    def __post_init__(self) -> None:
        if self.pay_s < 0 or self.receipt_s < 0:
            raise ValueError(f"waits must not be negative, got {self}")

    def of(self, is_receipt: Column) -> Column:
        """Return the receipt or payment timeout for a row, in microseconds."""
        return when(is_receipt, micros(self.receipt_s)).otherwise(micros(self.pay_s))


# Reconciliation accepts gaps from -5 to 3 seconds; the interval join accepts -3 to 5.
RECONCILE_TIMEOUTS = MatchTimeouts(pay_s=3, receipt_s=5)
JOIN_TIMEOUTS = MatchTimeouts(pay_s=5, receipt_s=3)

_PAIR_COLUMNS = [
    "tx_id",
    "pay_seq",
    "order_id",
    "pay_ts",
    "receipt_seq",
    "pay_channel",
    "receipt_ts",
]
_LEDGER_ORDER = ["ts", "is_receipt", "seq"]


def ledger(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and receipts (batch or streaming), adding an ``is_receipt`` flag."""
    common_cols = ["tx_id", "seq", "ts"]
    payments = order_events.filter(is_payment()).select(*common_cols, "order_id")
    return payments.withColumn("is_receipt", lit(False)).unionByName(
        receipts.select(*common_cols, "pay_channel").withColumn(
            "is_receipt", lit(True)
        ),
        allowMissingColumns=True,
    )


def split_ledger(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ledger into payments and receipts."""
    return entries.filter(~col("is_receipt")), entries.filter("is_receipt")


def select_payments(order_events: DataFrame) -> DataFrame:
    """Select payments, renaming columns to the matched-pair schema."""
    columns = [
        col("seq").alias("pay_seq"),
        "tx_id",
        "order_id",
        col("ts").alias("pay_ts"),
    ]
    return order_events.filter(is_payment()).select(*columns)


def select_receipts(receipts: DataFrame) -> DataFrame:
    """Select receipts, renaming columns to the matched-pair schema."""
    seq = col("seq").alias("receipt_seq")
    ts = col("ts").alias("receipt_ts")
    return receipts.select(seq, "tx_id", "pay_channel", ts)


def matching_pairs(
    order_events: DataFrame,
    receipts: DataFrame,
    lower_s: float = -JOIN_TIMEOUTS.receipt_s,
    upper_s: float = JOIN_TIMEOUTS.pay_s,
) -> DataFrame:
    """Interval-join payments and receipts on ``tx_id``, keeping every pair within the bounds."""
    sides = select_payments(order_events), select_receipts(receipts)
    pairs = interval_join(*sides, ["tx_id"], ("pay_ts", "receipt_ts"), lower_s, upper_s)
    return pairs.select(_PAIR_COLUMNS)


def reconcile(
    entries: DataFrame, waits: MatchTimeouts = RECONCILE_TIMEOUTS
) -> DataFrame:
    """Reconcile a ledger into ``matched``, ``unmatched_pay`` and ``unmatched_receipt`` rows."""
    pairs = matching_pairs(*split_ledger(entries), -waits.receipt_s, waits.pay_s)
    unmatched = _with_counterpart_gaps(entries).filter(~_has_match(waits))
    return pairs.select(lit("matched").alias("status"), "*").unionByName(
        unmatched.select(_match_result_columns(struct(*entries.columns)))
    )


def match_one_to_one(
    entries: DataFrame, waits: MatchTimeouts = RECONCILE_TIMEOUTS
) -> DataFrame:
    """Like ``reconcile``, but match only adjacent rows and use each row once.

    In a run of rows that can each match their predecessor, pairs are formed greedily from the
    start, so the rows at odd offsets from the start complete a pair.
    """
    row = struct(*_LEDGER_ORDER, "order_id", "pay_channel")

    def can_pair(earlier: Column, later: Column) -> Column:
        elapsed_us = unix_micros(later["ts"]) - unix_micros(earlier["ts"])
        within_timeout = elapsed_us <= waits.of(earlier["is_receipt"])
        return (
            within_timeout & (earlier["is_receipt"] != later["is_receipt"])
        ).eqNullSafe(True)

    continues_run = can_pair(col("previous"), row)
    completes_pair = continues_run & ((col("place") - col("stretch_start")) % 2 == 1)
    valid_entries = entries.filter(all_not_null("ts") & (col("tx_id") != ""))
    return (
        Timeline.of(valid_entries, ["tx_id"], _LEDGER_ORDER)
        .numbered("place")
        .lag(row, "previous")
        .preceding(stretch_start=max_aggregate(when(~continues_run, col("place"))))
        .lead(row, "next")
        .rows.filter(completes_pair | ~can_pair(row, col("next")))
        .select(_match_result_columns(row, when(completes_pair, col("previous"))))
    )


def unmatched_pays(
    entries: DataFrame, waits: MatchTimeouts = RECONCILE_TIMEOUTS
) -> DataFrame:
    """Return payments unmatched within the timeouts, with the nearest receipt's timestamp."""
    unmatched = _leads(entries, waits).filter(~col("is_receipt"))
    payment_cols = ["seq AS pay_seq", "tx_id", "order_id", "ts AS pay_ts"]
    return unmatched.selectExpr(*payment_cols, "nearest AS nearest_receipt_ts")


def unmatched_receipts(
    entries: DataFrame, waits: MatchTimeouts = RECONCILE_TIMEOUTS
) -> DataFrame:
    """Return receipts unmatched within the timeouts, with the nearest payment's timestamp."""
    unmatched = _leads(entries, waits).filter("is_receipt")
    receipt_cols = ["seq AS receipt_seq", "tx_id", "pay_channel", "ts AS receipt_ts"]
    return unmatched.selectExpr(*receipt_cols, "nearest AS nearest_pay_ts")


def channel_summary(entries: DataFrame) -> DataFrame:
    """Count receipts per UTC day and channel by outcome under each of the two matching rules."""
    is_reconciled = _has_match(RECONCILE_TIMEOUTS)
    is_joined = _has_match(JOIN_TIMEOUTS)
    has_payment = coalesce("since_other", "until_other").isNotNull()
    return (
        _with_counterpart_gaps(entries.filter(all_not_null("ts")))
        .filter("is_receipt")
        .groupBy(date_at("ts").alias("receipt_date"), "pay_channel")
        .agg(
            count("*").alias("receipt_count"),
            count_if(is_reconciled).alias("reconciled"),
            count_if(is_joined).alias("joined"),
            count_if(has_payment & ~is_reconciled & ~is_joined).alias("off_time"),
            count_if(~has_payment).alias("no_payment"),
        )
    )


def delay_quantiles(
    entries: DataFrame,
    percents: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute per-channel quantiles of the gap from a transaction's first payment to each receipt.

    Gaps are in whole seconds. The relative rank error is at most ``1 / accuracy``.
    """
    timestamped = entries.filter(all_not_null("ts"))
    first_pay_ts = least(when(~col("is_receipt"), col("ts")))
    enriched = (
        Timeline.of(timestamped, ["tx_id"], _LEDGER_ORDER)
        .overall(pay_ts=first_pay_ts)
        .rows
    )
    gap = whole_seconds_between("pay_ts", "ts")
    quantiles = percentile_approx(
        gap, [percent / 100 for percent in percents], accuracy
    )
    channel_stats = (
        enriched.filter(col("is_receipt") & all_not_null("pay_ts"))
        .groupBy("pay_channel")
        .agg(quantiles.alias("gap_s"), count("*").alias("receipt_count"))
        .withColumn("pct", lit(list(percents)).cast("array<long>"))
    )
    return channel_stats.select(
        "pay_channel", inline(arrays_zip("pct", "gap_s")), "receipt_count"
    )


def settlement(
    order_events: DataFrame,
    receipts: DataFrame,
    waits: MatchTimeouts = RECONCILE_TIMEOUTS,
    timeout_s: int = orders.PAY_TIMEOUT_S,
) -> DataFrame:
    """Return each order's status, with the settlement outcome and channel of its first payment."""
    first_pay = F.min(when(orders.is_pay(), struct("ts", "seq", "tx_id")))
    order_times = orders.aggregate_order_times(
        order_events, first_pay["tx_id"].alias("tx_id")
    )
    # Position each order in its transaction's timeline at the start of its receipt match window.
    order_probes = materialize(order_times).withColumns(
        {
            "ts": shift("pay_ts", -waits.receipt_s),
            "seq": col("order_id"),
            "is_receipt": lit(False),
            # Salt orders that have no transaction so they don't form a single hot key.
            "apart": when(~is_payment().eqNullSafe(True), col("order_id")),
        }
    )
    valid_receipts = receipts.filter(col("tx_id") != "").withColumn(
        "is_receipt", lit(True)
    )
    receipt = when(col("is_receipt"), struct("ts", "seq", "pay_channel"))
    combined = order_probes.unionByName(valid_receipts, allowMissingColumns=True)
    timeline = (
        Timeline.of(combined, ["tx_id", "apart"], _LEDGER_ORDER)
        .following(next_receipt=least(receipt))
        .overall(has_receipts=max_aggregate(col("is_receipt")))
    )
    is_confirmed = col("next_receipt.ts") <= shift("pay_ts", waits.pay_s)
    outcome = (
        when(col("pay_ts").isNull(), "not_paid")
        .when(~col("has_receipts"), "no_receipt")
        .when(is_confirmed, "confirmed")
        .otherwise("receipt_off_time")
    )
    return timeline.rows.filter(~col("is_receipt")).select(
        "order_id",
        orders.status(timeout_s).alias("status"),
        "tx_id",
        outcome.alias("settlement"),
        when(is_confirmed, col("next_receipt.pay_channel")).alias("pay_channel"),
    )


def find_double_charges(order_events: DataFrame) -> DataFrame:
    """Find orders paid by multiple transactions and transactions linked to multiple orders."""
    payments = order_events.filter(
        orders.is_pay() & is_payment() & all_not_null("order_id")
    )
    pairs = materialize(
        payments.groupBy("order_id", "tx_id").agg(F.min("ts").alias("first_pay_ts"))
    )
    count_cols = {"order_tx_count": "order_id", "tx_order_count": "tx_id"}
    flagged = pairs
    for name, key in count_cols.items():
        duplicates = (
            pairs.groupBy(key).agg(count("*").alias(name)).filter(col(name) > 1)
        )
        flagged = LookupTable(duplicates, [key]).join(flagged, "left")
    return (
        flagged.dropna("all", subset=list(count_cols))
        .fillna(1)
        .select(*pairs.columns, *count_cols)
    )


def _with_counterpart_gaps(entries: DataFrame) -> DataFrame:
    """Add the time to each row's previous and next counterpart in the same transaction.

    The new columns, ``since_other`` and ``until_other``, are in microseconds.
    """
    ts_us = unix_micros("ts")
    is_receipt = col("is_receipt")
    pay_us = when(~is_receipt, ts_us)
    receipt_us = when(is_receipt, ts_us)
    timeline = (
        Timeline.of(entries, ["tx_id"], _LEDGER_ORDER)
        .preceding(
            last_pay=max_aggregate(pay_us), last_receipt=max_aggregate(receipt_us)
        )
        .following(next_pay=least(pay_us), next_receipt=least(receipt_us))
    )

    def counterpart_us(prefix: str) -> Column:
        return when(is_receipt, col(f"{prefix}_pay")).otherwise(
            col(f"{prefix}_receipt")
        )

    gaps = {
        "since_other": ts_us - counterpart_us("last"),
        "until_other": counterpart_us("next") - ts_us,
    }
    return timeline.rows.withColumns(gaps)


def _has_match(waits: MatchTimeouts) -> Column:
    is_receipt = col("is_receipt")
    matches_previous = col("since_other") <= waits.of(~is_receipt)
    return (matches_previous | (col("until_other") <= waits.of(is_receipt))).eqNullSafe(
        True
    )


def _leads(entries: DataFrame, waits: MatchTimeouts) -> DataFrame:
    """Return unmatched rows with the ``nearest`` counterpart timestamp, the earlier on a tie."""
    since = col("since_other")
    until = col("until_other")
    offset = when(until.isNull() | (since <= until), -since).otherwise(until)
    nearest = timestamp_micros(unix_micros("ts") + offset)
    return (
        _with_counterpart_gaps(entries)
        .filter(~_has_match(waits))
        .withColumn("nearest", nearest)
    )


def _match_result_columns(*rows: Column) -> list[Column]:
    """Build the status and matched-pair columns from up to two ledger rows, given as structs."""
    payment = coalesce(*[when(~row["is_receipt"], row) for row in rows])
    receipt = coalesce(*[when(row["is_receipt"], row) for row in rows])
    status = when(payment.isNull(), "unmatched_receipt").when(
        receipt.isNull(), "unmatched_pay"
    )
    values = [
        col("tx_id"),
        *(payment[name] for name in ("seq", "order_id", "ts")),
        *(receipt[name] for name in ("seq", "pay_channel", "ts")),
    ]
    aliased_cols = [value.alias(name) for value, name in zip(values, _PAIR_COLUMNS)]
    return [status.otherwise("matched").alias("status"), *aliased_cols]
