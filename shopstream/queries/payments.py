"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics import payments
from shopstream.functions.filters import is_payment
from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import payments as jobs
from shopstream.queries import sql
from shopstream.queries.orders import ORDER_EVENTS, ORDER_STATUS_SQL
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table


def _read_orders_and_receipts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "order_events"), read_table(
        spark, data_dir, "receipts"
    )


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.ledger(*_read_orders_and_receipts(spark, data_dir))


def _payment_ctes_sql(order_events: str, receipts: str) -> str:
    """Build a WITH clause that defines payments as ``p`` and receipts as ``r``."""
    return f"WITH p AS (FROM {order_events} WHERE tx_id <> ''), r AS {receipts}"


_ARCHIVE_CTES = _payment_ctes_sql(
    sql.with_epoch_times("order_events"), sql.with_epoch_times("receipts")
)
_FEED_CTES = _payment_ctes_sql(sql.valid_feed("order"), sql.valid_feed("receipt"))
_RECONCILE_CONDITION = (
    "p.tx_id = r.tx_id AND r.us BETWEEN p.us - 5000000 AND p.us + 3000000"
)
_JOIN_CONDITION = "p.tx_id = r.tx_id AND r.us BETWEEN p.us - 3000000 AND p.us + 5000000"
_PAIR_COLUMNS = """coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, order_id, p.s AS pay_ts,
    r.seq AS receipt_seq, pay_channel, r.s AS receipt_ts"""


def filter_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter order events to payments, i.e. events with a transaction ID."""
    return timestamps_to_epoch_seconds(
        read_table(spark, data_dir, "order_events").filter(is_payment())
    )


FILTER_PAYMENTS_SQL = f"{_ARCHIVE_CTES} {sql.select_rows('p')}"


def tx_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived payment to its receipts from 3 seconds before to 5 seconds after it."""
    return timestamps_to_epoch_seconds(
        payments.matching_pairs(*_read_orders_and_receipts(spark, data_dir))
    )


def tx_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming interval join of payments and receipts on the raw feed lines."""
    return run_job(spark, data_dir, jobs.join_payments, "feed_lines", "feed_lines")


TX_INTERVAL_JOIN_SQL = (
    f"{_ARCHIVE_CTES} SELECT {_PAIR_COLUMNS} FROM p JOIN r ON {_JOIN_CONDITION}"
)
TX_INTERVAL_JOIN_JOB_SQL = (
    f"{_FEED_CTES} SELECT {_PAIR_COLUMNS} FROM p JOIN r ON {_JOIN_CONDITION}"
)


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs, unmatched payments and unmatched receipts from the archive."""
    return timestamps_to_epoch_seconds(
        payments.reconcile(_build_ledger(spark, data_dir))
    )


def tx_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming reconciliation on the raw feed lines, keeping both sides' unmatched rows."""
    return run_job(spark, data_dir, jobs.reconcile, "feed_lines", "feed_lines")


_RECONCILIATION = f"""
SELECT CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt'
    ELSE 'matched' END AS status, {_PAIR_COLUMNS}
FROM p FULL JOIN r ON {_RECONCILE_CONDITION}
"""
TX_RECONCILE_SQL = _ARCHIVE_CTES + _RECONCILIATION
TX_RECONCILE_JOB_SQL = _FEED_CTES + _RECONCILIATION


def tx_unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with no receipt in the match window, with the nearest receipt's time."""
    return timestamps_to_epoch_seconds(
        payments.unmatched_pays(_build_ledger(spark, data_dir))
    )


TX_UNMATCHED_PAYS_SQL = f"""{_ARCHIVE_CTES}
SELECT seq AS pay_seq, tx_id, order_id, s AS pay_ts, (
    SELECT first(r.s ORDER BY abs(r.us - p.us), r.us) FROM r
    WHERE r.tx_id = p.tx_id AND r.us - p.us IS NOT NULL) AS nearest_receipt_ts
FROM p WHERE NOT EXISTS (FROM r WHERE {_RECONCILE_CONDITION})
"""


def tx_unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts with no payment in the match window, with the nearest payment's time."""
    return timestamps_to_epoch_seconds(
        payments.unmatched_receipts(_build_ledger(spark, data_dir))
    )


TX_UNMATCHED_RECEIPTS_SQL = f"""{_ARCHIVE_CTES}
SELECT seq AS receipt_seq, tx_id, pay_channel, s AS receipt_ts, (
    SELECT first(p.s ORDER BY abs(r.us - p.us), p.us) FROM p
    WHERE r.tx_id = p.tx_id AND r.us - p.us IS NOT NULL) AS nearest_pay_ts
FROM r WHERE NOT EXISTS (FROM p WHERE {_RECONCILE_CONDITION})
"""


def tx_match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with receipts, matching each record at most once."""
    matches_df = payments.match_one_to_one(_build_ledger(spark, data_dir))
    return timestamps_to_epoch_seconds(matches_df.drop("pay_channel"))


def tx_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts per day and channel, comparing the two matching rules."""
    return payments.channel_summary(_build_ledger(spark, data_dir))


TX_CHANNEL_DAILY_SQL = f"""{_ARCHIVE_CTES},
judged AS (
    SELECT {sql.utc_date("s")} AS receipt_date, pay_channel,
        EXISTS (FROM p WHERE {_RECONCILE_CONDITION}) AS reconciles, EXISTS (FROM p WHERE {_JOIN_CONDITION}) AS joins,
        EXISTS (FROM p WHERE p.tx_id = r.tx_id AND p.us IS NOT NULL) AS is_paid
    FROM r WHERE s IS NOT NULL)
SELECT receipt_date, pay_channel, count(*) AS receipt_count,
    count(*) FILTER (reconciles) AS reconciled, count(*) FILTER (joins) AS joined,
    count(*) FILTER (is_paid AND NOT reconciles AND NOT joins) AS off_time,
    count(*) FILTER (NOT is_paid) AS no_payment
FROM judged GROUP BY ALL
"""


def tx_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid by multiple transactions and transactions linked to multiple orders."""
    return timestamps_to_epoch_seconds(
        payments.find_double_charges(read_table(spark, data_dir, "order_events"))
    )


TX_DOUBLE_CHARGES_SQL = f"""{_ARCHIVE_CTES}
SELECT *, count(*) OVER (PARTITION BY order_id) AS order_tx_count,
    count(*) OVER (PARTITION BY tx_id) AS tx_order_count
FROM (
    SELECT order_id, tx_id, min(s) AS first_pay_ts
    FROM p WHERE event_type = 'pay' AND order_id IS NOT NULL GROUP BY ALL)
QUALIFY order_tx_count > 1 OR tx_order_count > 1
"""


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's settlement status from its creation, payment and provider receipt."""
    return payments.settlement(*_read_orders_and_receipts(spark, data_dir))


ORDER_SETTLEMENT_SQL = f"""
WITH r AS (FROM {sql.with_epoch_times("receipts")} WHERE tx_id <> ''),
p AS (
    FROM {ORDER_EVENTS} WHERE event_type = 'pay'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY us, seq) = 1)
SELECT order_id, status, p.tx_id,
    CASE WHEN p.seq IS NULL THEN 'not_paid' WHEN r.seq IS NOT NULL THEN 'confirmed'
        WHEN p.tx_id IN (SELECT tx_id FROM r) THEN 'receipt_off_time'
        ELSE 'no_receipt' END AS settlement,
    pay_channel
FROM ({ORDER_STATUS_SQL}) LEFT JOIN p USING (order_id) LEFT JOIN r ON {_RECONCILE_CONDITION}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.us, r.seq) = 1
"""


def receipt_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the payment-to-receipt delay per channel."""
    return payments.delay_quantiles(_build_ledger(spark, data_dir))
