"""Order lifecycle analytics, from creation to payment or timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from shopstream.functions.filters import all_not_null
from shopstream.functions.time import (
    HOUR,
    MINUTE,
    period_end,
    shift,
    whole_seconds_between,
)
from shopstream.operators.sequences import match_followed_by
from shopstream.operators.spans import MIN_TIME
from shopstream.operators.windows import SlidingWindows, sum_per_window

# An order must be paid within fifteen minutes.
PAY_TIMEOUT_S = 15 * MINUTE


def is_create() -> Column:
    """Return a predicate that matches order creation events."""
    return col("event_type") == "create"


def is_pay() -> Column:
    """Return a predicate that matches payment events."""
    return col("event_type") == "pay"


def filter_creates_and_pays(events: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null ``order_id`` and ``ts``."""
    return events.filter(all_not_null("order_id", "ts")).filter(is_create() | is_pay())


def create_outcomes(events: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Label create events ``paid`` if payment follows in under ``timeout_s``, else ``timeout``."""
    return match_followed_by(
        events, ["order_id"], is_create(), is_pay(), timeout_s
    ).select(
        col("seq").alias("create_seq"),
        "order_id",
        when(col("closed_ts").isNull(), "timeout").otherwise("paid").alias("status"),
        col("ts").alias("create_ts"),
        col("closed_ts").alias("pay_ts"),
        "timeout_ts",
    )


def aggregate_order_times(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each order's earliest ``create_ts`` and ``pay_ts``. Supports batch and streaming."""
    return (
        filter_creates_and_pays(events)
        .groupBy("order_id")
        .agg(
            F.min(when(is_create(), col("ts"))).alias("create_ts"),
            F.min(when(is_pay(), col("ts"))).alias("pay_ts"),
            *extra_aggs,
        )
    )


def status(timeout_s: int = PAY_TIMEOUT_S) -> Column:
    """Derive an order's status from the ``aggregate_order_times`` columns."""
    create_ts = col("create_ts")
    pay_ts = col("pay_ts")
    return (
        when(pay_ts.isNull(), "timeout")
        .when(create_ts.isNull() | (pay_ts < create_ts), "pay_without_create")
        .when(pay_ts < shift(create_ts, timeout_s), "paid")
        .otherwise("paid_late")
    )


def order_status(events: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Return one row per order with its timestamps and ``status``. Supports batch and streaming."""
    return aggregate_order_times(events).withColumn("status", status(timeout_s))


def to_span_events(events: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Convert order events with an arrival ``clock`` to the input schema of ``compute_spans``.

    A create event (``kind`` is true) waits up to ``timeout_s`` for its payment. An unmatched pay
    event expires as soon as the clock passes its own event time.
    """
    deadline = when(is_create(), shift("ts", timeout_s)).otherwise(col("ts"))
    return filter_creates_and_pays(events).select(
        "order_id",
        is_create().alias("kind"),
        coalesce(unix_micros("clock"), lit(MIN_TIME)).alias("clock"),
        "seq",
        unix_micros(deadline).alias("deadline"),
    )


def classify_order_spans(waits: DataFrame) -> DataFrame:
    """Return the status and event sequence numbers of each completed ``to_span_events`` span."""
    starts_with_create = col("kind")
    is_matched = col("closed")
    matched_seq = when(is_matched, col("last_seq"))
    # A pay event's deadline equals its event time.
    is_late = starts_with_create & (col("last_deadline") >= col("deadline"))
    span_status = (
        when(~is_matched & starts_with_create, "timeout")
        .when(~is_matched, "pay_without_create")
        .when(is_late, "paid_late")
        .otherwise("paid")
    )
    return waits.select(
        "order_id",
        span_status.alias("status"),
        when(starts_with_create, col("seq")).otherwise(matched_seq).alias("create_seq"),
        when(starts_with_create, matched_seq).otherwise(col("seq")).alias("pay_seq"),
    )


def payment_stats(events: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Compute order counts by outcome and exact median and p95 payment latency per creation hour.

    Percentiles come from a histogram with one-second buckets to avoid sorting each hour's orders.
    """
    created_orders = aggregate_order_times(events).filter(all_not_null("create_ts"))
    histogram = created_orders.groupBy(
        period_end("create_ts", HOUR).alias("window_end"),
        whole_seconds_between("create_ts", "pay_ts").alias("wait"),
    ).count()
    wait_s = col("wait")
    by_hour = Window.partitionBy("window_end")

    def count_orders(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * col("so_far") >= percent * col("waits")
        return F.min(when((wait_s >= 0) & reaches_percentile, wait_s))

    paid_count = count_orders(wait_s >= 0)
    count_columns = {
        "so_far": paid_count.over(by_hour.orderBy(wait_s)),
        "waits": paid_count.over(by_hour),
    }
    cumulative_histogram = histogram.withColumns(count_columns)
    return cumulative_histogram.groupBy("window_end").agg(
        F.sum("count").alias("created"),
        count_orders((wait_s >= 0) & (wait_s < timeout_s)).alias("paid"),
        count_orders(wait_s >= timeout_s).alias("paid_late"),
        count_orders(wait_s < 0).alias("paid_before_create"),
        count_orders(wait_s.isNull()).alias("unpaid"),
        percentile(50).alias("median_wait_s"),
        percentile(95).alias("p95_wait_s"),
    )


def open_backlog(events: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary."""
    # Model each order as a pane covering the minutes from creation until close (exclusive).
    windows = SlidingWindows(size_s=(timeout_s // MINUTE + 1) * MINUTE, slide_s=MINUTE)
    close_ts = least("pay_ts", shift("create_ts", timeout_s))

    def ceil_to_minute(ts: Column | str) -> Column:
        return windows.first_end(timestamp_micros(unix_micros(ts) - 1))

    panes = (
        aggregate_order_times(events)
        .filter(col("create_ts") < close_ts)
        .groupBy(
            ceil_to_minute("create_ts").alias("first_end"),
            (ceil_to_minute(close_ts) - MINUTE).alias("last_end"),
        )
        .agg(count("*").alias("open_orders"))
    )
    return sum_per_window(panes, [], windows).withColumnRenamed(
        "window_end", "minute_ts"
    )
