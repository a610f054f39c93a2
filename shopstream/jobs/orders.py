"""Streaming jobs that derive order timeouts and statuses from order events."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from shopstream.analytics import orders
from shopstream.analytics.orders import PAY_TIMEOUT_S
from shopstream.functions.time import micros, shift
from shopstream.operators.changes import initial_changelog, compute_changelog
from shopstream.operators.spans import compute_spans
from shopstream.plans.lineage import materialize
from shopstream.sinks.tables import ARCHIVE_BATCH, AppendTable, UpsertTable
from shopstream.sources.archive import SCHEMAS
from shopstream.sources.feeds import ORDER
from shopstream.streaming.clock import OrderedBatch, process_table_in_order
from shopstream.streaming.deadlines import DeadlineBuffer
from shopstream.streaming.history import join_stored_rows
from shopstream.streaming.merges import merge_into
from shopstream.streaming.revisions import Detector, maintain_detections
from shopstream.streaming.runner import Runner

_STATUS_SCHEMA = "order_id BIGINT, create_ts TIMESTAMP, pay_ts TIMESTAMP, status STRING"
_BY_ORDER = {"key": ["order_id"], "sorted_by": "order_id"}


def order_timeout(
    run: Runner, source: str, *, timeout_s: int = PAY_TIMEOUT_S
) -> UpsertTable:
    """Maintain ``outcomes``: the payment or timeout of each create event, partitioned by status.

    A timeout is emitted when its deadline passes or the input ends. It is retracted if a late
    event shows that the order was paid in time.
    """
    run.pin("order_timeout", timeout_s=timeout_s)
    outcomes = run.upsert_table(
        "outcomes",
        "create_seq BIGINT, order_id BIGINT, status STRING, create_ts TIMESTAMP, "
        "pay_ts TIMESTAMP, timeout_ts TIMESTAMP",
        key=["create_seq"],
        label="status",
    )
    events = orders.filter_creates_and_pays(run.events(source, ORDER)).drop("tx_id")
    detect = partial(orders.create_outcomes, timeout_s=timeout_s)
    detector = Detector(detect, ["order_id"], timeout_s, due=col("timeout_ts"))
    maintain_detections(run, "order_events", events, detector, outcomes)
    return outcomes


def order_status(
    run: Runner, source: str, *, timeout_s: int = PAY_TIMEOUT_S
) -> UpsertTable:
    """Maintain ``order_status``: one current row per order, which late events may update.

    Each row is written to the ``paid`` or ``exception`` partition and retracted from the other. An
    unpaid order is emitted when its deadline passes or the input ends.
    """
    run.pin("order_status", timeout_s=timeout_s)
    schema = f"{_STATUS_SCHEMA}, label STRING"
    table = run.upsert_table("order_status", schema, label="label", **_BY_ORDER)
    deadline = when(col("pay_ts").isNull(), shift("create_ts", timeout_s))
    deadline_buffer = DeadlineBuffer(run, "orders", table, deadline)

    def with_status_and_label(order_times: DataFrame) -> DataFrame:
        return order_times.withColumn("status", orders.status(timeout_s)).select(
            "*", _label()
        )

    def update_statuses(events: DataFrame, batch_id: int) -> None:
        updates = materialize(orders.aggregate_order_times(events))
        changes = initial_changelog(with_status_and_label(updates))
        if batch_id > 0:
            before = materialize(deadline_buffer.standing(updates, batch_id))
            min_ts_cols = [F.min(name).alias(name) for name in ("create_ts", "pay_ts")]
            merged = (
                before.select(updates.columns)
                .union(updates)
                .groupBy("order_id")
                .agg(*min_ts_cols)
            )
            changes = compute_changelog(before, with_status_and_label(merged))
        deadline_buffer.apply(
            changes,
            updates.select(greatest("create_ts", "pay_ts").alias("ts")),
            batch_id,
        )

    run.each_batch("order_status", run.events(source, ORDER), update_statuses)
    return table


def merge_order_status(
    run: Runner, archive: str, source: str, *, timeout_s: int = PAY_TIMEOUT_S
) -> UpsertTable:
    """Backfill ``order_status`` from archived events, then incrementally merge newly landed lines.

    ``previous_status`` is the order's status based on archived events only.
    """
    run.pin("merge_order_status", timeout_s=timeout_s)
    table = run.upsert_table(
        "order_status", f"{_STATUS_SCHEMA}, previous_status STRING", **_BY_ORDER
    )

    def merge_batch(events: DataFrame, batch_id: int) -> None:
        min_ts_cols = {
            name: least(name, f"stored.{name}") for name in ("create_ts", "pay_ts")
        }
        previous_status_col = (
            "status" if batch_id == ARCHIVE_BATCH else "stored.previous_status"
        )
        merged = (
            join_stored_rows(table, orders.aggregate_order_times(events), batch_id)
            .withColumns(min_ts_cols)
            .withColumn("status", orders.status(timeout_s))
            .withColumn("previous_status", col(previous_status_col))
        )
        table.upsert(merged, batch_id)

    merge_into(run, table, merge_batch, archive, source, ORDER)
    return table


def order_verdicts_live(
    run: Runner,
    source: str,
    *,
    timeout_s: int = PAY_TIMEOUT_S,
    end_of_input: bool = False,
) -> AppendTable:
    """Write append-only ``verdicts`` from typed order event files, in arrival order.

    Rows go to the ``paid`` or ``exception`` partition. With ``end_of_input``, orders still pending
    after all landed files have been processed are also expired.
    """
    run.pin("order_verdicts_live", timeout_s=timeout_s)
    # Step n writes its verdicts as batch 2n + 1; an end-of-input flush after it uses batch 2n + 2.
    schema = "order_id BIGINT, status STRING, create_seq BIGINT, pay_seq BIGINT, label STRING"
    verdicts = run.append_table("verdicts", schema, label="label")
    state = run.carry_over(
        "waiting",
        "order_id BIGINT, kind BOOLEAN, clock BIGINT, seq BIGINT, deadline BIGINT",
    )

    def write_verdicts(spans: DataFrame, output_batch_id: int) -> None:
        verdicts.append(
            orders.classify_order_spans(spans).select("*", _label()), output_batch_id
        )

    def read_pending_spans(batch_id: int) -> DataFrame:
        has_expired = verdicts.complete(2 * batch_id + 2)
        return state.empty() if has_expired else state.read_batch(batch_id)

    def process_batch(batch: OrderedBatch, batch_id: int) -> None:
        events = orders.to_span_events(batch.clocked(), timeout_s)
        events = materialize(read_pending_spans(batch_id - 1).unionByName(events))
        spans = materialize(
            compute_spans(events, "order_id", longest_wait=micros(timeout_s))
        )
        is_pending = ~col("closed") & (col("deadline") >= lit(batch.clock_after))
        write_verdicts(spans.filter(~is_pending), 2 * batch_id + 1)
        state.append(spans.filter(is_pending), batch_id)

    def expire_pending_spans() -> None:
        if batch_ids := state.batch_ids():
            unmatched_cols = {
                "closed": lit(False),
                "last_seq": lit(None),
                "last_deadline": lit(None),
            }
            write_verdicts(
                read_pending_spans(max(batch_ids)).withColumns(unmatched_cols),
                2 * max(batch_ids) + 2,
            )

    is_valid = "order_id IS NOT NULL AND ts IS NOT NULL"
    process_table_in_order(
        run, "verdicts", source, SCHEMAS["order_events"], process_batch, is_valid
    )
    if end_of_input:
        run.at_end_of_input(expire_pending_spans)
    return verdicts


def _label() -> Column:
    return when(col("status") == "paid", "paid").otherwise("exception").alias("label")
