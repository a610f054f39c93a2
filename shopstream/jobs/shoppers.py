"""Per-shopper streaming jobs over typed behavior event files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from shopstream.analytics import shoppers
from shopstream.analytics.orders import PAY_TIMEOUT_S
from shopstream.analytics.shoppers import EVENT_IDENTITY, SESSION_GAP_S
from shopstream.functions.ranges import in_ranges
from shopstream.operators.changes import compute_changelog
from shopstream.operators.sessions import merge_partial_sessions
from shopstream.plans.lineage import materialize
from shopstream.plans.skew import LookupTable
from shopstream.sinks.tables import END_OF_TIME, AppendTable, UpsertTable
from shopstream.sources.archive import SCHEMAS
from shopstream.streaming.clock import OrderedBatch, process_table_in_order
from shopstream.streaming.history import drop_already_stored, get_affected_periods
from shopstream.streaming.revisions import Detector, maintain_detections
from shopstream.streaming.runner import Runner

_BEHAVIOR_SCHEMA = SCHEMAS["behavior_events"]


def deduplicate(run: Runner, source: str) -> AppendTable:
    """Deduplicate across all batches, appending only each event's first occurrence to ``events``."""
    run.pin("deduplicate")
    table = run.append_table("events", _BEHAVIOR_SCHEMA, time="ts")

    def append_new_events(batch: OrderedBatch, step_id: int) -> None:
        deduplicated = shoppers.deduplicate_events(batch.rows)
        table.append(
            drop_already_stored(table, deduplicated, EVENT_IDENTITY, step_id), step_id
        )

    process_table_in_order(run, "events", source, _BEHAVIOR_SCHEMA, append_new_events)
    return table


def visitor_sessions(
    run: Runner, source: str, *, gap_s: int = SESSION_GAP_S
) -> UpsertTable:
    """Maintain ``sessions`` for each shopper. A late event may extend a session or merge two."""
    run.pin("visitor_sessions", gap_s=gap_s)
    table = run.upsert_table(
        "sessions",
        "user_id BIGINT, start_ts TIMESTAMP, end_ts TIMESTAMP, event_count BIGINT, pv BIGINT, "
        "buys BIGINT",
        key=["user_id", "start_ts"],
        time="end_ts",
    )

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        new_sessions = shoppers.build_partial_sessions(batch, gap_s)
        before = table.read(batch_id, periods=[])
        if batch_id > 0:
            new_sessions = materialize(new_sessions)
            # Session length is unbounded, so the scan filters on both start and end time.
            periods = get_affected_periods(
                new_sessions, unix_seconds("start_ts"), 2 * gap_s
            )
            history = table.changes.history(
                batch_id, [(start, END_OF_TIME) for start, _ in periods]
            )
            history = history.filter(
                in_ranges("start_ts", periods, is_time=True, until="end_ts")
            )
            users = LookupTable(new_sessions.select("user_id").distinct(), ["user_id"])
            before = materialize(table.current(users.join(history, "left_semi")))
        after = merge_partial_sessions(
            before.unionByName(new_sessions), ["user_id"], gap_s
        )
        table.apply(compute_changelog(before, after), batch_id)

    events = run.stream(source, _BEHAVIOR_SCHEMA).select("user_id", "behavior", "ts")
    run.each_batch("sessions", events, update_sessions)
    return table


def cart_timeout(
    run: Runner, source: str, *, timeout_s: int = PAY_TIMEOUT_S
) -> UpsertTable:
    """Maintain ``abandoned_carts``: items added to a cart but not purchased within the timeout.

    A row is emitted when its deadline passes or the input ends. It is retracted if a late event
    shows that the item was purchased in time.
    """
    run.pin("cart_timeout", timeout_s=timeout_s)
    table = run.upsert_table(
        "abandoned_carts",
        "cart_seq BIGINT, user_id BIGINT, item_id BIGINT, cart_ts TIMESTAMP, timeout_ts TIMESTAMP",
        key=["cart_seq"],
    )
    events = run.stream(source, _BEHAVIOR_SCHEMA).filter(
        col("behavior").isin("cart", "buy")
    )
    detect = partial(shoppers.abandoned_carts, timeout_s=timeout_s)
    detector = Detector(
        detect, ["user_id", "item_id"], timeout_s, due=col("timeout_ts")
    )
    maintain_detections(
        run, "carts_and_buys", events.drop("category_id"), detector, table
    )
    return table
