"""Streaming top-N rankings of items and pages, and the underlying page counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopstream.analytics import items, pages
from shopstream.analytics.item_views_sql import (
    View,
    rank_view,
    register_views,
    build_views,
)
from shopstream.analytics.items import ITEM_WINDOWS, TOP_ITEMS
from shopstream.analytics.pages import (
    PAGE_LATENESS_POLICY,
    PAGE_WINDOWS,
    TOP_PAGES,
    LatenessPolicy,
)
from shopstream.functions.time import MINUTE, period_end
from shopstream.operators.changes import replay_changelog
from shopstream.operators.ranking import format_leaderboard, build_ranking_changelog
from shopstream.operators.windows import (
    SlidingWindows,
    count_panes,
    cumulative_counts,
    merge_panes,
)
from shopstream.plans.lineage import materialize
from shopstream.sinks.tables import AppendTable, UpsertTable
from shopstream.sources.archive import SCHEMAS
from shopstream.sources.feeds import ACCESS, BEHAVIOR
from shopstream.sources.topic import BEHAVIOR_TOPIC
from shopstream.streaming.clock import (
    OrderedBatch,
    process_feed_in_order,
    process_table_in_order,
)
from shopstream.streaming.consumer import consume_events
from shopstream.streaming.history import get_affected_periods
from shopstream.streaming.panes import IncrementalTopN, OpenWindowPanes, PaneLog
from shopstream.streaming.runner import Runner

_ITEM = {"item_id": "BIGINT"}
_URL = {"url": "STRING"}
_RANKED_ITEM_SCHEMA = "window_end BIGINT, rank BIGINT, item_id BIGINT, cnt BIGINT"


def hot_items(
    run: Runner,
    source: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    starting_offsets: str = "latest",
    windows: SlidingWindows = ITEM_WINDOWS,
    n: int = TOP_ITEMS,
) -> UpsertTable:
    """Rank the most viewed items per sliding window from the behavior topic.

    Writes ``ranking``, a text report per window to ``leaderboards``, consumed messages to
    ``messages``, and invalid messages to ``message_rejects``.
    """
    run.pin("hot_items", topic=topic, windows=windows, n=n)
    pane_log = PaneLog(run, _ITEM, windows)
    ranking = IncrementalTopN(run, "ranking", _ITEM, windows, n)
    leaderboards = _leaderboards(run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_panes = pane_log.store(items.view_panes(batch, windows), batch_id)
        leaderboards.upsert(
            format_leaderboard(ranking.add(pane_log, new_panes, batch_id), "item_id"),
            batch_id,
        )

    consume_events(run, source, topic, starting_offsets, BEHAVIOR, process_batch)
    return ranking.table


def hot_item_messages(
    run: Runner,
    source: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    starting_offsets: str = "latest",
    windows: SlidingWindows = ITEM_WINDOWS,
    n: int = TOP_ITEMS,
    step_s: int = 5 * MINUTE,
) -> AppendTable:
    """Emit item ranking changes to ``ranking_messages`` as add and retract messages.

    A backlog is processed in steps of broker time, so consumers see the ranking change as it would
    have in real time; ``as_of`` is the end of a step. Replaying the messages ordered by ``batch``,
    ``as_of`` and ``is_add`` reconstructs the ranking over all consumed events.
    """
    run.pin("hot_item_messages", topic=topic, windows=windows, n=n)
    pane_log = PaneLog(run, _ITEM, windows)
    schema = f"as_of BIGINT, is_add BOOLEAN, {_RANKED_ITEM_SCHEMA}"
    changelog = run.append_table("ranking_messages", schema, time="window_end")

    def emit_changes(batch: DataFrame, batch_id: int) -> None:
        views = items.item_views(batch).withColumn(
            "as_of", period_end("broker_ts", step_s)
        )
        step_panes = materialize(count_panes(views, ["item_id", "as_of"], windows))
        new_panes = pane_log.store(
            merge_panes(step_panes.drop("as_of"), ["item_id"]), batch_id
        )
        running_counts = cumulative_counts(
            pane_log.earlier(new_panes, batch_id), step_panes, ["item_id"], windows
        )
        periods = (
            get_affected_periods(new_panes, col("last_end"), windows.size_s)
            if batch_id
            else []
        )
        current_ranking = replay_changelog(
            changelog.read(batch_id, periods).drop("as_of")
        )
        changelog.append(
            build_ranking_changelog(current_ranking, running_counts, "item_id", n),
            batch_id,
        )

    consume_events(run, source, topic, starting_offsets, BEHAVIOR, emit_changes)
    return changelog


def hot_items_sql(
    run: Runner,
    source: str,
    *,
    windows: SlidingWindows = ITEM_WINDOWS,
    n: int = TOP_ITEMS,
    view: View = "item_events",
) -> UpsertTable:
    """Load behavior files, expose them as SQL views and rank the items over one of those views.

    Writes ``events`` and ``ranking``. Later batches update the ranking from stored counts, without
    rescanning earlier events. ``shopstream sql`` recreates the views over this output.
    """
    run.pin("hot_items_sql", windows=windows, n=n)
    stream = run.events(source, BEHAVIOR)
    events = run.append_table("events", stream.schema, time="ts")
    pane_log = PaneLog(run, _ITEM, windows)
    ranking = IncrementalTopN(run, "ranking", _ITEM, windows, n)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = events.append(batch, batch_id)
        new_panes = pane_log.store(items.view_panes(new_events, windows), batch_id)
        register_views(events.read(batch_id + 1), windows)
        if batch_id == 0:
            ranking.table.upsert(
                rank_view(build_views(new_events, windows)[view], windows, n), batch_id
            )
        else:
            ranking.add(pane_log, new_panes, batch_id)

    # Register the views up front so they exist even if there is no new input.
    register_views(events.read(), windows)
    run.each_batch("events", stream, process_batch)
    return ranking.table


def hot_pages(
    run: Runner,
    source: str,
    *,
    windows: SlidingWindows = PAGE_WINDOWS,
    patience: LatenessPolicy = PAGE_LATENESS_POLICY,
    n: int = TOP_PAGES,
) -> UpsertTable:
    """Rank the most requested pages per sliding window from access log lines.

    Writes ``ranking`` and ``leaderboards`` and updates both as late requests arrive. Requests that
    exceed the allowed lateness for all of their windows go to ``late_requests``.
    """
    run.pin("hot_pages", windows=windows, patience=patience, n=n)
    ranking = IncrementalTopN(run, "ranking", _URL, windows, n)
    leaderboards = _leaderboards(run)
    pane_state = OpenWindowPanes(run, _URL, windows, patience.total_s)
    late_requests = run.append_table("late_requests", pages.DROPPED_REQUEST_SCHEMA)

    def process_batch(batch: OrderedBatch, step_id: int) -> None:
        requests = batch.clocked()
        late_requests.append(
            pages.find_dropped_requests(requests, windows, patience), step_id
        )
        pane_counts = pages.request_panes(requests, windows, patience)
        new_panes = pane_state.store(pane_counts, step_id, batch.clock_after)
        leaderboards.upsert(
            format_leaderboard(ranking.add(pane_state, new_panes, step_id), "url"),
            step_id,
        )

    process_feed_in_order(run, "ranking", source, ACCESS, process_batch)
    return ranking.table


def hot_page_revisions(
    run: Runner,
    source: str,
    *,
    windows: SlidingWindows = PAGE_WINDOWS,
    patience: LatenessPolicy = PAGE_LATENESS_POLICY,
    n: int = TOP_PAGES,
) -> UpsertTable:
    """Maintain ``revisions``, the ranks corrected by late requests, from typed access log files.

    Counts only increase, so a corrected rank never reverts to its first published value.
    """
    run.pin("hot_page_revisions", windows=windows, patience=patience, n=n)
    keys = {"version": "STRING", **_URL}
    pane_state = OpenWindowPanes(run, keys, windows, patience.total_s)
    rankings = IncrementalTopN(run, "state/rankings", keys, windows, n)
    revisions = run.upsert_table(
        "revisions",
        "window_end BIGINT, rank BIGINT, first_url STRING, first_cnt BIGINT, "
        "final_url STRING, final_cnt BIGINT",
        key=["window_end", "rank"],
    )

    def process_batch(batch: OrderedBatch, step_id: int) -> None:
        pane_counts = pages.request_panes(batch.clocked(), windows, patience)
        new_panes = pane_state.store(
            pages.versioned_panes(pane_counts), step_id, batch.clock_after
        )
        revisions.upsert(
            pages.rank_revisions(rankings.add(pane_state, new_panes, step_id)), step_id
        )

    process_table_in_order(
        run, "revisions", source, SCHEMAS["access_log"], process_batch
    )
    return revisions


def page_counts(
    run: Runner,
    source: str,
    *,
    windows: SlidingWindows = PAGE_WINDOWS,
    patience: LatenessPolicy = PAGE_LATENESS_POLICY,
) -> UpsertTable:
    """Maintain ``page_counts``, the requests per sliding window and URL, from access log lines.

    ``on_time_cnt`` is the count when the watermark reached the window's end, and ``cnt`` includes
    the requests that arrived within the allowed lateness.
    """
    run.pin("page_counts", windows=windows, patience=patience)
    pane_state = OpenWindowPanes(
        run, _URL, windows, patience.total_s, measures=["on_time_cnt", "cnt"]
    )
    schema = "window_end BIGINT, url STRING, on_time_cnt BIGINT, cnt BIGINT"
    table = run.upsert_table("page_counts", schema, ["window_end", "url"])

    def process_batch(batch: OrderedBatch, step_id: int) -> None:
        pane_counts = pages.request_panes(batch.clocked(), windows, patience)
        new_panes = pane_state.store(pane_counts, step_id, batch.clock_after)
        table.upsert(pane_state.totals(new_panes, step_id), step_id)

    process_feed_in_order(run, "page_counts", source, ACCESS, process_batch)
    return table


def _leaderboards(run: Runner) -> UpsertTable:
    schema = "window_end BIGINT, report STRING"
    return run.upsert_table("leaderboards", schema, ["window_end"], time="window_end")
