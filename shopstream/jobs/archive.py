"""Load landed lines into persistent tables for backfills and SQL queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopstream.analytics.items import ITEM_WINDOWS, TOP_ITEMS
from shopstream.functions.time import date_at
from shopstream.operators.windows import SlidingWindows
from shopstream.sinks.batches import BatchTable
from shopstream.sinks.tables import ARCHIVE_BATCH, AppendTable
from shopstream.sources.archive import (
    FEED_TO_TABLE,
    SCHEMAS,
    read_files,
    read_table,
    get_table_path,
)
from shopstream.sources.feeds import BEHAVIOR, FEEDS, Feed, parse_lines, rejects
from shopstream.streaming.runner import LINES_SCHEMA, Runner, filter_by_feed


def load_archive(run: Runner, source: str, typed: str) -> dict[str, BatchTable]:
    """Append the lines of all feeds to an archive partitioned by event date.

    The output is a queryable data directory with one subdirectory per table, partitioned by UTC
    ``event_date``. The first run copies in the tables from ``typed`` unchanged. Each valid line
    then becomes a row with an increasing ``seq`` that preserves the line order within its load.
    Loads are append-only and touch only the partitions for their dates. Invalid lines go to
    ``rejects``.
    """
    run.pin("load_archive")
    lines_path = run.lines_table(source)
    run.write(
        "rejects", rejects(filter_by_feed(run.stream(lines_path, LINES_SCHEMA), None))
    )
    # Keep tasks small, because each one sorts its entire input by date and seq before writing.
    run.use_small_tasks()
    return {
        name: _load_feed(run, lines_path, typed, FEEDS[feed])
        for feed, name in FEED_TO_TABLE.items()
    }


def _load_feed(run: Runner, lines_path: str, typed: str, feed: Feed) -> BatchTable:
    name = FEED_TO_TABLE[feed.name]
    path = get_table_path(run.output, name)
    schema = f"{SCHEMAS[name]}, event_date DATE"
    table = BatchTable(run.spark, path, schema, label="event_date", sorted_by="seq")

    def append_events(events: DataFrame, batch_id: int) -> None:
        table.append(events.withColumn("event_date", date_at("ts")), batch_id)

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        last_assigned_seq = run.recall(name, batch_id, default=None)
        if last_assigned_seq is None:
            last_assigned_seq = (
                table.read_batch(ARCHIVE_BATCH).agg(F.max("seq")).first()[0] or 0
            )
        min_seq, max_seq = lines.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is not None:
            # Offset the source sequence numbers to preserve order without a sort or a shuffle.
            seq = col("seq") - min_seq + last_assigned_seq + 1
            append_events(
                parse_lines(lines, feed, on_error="drop").withColumn("seq", seq),
                batch_id,
            )
            last_assigned_seq += max_seq - min_seq + 1
        run.remember(name, batch_id, last_assigned_seq)

    if not table.complete(ARCHIVE_BATCH):
        append_events(read_table(run.spark, typed, name), ARCHIVE_BATCH)
    run.each_batch(
        name,
        filter_by_feed(run.stream(lines_path, LINES_SCHEMA), feed.name),
        load_batch,
    )
    return table


def load_item_events(
    run: Runner,
    source: str,
    archive: str,
    *,
    windows: SlidingWindows = ITEM_WINDOWS,
    n: int = TOP_ITEMS,
) -> AppendTable:
    """Publish archived behavior events and all subsequent valid lines as persistent SQL views.

    Writes ``events`` and ``behavior_rejects`` without aggregating. ``shopstream sql`` needs only
    this output to query the views; ``windows`` and ``n`` are stored for that command.
    """
    run.pin("load_item_events", windows=windows, n=n)
    schema = SCHEMAS["behavior_events"]
    events = run.append_table("events", schema, time="ts")
    if not events.complete(ARCHIVE_BATCH):
        events.append(read_files(run.spark, archive, schema), ARCHIVE_BATCH)
    run.each_batch("events", run.events(source, BEHAVIOR), events.append)
    return events
