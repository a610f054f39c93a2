"""Tables that are bootstrapped from the archive and updated incrementally from landed lines."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from shopstream.sinks.tables import ARCHIVE_BATCH, UpsertTable
from shopstream.sources.feeds import Feed
from shopstream.streaming.runner import Runner, Step


def merge_into(
    run: Runner,
    table: UpsertTable,
    merge_fn: Step,
    archive_path: str,
    source: str,
    feed: Feed,
) -> None:
    """Call ``merge_fn`` once on the archived events, then on each batch of the feed's valid lines.

    ``merge_fn`` must write ``table`` last, because its commit marks the archive load as complete.
    """
    events_df = run.events(source, feed)
    if not table.changes.complete(ARCHIVE_BATCH):
        merge_fn(
            run.spark.read.schema(events_df.schema).parquet(archive_path), ARCHIVE_BATCH
        )
    run.each_batch("merge", events_df, merge_fn)


def merge_action(batch_id: int) -> Column:
    """Label ``join_stored_rows`` output as unchanged, updated or inserted relative to the archive."""
    if batch_id == ARCHIVE_BATCH:
        return lit("unchanged").alias("merge_action")
    was_archived = col("stored.merge_action") != "inserted"
    return when(was_archived, "updated").otherwise("inserted").alias("merge_action")
