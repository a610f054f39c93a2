"""Ingest log files into tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shopstream.analytics.feed_health import validation_report
from shopstream.sinks.batches import Table
from shopstream.sinks.tables import AppendTable
from shopstream.sources.feeds import FEEDS, OnError, parse_lines, rejects
from shopstream.streaming.runner import Runner


def scan_text(run: Runner, source: str) -> AppendTable:
    """Ingest new text files from a landing directory with one subdirectory per feed.

    Writes ``lines``, which every other file job accepts as its source.
    """
    run.pin("scan_text")
    return run.land(source)


def ingest(run: Runner, source: str, *, feed: str, on_error: OnError = "fail") -> Table:
    """Load one feed's lines into the typed table ``events``; fail on, drop or keep invalid lines."""
    if feed not in FEEDS:
        raise ValueError(f"feed must be one of {', '.join(FEEDS)}, got {feed!r}")
    # Pin only what affects the schema, so a run can switch from "fail" to "drop" to skip a bad line.
    run.pin("ingest", feed=feed, keeps_invalid=on_error == "keep")
    return run.write(
        "events", parse_lines(run.lines(source, feed), FEEDS[feed], on_error)
    )


def quarantine(run: Runner, source: str) -> AppendTable:
    """Validate the lines of all feeds.

    Writes rejected lines and their reasons to ``quarantine``, partitioned by feed, and the counts
    of read, valid and rejected lines per load and feed to ``report``.
    """
    run.pin("quarantine")
    schema = "seq BIGINT, feed STRING, reason STRING, line STRING, label STRING"
    table = run.append_table("quarantine", schema, label="label")
    report = run.append_table(
        "report", "feed STRING, lines_read BIGINT, valid BIGINT, rejected BIGINT"
    )

    def validate_batch(lines: DataFrame, batch_id: int) -> None:
        label = when(col("feed").isin(*FEEDS), col("feed")).otherwise("unknown")
        rejected = table.append(rejects(lines).withColumn("label", label), batch_id)
        report.append(validation_report(lines, rejected), batch_id)

    run.each_batch("quarantine", run.lines(source), validate_batch)
    return table
