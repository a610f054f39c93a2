"""Consume a message topic with exactly-once semantics."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shopstream.sinks.batches import Table
from shopstream.sinks.tables import AppendTable
from shopstream.sources import topic as topics
from shopstream.sources.feeds import Feed, parse_lines, rejects
from shopstream.streaming.history import drop_already_stored
from shopstream.streaming.runner import Runner, Step

_OFFSET_COLUMNS = ["partition_id", "msg_offset"]


def consume(
    run: Runner,
    source: str,
    topic: str,
    starting_offsets: str,
    then: Step | None = None,
) -> AppendTable:
    """Store messages, deduplicated by partition and offset, and pass the new ones to ``then``."""
    stream_df = _subscribe(run, source, topic, starting_offsets)
    messages_table = run.append_table(
        "messages", topics.decode(stream_df).schema, time="broker_ts"
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = drop_already_stored(
            messages_table, topics.decode(batch_df), _OFFSET_COLUMNS, batch_id
        )
        stored_df = messages_table.append(deduplicated_df, batch_id)
        if then is not None:
            then(stored_df, batch_id)

    run.each_batch("messages", stream_df, store_batch)
    return messages_table


def consume_events(
    run: Runner, source: str, topic: str, starting_offsets: str, feed: Feed, then: Step
) -> None:
    """Consume a topic of log lines: valid ones go to ``then``, others to ``message_rejects``."""
    rejects_table = run.append_table(
        "message_rejects",
        "partition_id BIGINT, msg_offset BIGINT, reason STRING, line STRING",
    )

    def validate_batch(messages_df: DataFrame, batch_id: int) -> None:
        lines_df = messages_df.withColumn("feed", lit(feed.name))
        rejects_table.append(rejects(lines_df, feed), batch_id)
        then(parse_lines(lines_df, feed, on_error="drop"), batch_id)

    consume(run, source, topic, starting_offsets, then=validate_batch)


def _subscribe(
    run: Runner, source: str, topic: str, starting_offsets: str
) -> DataFrame:
    if topics.is_kafka(source):
        return topics.stream_kafka(run.streams, source, topic, starting_offsets)

    # As with Kafka, starting offsets are resolved on the first run and reused on restart.
    offsets_path = run.state_path("starting_offsets.json")
    offsets = {}
    if not run.files.exists(offsets_path):
        if starting_offsets == "latest":
            existing_df = Table(run.spark, source, topics.FOLDER_SCHEMA).read()
            offsets = topics.get_end_offsets(topics.filter_by_topic(existing_df, topic))
        elif starting_offsets != "earliest":
            offsets = json.loads(starting_offsets)[topic]
    messages_df = topics.filter_by_topic(
        run.stream(source, topics.FOLDER_SCHEMA), topic
    )
    return topics.filter_from_offsets(
        messages_df, run.files.keep_json(offsets_path, offsets)
    )
