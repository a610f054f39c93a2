"""Jobs that publish log lines to a message topic and consume messages from a topic."""

from shopstream.sinks.batches import Table
from shopstream.sinks.tables import AppendTable
from shopstream.sources import topic as topics
from shopstream.sources.feeds import BEHAVIOR
from shopstream.sources.topic import BEHAVIOR_TOPIC
from shopstream.streaming.consumer import consume
from shopstream.streaming.runner import Runner


def publish_behavior(
    run: Runner, source: str, destination: str, *, topic: str = BEHAVIOR_TOPIC
) -> Table | None:
    """Replay behavior lines, valid or not, into a topic as keyless messages.

    Delivery to a directory is exactly-once and returns the output table. Delivery to Kafka is
    at-least-once and returns ``None``.
    """
    # Don't pin connector options: they may contain credentials and may change between runs.
    run.pin("publish_behavior", destination=destination.partition("?")[0], topic=topic)
    messages = topics.to_messages(run.lines(source, BEHAVIOR.name), topic)
    if not topics.is_kafka(destination):
        return run.write("publish", messages, path=destination)
    writer = topics.to_kafka(messages).writeStream.format("kafka")
    run.start("publish", writer.options(**topics.parse_kafka_options(destination)))
    return None


def ingest_topic(
    run: Runner,
    source: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    starting_offsets: str = "latest"
) -> AppendTable:
    """Consume a topic into the ``messages`` table exactly once, decoding each message as a line.

    The first run starts at ``latest``, ``earliest`` or offsets like ``{"topic": {"0": 23}}``.
    """
    run.pin("ingest_topic", topic=topic)
    return consume(run, source, topic, starting_offsets)
