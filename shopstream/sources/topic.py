"""Message topics backed by Kafka, or by a directory of Parquet files that emulates it.

A location is either a path or ``kafka://host:port[,host:port...][?option=value&...]``, with any
options of Spark's ``spark-sql-kafka`` package, which must be on the classpath. Messages have the
columns ``partition_id``, ``msg_offset``, ``payload`` and ``broker_ts``.
"""

from collections.abc import Mapping
from itertools import chain
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    current_timestamp,
    lit,
    pmod,
    try_element_at,
    try_validate_utf8,
    xxhash64,
)

from shopstream.sources.archive import SCHEMAS

# Topic of shopper behavior events, consumed by the trending job.
BEHAVIOR_TOPIC = "hotitems"

# A dump of a single topic may omit the last two columns.
FOLDER_SCHEMA = f"{SCHEMAS['behavior_topic']}, topic STRING, msg_key STRING"


def is_kafka(location: str) -> bool:
    """Return whether the location is a Kafka URL rather than a directory."""
    return location.startswith("kafka://")


def parse_kafka_options(location: str) -> dict[str, str]:
    """Parse a Kafka URL into connector options."""
    url = urlsplit(location)
    return {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))}


def stream_kafka(
    spark: SparkSession, location: str, topic: str, starting_offsets: str
) -> DataFrame:
    """Subscribe to a topic from ``earliest``, ``latest`` or the connector's JSON offsets."""
    options = {
        **parse_kafka_options(location),
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("partition_id"),
        col("value").alias("payload"),
        col("timestamp").alias("broker_ts"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. The broker assigns the remaining fields."""
    return messages_df.select(
        "topic", col("msg_key").alias("key"), col("payload").alias("value")
    )


def to_messages(lines_df: DataFrame, topic: str, num_partitions: int = 4) -> DataFrame:
    """Convert each line to a keyless UTF-8 message. File-backed topics use ``seq`` as the offset."""
    return lines_df.select(
        col("seq").alias("msg_offset"),
        pmod(xxhash64("seq"), lit(num_partitions)).alias("partition_id"),
        col("line").cast("binary").alias("payload"),
        current_timestamp().alias("broker_ts"),
        lit(topic).alias("topic"),
        lit(None).cast("string").alias("msg_key"),
    )


def filter_by_topic(messages_df: DataFrame, topic: str) -> DataFrame:
    """Keep the file-backed messages whose topic matches or is null."""
    return messages_df.filter(coalesce("topic", lit(topic)) == topic).drop(
        "topic", "msg_key"
    )


def get_end_offsets(messages_df: DataFrame) -> dict[str, int]:
    """Return the exclusive end offset of each partition."""
    end_offsets = (
        messages_df.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect()
    )
    return {str(partition): offset for partition, offset in end_offsets}


def filter_from_offsets(
    messages_df: DataFrame, offsets: Mapping[str, int]
) -> DataFrame:
    """Drop messages before each partition's start offset. Unlisted partitions are read in full."""
    if not offsets:
        return messages_df
    entries = chain.from_iterable(offsets.items())
    offset_map = create_map(*[lit(int(number)).cast("long") for number in entries])
    start_offset = try_element_at(offset_map, col("partition_id"))
    return messages_df.filter(
        start_offset.isNull() | (col("msg_offset") >= start_offset)
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Decode payloads into ``line`` (null if missing or invalid UTF-8) and deduplicate messages."""
    line = try_validate_utf8(col("payload").cast("string"))
    return messages_df.select(
        "partition_id", "msg_offset", line.alias("line"), "broker_ts"
    ).distinct()
