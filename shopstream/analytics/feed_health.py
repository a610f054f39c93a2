"""Feed quality checks: invalid lines, out-of-order events, and missing or duplicate messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    length,
    lit,
    regexp_extract_all,
    size,
    transform,
    unix_millis,
    zeroifnull,
)

from shopstream.functions.hashing import word_and_bit
from shopstream.operators.lateness import (
    ASCENDING_DELAY_S,
    is_behind_watermark,
    watermark,
    with_max_event_time,
)
from shopstream.plans.lineage import materialize
from shopstream.plans.timeline import Timeline, max_aggregate


def validation_report(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the ``lines_read``, ``valid`` and ``rejected`` counts for each feed."""
    line_counts = lines.groupBy("feed").agg(count("*").alias("lines_read"))
    rejected_counts = rejected.groupBy("feed").agg(count("*").alias("rejected"))
    counts = line_counts.join(rejected_counts, "feed", "left").fillna(0)
    return counts.selectExpr(
        "feed", "lines_read", "lines_read - rejected AS valid", "rejected"
    )


def with_arrival_watermarks(events: DataFrame, delay_s: float) -> DataFrame:
    """Return each row's event time and arrival watermark in milliseconds, plus ``is_late``."""
    return with_max_event_time(events.select("seq", "ts")).select(
        "seq",
        unix_millis("ts").alias("ts_ms"),
        unix_millis(watermark(delay_s)).alias("watermark_ms"),
        is_behind_watermark(delay_s).alias("is_late"),
    )


def find_out_of_order_events(events: DataFrame) -> DataFrame:
    """Return the events that arrived out of event-time order."""
    return (
        with_arrival_watermarks(events, ASCENDING_DELAY_S)
        .filter("is_late")
        .drop("is_late")
    )


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report the offset range and the replayed and missing message counts per topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. Gaps within a word are read from
    its bits, and gaps between words are computed from the previous word's last offset.
    """
    word, bit = word_and_bit(col("msg_offset"))
    bitmaps = messages.groupBy("partition_id", word.alias("word")).agg(
        F.bin(bit_or(bit)).alias("bits"),
        bit_count(bit_or(bit)).alias("messages"),
        count("*").alias("deliveries"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    timeline = Timeline.of(materialize(bitmaps), ["partition_id"], ["word"])
    inner_gaps = transform(
        regexp_extract_all("bits", lit("1(0+)(?=1)")), lambda zeros: length(zeros)
    )
    leading_gap = zeroifnull(col("first") - col("previous") - 1)
    gaps = array_remove(array_append(inner_gaps.cast("array<long>"), leading_gap), 0)
    return (
        timeline.preceding(previous=max_aggregate(col("last")))
        .rows.withColumn("gaps", gaps)
        .groupBy("partition_id")
        .agg(
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum("messages").alias("messages"),
            (F.sum("deliveries") - F.sum("messages")).alias("replayed"),
            (F.max("last") - F.min("first") - F.sum("messages") + 1).alias("missing"),
            F.sum(size("gaps")).alias("gaps"),
            zeroifnull(F.max(array_max("gaps"))).alias("longest_gap"),
        )
    )


def archive_inventory(events: DataFrame) -> DataFrame:
    """Report the row count, ``is_added`` count and time range for each ``event_date``.

    Rows that differ only in ``seq`` or ``is_added`` count once in ``distinct_events``.
    """
    dedup_keys = [name for name in events.columns if name not in ("seq", "is_added")]
    event_counts = events.groupBy(*dedup_keys).agg(
        count("*").alias("_copies"), count_if("is_added").alias("_added")
    )
    return event_counts.groupBy("event_date").agg(
        F.sum("_copies").alias("row_count"),
        F.sum("_added").alias("added_rows"),
        count("*").alias("distinct_events"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
