"""Sessionization of each key's events by inactivity gap.

A *partial session* is a row of keys, ``start_ts``, ``end_ts`` and additive measures. Full sessions
have the same schema, so stored sessions can be merged with new events without rereading old ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shopstream.functions.filters import all_not_null
from shopstream.functions.time import period_end, shift


def stretches(
    events: DataFrame, keys: Sequence[str], gap_s: int, *measures: Column
) -> DataFrame:
    """Aggregate events into one partial session per key and period of ``gap_s``.

    A key's events within one such period always belong to the same session.
    """
    return (
        events.filter(all_not_null(*keys, "ts"))
        .groupBy(*keys, period_end("ts", gap_s).alias("_period"))
        .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *measures)
        .drop("_period")
    )


def merge_partial_sessions(
    partials: DataFrame, keys: Sequence[str], gap_s: int
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most ``gap_s`` apart.

    Even a hot key sends only one partial session per period of ``gap_s`` to its task.
    """
    measures = [
        name for name in partials.columns if name not in (*keys, "start_ts", "end_ts")
    ]
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    previous_end = F.max("end_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn(
            "_after_pause", col("start_ts") > shift(previous_end, gap_s)
        )
        .withColumn("_session", count_if("_after_pause").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *[F.sum(name).alias(name) for name in measures],
        )
        .drop("_session")
    )
