"""Joins on equal keys within a time range.

A time bucket is added to the join key. This spreads a hot key over many tasks and compares each row
only with rows in the same bucket. Buckets that are still too large, for example because of
duplicates, are salted.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    unix_micros,
    xxhash64,
)

from shopstream.functions.filters import all_not_null
from shopstream.functions.time import floor_to, micros
from shopstream.plans.skew import LookupTable, salted_inner_join


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    lower_s: float,
    upper_s: float,
) -> DataFrame:
    """Inner join on ``keys`` where right time minus left time is within the bounds, inclusive.

    ``time_cols`` names the left and right timestamp columns.
    """
    if lower_s > upper_s:
        raise ValueError(
            f"the lower bound {lower_s} is above the upper bound {upper_s}"
        )
    left_time, right_time = map(col, time_cols)
    earliest = left_time + timedelta(seconds=lower_s)
    latest = left_time + timedelta(seconds=upper_s)
    bucket_width = micros(max(4 * (upper_s - lower_s), 1))

    def to_bucket(ts: Column) -> Column:
        return floor_to(unix_micros(ts), bucket_width)

    buckets = array_distinct(array(to_bucket(earliest), to_bucket(latest)))
    left = left.withColumn("_cell", explode(buckets))
    right = right.withColumn("_cell", to_bucket(right_time))
    on = [*keys, "_cell"]
    joined = salted_inner_join(
        left.filter(all_not_null(*on)), right.filter(all_not_null(*on)), on
    )
    return joined.filter(right_time.between(earliest, latest)).drop("_cell")


def prefilter_by_time(
    df: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    epoch_s: Column,
    tolerance_s: int,
) -> DataFrame:
    """Return a superset of the rows within ``tolerance_s`` of an anchor with the same keys.

    ``epoch_s`` is the time in epoch seconds and must resolve on both DataFrames. Key matching is
    null-safe.
    """
    bucket = floor_to(epoch_s, max(tolerance_s, 1))
    hashes = array(
        *[xxhash64(*keys, bucket + offset) for offset in {-tolerance_s, 0, tolerance_s}]
    )
    lookup = LookupTable(
        anchors.select(explode(hashes).alias("_place")).distinct(), ["_place"]
    )
    bucketed = df.withColumn("_place", xxhash64(*keys, bucket))
    return lookup.join(bucketed, "left_semi").select(*df.columns)
