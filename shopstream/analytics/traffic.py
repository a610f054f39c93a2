"""Site traffic: page views (pv) and unique visitors (uv), exact or estimated in bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    pmod,
    stack,
    xxhash64,
)

from shopstream.functions.filters import is_view, all_not_null
from shopstream.functions.hashing import (
    BITMAP_BITS,
    HASH_MULTIPLIER,
    bit_position,
    word_and_bit,
)
from shopstream.functions.time import DAY, HOUR, MINUTE, date_at, floor_to, period_end
from shopstream.operators.windows import (
    SlidingWindows,
    sliding_count_distinct,
    tumbling_aggregate,
    tumbling_count,
)
from shopstream.plans.lineage import materialize
from shopstream.plans.timeline import Timeline

# The dashboard uses a one-hour window that slides every five minutes.
DASHBOARD_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)


def visitor_views(behavior: DataFrame) -> DataFrame:
    """Return view events with a non-null ``user_id``."""
    return behavior.filter(is_view() & all_not_null("user_id"))


def page_views(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Count views per tumbling window (batch or streaming).

    Partial aggregation runs before the shuffle, so a hot window needs no salting.
    """
    return tumbling_count(behavior.filter(is_view()), [], size_s)


def page_views_salted(
    behavior: DataFrame, size_s: int = HOUR, num_salts: int = 10
) -> DataFrame:
    """Compute batch ``page_views`` in two stages, salting each window into ``num_salts`` buckets.

    This only helps when a window spans so many tasks that their partial counts overload a reducer.
    """
    views = behavior.filter(is_view()).withColumn(
        "salt", pmod(xxhash64("seq"), lit(num_salts))
    )
    partial_counts = tumbling_count(views, ["salt"], size_s)
    return partial_counts.groupBy("window_end").agg(F.sum("cnt").alias("cnt"))


def distinct_period_visitors(behavior: DataFrame, size_s: int = HOUR) -> DataFrame:
    """Return one row per tumbling window and user with a view in that window."""
    window_end = period_end("ts", size_s).alias("window_end")
    return visitor_views(behavior).select(window_end, "user_id").distinct()


def count_visitors(visitors: DataFrame) -> DataFrame:
    """Compute ``uv`` per window from the output of ``distinct_period_visitors``."""
    return visitors.groupBy("window_end").agg(count("*").alias("uv"))


def sliding_traffic(
    behavior: DataFrame, windows: SlidingWindows = DASHBOARD_WINDOWS
) -> DataFrame:
    """Count views and exact unique visitors per sliding window."""
    totals = sliding_count_distinct(
        behavior.filter(is_view()), [], windows, col("user_id")
    )
    return totals.select(
        "window_end", col("cnt").alias("pv"), col("members").alias("uv")
    )


def visitor_bitmaps(
    behavior: DataFrame,
    size_s: int = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Build a bitmap of hashed user ids per tumbling window (batch or streaming).

    The bitmap is distributed as one row per 64-bit word, with the index in ``word`` and the value
    in ``bits``. Words with no bits set are omitted.
    """
    position = bit_position("user_id", bits, multiplier).alias("position")
    word_index, bit_mask = word_and_bit(col("position"))
    hashed_views = (
        visitor_views(behavior).select("ts", position).withColumn("word", word_index)
    )
    return tumbling_aggregate(
        hashed_views, ["word"], size_s, bit_or(bit_mask).alias("bits")
    )


def count_bitmap_visitors(bitmaps: DataFrame) -> DataFrame:
    """Estimate ``uv`` per window from ``visitor_bitmaps``. Users whose hashes collide count once."""
    return bitmaps.groupBy("window_end").agg(F.sum(bit_count("bits")).alias("uv"))


def running_visitors(
    behavior: DataFrame,
    size_s: int = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Return each view that set a new bitmap bit on arrival, with its window's running ``uv``."""
    position = bit_position("user_id", bits, multiplier)
    first_views = (
        visitor_views(behavior)
        .groupBy(period_end("ts", size_s).alias("window_end"), position)
        .agg(F.min("seq").alias("seq"), min_by("ts", "seq").alias("ts"))
        .select("window_end", "seq", "ts")
    )
    numbered = Timeline.of(materialize(first_views), ["window_end"], ["seq"]).numbered(
        "uv"
    )
    return numbered.rows.select("window_end", "uv", "seq", "ts")


def bitmap_accuracy(
    behavior: DataFrame,
    sizes: Sequence[int] = (2**10, 2**16, 2**22, BITMAP_BITS),
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Return exact ``uv``, the bitmap estimate and the undercount rate per hour and bitmap size."""
    hashed = distinct_period_visitors(behavior).select(
        "window_end",
        bit_position("user_id", math.lcm(*sizes), multiplier).alias("hash"),
    )
    return (
        hashed.withColumn("bitmap_bits", explode(lit(list(sizes)).cast("array<long>")))
        .groupBy("window_end", "bitmap_bits")
        .agg(
            count("*").alias("exact_uv"),
            count_distinct(col("hash") % col("bitmap_bits")).alias("bitmap_uv"),
        )
        .withColumn(
            "undercount", (col("exact_uv") - col("bitmap_uv")) / col("exact_uv")
        )
    )


def hourly_sketches(behavior: DataFrame, precision: int = 14) -> DataFrame:
    """Build an hourly HyperLogLog ``sketch`` of visitors (8 KiB and 0.8% error by default)."""
    sketch = hll_sketch_agg("user_id", precision).alias("sketch")
    return tumbling_aggregate(visitor_views(behavior), [], HOUR, sketch)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate ``uv`` at each ``grain``: hour, day and all time."""
    hour_end = col("window_end")
    day_end = floor_to(hour_end - 1, DAY) + DAY
    grains = [lit("hour"), hour_end, lit("day"), day_end, lit("all"), lit(None)]
    periods = stack(lit(3), *grains).alias("grain", "period_end")
    return (
        sketches.select("sketch", day_end.alias("day_end"), periods)
        .groupBy("grain", "period_end")
        .agg(
            coalesce("period_end", F.max("day_end")).alias("window_end"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("uv"),
        )
        .drop("period_end")
    )


def distinct_visit_dates(behavior: DataFrame) -> DataFrame:
    """Return one row per user and UTC date with at least one view."""
    return (
        visitor_views(behavior)
        .select("user_id", date_at("ts").alias("visit_date"))
        .distinct()
    )


def retention(behavior: DataFrame) -> DataFrame:
    """Compute day-N retention for user cohorts defined by first visit date."""
    first_visit = F.min("visit_date").over(Window.partitionBy("user_id"))
    counts = (
        distinct_visit_dates(behavior)
        .withColumn("cohort_date", first_visit)
        .withColumn("days_later", datediff("visit_date", "cohort_date").cast("long"))
        .groupBy("cohort_date", "days_later")
        .agg(count("*").alias("uv"))
    )
    cohorts = counts.withColumn(
        "cohort_size", F.max("uv").over(Window.partitionBy("cohort_date"))
    )
    return cohorts.withColumn("retention", col("uv") / col("cohort_size"))
