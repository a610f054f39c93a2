"""Forecast next-day hourly views per category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from shopstream.functions.filters import is_view, all_not_null
from shopstream.functions.time import DAY, HOUR, date_at
from shopstream.models.backtest import hold_out_last_day
from shopstream.operators.windows import tumbling_count
from shopstream.plans.lineage import materialize


def forecast_views(behavior: DataFrame, prior_views: int = 5000) -> DataFrame:
    """Return ``forecast`` and ``actual`` views per category for each hour of the last day.

    A category's mean daily views are distributed by its hourly profile, smoothed toward the
    site-wide profile. The prior has a weight of ``prior_views`` views, so it dominates for
    low-traffic categories.
    """
    hourly = tumbling_count(
        behavior.filter(is_view() & all_not_null("category_id")), ["category_id"], HOUR
    )
    hour_start = timestamp_seconds(col("window_end") - HOUR)
    split = hold_out_last_day(materialize(hourly.withColumn("ts", hour_start)))
    history_days = split.history.agg(count_distinct(date_at("ts"))).first()[0]
    join_keys = ["category_id", "hour"]
    hour = floor(pmod(unix_seconds("ts"), DAY) / HOUR).alias("hour")
    past_views = F.sum(
        when(unix_seconds("ts") < split.target_start, col("cnt")).otherwise(0)
    )
    counts = [past_views.alias("past"), (F.sum("cnt") - past_views).alias("actual")]
    observed = split.events.groupBy("category_id", hour).agg(*counts)
    all_hours = explode(sequence(lit(0), lit(DAY // HOUR - 1))).alias("hour")
    grid = (
        observed.filter("past > 0")
        .select("category_id")
        .distinct()
        .select("category_id", all_hours)
    )

    # The broadcast table and each window partition hold at most one row per hour of the day.
    site_profile = observed.groupBy("hour").agg(F.sum("past").alias("site"))
    category_window = Window.partitionBy("category_id")
    filled_grid = (
        grid.join(observed, join_keys, "left")
        .join(broadcast(site_profile), "hour", "left")
        .fillna(0)
    )
    site_share = col("site") / F.sum("site").over(category_window)
    category_views = F.sum("past").over(category_window)
    smoothed_share = (col("past") + prior_views * site_share) / (
        category_views + prior_views
    )
    return filled_grid.select(
        "category_id",
        (split.target_start + (col("hour") + 1) * HOUR).alias("window_end"),
        (smoothed_share * category_views / history_days).alias("forecast"),
        "actual",
    )
