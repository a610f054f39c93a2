"""Ad click analytics: click fraud detection with a daily cap, and billable click metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    row_number,
    when,
)

from shopstream.functions.filters import all_not_null
from shopstream.functions.time import HOUR, MINUTE, date_at
from shopstream.operators.ranking import top_n_per_window
from shopstream.operators.windows import SlidingWindows, count_panes, sliding_count
from shopstream.plans.settings import get_window_group_limit
from shopstream.plans.timeline import Timeline


@dataclass(frozen=True)
class ClickCap:
    """Daily click limit per user and ad, with the UTC offset that defines day boundaries."""

    clicks: int
    utc_offset_s: int

    def day(self) -> Column:
        """Return the click date at the configured UTC offset."""
        return date_at("ts", self.utc_offset_s)

    def status(self) -> Column:
        """Map ``click_no`` to ``passed`` (within cap), ``warned`` (cap + 1) or ``dropped``."""
        excess = col("click_no") - self.clicks
        return (
            when(excess <= 0, "passed").when(excess == 1, "warned").otherwise("dropped")
        )


# Bill up to 100 clicks per day (UTC+8). Reports use a one-hour window sliding every five minutes.
DAILY_CAP = ClickCap(clicks=100, utc_offset_s=8 * HOUR)
AD_WINDOWS = SlidingWindows(HOUR, 5 * MINUTE)

# Grouping key for the click cap.
CAP_KEY = ["user_id", "ad_id", "click_date"]


def with_click_date(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Drop clicks with a null user, ad or timestamp, and add ``click_date``."""
    return clicks.filter(all_not_null("user_id", "ad_id", "ts")).withColumn(
        "click_date", cap.day()
    )


def classify_clicks(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Number clicks in event-time order per user, ad and day, and assign each a ``status``."""
    numbered = Timeline.of(with_click_date(clicks, cap), CAP_KEY).numbered("click_no")
    return numbered.rows.withColumn("status", cap.status())


def earliest_clicks(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Return the result of ``classify_clicks`` without the ``dropped`` rows.

    For caps below the window group limit threshold, Spark discards excess clicks before the
    shuffle, so bot traffic does not create hot keys.
    """
    if cap.clicks >= get_window_group_limit(clicks.sparkSession):
        return classify_clicks(clicks, cap).filter("status != 'dropped'")
    click_no = row_number().over(Window.partitionBy(*CAP_KEY).orderBy("ts", "seq"))
    numbered = with_click_date(clicks, cap).withColumn("click_no", click_no)
    return numbered.filter(col("click_no") <= cap.clicks + 1).withColumn(
        "status", cap.status()
    )


def billable_clicks(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Return the clicks within the daily cap."""
    return (
        earliest_clicks(clicks, cap).filter("status = 'passed'").select(*clicks.columns)
    )


def warning_columns(cap: ClickCap = DAILY_CAP) -> list[Column | str]:
    """Return the blacklist warning columns for the click that exceeded the cap."""
    return [
        *CAP_KEY,
        "seq",
        "ts",
        lit(f"click over {cap.clicks} times").alias("message"),
    ]


def blacklist_warnings(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Return one warning per user, ad and day, for the first click over the cap."""
    return (
        earliest_clicks(clicks, cap)
        .filter("status = 'warned'")
        .select(*warning_columns(cap))
    )


def daily_clicks(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Count ``clicks`` per user, ad and day."""
    return (
        with_click_date(clicks, cap).groupBy(*CAP_KEY).agg(count("*").alias("clicks"))
    )


def cap_breaches(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Count ``dropped_clicks`` for each user, ad and day over the cap. Requires no sort."""
    excess = (col("clicks") - cap.clicks).alias("dropped_clicks")
    return (
        daily_clicks(clicks, cap).select(*CAP_KEY, excess).filter("dropped_clicks > 0")
    )


def clicks_by_province(
    clicks: DataFrame, cap: ClickCap = DAILY_CAP, windows: SlidingWindows = AD_WINDOWS
) -> DataFrame:
    """Count billable clicks per sliding window and province."""
    return sliding_count(billable_clicks(clicks, cap), ["province"], windows)


def top_ads_by_province(
    clicks: DataFrame,
    cap: ClickCap = DAILY_CAP,
    windows: SlidingWindows = AD_WINDOWS,
    n: int = 5,
) -> DataFrame:
    """Return the top ``n`` ads by billable clicks per sliding window and province."""
    panes = count_panes(billable_clicks(clicks, cap), ["province", "ad_id"], windows)
    return top_n_per_window(panes, "ad_id", windows, n, groups=["province"])


def fraud_rollup(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Roll up daily passed clicks, dropped clicks and capped users by city, province and total."""
    is_dropped = col("status") != "passed"
    capped_user = when(is_dropped, col("user_id")).alias("capped_user")
    keys = ["click_date", "province", "city"]
    by_city = (
        classify_clicks(clicks, cap)
        .groupBy(*keys, capped_user)
        .agg(
            count_if(~is_dropped).alias("passed"), count_if(is_dropped).alias("dropped")
        )
    )
    level = when(grouping("province") == 1, "total").when(
        grouping("city") == 1, "province"
    )
    totals = by_city.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.otherwise("city").alias("geo_level"),
        F.sum("passed").alias("passed"),
        F.sum("dropped").alias("dropped"),
        count_distinct("capped_user").alias("capped_users"),
    )
    return totals.select(
        "click_date", "geo_level", *keys[1:], "passed", "dropped", "capped_users"
    )
