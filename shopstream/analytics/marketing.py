"""App campaign analytics: activity per channel, the install funnel and attribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unix_millis, when

from shopstream.functions.filters import is_behavior, is_campaign_event, all_not_null
from shopstream.functions.time import HOUR, shift
from shopstream.operators.sequences import count_funnel_steps
from shopstream.operators.windows import SlidingWindows, sliding_count
from shopstream.plans.timeline import Timeline, max_aggregate

# Campaign counts use a one-hour window sliding every five seconds, and exclude uninstalls.
CAMPAIGN_WINDOWS = SlidingWindows(HOUR, 5)
EXCLUDED_BEHAVIOR = "UNINSTALL"

# Ordered funnel steps, mapped to the behavior value that the app logs for each.
CAMPAIGN_STEPS = {
    "clicked": "Click",
    "downloaded": "DOWNLOAD",
    "installed": "INSTALL",
    "uninstalled": "UNINSTALL",
}


def counts_by_channel(
    events: DataFrame,
    windows: SlidingWindows = CAMPAIGN_WINDOWS,
    excluded: str = EXCLUDED_BEHAVIOR,
) -> DataFrame:
    """Count campaign events per sliding window, channel and behavior."""
    return sliding_count(
        events.filter(is_campaign_event(excluded)), ["channel", "behavior"], windows
    )


def total_counts(
    events: DataFrame,
    windows: SlidingWindows = CAMPAIGN_WINDOWS,
    excluded: str = EXCLUDED_BEHAVIOR,
) -> DataFrame:
    """Count campaign events per sliding window across all channels."""
    return label_totals(
        sliding_count(events.filter(is_campaign_event(excluded)), [], windows)
    )


def label_totals(totals: DataFrame) -> DataFrame:
    """Align window totals with the ``counts_by_channel`` schema so the two can be unioned."""
    label = lit("total")
    return totals.select(
        "window_end", label.alias("channel"), label.alias("behavior"), "cnt"
    )


def campaign_funnel(events: DataFrame) -> DataFrame:
    """Count devices that reached each funnel step in order, grouped by first-click channel."""
    steps = {step: is_behavior(behavior) for step, behavior in CAMPAIGN_STEPS.items()}
    return count_funnel_steps(events, ["user_id"], steps, by="channel")


def attribute_installs(events: DataFrame, lookback_s: float = HOUR) -> DataFrame:
    """Attribute each install to the device's last click in the preceding ``lookback_s``, if any."""
    is_click = is_behavior(CAMPAIGN_STEPS["clicked"]) & all_not_null("user_id")
    is_install = is_behavior(CAMPAIGN_STEPS["installed"])
    touchpoints = events.filter(all_not_null("ts") & (is_click | is_install))
    # Sort clicks before installs with the same timestamp so they are eligible for attribution.
    timeline = Timeline.of(
        touchpoints.withColumn("is_install", is_install),
        ["user_id"],
        ["ts", "is_install", "seq"],
    ).preceding(click=max_aggregate(when(is_click, struct("ts", "seq", "channel"))))
    click = when(col("ts") <= shift("click.ts", lookback_s), col("click"))
    return timeline.rows.filter("is_install").select(
        col("seq").alias("install_seq"),
        "user_id",
        unix_millis("ts").alias("install_ms"),
        click["seq"].alias("click_seq"),
        click["channel"].alias("click_channel"),
        unix_millis(click["ts"]).alias("click_ms"),
    )
