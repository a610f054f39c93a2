"""User-level analytics: deduplication, sessions, carts, the purchase funnel and account risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shopstream.analytics.ads import cap_breaches
from shopstream.analytics.logins import fail_pairs
from shopstream.analytics.orders import PAY_TIMEOUT_S
from shopstream.functions.filters import is_behavior, all_not_null
from shopstream.functions.time import MINUTE
from shopstream.operators.baskets import count_cooccurrences
from shopstream.operators.sequences import match_followed_by, count_funnel_steps
from shopstream.operators.sessions import stretches
from shopstream.plans.lineage import stage, unstage
from shopstream.plans.skew import LookupTable

# A session ends after 30 minutes of inactivity.
SESSION_GAP_S = 30 * MINUTE

# Deduplication key: rows that match on these columns are the same event.
EVENT_IDENTITY = ["user_id", "item_id", "category_id", "behavior", "ts"]

# Maps each count column to the behavior it counts.
BEHAVIOR_COUNTS = {"pv": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def behavior_counts(*names: str) -> list[Column]:
    """Build count aggregates for the given ``BEHAVIOR_COUNTS`` keys."""
    return [count_if(is_behavior(BEHAVIOR_COUNTS[name])).alias(name) for name in names]


def deduplicate_events(behavior: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the first to arrive and dropping rows with a null timestamp."""
    grouped = behavior.filter(all_not_null("ts")).groupBy(*EVENT_IDENTITY)
    return grouped.agg(F.min("seq").alias("seq")).select("seq", *EVENT_IDENTITY)


def build_partial_sessions(
    behavior: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Build partial sessions with event, view and buy counts for ``merge_partial_sessions``."""
    aggregates = [count("*").alias("event_count"), *behavior_counts("pv", "buys")]
    return stretches(behavior, ["user_id"], gap_s, *aggregates)


def abandoned_carts(behavior: DataFrame, timeout_s: int = PAY_TIMEOUT_S) -> DataFrame:
    """Return cart events where the user did not buy the item within ``timeout_s`` (exclusive)."""
    keys = ["user_id", "item_id"]
    carts = match_followed_by(
        behavior, keys, is_behavior("cart"), is_behavior("buy"), timeout_s
    )
    return carts.filter(col("closed_ts").isNull()).select(
        col("seq").alias("cart_seq"), *keys, col("ts").alias("cart_ts"), "timeout_ts"
    )


def purchase_funnel(behavior: DataFrame) -> DataFrame:
    """Count the users per item who reached each step of the ordered view, cart, buy funnel."""
    steps = {"viewers": "pv", "carters": "cart", "buyers": "buy"}
    conditions = {name: is_behavior(behavior) for name, behavior in steps.items()}
    return count_funnel_steps(
        behavior, ["user_id", "item_id"], conditions, by="item_id"
    )


def bought_together(behavior: DataFrame) -> DataFrame:
    """Return item pairs with at least two buyers in common, in both directions.

    ``confidence`` is the fraction of the item's buyers who also bought the other item. ``lift`` is
    the confidence divided by the other item's share of all buyers. Timestamps and repeat purchases
    are ignored.
    """
    purchases = behavior.filter(is_behavior("buy") & all_not_null("user_id", "item_id"))
    basket_items = stage(
        purchases.selectExpr("user_id AS basket", "item_id AS item").distinct()
    )
    total_buyers = basket_items.select("basket").distinct().count()
    buyer_counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("buyers"))
        .filter("buyers >= 2")
    )
    item_lookup = LookupTable(buyer_counts, ["item"])
    other_lookup = LookupTable(
        item_lookup.rows.toDF("other", "other_buyers"), ["other"]
    )
    pairs = stage(count_cooccurrences(item_lookup.join(basket_items, "semi")))
    unstage(basket_items)
    both_directions = """stack(2,
        item, other, shared, buyers, other_buyers, other, item, shared, other_buyers, buyers
    ) AS (item_id, other_item_id, shared_buyers, buyers, other_buyers)"""
    shared_buyers = col("shared_buyers").cast("double")
    item_buyers = col("buyers").cast("double")
    lift = shared_buyers * total_buyers / (item_buyers * col("other_buyers"))
    pair_counts = other_lookup.join(item_lookup.join(pairs)).selectExpr(both_directions)
    return pair_counts.withColumns(
        {"confidence": shared_buyers / item_buyers, "lift": lift}
    )


def risk_profiles(
    clicks: DataFrame, logins: DataFrame, behavior: DataFrame
) -> DataFrame:
    """Return accounts with a click cap breach or login alert, with their view and buy counts."""
    breaches = (
        cap_breaches(clicks)
        .groupBy("user_id")
        .agg(
            count("*").alias("click_warnings"),
            F.sum("dropped_clicks").alias("dropped_clicks"),
        )
    )
    alerts = fail_pairs(logins).groupBy("user_id").agg(count("*").alias("login_alerts"))
    by_user = behavior.filter(all_not_null("user_id", "ts")).groupBy("user_id")
    # Each side is already aggregated to one row per user, so the joins have no hot keys.
    flagged = breaches.join(alerts, "user_id", "full")
    return flagged.join(
        by_user.agg(*behavior_counts("pv", "buys")), "user_id", "left"
    ).fillna(0)
