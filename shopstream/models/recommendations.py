"""Personalized recommendations based on item popularity among users with similar browsing history.

Items browsed by the same users are clustered into an item group (the ``shelf`` column), and every
item also belongs to a global group. An item's score is the probability of choosing a group, given
the user's history, and then the item, given its user count. Items rank the same for all users
within a group, so the exact top ``n`` only needs the group's first ``n`` items plus as many as the
user has seen. Cost therefore scales with the history, not with item pairs or users times items.
"""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    explode,
    getbit,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shopstream.functions.filters import all_not_null
from shopstream.functions.hashing import word_and_bit
from shopstream.models.backtest import BacktestSplit, hold_out_last_day
from shopstream.operators.ranking import top_n
from shopstream.plans.lineage import materialize, stage
from shopstream.plans.skew import LookupTable
from shopstream.plans.timeline import Timeline, total

# All other group ids are odd, so they cannot collide with this one.
_GLOBAL_GROUP = 0
# Minimum number of items a user must browse in a category to count as interested in it.
_MIN_INTEREST = 3

# Number of top positions per group whose seen items are tracked in one 64-bit mask per user.
_HEAD_SIZE = 64
# Tail positions generated per user in one task. Bounded because a crawler may need very many.
_POSITIONS_PER_TASK = 4096

_USER_ITEM_KEYS = ["user_id", "item_id"]


def backtest(behavior: DataFrame) -> BacktestSplit:
    """Drop events with a null user, item or timestamp, then hold out the last day."""
    return hold_out_last_day(behavior.filter(all_not_null(*_USER_ITEM_KEYS, "ts")))


class Recommender:
    """Recommender trained on ``history``, with the global group weighted as ``prior_items`` items."""

    def __init__(self, history: DataFrame, prior_items: float = 5.0):
        user_items = history.groupBy(*_USER_ITEM_KEYS).agg(
            F.min("category_id").alias("category")
        )
        self._seen = stage(user_items)
        self._stock = LookupTable(
            _stock(materialize(_assign_item_groups(self._seen))), ["shelf", "place"]
        )
        head_items = sort_array(
            collect_list(struct("place", "item_id", "users", "share"))
        )
        heads = self._stock.rows.filter(col("place") < _HEAD_SIZE).groupBy("shelf")
        self._heads = LookupTable(heads.agg(head_items.alias("front")), ["shelf"])
        self._browsed = materialize(self._browse())
        self._prior = prior_items / max(self._seen.count(), 1)

    def personal(self, n: int = 10) -> DataFrame:
        """Return each user's ``n`` highest-scoring unseen items with their ``rank``."""
        score = col("taste") * col("share") + self._prior * col("users")
        return self._best(self._browsed, score, n)

    def popular(self, n: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's top ``n`` unseen items by user count."""
        return self._best(
            self._browsed.filter(col("shelf") == _GLOBAL_GROUP), col("users"), n
        )

    def _browse(self) -> DataFrame:
        """Aggregate browsing history per user and item group.

        ``seen`` is the item count, ``head`` is a bitmask of the top positions seen, and ``taste``
        is the user's affinity for the group.
        """
        # An item belongs to at most two groups, so the collected list stays small.
        positions = collect_list(struct("shelf", "place")).alias("spots")
        item_lookup = LookupTable(
            self._stock.rows.groupBy("item_id").agg(positions), ["item_id"]
        )
        word, bit = word_and_bit(col("place"))
        is_global = col("shelf") == _GLOBAL_GROUP
        return (
            item_lookup.join(self._seen)
            .select("user_id", inline("spots"))
            .groupBy("user_id", "shelf")
            .agg(count("*").alias("seen"), bit_or(when(word == 0, bit)).alias("head"))
            .fillna({"head": 0})
            # The first item seen in a group may be noise, so it does not count toward affinity.
            .withColumn("taste", when(is_global, 0).otherwise(col("seen") - 1))
            .filter(is_global | (col("taste") > 0))
        )

    def _best(self, user_groups: DataFrame, score: Column, n: int) -> DataFrame:
        depth = bit_count("head") + n
        head = (
            self._heads.join(user_groups)
            .select(*user_groups.columns, inline(F.slice("front", lit(1), depth)))
            .filter(getbit("head", "place") == 0)
        )
        unseen = head.unionByName(
            self._further_down(user_groups.filter(depth > _HEAD_SIZE), n)
        )
        # An item can appear in both of its groups, so keep the top 2n rows before deduplicating.
        scored = unseen.select(*_USER_ITEM_KEYS, score.alias("score"))
        candidates = top_n(scored, ["user_id"], "item_id", 2 * n, score="score")
        deduplicated = candidates.groupBy(*_USER_ITEM_KEYS).agg(
            F.max("score").alias("score")
        )
        return top_n(deduplicated, ["user_id"], "item_id", n, score="score").drop(
            "score"
        )

    def _further_down(self, user_groups: DataFrame, n: int) -> DataFrame:
        """Return unseen tail items for the few users who have seen nearly all of a group's head."""
        depth, start = col("seen") + n, col("start")
        tail_positions = (
            user_groups.withColumn(
                "start", _explode_range(lit(_HEAD_SIZE), depth, _POSITIONS_PER_TASK)
            )
            .repartition("user_id", "start")
            .withColumn(
                "place",
                _explode_range(start, least(depth, start + _POSITIONS_PER_TASK)),
            )
            .drop("start")
        )
        seen = LookupTable(user_groups.select("user_id").distinct(), ["user_id"]).join(
            self._seen
        )
        return self._stock.join(tail_positions).join(seen, _USER_ITEM_KEYS, "left_anti")


def _assign_item_groups(user_items: DataFrame) -> DataFrame:
    """Return each item's user count (``users``) and assigned group (``home``), if any.

    The items a user browsed in a category are labeled with their MinHash, which similar users
    tend to share (Das et al., "Google News personalization", WWW 2007). Each item is assigned the
    most common label among its users.
    """
    keys = ["user_id", "category"]
    min_hash = F.min(xxhash64("item_id")).bitwiseOR(1).alias("home")
    interests = user_items.groupBy(*keys).agg(min_hash, count("*").alias("items"))
    labels = LookupTable(
        interests.filter(col("items") >= _MIN_INTEREST).drop("items"), keys
    )
    votes = labels.join(user_items, "left").groupBy("item_id", "home").count()
    top_label = F.max(when(all_not_null("home"), struct("count", "home")))["home"]
    return votes.groupBy("item_id").agg(
        top_label.alias("home"), F.sum("count").alias("users")
    )


def _stock(items: DataFrame) -> DataFrame:
    """Rank items by user count per group, with a zero-based ``place`` and ``share`` of the total."""
    groups = explode(array("home", lit(_GLOBAL_GROUP))).alias("shelf")
    group_items = items.select(
        groups, "item_id", "users", (-col("users")).alias("fewer")
    )
    ranked = (
        Timeline.of(
            group_items.filter(all_not_null("shelf")), ["shelf"], ["fewer", "item_id"]
        )
        .preceding(place=total(lit(1)))
        .overall(shelf_users=total(col("users")))
    )
    share = (col("users") / col("shelf_users")).alias("share")
    return ranked.rows.select("shelf", "place", "item_id", "users", share)


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    return explode(sequence(start, stop - 1, lit(step)))


def evaluate_hits(
    recs: DataFrame, baseline: DataFrame, split: BacktestSplit
) -> dict[str, Any]:
    """Count users who interacted with a model or baseline recommendation on the held-out day."""
    actual = materialize(split.target.select(*_USER_ITEM_KEYS).distinct())

    def count_hits(df: DataFrame) -> int:
        return (
            df.join(actual, _USER_ITEM_KEYS, "left_semi")
            .select("user_id")
            .distinct()
            .count()
        )

    num_users = recs.filter("rank = 1").count()
    return {
        "shoppers": num_users,
        "hit": count_hits(recs),
        "hit_by_baseline": count_hits(baseline),
    }
