"""Tests for item co-occurrence in baskets, checked against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from shopstream.analytics.shoppers import bought_together
from shopstream.operators.baskets import count_cooccurrences
from shopstream.sources.archive import SCHEMAS
from tests.support.frames import events, make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

BASKET_ITEMS_SCHEMA = "basket BIGINT, item BIGINT"


def test_cooccurrences_match_brute_force_for_small_and_large_baskets(harsh):
    rng = random.Random(1)
    baskets = [
        rng.sample(range(420), size) for size in [400, 350, 90, 1, *[2, 5, 9, 25] * 10]
    ]
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 2)
    assert (
        collect_sorted_tuples(
            count_cooccurrences(make_dataframe(harsh, BASKET_ITEMS_SCHEMA, rows))
        )
        == expected
    )


def test_avoids_pair_explosion_for_single_huge_basket(spark):
    huge_basket_df = spark.range(300_000).select(lit(0).cast("long"), "id")
    df = make_dataframe(
        spark, BASKET_ITEMS_SCHEMA, [(1, 5), (1, 9), (2, 9), (2, -1)]
    ).union(huge_basket_df)
    assert collect_sorted_tuples(count_cooccurrences(df)) == [(5, 9, 2)]


def test_confidence_and_lift_count_distinct_buyers(spark):
    purchases = [
        (1, 10),
        (1, 10),
        (1, 20),
        (2, 10),
        (2, 20),
        (3, 10),
        (4, 30),
        (None, 20),
        (5, None),
    ]
    rows = [(*purchase, None, "buy", None) for purchase in purchases] + [
        (3, 20, None, "BUY", 1)
    ]
    actual = collect_sorted_tuples(
        bought_together(events(spark, SCHEMAS["behavior_events"], rows))
    )
    assert actual == [(10, 20, 2, 3, 2, 2 / 3, 4 / 3), (20, 10, 2, 2, 3, 1.0, 4 / 3)]
