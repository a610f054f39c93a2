"""Test that the SQL ranking is exact without materializing every item's count for every window."""

import random
from collections import Counter, defaultdict

import pytest

from shopstream.analytics.item_views_sql import rank_view, ranking_sql, register_views
from shopstream.operators.windows import SlidingWindows
from tests.support.frames import make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

RANKING_IMPLEMENTATIONS = {
    "statement": lambda spark, **kwargs: spark.sql(ranking_sql(**kwargs)),
    "function": lambda spark, **kwargs: rank_view(spark.table("item_events"), **kwargs),
}


def get_max_output_rows(plan) -> int:
    """Return the largest output row count of any operator in an executed plan."""
    metrics = plan.metrics()
    children = plan.children()
    output_rows = (
        metrics.apply("numOutputRows").value()
        if metrics.contains("numOutputRows")
        else 0
    )
    return max(
        [
            output_rows,
            *(
                get_max_output_rows(children.apply(index))
                for index in range(children.size())
            ),
        ]
    )


@pytest.mark.parametrize("way", RANKING_IMPLEMENTATIONS)
def test_long_tail_items_are_not_exploded_per_window(spark, way):
    session, num_items = spark.newSession(), 5000
    session.conf.set("spark.sql.adaptive.enabled", "false")
    columns = ["id AS item_id", "'pv' AS behavior", "timestamp_seconds(id % 300) AS ts"]
    register_views(session.range(num_items).selectExpr(*columns))

    ranking_df = RANKING_IMPLEMENTATIONS[way](session)
    expected = [
        (end, item + 1, item, 1) for end in range(300, 3601, 300) for item in range(5)
    ]
    assert sorted(map(tuple, ranking_df.collect())) == expected
    assert (
        num_items
        <= get_max_output_rows(ranking_df._jdf.queryExecution().executedPlan())
        <= 2 * num_items
    )


@pytest.mark.parametrize("way", RANKING_IMPLEMENTATIONS)
@pytest.mark.parametrize(
    ("size", "slide", "n"),
    [(3600, 300, 5), (700, 300, 1), (100, 300, 2), (600, 300, 1500)],
)
def test_ranking_matches_brute_force_with_near_ties(spark, way, size, slide, n):
    session = spark.newSession()
    rng = random.Random(0)
    views = [
        (rng.randrange(-20, 20), "pv", rng.randrange(-4000, 4000, 50))
        for _ in range(900)
    ]
    register_views(
        make_dataframe(session, "item_id BIGINT, behavior STRING, ts TIMESTAMP", views)
    )

    counts = defaultdict(Counter)
    for item, _, ts in sorted(views):
        for start in range(ts - ts % slide, ts - size, -slide):
            counts[start + size][item] += 1
    expected = [
        (end, rank, *item_and_count)
        for end in sorted(counts)
        for rank, item_and_count in enumerate(counts[end].most_common(n), 1)
    ]
    assert (
        collect_sorted_tuples(
            RANKING_IMPLEMENTATIONS[way](
                session, windows=SlidingWindows(size, slide), n=n
            )
        )
        == expected
    )
