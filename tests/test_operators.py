"""Tests that compare the generic operators with brute-force results on seeded random data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, unix_seconds, xxhash64

from shopstream.functions.hashing import bit_position
from shopstream.operators import bloom
from shopstream.operators.changes import (
    initial_changelog,
    compute_changelog,
    replay_changelog,
)
from shopstream.operators.graphs import connected_components, page_rank
from shopstream.operators.joins import interval_join, prefilter_by_time
from shopstream.operators.ranking import top_n_per_window
from shopstream.operators.sequences import match_strict_sequence
from shopstream.operators.shortlist import prune_panes
from shopstream.operators.spans import compute_spans
from shopstream.operators.windows import (
    SlidingWindows,
    events_to_panes,
    sliding_count,
    sliding_count_distinct,
)
from tests.support.frames import events, make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

KEYED_SCHEMA = "seq BIGINT, key BIGINT, member BIGINT, ts TIMESTAMP"
WINDOW_SPECS = [
    SlidingWindows(60, 5),
    SlidingWindows(25, 10),
    SlidingWindows(10, 10),
    SlidingWindows(7, 20),
    SlidingWindows(33, 3),
]


def generate_random_rows(seed: int, num_rows: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.randrange(3), int(rng.paretovariate(0.7)), rng.randrange(-1200, 1200) / 2)
        for _ in range(num_rows)
    ]


def get_window_ends(event_time: float, windows: SlidingWindows) -> range:
    last_end = int(event_time // windows.slide_s) * windows.slide_s + windows.size_s
    return range(last_end, int(event_time // 1), -windows.slide_s)


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
@pytest.mark.parametrize("keys", [[], ["key", "member"]], ids=["total", "keyed"])
def test_sliding_count_matches_builtin_window(spark, keys, windows):
    df = events(
        spark, KEYED_SCHEMA, [*generate_random_rows(0), (None, None, 3), (1, 1, None)]
    )
    window = F.window("ts", f"{windows.size_s} seconds", "1 second")
    per_second_df = df.groupBy(window, *keys).count()
    expected_df = per_second_df.filter(
        unix_seconds("window.start") % windows.slide_s == 0
    )
    expected_df = expected_df.select(unix_seconds("window.end"), *keys, "count")
    assert collect_sorted_tuples(
        sliding_count(df, keys, windows)
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_sliding_distinct_counts_each_member_once_per_window(spark, windows):
    rows = [*generate_random_rows(1), (1, None, 9000)]
    members_by_group = defaultdict(list)
    for key, member, event_time in rows:
        for window_end in get_window_ends(event_time, windows):
            members_by_group[window_end, key].append(member)
    expected = [
        (
            *group_key,
            len(members),
            len(members) - members.count(None),
            len(set(members) - {None}),
        )
        for group_key, members in sorted(members_by_group.items())
    ]
    actual_df = sliding_count_distinct(
        events(spark, KEYED_SCHEMA, rows), ["key"], windows, col("member")
    )
    assert collect_sorted_tuples(actual_df) == expected


def test_window_size_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SlidingWindows(0, 5)


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
@pytest.mark.parametrize("leaders", [1, 4, 200])
def test_prune_panes_preserves_top_n(spark, windows, leaders):
    panes_df = events_to_panes(
        events(spark, KEYED_SCHEMA, generate_random_rows(2, 20_000)),
        ["key", "member"],
        windows,
    )
    # Simulate late rows by excluding some panes from their earliest windows.
    offset_s = greatest(xxhash64("member", "last_end") % 4, lit(0)) * windows.slide_s
    panes_df = panes_df.withColumn("first_end", col("first_end") + offset_s)
    pruned_df = prune_panes(panes_df, "member", windows, 2, ["key"], leaders)
    expected_df = top_n_per_window(panes_df, "member", windows, 2, ["key"])
    assert collect_sorted_tuples(
        top_n_per_window(pruned_df, "member", windows, 2, ["key"])
    ) == collect_sorted_tuples(expected_df)


def test_prune_panes_drops_long_tail(spark):
    windows = SlidingWindows(60, 5)
    panes_df = events_to_panes(
        events(spark, KEYED_SCHEMA, generate_random_rows(3, 20_000)),
        ["member"],
        windows,
    )
    pruned_df = prune_panes(panes_df, "member", windows, 2)
    assert pruned_df.distinct().count() < panes_df.distinct().count() / 3


def test_prune_panes_preaggregates_duplicates_when_shuffle_is_needed(harsh):
    windows = SlidingWindows(60, 5)
    panes_df = events_to_panes(
        events(harsh, KEYED_SCHEMA, [(1, 1, 7)] * 500), ["member"], windows
    )
    assert collect_sorted_tuples(prune_panes(panes_df, "member", windows, 2)) == [
        (1, 10, 65, 500)
    ]


@pytest.mark.parametrize("seed", range(6))
def test_compute_spans_matches_sequential_scan_per_key(harsh, seed):
    rng = random.Random(seed)
    kind_probability = [0.5, 0.9, 1][seed % 3]
    num_ticks = [8, 150][seed % 2]
    rows = []
    for _ in range(400):
        key = rng.choice([1, 1, 1, 2, rng.randrange(50)])
        clock = rng.randrange(num_ticks)
        timeout = rng.choice([-1, 0, 2, 2, 5, 40])
        rows.append((key, rng.random() < kind_probability, clock, clock + timeout))

    expected, current_spans = [], {}
    for seq, (key, kind, clock, deadline) in sorted(
        enumerate(rows), key=lambda row: row[1][2]
    ):
        span = current_spans.get(key)
        if span is None or span["closed"] or clock > span["deadline"]:
            span = current_spans[key] = dict(
                key=key, seq=seq, kind=kind, deadline=deadline, size=0
            )
            expected.append(span)
        span.update(size=span["size"] + 1, closed=kind != span["kind"], last_seq=seq)

    schema = "seq BIGINT, key BIGINT, kind BOOLEAN, clock BIGINT, deadline BIGINT"
    actual = collect_sorted_tuples(
        compute_spans(events(harsh, schema, rows), "key", longest_wait=40), *expected[0]
    )
    assert actual == sorted(tuple(span.values()) for span in expected)


@pytest.mark.parametrize("bounds", [(-3, 5), (0, 0), (10, 40), (-7.5, -2)], ids=str)
def test_interval_join_returns_each_matching_pair_once(spark, bounds):
    left_rows = generate_random_rows(4)
    right_rows = generate_random_rows(5)
    expected = [
        (i, j)
        for i, (left_key, _, start) in enumerate(left_rows)
        for j, (right_key, _, end) in enumerate(right_rows)
        if left_key == right_key and bounds[0] <= end - start <= bounds[1]
    ]
    left_df = events(spark, KEYED_SCHEMA, left_rows).selectExpr(
        "seq AS i", "key", "ts AS start"
    )
    right_df = events(spark, KEYED_SCHEMA, right_rows).selectExpr(
        "seq AS j", "key", "ts AS end"
    )
    joined_df = interval_join(left_df, right_df, ["key"], ("start", "end"), *bounds)
    assert collect_sorted_tuples(joined_df, "i", "j") == expected != []


def test_prefilter_by_time_keeps_rows_near_anchor_with_null_key(spark):
    df = make_dataframe(
        spark,
        "key BIGINT, s BIGINT",
        [(k, s) for k in (None, 1) for s in range(-50, 50)],
    )
    anchors_df = make_dataframe(spark, "key BIGINT, s BIGINT", [(None, -1)])
    actual = set(
        collect_sorted_tuples(prefilter_by_time(df, anchors_df, ["key"], col("s"), 10))
    )
    assert (
        {(None, s) for s in range(-11, 10)}
        <= actual
        <= {(None, s) for s in range(-21, 20)}
    )


def test_match_strict_sequence_supports_per_step_conditions(spark):
    rows = [
        (1, "a", 0),
        (1, "b", 1),
        (2, "x", 1),
        (1, "c", 2),
        (1, "a", 3),
        (1, None, 4),
    ]
    rows += [(1, "b", 5), (1, "c", 5), (1, "a", 6), (1, "b", 7), (1, "c", 16)]
    df = events(spark, "seq BIGINT, key BIGINT, letter STRING, ts TIMESTAMP", rows)
    steps = [col("letter") == letter for letter in "abc"]
    assert collect_sorted_tuples(match_strict_sequence(df, ["key"], steps, 10)) == [
        (1, 0, 3, 0, 2)
    ]
    inclusive_df = match_strict_sequence(df, ["key"], steps, 10, inclusive=True)
    assert collect_sorted_tuples(inclusive_df, "last_seq") == [(3,), (10,)]


def test_replaying_changelog_reproduces_next_snapshot(spark):
    schema = "name STRING, cnt BIGINT"
    before_df = make_dataframe(spark, schema, [(None, 1), ("a", 1), ("b", None)])
    after_df = make_dataframe(spark, schema, [(None, 1), ("a", 2)])
    changelog_df = compute_changelog(before_df, after_df)
    assert collect_sorted_tuples(changelog_df) == [
        (False, "a", 1),
        (False, "b", None),
        (True, "a", 2),
    ]
    assert collect_sorted_tuples(
        replay_changelog(initial_changelog(before_df).union(changelog_df))
    ) == collect_sorted_tuples(after_df)


@pytest.mark.parametrize(
    ("bits", "multiplier"), [(2**29, 61), (8, 61), (1000, 31), (2**45, 10**9)]
)
def test_bit_position_matches_polynomial_string_hash(spark, bits, multiplier):
    user_ids = [
        sign * (10**power - offset)
        for power in range(19)
        for offset in (0, 1)
        for sign in (1, -1)
    ]
    user_ids += [2**63 - 1, -(2**63), 1234567890123456789]

    def compute_hash(user_id: int) -> int:
        position = 0
        for character in str(user_id):
            position = (position * multiplier + ord(character)) % bits
        return position

    users_df = make_dataframe(spark, "id BIGINT", [(user_id,) for user_id in user_ids])
    actual_df = users_df.select(
        "id", bit_position("id", bits, multiplier).alias("position")
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (user_id, compute_hash(user_id)) for user_id in user_ids
    )


def test_scalable_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    small_filter = bloom.build(spark.range(3000), "id", bloom.compute_num_words(3000))
    large_filter = bloom.build(
        spark.range(3000, 24_000), "id", bloom.compute_num_words(24_000)
    )
    absent_df = bloom.filter_definitely_absent(
        spark.range(64_000), "id", small_filter.union(large_filter)
    )
    min_id, absent_count = absent_df.agg(F.min("id"), count("*")).first()
    assert min_id >= 24_000 and absent_count > 0.99 * 40_000


def test_connected_components_merges_chains_spanning_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    chain = list(range(1500))
    random.Random(0).shuffle(chain)
    star_edges = [(-1, -leaf) for leaf in range(2, 500)]
    edges = [*zip(chain, chain[1:]), *star_edges, (2**63 - 1, -(2**63)), (9999, 9999)]
    components_df = connected_components(
        make_dataframe(session, "a BIGINT, b BIGINT", edges)
    )
    component_ids = dict(collect_sorted_tuples(components_df))
    assert sorted(Counter(component_ids.values()).values()) == [2, 499, 1500]
    assert all(
        component_ids[a] == component_ids[b] == component_ids[component_ids[a]]
        for a, b in edges[:-1]
    )


def test_page_rank_converges_with_dangling_nodes_and_closed_cycles(spark):
    edges = [(0, 1, 1.0), (1, 0, 1.0), (2, 0, 0.25), (2, 3, 0.75), (4, 2, 1.0)]
    transition_matrix = np.zeros((5, 5))
    for source, target, probability in edges:
        transition_matrix[target, source] = probability
    transition_matrix[:, 3] = 1 / 5
    expected = np.linalg.solve(np.eye(5) - 0.5 * transition_matrix, np.full(5, 0.5 / 5))
    edges_df = make_dataframe(
        spark, "source BIGINT, target BIGINT, share DOUBLE", edges
    )
    actual = [
        score for _, score in collect_sorted_tuples(page_rank(edges_df, damping=0.5))
    ]
    assert actual == pytest.approx(expected, abs=1e-9)
