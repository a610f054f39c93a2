"""Query plan tests for skew handling, size-based broadcasts and scan pruning."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from shopstream.analytics.items import view_counts
from shopstream.operators.joins import interval_join
from shopstream.operators.ranking import top_n
from shopstream.operators.windows import SlidingWindows, sliding_count
from shopstream.plans.lineage import materialize, get_checkpoint_dir, stage, unstage
from shopstream.plans.sizing import estimate_bytes, estimate_num_tasks
from shopstream.plans.skew import SLICE, LookupTable, salted_inner_join, slice_hot_keys
from shopstream.plans.timeline import Timeline, max_aggregate, least, total
from tests.support.expected import QUERIES
from tests.support.frames import (
    events,
    make_dataframe,
    create_stress_session,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.concurrent


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_codegen_method_size(df) -> int:
    """Execute the DataFrame and return the size in bytes of its largest generated method."""
    df.collect()
    debug = df.sparkSession._jvm.org.apache.spark.sql.execution.debug.package
    code = debug.codegenString(df._jdf.queryExecution().executedPlan())
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


@pytest.fixture(scope="module")
def skewed(harsh):
    rng = random.Random(0)
    keys = [1] * 5 + [None] * 3 + [2, 3, 4]
    times = [None, 5, 5, 5, *range(9)]
    rows = [
        (rng.choice(keys), rng.choice(times), rng.choice(times)) for _ in range(300)
    ]
    events_df = events(
        harsh, "seq BIGINT, key BIGINT, ts TIMESTAMP, value BIGINT", rows
    )
    return events_df.withColumn("text", col("seq").cast("string"))


# Clustered timestamps and strings are sliced at quantiles; uniform seq values use equal ranges.
KEY_ORDER_CASES = [
    (keys, order)
    for keys in (["key"], [])
    for order in (["ts", "seq"], ["text"], ["seq"])
]


@pytest.mark.parametrize(
    "time", ["seq", "0", "greatest(seq, 60000)", "pow(seq, 9)", "int(NULL)"]
)
def test_hot_key_is_sliced_evenly_for_any_time_distribution(spark, time):
    df = spark.range(120_000).selectExpr("id AS seq", "if(id % 3 = 0, 0, id) AS key")
    df = df.withColumn("ts", expr(time))
    slice_sizes_df = (
        slice_hot_keys(df, ["key"], ["ts", "seq"]).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 120_000 / 8 / 2


def test_slice_hot_keys_is_noop_without_skew(spark):
    df = spark.range(50_000).selectExpr("id AS seq", "id % 1000 AS key")
    assert slice_hot_keys(df, ["key"], ["seq"]) is df


@pytest.mark.parametrize(("keys", "order"), KEY_ORDER_CASES, ids=str)
def test_sliced_aggregates_match_builtin_window_functions(skewed, keys, order):
    value = col("value")
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(*order)
    timeline = Timeline.of(skewed, keys, order)
    assert SLICE in timeline.sliced.columns
    aggregated = (
        timeline.preceding(a=max_aggregate(value))
        .following(b=least(value))
        .overall(c=total(value))
    )
    expected_df = skewed.withColumns(
        {
            "a": F.max(value).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "b": F.min(value).over(
                ordered_window.rowsBetween(1, Window.unboundedFollowing)
            ),
            "c": F.sum(value).over(partition_window),
            "d": row_number().over(ordered_window),
        }
    )
    assert collect_sorted_tuples(
        aggregated.numbered("d").rows, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize(("keys", "order"), KEY_ORDER_CASES, ids=str)
def test_lag_and_lead_match_builtin_window_functions_across_multiple_slices(
    skewed, keys, order
):
    seq_struct = struct("seq")
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    lag_columns = [f"back_{offset}" for offset in range(1, 16)]
    actual_df = (
        Timeline.of(skewed, keys, order)
        .lag(seq_struct, *lag_columns)
        .lead(seq_struct, "next")
        .rows
    )
    expected_df = skewed.withColumns(
        {
            name: lag(seq_struct, offset).over(ordered_window)
            for offset, name in enumerate(lag_columns, 1)
        }
    ).withColumn("next", lead(seq_struct).over(ordered_window))
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("keys", [["key"], []], ids=str)
def test_timeline_scales_to_thousands_of_slices(spark, keys):
    session = create_stress_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    df = session.range(60_000).selectExpr(
        "id AS seq", "int(id % 1) AS key", "id % 1 AS ts"
    )
    timeline = Timeline.of(stage(df), keys)
    assert timeline.sliced.select(SLICE).distinct().count() > 10_000
    numbered_df = timeline.numbered("nth").lag(struct("nth"), "previous").rows
    assert (
        get_max_codegen_method_size(timeline.sliced) < 8000
    ), "the JVM would not compile this"
    assert (
        numbered_df.filter("nth = seq + 1 AND zeroifnull(previous.nth) = seq").count()
        == 60_000
    )


def test_chained_timeline_steps_do_not_add_file_scans(skewed):
    timeline = Timeline.of(stage(skewed), ["key"]).numbered("step_0")
    for step in range(4):
        timeline = timeline.preceding(
            **{f"step_{step + 1}": max_aggregate(col(f"step_{step}"))}
        )
        assert get_executed_plan(timeline.rows).count("FileScan") == 2
    assert timeline.rows.filter(
        "NOT step_4 <=> nullif(greatest(step_0 - 4, 0), 0)"
    ).isEmpty()


def test_top_n_ranks_in_two_stages_when_n_is_too_large_for_limit_pushdown(spark):
    df = spark.range(90_000).selectExpr(
        "id % 1 AS board", "id AS entry", "id div 2 AS cnt"
    )
    ranking_df = top_n(df, ["board"], "entry", 1500)
    assert get_executed_plan(ranking_df).count("Window [") == 2
    expected = sorted(range(90_000), key=lambda entry: (-(entry // 2), entry))[:1500]
    assert collect_sorted_tuples(ranking_df, "rank", "entry") == list(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_equivalent_salted_join(harsh, skewed, how):
    lookup_df = make_dataframe(
        harsh, "key BIGINT, name STRING", [(1, "hot"), (2, "cold"), (9, "unused")]
    )
    joined_df = LookupTable(lookup_df, ["key"]).join(skewed, how)
    assert "_salt" in get_executed_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_matches_builtin_join_with_skew_on_both_sides(skewed):
    left_df = skewed.select("key", "seq")
    right_df = skewed.selectExpr("value % 4 AS key", "ts")
    joined_df = salted_inner_join(left_df, right_df, ["key"])
    assert "_left" in get_executed_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("copied", ["start", "end"])
def test_interval_join_balances_partitions_with_duplicate_keys_on_either_side(
    spark, copied
):
    session = create_stress_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def make_join_input(side: str):
        key_expr = "if(id % 3 = 0, 0, id)" if side == copied else "id"
        time_expr = f"timestamp_seconds(9) AS {side}"
        return session.range(30_000).selectExpr(
            f"id AS {side}_id", f"{key_expr} AS key", time_expr
        )

    joined_df = interval_join(
        make_join_input("start"),
        make_join_input("end"),
        ["key"],
        ("start", "end"),
        -3,
        5,
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_small_lookup_is_broadcast(spark):
    joined_df = LookupTable(spark.range(3), ["id"]).join(spark.range(10**9))
    assert "BroadcastHashJoin" in get_executed_plan(
        joined_df
    ) and "hashpartitioning" not in get_executed_plan(joined_df)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())


def test_unstage_deletes_only_staged_tables(spark):
    staged_df = stage(spark.range(3))
    staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
    unstage(spark.read.parquet(str(staging_dir)))
    assert staged_df.count() == 3
    unstage(staged_df)
    assert not staging_dir.exists()


def test_size_estimates_do_not_compound_across_staged_self_joins(spark):
    df = spark.range(10, numPartitions=1)
    for _ in range(4):
        df = stage(df.join(df, "id"))
    assert estimate_bytes(df) < 10_000


def test_estimate_num_tasks_is_clamped_between_cores_and_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    cores = spark.sparkContext.defaultParallelism
    assert estimate_num_tasks(session.range(10)) == cores
    assert cores < estimate_num_tasks(session.range(10**7), growth=720) < 5000
    assert estimate_num_tasks(session.range(10**12)) == 5000


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_item_ranking_prunes_columns_and_pushes_down_filter_and_limit(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(QUERIES["hot_items_topn"](session, sample_dir))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan
    assert "EqualNullSafe(behavior,pv)" in plan
    assert "row_number(), 5, Partial" in plan


@pytest.mark.parametrize(
    "name", ["marketing_by_channel", "traffic_sliding", "uv_hourly_bitmap"]
)
def test_window_counts_use_hash_aggregate_without_expand(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert (
        "HashAggregate" in plan and "Expand" not in plan and "SortAggregate" not in plan
    )


def has_same_rows(actual_df, expected_df) -> bool:
    return (
        actual_df.exceptAll(expected_df).isEmpty()
        and actual_df.count() == expected_df.count()
    )


def test_long_tail_item_views_are_shuffled_once(spark, tmp_path):
    behavior_df = spark.range(200_000, numPartitions=2).selectExpr(
        "if(id % 5 = 0, 7, pmod(xxhash64(id), 50000)) AS item_id",
        "'pv' AS behavior",
        "timestamp_seconds(id div 4) AS ts",
    )
    behavior_df.write.parquet(f"{tmp_path}/behavior_events.parquet")

    def get_shuffle_bytes(build_query) -> int:
        return measure_shuffle_bytes(
            spark, lambda: build_query().write.format("noop").mode("append").save()
        )

    baseline_bytes = get_shuffle_bytes(lambda: view_counts(behavior_df))
    assert (
        get_shuffle_bytes(lambda: QUERIES["item_view_counts"](spark, str(tmp_path)))
        < 0.6 * baseline_bytes
    )


@pytest.mark.parametrize("busy", ["7", "NULL"])
@pytest.mark.parametrize(
    "windows", [SlidingWindows(25, 10), SlidingWindows(7, 20)], ids=str
)
def test_long_tail_count_matches_default_with_nulls_duplicates_and_burst(
    spark, busy, windows
):
    tail_df = spark.range(60_000).selectExpr(
        "nullif(id % 1000, 0) AS key", "timestamp_seconds(nullif(id, 5) - 30000) AS ts"
    )
    burst_df = spark.range(60_000).selectExpr(f"bigint({busy})", "timestamp_seconds(9)")
    df = tail_df.union(tail_df.filter("key IS NULL OR key < 50")).union(burst_df)
    actual_df = sliding_count(df, ["key"], windows, long_tail=True)
    assert "xxhash64" in get_executed_plan(
        actual_df
    ) and "partial_sum" in get_executed_plan(actual_df)
    assert has_same_rows(actual_df, sliding_count(df, ["key"], windows))


@pytest.mark.parametrize("count", [0, 1, 200_000])
def test_all_panes_are_preaggregated_without_sparse_tail(spark, count):
    df = spark.range(count).selectExpr(
        "id % 100 AS key", "timestamp_seconds(id div 100) AS ts"
    )
    actual_df = sliding_count(df, ["key"], SlidingWindows(25, 10), long_tail=True)
    assert "xxhash64" not in get_executed_plan(
        actual_df
    ) and "partial_sum" in get_executed_plan(actual_df)
    assert has_same_rows(actual_df, sliding_count(df, ["key"], SlidingWindows(25, 10)))


def test_partition_count_scales_with_long_tail_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    df = session.range(10**6).selectExpr("id AS key", "timestamp_seconds(id) AS ts")
    plan = get_executed_plan(
        sliding_count(df, ["key"], SlidingWindows(25, 10), long_tail=True)
    )
    assert int(re.search(r"hashpartitioning\(key.*?, (\d+)\)", plan)[1]) >= 6
