"""Tests for idempotent batch writes, compaction and data skipping in output tables."""

import random

import pytest

from shopstream.functions.ranges import coalesce_ranges
from shopstream.functions.time import DAY, HOUR
from shopstream.sinks import tables
from shopstream.sinks.files import Files
from shopstream.sinks.tables import ARCHIVE_BATCH, AppendTable, UpsertTable, read_output
from shopstream.streaming.history import get_affected_periods, join_stored_rows
from tests.support.frames import make_dataframe, collect_sorted_tuples

ROWS_SCHEMA = "name STRING, ts TIMESTAMP"


def test_replayed_batch_keeps_original_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), ROWS_SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    table.append(make_dataframe(spark, ROWS_SCHEMA, [("a", 1)]), 0)
    table.append(make_dataframe(spark, ROWS_SCHEMA, [("b", 2)]), 1)
    assert collect_sorted_tuples(
        table.append(make_dataframe(spark, ROWS_SCHEMA, [("other", 3)]), 1)
    ) == [("b", 2)]
    assert collect_sorted_tuples(table.read(before=1)) == [("a", 1)]
    assert collect_sorted_tuples(read_output(spark, table.path)) == [
        ("a", 1, 0),
        ("b", 2, 1),
    ]


def test_replay_completes_partially_published_batch(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path / "t"), ROWS_SCHEMA, label="name")
    batch_df = make_dataframe(spark, ROWS_SCHEMA, [("a", 1), ("b", 2)])
    original_move = Files.move

    def fail_on_second_partition(fs, source, target):
        if "name=b" in target:
            raise OSError("the storage is down")
        original_move(fs, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Files, "move", fail_on_second_partition)
        table.append(batch_df, 0)
    table.append(batch_df, 0)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_time_range_read_prunes_date_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), ROWS_SCHEMA, time="ts")
    table.append(
        make_dataframe(
            spark, ROWS_SCHEMA, [("a", -1), ("b", 0), ("c", DAY), ("d", 9 * DAY)]
        ),
        0,
    )
    result_df = table.read(periods=[(-5, -1), (DAY, DAY)])
    assert collect_sorted_tuples(result_df, "name") == [("a",), ("c",)]
    assert len(result_df.inputFiles()) == 2


@pytest.mark.parametrize("layout", [{}, {"label": "name"}, {"time": "ts"}], ids=str)
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(tables, "BUNDLE_SIZES", (3, 9))
    schema = f"id BIGINT, {ROWS_SCHEMA}"
    rng = random.Random(0)
    table = UpsertTable.create(spark, str(tmp_path / "t"), schema, ["id"], **layout)
    current_rows, snapshots = {}, {}
    for batch_id in range(ARCHIVE_BATCH, 10):
        snapshots[batch_id] = sorted(current_rows.values())
        keys = rng.sample(range(8), 3)
        changes = [
            (False, *current_rows.pop(key)) for key in keys if key in current_rows
        ]
        current_rows |= {
            key: (key, rng.choice("ab"), rng.choice([5, DAY])) for key in keys[:2]
        }
        changes += [(True, *current_rows[key]) for key in keys[:2]]
        table.apply(
            make_dataframe(spark, f"is_add BOOLEAN, {schema}", changes).coalesce(1),
            batch_id,
        )

    for batch_id in (0, 3, 7, 9):
        assert collect_sorted_tuples(table.read(before=batch_id)) == snapshots[batch_id]
    assert collect_sorted_tuples(read_output(spark, table.path)) == sorted(
        current_rows.values()
    )
    # Reads only need the archive batch, one compacted bundle of nine batches, and the last batch.
    assert len(table.changes.history().inputFiles()) <= 3 * 2
    assert len(collect_sorted_tuples(table.changes.read_batch(4))) >= 2


def test_state_compaction_deletes_source_batches_except_those_from_earlier_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUNDLE_SIZES", (2, 4))
    for batch_id in range(9):
        if batch_id < 2:
            table = AppendTable(spark, str(tmp_path), ROWS_SCHEMA, is_state=True)
        table.append(
            make_dataframe(spark, ROWS_SCHEMA, [("a", batch_id)]).coalesce(1), batch_id
        )
    assert collect_sorted_tuples(table.read(before=8), "ts") == [
        (ts,) for ts in range(8)
    ]
    remaining_dirs = {path.name for path in tmp_path.rglob("*batch=*")}
    assert remaining_dirs == {
        "batch=0",
        "last_batch=3",
        "last_batch=7",
        "batch=7",
        "batch=8",
    }


def count_scanned_rows(df) -> int:
    """Collect the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        s.metrics().apply("numOutputRows").value()
        for s in scans
        if "parquet" in s.nodeName()
    )


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def test_row_six_hours_late_does_not_scan_intervening_hours(plain, tmp_path):
    table = AppendTable(plain, str(tmp_path / "t"), ROWS_SCHEMA, time="ts")
    ts_expr = f"timestamp_seconds(id * 7919 % {8 * HOUR}) AS ts"
    table.append(
        plain.range(288_000, numPartitions=1).selectExpr("'a' AS name", ts_expr), 0
    )
    batch_df = make_dataframe(plain, ROWS_SCHEMA, [("late", HOUR), ("new", 7 * HOUR)])
    stored_df = table.read(1, get_affected_periods(batch_df, table.seconds, reach_s=5))
    assert stored_df.count() == 2 * 11 * 10
    assert count_scanned_rows(stored_df) <= 8000


def test_merging_one_order_avoids_full_table_scan(plain, tmp_path):
    schema = "order_id BIGINT, amount BIGINT"
    table = UpsertTable.create(
        plain, str(tmp_path / "t"), schema, ["order_id"], sorted_by="order_id"
    )
    archive_df = plain.range(200_000, numPartitions=1).selectExpr(
        "id * 7919 % 200000 AS order_id"
    )
    table.upsert(archive_df.selectExpr("*", "2 * order_id AS amount"), 0)
    merged_df = join_stored_rows(
        table, make_dataframe(plain, schema, [(123_456, 1)]), 1
    ).select("stored.amount")
    assert 0 < count_scanned_rows(merged_df) <= 4000
    assert collect_sorted_tuples(merged_df) == [(246_912,)]


def test_coalesce_ranges_merges_smallest_gaps_first():
    assert coalesce_ranges([]) == []
    assert coalesce_ranges([(20, 21), (0, 9), (2, 3), (10, 10), (13, 13)]) == [
        (0, 10),
        (13, 13),
        (20, 21),
    ]
    assert coalesce_ranges([(20, 21), (0, 10), (13, 13)], most=2) == [(0, 13), (20, 21)]
