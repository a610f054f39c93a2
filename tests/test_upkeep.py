"""Hand-computed test cases for the archive load, persistent SQL views and expiring counters."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shopstream.functions.time import DAY, HOUR
from shopstream.jobs.archive import load_archive, load_item_events
from shopstream.jobs.counters import expiring_counts
from shopstream.operators.windows import SlidingWindows
from shopstream.queries.upkeep import archive_load_job
from shopstream.sinks.tables import read_output
from shopstream.sources.archive import FEED_TO_TABLE, SCHEMAS, read_table
from shopstream.sources.views import run_statement
from shopstream.streaming.runner import Runner
from tests.support.frames import make_arrow_table, collect_sorted_tuples
from tests.support.odd_tables import append_table_file, land

pytestmark = pytest.mark.concurrent


def archived(data_dir: Path, table_name: str, *rows: tuple) -> str:
    return append_table_file(
        str(data_dir), table_name, make_arrow_table(SCHEMAS[table_name], rows)
    )


def get_parquet_file_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def make_access_log_line(second: int, url: str) -> str:
    return f"::1 - - 01/01/1970:00:{second // 60:02}:{second % 60:02} +0000 GET {url}"


def test_archive_load_continues_sequence_and_leaves_other_partitions_untouched(
    spark, tmp_path
):
    existing_rows = [
        (900, 1, "", "fail", 5),
        (40, None, None, None, None),
        (7, 2, "", "fail", DAY + 5),
    ]
    for table_name in FEED_TO_TABLE.values():
        archived(
            tmp_path, table_name, *(existing_rows if table_name == "logins" else [])
        )
    archive_dir = tmp_path / "archive"

    def load_logins(*lines: str) -> None:
        with Runner(spark, str(archive_dir)) as runner:
            load_archive(runner, land(tmp_path, "login", *lines), str(tmp_path))

    load_logins(f"3,,fail,{2 * DAY}", "not a login", "4,,success,9")
    second_day_mtimes = get_parquet_file_mtimes(
        archive_dir / "logins.parquet/event_date=1970-01-02"
    )
    load_logins("4,,success,9")
    all_mtimes = get_parquet_file_mtimes(archive_dir / "logins.parquet")
    load_logins()

    assert second_day_mtimes and second_day_mtimes == get_parquet_file_mtimes(
        archive_dir / "logins.parquet/event_date=1970-01-02"
    )
    assert all_mtimes == get_parquet_file_mtimes(archive_dir / "logins.parquet")
    new_rows = [
        (901, 3, "", "fail", 2 * DAY),
        (903, 4, "", "success", 9),
        (904, 4, "", "success", 9),
    ]
    assert (
        collect_sorted_tuples(read_table(spark, str(archive_dir), "logins"))
        == sorted(existing_rows) + new_rows
    )
    assert collect_sorted_tuples(
        read_output(spark, f"{archive_dir}/rejects"), "line"
    ) == [("not a login",)]


def test_large_date_partition_is_sorted_and_counted_across_multiple_tasks(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    original_conf = session.conf.getAll
    for table_name in set(FEED_TO_TABLE.values()) - {"receipts"}:
        archived(tmp_path, table_name)
    land(tmp_path, "receipt")
    # Synthetic transaction IDs that compress poorly, producing a single file of about 40 MB.
    receipts_df = spark.range(300_000, numPartitions=1).selectExpr(
        "-id AS seq",
        "sha2(string(id), 512) AS tx_id",
        "'card' AS pay_channel",
        "timestamp_seconds(5) AS ts",
    )
    receipts_df.write.option("parquet.block.size", 2**20).parquet(
        f"{tmp_path}/receipts.parquet"
    )

    inventory_df = archive_load_job(session, str(tmp_path))

    assert collect_sorted_tuples(inventory_df) == [
        ("receipts", date(1970, 1, 1), 300_000, 0, 300_000, 5, 5)
    ]
    files = [
        pq.ParquetFile(path.removeprefix("file://"))
        for path in inventory_df.inputFiles()
    ]
    seqs_per_file = [file.read(["seq"])["seq"].to_pylist() for file in files]
    assert max(map(len, seqs_per_file)) < 150_000 and all(
        seqs == sorted(seqs) for seqs in seqs_per_file
    )
    assert max(file.metadata.row_group(0).num_rows for file in files) < 75_000
    plan = inventory_df._jdf.queryExecution().executedPlan().toString()
    assert int(re.search(r"hashpartitioning\(tx_id.*?, (\d+)\)", plan)[1]) >= 3
    assert session.conf.getAll == original_conf


def test_inventory_counts_duplicates_once_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    existing_rows = [
        (1, "", "card", 5),
        (1, "", "card", 5),
        (2, None, "card", 5),
        (3, None, "card", 5),
    ]
    existing_rows += [(4, None, None, None), (5, None, None, None)]
    for table_name in FEED_TO_TABLE.values():
        archived(
            tmp_path, table_name, *(existing_rows if table_name == "receipts" else [])
        )
    land(tmp_path, "receipt", ",card,5", ",card,9", "")
    assert collect_sorted_tuples(archive_load_job(spark, str(tmp_path))) == [
        ("receipts", None, 2, 0, 1, None, None),
        ("receipts", date(1970, 1, 1), 6, 2, 3, 5, 9),
    ]


def test_ad_hoc_sql_reads_archived_and_streamed_events_from_output_only(
    spark, tmp_path
):
    archive_path = archived(
        tmp_path, "behavior_events", (1, 1, 7, 1, "pv", 10), (2, 1, 7, 1, "pv", None)
    )
    source = land(
        tmp_path, "behavior", "1,7,1,pv,59", "1,8,1,pv,20", "1,8,1,buy,20", "1,8"
    )
    output = str(tmp_path / "out")
    session = spark.newSession()
    for _ in range(2):
        with Runner(spark, output) as runner:
            load_item_events(
                runner, source, archive_path, windows=SlidingWindows(60, 60), n=1
            )

    def run_query(statement: str | None = None) -> list[tuple]:
        return collect_sorted_tuples(run_statement(session, output, statement))

    assert run_query("SELECT count(*) FROM item_events") == [(5,)]
    assert run_query("SELECT item_id, cnt FROM item_window_counts") == [(7, 2), (8, 1)]
    assert run_query() == [(60, 1, 7, 2)]
    assert not session.catalog.tableExists("item_events")


def test_late_view_updates_expired_window_without_recreating_state(spark, tmp_path):
    def process_views(*timestamps: int) -> tuple[list, list]:
        source = land(tmp_path, "behavior", *[f"1,1,1,pv,{ts}" for ts in timestamps])
        with Runner(spark, str(tmp_path / "out")) as runner:
            view_counter = expiring_counts(runner, source)["behavior"]
        return collect_sorted_tuples(view_counter.freed()), collect_sorted_tuples(
            view_counter.live()
        )

    assert process_views(5, HOUR) == ([], [(HOUR, 1), (2 * HOUR, 1)])
    assert process_views(HOUR + 1) == ([(HOUR, 1)], [(2 * HOUR, 2)])
    assert process_views(6, 7) == ([(HOUR, 3)], [(2 * HOUR, 2)])


def test_page_window_state_is_evicted_after_one_minute_of_allowed_lateness(
    spark, tmp_path
):
    requests = [(5, "/a"), (120, "/a.css"), (6, "/a"), (121, "/b"), (7, "/a")]
    source = land(
        tmp_path, "access", *[make_access_log_line(*request) for request in requests]
    )
    with Runner(spark, str(tmp_path / "out"), rows_per_step=1) as runner:
        request_counter = expiring_counts(
            runner, source, windows=SlidingWindows(60, 60)
        )["access"]

    assert collect_sorted_tuples(request_counter.freed()) == [(60, "/a", 2)]
    assert collect_sorted_tuples(
        read_output(spark, f"{runner.output}/late_requests"), "ts"
    ) == [(7,)]
    state_df = spark.read.parquet(runner.state_path("page_windows"))
    assert (
        collect_sorted_tuples(state_df, "last_end", "url", "cnt")
        == collect_sorted_tuples(request_counter.live())
        == [(180, "/b", 1)]
    )
    assert len(list(Path(runner.state_path("access_arrivals")).glob("*.json"))) == 2
