"""Jobs produce the same tables regardless of how input is batched or where they are interrupted."""

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.jobs import logins, orders, topics, trending
from shopstream.plans.lineage import fresh_folder
from shopstream.queries import support
from shopstream.queries.items import HOT_ITEMS_JOB_SQL
from shopstream.sinks import tables
from shopstream.sinks.files import Files
from shopstream.sources.archive import SCHEMAS
from shopstream.streaming.runner import Runner
from tests.support import odd_tables
from tests.support.expected import QUERIES, assert_same_rows, connect, verify
from tests.support.frames import make_arrow_table, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

# Maps each query that wraps a job to that job's streaming input tables.
STREAMING_JOB_INPUTS = {
    "ad_blacklist_merge": ["feed_lines"],
    "ad_click_cap_live": ["ad_clicks"],
    "ad_province_job": ["feed_lines"],
    "archive_load_job": ["feed_lines"],
    "behavior_dedup_stream": ["behavior_events"],
    "cart_timeout_stream": ["behavior_events"],
    "hot_items_job": ["behavior_topic"],
    "hot_items_sql_job": ["feed_lines"],
    "hot_pages_job": ["feed_lines"],
    "hot_pages_revision_stream": ["access_log"],
    "ingest_behavior": ["feed_lines"],
    "labeled_alerts_stream": ["ad_clicks", "logins", "order_events"],
    "login_fail_bursts_job": ["feed_lines"],
    "login_fail_pairs_job": ["feed_lines"],
    "login_fail_streaks_job": ["feed_lines"],
    "marketing_by_channel_job": ["marketing_events"],
    "marketing_total_job": ["marketing_events"],
    "new_visitors_approx": ["behavior_events"],
    "order_status_job": ["feed_lines"],
    "order_status_merge": ["feed_lines"],
    "order_timeout_job": ["feed_lines"],
    "page_counts_job": ["feed_lines"],
    "page_views_job": ["feed_lines"],
    "quarantine_lines": ["feed_lines"],
    "sql_statement_job": ["feed_lines"],
    "state_expiry_job": ["feed_lines"],
    "topic_ingest": ["behavior_topic"],
    "traffic_hourly_merge": ["feed_lines"],
    "tx_interval_join_job": ["feed_lines"],
    "tx_reconcile_job": ["feed_lines"],
    "unique_visitors_bitmap_job": ["feed_lines"],
    "unique_visitors_job": ["feed_lines"],
    "uv_sketch_rollup": ["behavior_events"],
    "visitor_sessions_stream": ["behavior_events"],
}

# Maps each query whose job depends on arrival order to its input table.
ORDERED_JOB_INPUTS = {
    "ad_click_cap_live": "ad_clicks",
    "behavior_dedup_stream": "behavior_events",
    "hot_pages_job": "feed_lines",
    "hot_pages_revision_stream": "access_log",
    "login_fail_bursts_job": "feed_lines",
    "login_fail_streaks_job": "feed_lines",
    "order_status_live": "order_events",
    "page_counts_job": "feed_lines",
    "state_expiry_job": "feed_lines",
}

_OUTPUT_CONF_KEY = "spark.test.output"
_FILES_PER_BATCH_CONF_KEY = "spark.test.filesPerBatch"


class Outage(Exception):
    pass


@cache
def inputs() -> dict[str, pa.Table]:
    return odd_tables.build_tables(seed=1)


@pytest.fixture(scope="module")
def outages():
    """Yield a map of output directory to batch commits left before a simulated storage failure.

    Also patches queries to read their output directory and batch size from the session config,
    and lowers the compaction threshold for tables.
    """
    remaining_commits: dict[str, int] = {}
    original_move = Files.move

    def move_or_fail(fs: Files, source: str, target: str) -> None:
        original_move(fs, source, target)
        for output in [
            folder for folder in list(remaining_commits) if folder in target
        ]:
            remaining_commits[output] -= "/_committed/" in target
            if remaining_commits[output] <= 0:
                raise Outage("the storage is down")

    def make_runner(spark, output: str) -> Runner:
        files_per_batch = int(spark.conf.get(_FILES_PER_BATCH_CONF_KEY, "0")) or None
        return Runner(spark, output, files_per_batch=files_per_batch)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(support, "Runner", make_runner)
        patch.setattr(Files, "move", move_or_fail)
        patch.setattr(
            support, "fresh_folder", lambda spark: spark.conf.get(_OUTPUT_CONF_KEY)
        )
        patch.setattr(tables, "BUNDLE_SIZES", (2,))
        yield remaining_commits


def delete_last_commits(output: str) -> None:
    """Delete each query's last checkpoint commit to simulate a crash between write and commit."""
    for commits_dir in Path(output).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("job", [trending.hot_pages, logins.login_fail_streaks])
def test_state_size_stays_bounded_over_forty_steps(spark, tmp_path, job):
    lines = []
    for second in range(0, 40 * 300, 50):
        timestamp = (
            f"01/01/1970:{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"
        )
        lines += [("access", f"::1 - - {timestamp} +0000 GET /{second % 7}")] * 3
        lines += [("login", f"7,,fail,{second}")] * 3
    rows = make_arrow_table(
        SCHEMAS["feed_lines"], [(seq, *line) for seq, line in enumerate(lines)]
    )
    source = odd_tables.append_table_file(str(tmp_path), "feed_lines", rows)
    state_sizes = []

    class StateSizeTrackingRunner(Runner):
        def remember(self, name, batch_id, value):
            super().remember(name, batch_id, value)
            state_sizes.append(
                sum(
                    path.stat().st_size
                    for path in Path(self.output, "state").rglob("*")
                )
            )

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    with StateSizeTrackingRunner(
        session, str(tmp_path / "out"), rows_per_step=18
    ) as runner:
        table = job(runner, source)
    assert len(state_sizes) > 40 and max(state_sizes[20:]) < 1.1 * max(state_sizes[:10])
    assert (
        verify(
            f"{job.__name__}_job",
            timestamps_to_epoch_seconds(table.read()),
            str(tmp_path),
        )
        > 0
    )


@pytest.mark.parametrize("name", ORDERED_JOB_INPUTS)
def test_rows_shuffled_across_files_are_processed_in_order_despite_outage(
    name, spark, outages
):
    session = spark.newSession()
    data_dir = fresh_folder(spark)
    output = fresh_folder(spark)
    session.conf.set(_OUTPUT_CONF_KEY, output)
    session.conf.set(_FILES_PER_BATCH_CONF_KEY, "1")
    rows = inputs()[ORDERED_JOB_INPUTS[name]]
    shuffled = rows.take(random.Random(0).sample(range(len(rows)), len(rows)))
    for chunk in odd_tables.deliveries(shuffled, 3):
        odd_tables.append_table_file(data_dir, ORDERED_JOB_INPUTS[name], chunk)

    outages[output] = 3
    with pytest.raises(StreamingQueryException, match="the storage is down"):
        QUERIES[name](session, data_dir)
    del outages[output]
    assert verify(name, QUERIES[name](session, data_dir), data_dir) > 0
    state_dirs = list(Path(output).glob("state/*arrivals"))
    assert state_dirs and all(
        (state_dir / "2.json").exists() for state_dir in state_dirs
    )


@pytest.mark.parametrize("name", STREAMING_JOB_INPUTS)
def test_output_is_unaffected_by_incremental_loads_outage_and_replay(
    name, spark, outages
):
    session = spark.newSession()
    data_dir = fresh_folder(spark)
    output = fresh_folder(spark)
    session.conf.set(_OUTPUT_CONF_KEY, output)
    for table in inputs().keys() - STREAMING_JOB_INPUTS[name]:
        odd_tables.append_table_file(data_dir, table, inputs()[table])

    def append_chunk(index: int) -> None:
        for table in STREAMING_JOB_INPUTS[name]:
            odd_tables.append_table_file(
                data_dir, table, odd_tables.deliveries(inputs()[table], 3)[index]
            )

    append_chunk(0)
    QUERIES[name](session, data_dir)
    delete_last_commits(output)
    QUERIES[name](session, data_dir)

    append_chunk(1)
    outages[output] = 1
    try:
        QUERIES[name](session, data_dir)
    except StreamingQueryException as error:
        assert "the storage is down" in str(error)
    del outages[output]

    append_chunk(2)
    assert verify(name, QUERIES[name](session, data_dir), data_dir) > 0


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_JOB_INPUTS if name.endswith("_merge")]
)
def test_merge_recovers_from_outage_after_every_write(name, spark, odd_dir, outages):
    session = spark.newSession()
    output = fresh_folder(spark)
    session.conf.set(_OUTPUT_CONF_KEY, output)
    failure_count = 0
    while True:
        outages[output] = 1
        try:
            merged_df = QUERIES[name](session, odd_dir)
            break
        except (Outage, StreamingQueryException) as error:
            assert "the storage is down" in str(error)
            failure_count += 1
    assert failure_count >= 2
    verify(name, merged_df, odd_dir)
    verify(name, QUERIES[name](session, odd_dir), odd_dir)


def run_incrementally(
    spark, base_dir: Path, table: str, job, count: int = 3, **job_kwargs
):
    """Append a table to ``data`` in ``count`` chunks, resuming the job after each one."""
    for chunk in odd_tables.deliveries(inputs()[table], count):
        source = odd_tables.append_table_file(str(base_dir / "data"), table, chunk)
        with Runner(spark, str(base_dir / "out")) as runner:
            result = job(runner, source, **job_kwargs)
    return source, result


def test_live_order_status_is_independent_of_input_batching(spark, tmp_path):
    source, _ = run_incrementally(
        spark, tmp_path, "order_events", orders.order_verdicts_live
    )
    delete_last_commits(str(tmp_path / "out"))
    for _ in range(2):
        with Runner(spark, str(tmp_path / "out")) as runner:
            status_table = orders.order_verdicts_live(runner, source, end_of_input=True)
        verify(
            "order_status_live",
            status_table.read().drop("label"),
            str(tmp_path / "data"),
        )


def test_changelog_of_resumed_job_reconstructs_ranking(spark, tmp_path):
    job = trending.hot_item_messages
    _, changelog = run_incrementally(
        spark, tmp_path, "behavior_topic", job, starting_offsets="earliest"
    )
    columns = ["batch", "as_of", "is_add", "window_end", "rank", "item_id", "cnt"]
    ranking = {}
    for _, _, is_add, window_end, rank, *entry in collect_sorted_tuples(
        changelog.history(), *columns
    ):
        if is_add:
            assert (window_end, rank) not in ranking
            ranking[window_end, rank] = entry
        else:
            assert ranking.pop((window_end, rank)) == entry
    with connect(str(tmp_path / "data")) as db:
        expected = db.sql(HOT_ITEMS_JOB_SQL).fetchall()
    assert_same_rows([(*key, *entry) for key, entry in ranking.items()], expected)


def test_resumed_publisher_sends_each_line_exactly_once(spark, tmp_path):
    topic_dir = str(tmp_path / "topic")
    job = topics.publish_behavior
    source, _ = run_incrementally(
        spark, tmp_path, "feed_lines", job, count=2, destination=topic_dir
    )
    delete_last_commits(str(tmp_path / "out"))
    with Runner(spark, str(tmp_path / "out")) as runner:
        published = job(runner, source, topic_dir)
    lines = [
        row for row in inputs()["feed_lines"].to_pylist() if row["feed"] == "behavior"
    ]
    expected = [(row["seq"], row["line"].encode()) for row in lines]
    assert collect_sorted_tuples(published.read(), "msg_offset", "payload") == expected


def test_resuming_with_different_settings_raises(spark, tmp_path, empty_dir):
    source = f"{empty_dir}/feed_lines.parquet"
    with Runner(spark, str(tmp_path)) as runner:
        orders.order_timeout(runner, source)
    with pytest.raises(ValueError, match="was started with"), Runner(
        spark, str(tmp_path)
    ) as runner:
        orders.order_timeout(runner, source, timeout_s=60)


def test_late_row_with_lower_seq_is_processed_in_arrival_order(spark, tmp_path):
    for event in [(7, 1, "create", "", 1000), (3, 1, "pay", "t1", 1010)]:
        rows = make_arrow_table(SCHEMAS["order_events"], [event])
        source = odd_tables.append_table_file(
            str(tmp_path / "data"), "order_events", rows
        )
        with Runner(spark, str(tmp_path / "out")) as runner:
            status_table = orders.order_verdicts_live(runner, source)
    assert collect_sorted_tuples(status_table.read()) == [(1, "paid", 7, 3, "paid")]
