"""Tests for job side outputs, configuration and continuous execution."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shopstream.analytics import ads, pages
from shopstream.analytics.ads import ClickCap
from shopstream.functions.time import DAY, HOUR
from shopstream.jobs import (
    alerts,
    ingest,
    logins,
    orders,
    payments,
    shoppers,
    topics,
    traffic,
    trending,
)
from shopstream.jobs.ads import ad_province
from shopstream.operators.lateness import with_max_event_time
from shopstream.operators.ranking import format_leaderboard
from shopstream.operators.windows import SlidingWindows
from shopstream.sinks.tables import read_output
from shopstream.sources.archive import SCHEMAS, read_table, get_table_path
from shopstream.sources.feeds import ACCESS, AD, parse_lines
from shopstream.sources.views import open_views
from shopstream.streaming.runner import Runner
from tests.support.expected import verify
from tests.support.frames import make_arrow_table, collect_sorted_tuples
from tests.support.odd_tables import append_table_file, land

pytestmark = pytest.mark.concurrent


def process_all_available(runner: Runner) -> None:
    for query in runner.queries:
        # The first call may return after a trigger that listed files before the latest one arrived.
        query.processAllAvailable()
        query.processAllAvailable()


def labels(table_path: str) -> set[str]:
    return {path.name.partition("=")[2] for path in Path(table_path).glob("[!_]*=*")}


def test_hot_pages_writes_leaderboards_late_requests_and_rejects(
    spark, tmp_path, odd_dir
):
    output_dir = str(tmp_path / "out")
    with Runner(spark, output_dir) as runner:
        ranking = trending.hot_pages(runner, get_table_path(odd_dir, "feed_lines"))
    parsed_df = parse_lines(
        read_table(spark, odd_dir, "feed_lines"), ACCESS, on_error="keep"
    )
    dropped_df = pages.find_dropped_requests(
        with_max_event_time(parsed_df.filter("reason IS NULL"))
    )
    expected = {
        "leaderboards": format_leaderboard(ranking.read(), "url"),
        "late_requests": dropped_df,
        "access_rejects": parsed_df.filter("reason IS NOT NULL").select(
            "seq", "reason", "line"
        ),
    }
    for name, df in expected.items():
        assert (
            collect_sorted_tuples(
                read_output(spark, f"{output_dir}/{name}"), *df.columns
            )
            == collect_sorted_tuples(df)
            != []
        )


def test_ad_province_respects_click_cap_utc_offset_and_windows(
    spark, tmp_path, odd_dir
):
    output_dir = str(tmp_path / "out")
    cap = ClickCap(clicks=20, utc_offset_s=-3 * HOUR)
    windows = SlidingWindows(700, 300)
    with Runner(spark, output_dir, files_per_batch=1) as runner:
        counts = ad_province(
            runner, get_table_path(odd_dir, "feed_lines"), cap=cap, windows=windows
        )
    clicks_df = parse_lines(
        read_table(spark, odd_dir, "feed_lines"), AD, on_error="drop"
    )
    assert collect_sorted_tuples(counts.read()) == collect_sorted_tuples(
        ads.clicks_by_province(clicks_df, cap, windows)
    )
    warnings = collect_sorted_tuples(read_output(spark, f"{output_dir}/warnings"))
    assert warnings == collect_sorted_tuples(ads.blacklist_warnings(clicks_df, cap))
    assert {row[-1] for row in warnings} == {"click over 20 times"}


def test_quarantine_partitions_rejects_by_feed_and_counts_every_line(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    land(tmp_path, "receipt", "t1,card,5", "t2,card", "t3,card,soon")
    source = land(tmp_path, "weather", "sunny")
    with Runner(spark, output_dir) as runner:
        ingest.quarantine(runner, source)
    assert labels(f"{output_dir}/quarantine") == {"receipt", "unknown"}
    report_df = read_output(spark, f"{output_dir}/report").drop("batch")
    assert collect_sorted_tuples(report_df) == [
        ("receipt", 3, 1, 2),
        ("weather", 1, 0, 1),
    ]


def test_failed_ingest_can_resume_by_dropping_malformed_lines(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    source = land(tmp_path, "receipt", "t1,card,5", "t2,card")
    with pytest.raises(StreamingQueryException, match="too_few_fields"):
        with Runner(spark, output_dir) as runner:
            ingest.ingest(runner, source, feed="receipt")
    with Runner(spark, output_dir) as runner:
        ingested = ingest.ingest(runner, source, feed="receipt", on_error="drop")
    assert collect_sorted_tuples(ingested.read()) == [(0, "t1", "card", 5)]


def test_hot_items_sql_registers_views_with_identical_rankings(spark, tmp_path):
    lines = "1,5,1,pv,100", "2,5,1,pv,400", "2,6,1,pv,400", "2,6,1,buy,400"
    source = land(tmp_path, "behavior", *lines)
    session, rankings = spark.newSession(), []
    for view in ("item_events", "item_window_counts"):
        with Runner(session, str(tmp_path / view)) as runner:
            table = trending.hot_items_sql(
                runner, source, windows=SlidingWindows(600, 300), n=1, view=view
            )
        rankings.append(collect_sorted_tuples(table.read()))
    assert rankings == [[(300, 1, 5, 1), (600, 1, 5, 2), (900, 1, 5, 1)]] * 2
    assert session.sql("SELECT count(*) FROM item_events").first()[0] == 4
    assert session.sql("SELECT sum(cnt) FROM item_window_counts").first()[0] == 6
    new_session = spark.newSession()
    assert (
        collect_sorted_tuples(
            new_session.sql(open_views(new_session, str(tmp_path / "item_events")))
        )
        == rankings[0]
    )


def test_labeled_alerts_writes_one_table_partitioned_by_label(spark, tmp_path, odd_dir):
    output_dir = str(tmp_path / "out")
    sources = [
        get_table_path(odd_dir, name)
        for name in ("ad_clicks", "logins", "order_events")
    ]
    with Runner(spark, output_dir) as runner:
        table = alerts.labeled_alerts(runner, *sources)
    assert labels(f"{output_dir}/alerts") == {
        "blacklist",
        "login_fail",
        "order_timeout",
    }
    assert collect_sorted_tuples(
        read_output(spark, f"{output_dir}/alerts")
    ) == collect_sorted_tuples(table.read())


def test_stored_bitmap_sets_one_bit_per_user_hash(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    source = land(tmp_path, "behavior", "1,5,1,pv,100", "9,5,1,pv,200", "2,5,1,pv,300")
    with Runner(spark, output_dir) as runner:
        visitors = traffic.unique_visitors_bitmap(runner, source, bits=8)
    # The code points of "1" and "9" differ by 8, so their hashes collide in an 8-bit bitmap.
    assert collect_sorted_tuples(visitors.read()) == [(HOUR, 2)]
    assert collect_sorted_tuples(read_output(spark, f"{output_dir}/bitmaps")) == [
        (HOUR, 0, 0b110)
    ]


def test_new_visitors_keeps_state_across_incremental_loads(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for day, users in enumerate([range(0, 50), range(30, 400), range(0, 410)]):
        rows = [(1000 * day + user, user, 1, 1, "pv", day * DAY) for user in users]
        views = make_arrow_table(SCHEMAS["behavior_events"], rows)
        with Runner(spark, output_dir) as runner:
            daily_visitors = traffic.new_visitors(
                runner, append_table_file(str(tmp_path), "behavior_events", views)
            )
    assert verify("new_visitors_approx", daily_visitors.read(), str(tmp_path)) == 3


def test_late_data_reassigns_new_visitors_to_first_seen_day(spark, tmp_path):
    for load_index, event_time in enumerate([2 * DAY + 5, 2 * DAY - 5, 5]):
        rows = [
            (100 * load_index + user, user, 1, 1, "pv", event_time)
            for user in range(10 - 3 * load_index)
        ]
        with Runner(spark, str(tmp_path / "out")) as runner:
            daily_visitors = traffic.new_visitors(
                runner, typed(tmp_path, "behavior_events", *rows)
            )
    assert [row[1:] for row in collect_sorted_tuples(daily_visitors.read())] == [
        (4, 4),
        (7, 3),
        (10, 3),
    ]


def test_job_leaves_session_config_unchanged(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "11")
    original_conf = session.conf.getAll
    with Runner(session, str(tmp_path / "out")) as runner:
        traffic.page_views(runner, land(tmp_path, "behavior", "1,5,1,pv,100"))
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("job", [traffic.page_views, traffic.unique_visitors_bitmap])
def test_page_view_arriving_days_late_updates_its_hourly_window(spark, tmp_path, job):
    for views in (
        [(1, 100), (2, 100), (3, 100), (1, 5 * DAY)],
        [(2, 5 * DAY)],
        [(4, 200)],
    ):
        source = land(
            tmp_path,
            "behavior",
            *[f"{user},5,1,pv,{event_time}" for user, event_time in views],
        )
        with Runner(spark, str(tmp_path / "out")) as runner:
            table = job(runner, source)
    assert collect_sorted_tuples(table.read()) == [(HOUR, 4), (5 * DAY + HOUR, 2)]


def test_receipt_arriving_days_late_joins_to_its_payment(spark, tmp_path):
    land(tmp_path, "order", "1,pay,t1,1000", f"2,pay,t2,{5 * DAY}")
    for receipt in (f"t2,card,{5 * DAY}", "t1,card,1001"):
        source = land(tmp_path, "receipt", receipt)
        with Runner(spark, str(tmp_path / "out")) as runner:
            joined = payments.join_payments(runner, source, source)
    assert collect_sorted_tuples(joined.read(), "tx_id") == [("t1",), ("t2",)]


def test_continuous_job_emits_timeout_only_after_deadline(spark, tmp_path):
    source = land(tmp_path, "order", "1,create,,1000", "2,create,,1000")
    with Runner(spark, str(tmp_path / "out"), trigger_s=1) as runner:
        outcomes = orders.order_timeout(runner, source)
        for line in ("1,pay,t1,1899", "3,create,,1901"):
            process_all_available(runner)
            land(tmp_path, "order", line)
        process_all_available(runner)
        runner.stop()
    changes = collect_sorted_tuples(
        outcomes.changes.history(), "batch", "is_add", "order_id", "status"
    )
    assert changes == [(3, True, 1, "paid"), (5, True, 2, "timeout")]
    assert labels(outcomes.path) == {"paid", "timeout"}

    land(tmp_path, "order", "2,pay,t2,1500")
    with Runner(spark, str(tmp_path / "out")) as runner:
        orders.order_timeout(runner, source)
    statuses = collect_sorted_tuples(outcomes.read(), "order_id", "status")
    assert statuses == [(1, "paid"), (2, "paid"), (3, "timeout")]


def test_order_resolved_as_paid_is_retracted_from_exceptions(spark, tmp_path):
    with Runner(spark, str(tmp_path / "out"), trigger_s=1) as runner:
        table = orders.order_status(
            runner, land(tmp_path, "order", "1,pay,t1,1010", "2,create,,1000")
        )
        process_all_available(runner)
        assert collect_sorted_tuples(table.read(), "order_id", "label") == [
            (1, "exception")
        ]
        land(tmp_path, "order", "1,create,,1000", "3,create,,2000")
        process_all_available(runner)
        runner.stop()
    assert collect_sorted_tuples(table.read(), "order_id", "status") == [
        (1, "paid"),
        (2, "timeout"),
    ]
    assert collect_sorted_tuples(
        read_output(spark, f"{table.path}/label=exception"), "order_id"
    ) == [(2,)]


def test_side_output_excludes_retracted_rows(spark, tmp_path):
    for line in ("1,create,,1000", "1,pay,t1,1010"):
        with Runner(spark, str(tmp_path / "out")) as runner:
            outcomes = orders.order_timeout(runner, land(tmp_path, "order", line))
    assert (
        collect_sorted_tuples(read_output(spark, f"{outcomes.path}/status=timeout"))
        == []
    )
    assert collect_sorted_tuples(
        read_output(spark, f"{outcomes.path}/status=paid/")
    ) == collect_sorted_tuples(outcomes.read())


def typed(data_dir: Path, table_name: str, *rows: tuple) -> str:
    return append_table_file(
        str(data_dir), table_name, make_arrow_table(SCHEMAS[table_name], rows)
    )


# Maps each job that buffers results to a function that writes sources with one pending row.
PENDING_EVENT_WRITERS = {
    orders.order_timeout: lambda data_dir: [land(data_dir, "order", "1,create,,1000")],
    orders.order_status: lambda data_dir: [land(data_dir, "order", "1,create,,1000")],
    payments.reconcile: lambda data_dir: [land(data_dir, "order", "1,pay,t1,1000")] * 2,
    logins.login_fail_bursts: lambda data_dir: [
        land(data_dir, "login", "7,,fail,10", "7,,fail,11")
    ],
    shoppers.cart_timeout: lambda data_dir: [
        typed(data_dir, "behavior_events", (0, 1, 5, 1, "cart", 9))
    ],
    alerts.labeled_alerts: lambda data_dir: [
        typed(data_dir, "ad_clicks"),
        typed(data_dir, "logins"),
        typed(data_dir, "order_events", (0, 1, "create", "", 1000)),
    ],
}


@pytest.mark.parametrize("job", PENDING_EVENT_WRITERS)
def test_run_without_new_files_flushes_rows_pending_from_continuous_run(
    spark, tmp_path, job
):
    output_dir = str(tmp_path / "out")
    sources = PENDING_EVENT_WRITERS[job](tmp_path)
    with Runner(spark, str(tmp_path / "plain")) as runner:
        baseline = job(runner, *sources)
    with Runner(spark, output_dir, trigger_s=1) as runner:
        table = job(runner, *sources)
        process_all_available(runner)
        runner.stop()
    assert collect_sorted_tuples(table.read()) == []
    for _ in range(2):
        with Runner(spark, output_dir) as runner:
            job(runner, *sources)
        assert (
            collect_sorted_tuples(table.read())
            == collect_sorted_tuples(baseline.read())
            != []
        )


def test_batch_of_only_late_events_keeps_published_orders(spark, tmp_path):
    source = land(
        tmp_path, "order", "1,create,,1000", "2,create,,1000", "9,pay,t9,6000"
    )
    with Runner(spark, str(tmp_path / "out"), trigger_s=1) as runner:
        table = orders.order_status(runner, source)
        process_all_available(runner)
        land(tmp_path, "order", "1,create,,1000", "2,create,,900", "3,create,,1000")
        process_all_available(runner)
        runner.stop()
    timeouts_df = table.read().filter("status = 'timeout'")
    assert collect_sorted_tuples(timeouts_df, "order_id", "create_ts") == [
        (1, 1000),
        (2, 900),
        (3, 1000),
    ]


def test_continuous_reconciliation_emits_unmatched_rows_only_after_deadline(
    spark, tmp_path
):
    source = land(tmp_path, "order", "1,pay,t1,1000", "2,pay,t2,1000")
    with Runner(spark, str(tmp_path / "out"), trigger_s=1) as runner:
        table = payments.reconcile(runner, source, source)
        process_all_available(runner)
        assert collect_sorted_tuples(table.read()) == []
        land(tmp_path, "receipt", "t1,card,1003", "t3,card,1004")
        process_all_available(runner)
        runner.stop()
    assert collect_sorted_tuples(table.read(), "tx_id", "status") == [
        ("t1", "matched"),
        ("t2", "unmatched_pay"),
    ]


@pytest.mark.parametrize(
    ("starting_offsets", "wanted"),
    [
        ("earliest", "abcd"),
        ("latest", "cd"),
        (json.dumps({"hotitems": {"0": 1}}), "bcd"),
    ],
)
def test_consumer_applies_starting_offsets_on_first_run_only(
    spark, tmp_path, starting_offsets, wanted
):
    for messages in (
        [(0, 0, b"a", 1), (1, 0, b"b", 2)],
        [(2, 0, b"c", 3), (0, 1, b"d", 4)],
    ):
        arrow_table = make_arrow_table(SCHEMAS["behavior_topic"], messages)
        source = append_table_file(str(tmp_path), "behavior_topic", arrow_table)
        with Runner(spark, str(tmp_path / "out")) as runner:
            ingested = topics.ingest_topic(
                runner, source, starting_offsets=starting_offsets
            )
    assert collect_sorted_tuples(ingested.read(), "line") == [
        (letter,) for letter in wanted
    ]


def test_job_output_feeds_downstream_job(spark, tmp_path):
    lines = ["1,5,1,cart,100"] * 2 + ["2,5,1,cart,100", "2,5,1,buy,200"]
    with Runner(spark, str(tmp_path / "typed")) as runner:
        ingested = ingest.ingest(
            runner, land(tmp_path, "behavior", *lines), feed="behavior"
        )
    with Runner(spark, str(tmp_path / "unique")) as runner:
        deduplicated = shoppers.deduplicate(runner, ingested.path)
    with Runner(spark, str(tmp_path / "carts")) as runner:
        abandoned_carts = shoppers.cart_timeout(runner, deduplicated.path)
    assert collect_sorted_tuples(abandoned_carts.read()) == [(0, 1, 5, 100, 1000)]


def test_continuous_job_discovers_text_files_in_initially_empty_directory(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    with Runner(spark, str(tmp_path / "out"), trigger_s=1, text_input=True) as runner:
        table = logins.login_fail_bursts(runner, str(landing_dir))
        for filename, event_times in [
            ("first.csv", [10, 12]),
            ("second.csv", [11]),
            ("third.csv", [16]),
        ]:
            process_all_available(runner)
            assert collect_sorted_tuples(table.read()) == []
            (tmp_path / filename).write_text(
                "".join(f"7,,fail,{event_time}\n" for event_time in event_times)
            )
            (tmp_path / filename).rename(landing_dir / filename)
        process_all_available(runner)
        runner.stop()
    assert collect_sorted_tuples(
        table.read(), "first_fail_ts", "last_fail_ts", "fail_count"
    ) == [(10, 12, 3)]


def test_hot_items_consumes_published_messages(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    source = land(tmp_path, "behavior", "1,5,1,pv,100", "1,5,1")
    topic_dir = str(tmp_path / "topic")
    with Runner(spark, str(tmp_path / "publisher")) as runner:
        topics.publish_behavior(runner, source, topic_dir)
    with Runner(spark, output_dir) as runner:
        trending.hot_items(
            runner,
            topic_dir,
            starting_offsets="earliest",
            windows=SlidingWindows(300, 300),
        )
    leaderboards = collect_sorted_tuples(
        read_output(spark, f"{output_dir}/leaderboards")
    )
    assert leaderboards == [(300, "1970-01-01 00:05:00.0\nNo 1: 5 = 1")]
    rejected_df = read_output(spark, f"{output_dir}/message_rejects")
    assert collect_sorted_tuples(rejected_df, "line", "reason") == [
        ("1,5,1", "too_few_fields")
    ]
