"""Hand-computed boundary cases for the business rules. Times are in epoch seconds."""

import pytest

from shopstream.analytics import (
    ads,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    shoppers,
)
from shopstream.analytics.feed_health import offset_audit
from shopstream.analytics.item_views_sql import ranking_sql, register_views
from shopstream.functions.filters import is_page_request, is_campaign_event
from shopstream.functions.time import HOUR
from shopstream.operators.lateness import with_max_event_time
from shopstream.operators.ranking import format_leaderboard
from shopstream.operators.sessions import merge_partial_sessions
from shopstream.operators.windows import SlidingWindows
from shopstream.sources.archive import SCHEMAS, read_table
from tests.support.frames import events, make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent


def make_view_events(spark, *rows):
    return events(
        spark, SCHEMAS["behavior_events"], [(1, item, 1, "pv", ts) for item, ts in rows]
    )


def make_request_events(spark, *rows):
    return events(
        spark, SCHEMAS["access_log"], [(None, "-", "GET", url, ts) for url, ts in rows]
    )


def attempts(spark, failures, successes=()):
    outcomes = [("fail", ts) for ts in failures] + [("success", ts) for ts in successes]
    return events(
        spark, SCHEMAS["logins"], [(1, None, *outcome) for outcome in outcomes]
    )


def test_static_asset_filter_matches_exact_url_suffix_only(spark):
    requests_df = make_request_events(
        spark, *[(url, 0) for url in ["/a.css", "/a.css?v=1", "/a.CSS", "/a.json"]]
    )
    page_urls = collect_sorted_tuples(requests_df.filter(is_page_request()), "url")
    assert page_urls == [("/a.CSS",), ("/a.css?v=1",), ("/a.json",)]


def test_null_behavior_is_not_treated_as_uninstall(spark):
    rows = [(1, behavior, "shop", 0) for behavior in (None, "UNINSTALL", "uninstall")]
    campaign_df = events(spark, SCHEMAS["marketing_events"], rows).filter(
        is_campaign_event()
    )
    assert collect_sorted_tuples(campaign_df, "behavior") == [(None,), ("uninstall",)]


def test_view_at_window_end_falls_in_next_twelve_windows(spark):
    counts_df = items.view_counts(make_view_events(spark, (5, 300)))
    assert collect_sorted_tuples(counts_df) == [
        (end, 5, 1) for end in range(600, 3901, 300)
    ]


def test_ranking_breaks_ties_by_lowest_id(spark):
    ranking_df = items.hot_items(
        make_view_events(spark, *[(item, 0) for item in (6, 5, 4, 3, 2, 1, 6)])
    )
    first_window_df = ranking_df.filter("window_end = 300")
    assert collect_sorted_tuples(first_window_df, "rank", "item_id") == [
        (1, 6),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def test_leaderboard_uses_utc_regardless_of_session_time_zone(harsh):
    ranking_df = pages.hot_pages(
        make_request_events(harsh, ("/b", 0), ("/a", 1), ("/b", 2))
    )
    expected_text = "1970-01-01 00:00:05.0\nNo 1: /b = 2\nNo 2: /a = 1"
    assert collect_sorted_tuples(format_leaderboard(ranking_df, "url"))[0] == (
        5,
        expected_text,
    )


def test_late_request_is_excluded_only_from_closed_windows(spark):
    requests_df = with_max_event_time(
        make_request_events(spark, ("/clock.png", 1000), ("/late", 900), ("/lost", 300))
    )
    counts = collect_sorted_tuples(pages.counts_with_lateness(requests_df))
    assert counts == [
        (end, "/late", int(end >= 1000), 1) for end in range(940, 1501, 5)
    ]
    assert collect_sorted_tuples(
        pages.find_dropped_requests(requests_df), "url", "watermark_ts"
    ) == [("/lost", 999)]


def test_click_cap_resets_at_local_midnight(spark):
    timestamps = [16 * HOUR - 1] * 102 + [16 * HOUR]
    clicks_df = events(
        spark, SCHEMAS["ad_clicks"], [(1, 1, None, None, ts) for ts in timestamps]
    )
    assert collect_sorted_tuples(ads.billable_clicks(clicks_df), "seq") == [
        (seq,) for seq in [*range(100), 102]
    ]
    warnings_df = ads.blacklist_warnings(clicks_df)
    assert collect_sorted_tuples(warnings_df, "seq", "message") == [
        (100, "click over 100 times")
    ]


def test_click_cap_too_large_for_pre_shuffle_limit_still_warns(harsh):
    rows = [(1, 1, None, None, 2000 - offset_s) for offset_s in range(1500)]
    cap = ads.ClickCap(clicks=1200, utc_offset_s=0)
    warnings_df = ads.blacklist_warnings(events(harsh, SCHEMAS["ad_clicks"], rows), cap)
    assert collect_sorted_tuples(warnings_df, "seq", "message") == [
        (299, "click over 1200 times")
    ]


@pytest.mark.parametrize(
    ("detect", "failures", "successes", "wanted"),
    [
        (logins.fail_pairs, [0, 2, 5], [], [(0, 2, 2)]),
        (logins.fail_pairs, [2, 1, 0], [], [(0, 1, 2), (1, 2, 2)]),
        (logins.fail_pairs, [0, 2], [1], []),
        (logins.fail_bursts, [0, 1, 2, 3, 4], [], [(0, 2, 3), (3, 4, 2)]),
        (logins.fail_bursts, [0, 1], [2], []),
        (logins.fail_bursts, [0, 1], [3], [(0, 1, 2)]),
        (logins.fail_streaks, [0, 1, 2, 3], [], [(0, 2, 3), (1, 3, 3)]),
        (logins.fail_streaks, [0, 1, 5], [], []),
    ],
)
def test_login_alerts(spark, detect, failures, successes, wanted):
    alerts_df = detect(attempts(spark, failures, successes))
    assert (
        collect_sorted_tuples(alerts_df, "first_fail_ts", "last_fail_ts", "fail_count")
        == wanted
    )


def test_payment_at_deadline_is_late(spark):
    rows = [(order, "create", "", 10) for order in (1, 2, 3, 4)]
    rows += [
        (1, "pay", "t1", 909),
        (2, "pay", "t2", 910),
        (3, "pay", "t3", 9),
        (5, "pay", "t5", 9),
    ]
    order_events_df = events(spark, SCHEMAS["order_events"], rows)
    outcomes = collect_sorted_tuples(
        orders.create_outcomes(order_events_df), "order_id", "pay_ts", "timeout_ts"
    )
    assert outcomes == [(1, 909, None), (2, None, 910), (3, None, 910), (4, None, 910)]
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            orders.order_status(order_events_df), "order_id", "status"
        )
    ]
    assert statuses == [
        "paid",
        "paid_late",
        "pay_without_create",
        "timeout",
        "pay_without_create",
    ]


def test_interval_join_and_reconciliation_use_mirrored_time_bounds(spark):
    gaps = [-6, -5, -4, -3, 3, 4, 5, 6]
    payments_df = events(
        spark, SCHEMAS["order_events"], [(gap, "pay", f"t{gap}", 0) for gap in gaps]
    )
    receipts_df = events(
        spark, SCHEMAS["receipts"], [(f"t{gap}", "card", gap) for gap in gaps]
    )
    joined_df = payments.matching_pairs(payments_df, receipts_df)
    reconciled_df = payments.reconcile(
        payments.ledger(payments_df, receipts_df)
    ).filter("status = 'matched'")
    assert collect_sorted_tuples(joined_df, "order_id") == [(-3,), (3,), (4,), (5,)]
    assert collect_sorted_tuples(reconciled_df, "order_id") == [
        (-5,),
        (-4,),
        (-3,),
        (3,),
    ]


@pytest.mark.parametrize(
    "windows",
    [items.ITEM_WINDOWS, SlidingWindows(700, 300), SlidingWindows(100, 300)],
    ids=str,
)
def test_ranking_sql_matches_dataframe_ranking(spark, odd_dir, windows):
    session = spark.newSession()
    behavior_df = read_table(session, odd_dir, "behavior_events")
    register_views(behavior_df, windows)
    expected = collect_sorted_tuples(items.hot_items(behavior_df, windows))
    for view in ("item_events", "item_window_counts"):
        assert (
            collect_sorted_tuples(session.sql(ranking_sql(view, windows)))
            == expected
            != []
        )


def test_funnel_step_counts_only_after_previous_step(harsh):
    journeys = {1: "pv cart buy", 2: "cart pv buy", 3: "pv buy cart", 4: "cart buy"}
    rows = [
        (user, 5, 1, step, 0)
        for user, steps in journeys.items()
        for step in steps.split()
    ]
    behavior_df = events(harsh, SCHEMAS["behavior_events"], rows)
    assert collect_sorted_tuples(shoppers.purchase_funnel(behavior_df)) == [
        (5, 3, 2, 1)
    ]


def test_device_is_attributed_to_first_click_channel(spark):
    steps = [
        ("Click", "b", 2),
        ("Click", "a", 1),
        ("DOWNLOAD", "b", 3),
        ("UNINSTALL", "b", 4),
    ]
    campaign_df = events(
        spark, SCHEMAS["marketing_events"], [(1, *step) for step in steps]
    )
    assert collect_sorted_tuples(marketing.campaign_funnel(campaign_df)) == [
        ("a", 1, 1, 0, 0)
    ]


def test_install_attribution_uses_inclusive_one_hour_lookback(spark):
    installs = [(1, "INSTALL", "store", ts) for ts in (99, 100, 100 + HOUR, 101 + HOUR)]
    campaign_df = events(
        spark, SCHEMAS["marketing_events"], [*installs, (1, "Click", "mail", 100)]
    )
    actual = collect_sorted_tuples(
        marketing.attribute_installs(campaign_df), "install_seq", "click_channel"
    )
    assert actual == [(0, None), (1, "mail"), (2, "mail"), (3, None)]


def test_account_takeover_requires_three_failures_then_success_within_one_minute(spark):
    attempts_df = attempts(
        spark, [0, 1, 2, 100, 101, 200, 201, 202], successes=[62, 102, 263]
    )
    actual = collect_sorted_tuples(
        logins.detect_account_takeovers(attempts_df),
        "success_ts",
        "fail_count",
        "first_fail_ts",
    )
    assert actual == [(62, 3, 0)]


def test_settlement_accepts_receipt_from_5s_before_to_3s_after_payment(spark):
    gaps = {1: -6, 2: -5, 3: 3, 4: 4}
    order_rows = [(order, "pay", f"t{order}", 100) for order in range(1, 6)] + [
        (6, "create", "", 100)
    ]
    receipt_rows = [(f"t{order}", "card", 100 + gap) for order, gap in gaps.items()]
    input_dfs = events(spark, SCHEMAS["order_events"], order_rows), events(
        spark, SCHEMAS["receipts"], receipt_rows
    )
    actual = [
        outcome
        for _, outcome in collect_sorted_tuples(
            payments.settlement(*input_dfs), "order_id", "settlement"
        )
    ]
    off_time = "receipt_off_time"
    assert actual == [
        off_time,
        "confirmed",
        "confirmed",
        off_time,
        "no_receipt",
        "not_paid",
    ]


def test_order_is_open_from_creation_until_payment_or_deadline_exclusive(spark):
    rows = [(1, "create", "", 60), (1, "pay", "t1", 180), (2, "create", "", 61)]
    backlog_df = orders.open_backlog(
        events(spark, SCHEMAS["order_events"], rows), timeout_s=179
    )
    assert collect_sorted_tuples(backlog_df) == [(60, 1), (120, 2), (180, 1)]


def test_payment_delay_percentiles_are_discrete_and_exclude_negative_delays(spark):
    delays = {1: -1, 2: 10, 3: 20, 4: 899, 5: 900}
    rows = [(order, "create", "", 100) for order in range(1, 7)]
    rows += [(order, "pay", "t", 100 + delay) for order, delay in delays.items()]
    stats_df = orders.payment_stats(events(spark, SCHEMAS["order_events"], rows))
    assert collect_sorted_tuples(stats_df) == [(HOUR, 6, 3, 1, 1, 1, 20, 900)]


def test_inactivity_equal_to_gap_does_not_end_session(spark):
    partial_sessions_df = shoppers.build_partial_sessions(
        make_view_events(spark, (5, 0), (5, 1800), (5, 3601)), gap_s=1800
    )
    sessions = collect_sorted_tuples(
        merge_partial_sessions(partial_sessions_df, ["user_id"], 1800),
        "start_ts",
        "end_ts",
        "event_count",
    )
    assert sessions == [(0, 1800, 2), (3601, 3601, 1)]


def test_offset_audit_finds_gaps_within_and_across_64_bit_words(spark):
    messages = [(offset, 0, b"", 0) for offset in (60, 63, 63, 64, 200)]
    audit_df = offset_audit(make_dataframe(spark, SCHEMAS["behavior_topic"], messages))
    assert collect_sorted_tuples(audit_df) == [(0, 60, 200, 4, 1, 137, 2, 135)]


def test_heavy_hitters_stay_accurate_beyond_sketch_capacity(spark):
    url_expr = "if(id % 1000 < 11, '/over', if(id % 1000 < 15, '/under', '/' || id))"
    requests_df = spark.range(400_000).selectExpr(
        f"{url_expr} AS url", "'GET' AS http_method", "timestamp(0) AS ts"
    )
    [(url, count, total)] = collect_sorted_tuples(
        pages.heavy_hitters(requests_df), "url", "cnt", "total"
    )
    assert (url, total) == ("/over", 400_000) and abs(count - 4400) <= 0.002 * total


def test_delay_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    common_exprs = (
        "'t' || id AS tx_id",
        "id AS seq",
        "id AS order_id",
        "'card' AS pay_channel",
    )
    payments_df = spark.range(200_000).selectExpr(*common_exprs, "timestamp(0) AS ts")
    receipts_df = spark.range(200_000).selectExpr(
        *common_exprs, "timestamp(id * 7919 % 200000) AS ts"
    )
    quantiles = collect_sorted_tuples(
        payments.delay_quantiles(payments.ledger(payments_df, receipts_df)),
        "pct",
        "gap_s",
    )
    assert len(quantiles) == 5 and all(
        abs(gap - 2000 * percentile) <= 40 for percentile, gap in quantiles
    )
