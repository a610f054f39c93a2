"""Validate query results against reference SQL, brute-force implementations or error bounds."""

from collections import Counter, defaultdict
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame

from shopstream import catalog
from shopstream.queries import sql
from shopstream.queries.logins import ON_TIME_ATTEMPTS
from shopstream.queries.pages import FILTER_PAGE_REQUESTS_SQL, PAGE_TRANSITIONS_SQL
from shopstream.sources.archive import SCHEMAS, get_table_path

QUERIES = catalog.queries()

_MICROS_PER_SECOND = 1_000_000
_VISITS_SQL = f"(FROM {sql.VIEWS} WHERE user_id IS NOT NULL)"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    db = duckdb.connect(config={"threads": 2})
    for name in SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        if path.exists():
            db.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return db


def verify(query_name: str, result_df: DataFrame, data_dir: str) -> int:
    """Assert that a query result is correct for the tables in ``data_dir``; return its row count."""
    table = result_df.toArrow()
    rows = list(zip(*[column.to_pylist() for column in table.columns]))
    with connect(data_dir) as db:
        if statement := catalog.get_query_sql(QUERIES[query_name]):
            expected = db.sql(statement)
            actual = db.from_arrow(table)
            assert (actual.columns, actual.types) == (expected.columns, expected.types)
            assert_same_rows(rows, expected.fetchall())
        else:
            _CHECKS[query_name](rows, lambda statement: db.sql(statement).fetchall())
    return len(rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, reporting a sample of any differences."""
    extra = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert not (
        extra or missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def _check_fail_bursts(rows, fetch, logins=sql.with_epoch_times("logins")):
    attempts = fetch(f"""
        SELECT user_id, us, seq, login_state FROM {logins}
        WHERE user_id IS NOT NULL AND us IS NOT NULL ORDER BY ALL""")
    bursts, open_bursts = [], {}
    for user, time, seq, state in attempts:
        burst = open_bursts.get(user)
        in_window = bool(burst) and time <= burst[0][0] + 2 * _MICROS_PER_SECOND
        if in_window and state == "fail":
            burst.append((time, seq))
        elif in_window:
            burst.clear()
        elif state == "fail":
            open_bursts[user] = [(time, seq)]
            bursts.append((user, open_bursts[user]))
    expected = []
    for user, burst in bursts:
        if len(burst) >= 2:
            times = (
                burst[0][0] // _MICROS_PER_SECOND,
                burst[-1][0] // _MICROS_PER_SECOND,
            )
            message = f"login fail in 2s for {len(burst)} times"
            expected.append((user, burst[-1][1], *times, len(burst), message))
    assert_same_rows(rows, expected)


def _check_live_verdicts(rows, fetch):
    order_events = fetch(f"""
        SELECT seq, order_id, event_type, us FROM {sql.with_epoch_times("order_events")}
        WHERE order_id IS NOT NULL AND us IS NOT NULL ORDER BY seq""")
    expected, pending, watermark = [], {}, -np.inf

    def expire_pending(cutoff):
        for order, (event_type, seq, deadline) in list(pending.items()):
            if deadline < cutoff:
                del pending[order]
                is_create = event_type == "create"
                outcome = (
                    ("timeout", seq, None)
                    if is_create
                    else ("pay_without_create", None, seq)
                )
                expected.append((order, *outcome))

    for seq, order, event_type, time in order_events:
        expire_pending(watermark)
        watermark = max(watermark, time)
        if event_type not in ("create", "pay"):
            continue
        if order not in pending:
            pending[order] = (
                event_type,
                seq,
                time + 900 * _MICROS_PER_SECOND * (event_type == "create"),
            )
        elif pending[order][0] != event_type:
            _, pending_seq, deadline = pending.pop(order)
            if event_type == "create":
                expected.append((order, "paid", seq, pending_seq))
            else:
                expected.append(
                    (
                        order,
                        "paid" if time < deadline else "paid_late",
                        pending_seq,
                        seq,
                    )
                )
    expire_pending(np.inf)
    assert_same_rows(rows, expected)


def _check_one_to_one_matches(rows, fetch):
    tx_events = fetch(f"""
        FROM (
            SELECT tx_id, us, 'pay' AS side, seq, order_id FROM {sql.with_epoch_times("order_events")}
            UNION ALL SELECT tx_id, us, 'receipt', seq, NULL FROM {sql.with_epoch_times("receipts")})
        WHERE tx_id <> '' AND us IS NOT NULL ORDER BY ALL""")
    outcomes, pending = [], {}
    for tx_id, time, side, seq, order in tx_events:
        sides, deadline = pending.pop(tx_id, ({}, -np.inf))
        if side in sides or time > deadline:
            sides = {}
            outcomes.append((tx_id, sides))
            pending[tx_id] = (
                sides,
                time + (3 if side == "pay" else 5) * _MICROS_PER_SECOND,
            )
        sides[side] = (
            (seq, order, time // _MICROS_PER_SECOND)
            if side == "pay"
            else (seq, time // _MICROS_PER_SECOND)
        )
    expected = []
    for tx_id, sides in outcomes:
        status = "matched" if len(sides) == 2 else f"unmatched_{min(sides)}"
        pay = sides.get("pay", [None] * 3)
        receipt = sides.get("receipt", [None] * 2)
        expected.append((status, tx_id, *pay, *receipt))
    assert_same_rows(rows, expected)


def _check_attack_rings(rows, fetch):
    neighbours = defaultdict(set)
    for user, ip in fetch("""
        SELECT user_id, ip FROM logins
        WHERE login_state = 'fail' AND user_id IS NOT NULL AND ip <> ''"""):
        neighbours[user].add(ip)
        neighbours[ip].add(user)
    expected = []
    while neighbours:
        start, frontier = neighbours.popitem()
        component = {start}
        while frontier:
            component |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - component
        users = [node for node in component if isinstance(node, int)]
        summary = min(users), len(users), len(component) - len(users)
        expected += [(user, *summary) for user in users]
    assert_same_rows(rows, expected)


def _check_page_importance(rows, fetch):
    transitions = fetch(PAGE_TRANSITIONS_SQL)
    urls = sorted({url for transition in transitions for url in transition[:2]})
    url_index = {url: index for index, url in enumerate(urls)}
    num_urls = len(urls)
    transition_matrix = np.zeros((num_urls, num_urls))
    for source, target, _, probability in transitions:
        transition_matrix[url_index[target], url_index[source]] = probability
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / max(num_urls, 1)
    scores = np.linalg.solve(
        np.eye(num_urls) - 0.85 * transition_matrix, np.full(num_urls, 0.15) / num_urls
    )
    assert len(rows) == num_urls
    assert dict(rows) == pytest.approx(dict(zip(urls, scores)), abs=1e-9)


def _check_heavy_hitters(rows, fetch):
    requests_sql = f"SELECT {sql.floor_to('ts', 3600)} + 3600, url FROM ({FILTER_PAGE_REQUESTS_SQL})"
    requests = fetch(requests_sql)
    counts = Counter(requests)
    totals = Counter(hour for hour, _ in requests)
    reported = {row[:2] for row in rows}
    assert len(reported) == len(rows)
    assert reported >= {
        key for key, count in counts.items() if count > 0.01 * totals[key[0]]
    }
    for hour, url, estimate, total in rows:
        assert total == totals[hour]
        assert abs(estimate - counts[hour, url]) <= 0.005 * total <= counts[hour, url]


def _check_delay_quantiles(rows, fetch):
    delays = defaultdict(list)
    for channel, delay in fetch(f"""
        SELECT pay_channel, us - paid FROM {sql.with_epoch_times("receipts")}
        JOIN (SELECT tx_id, min(us) AS paid FROM {sql.with_epoch_times("order_events")} GROUP BY ALL)
        USING (tx_id) WHERE tx_id <> '' AND us - paid IS NOT NULL"""):
        delays[channel].append(delay // _MICROS_PER_SECOND)
    expected = [
        (channel, pct, len(delays[channel]))
        for channel in delays
        for pct in (1, 5, 50, 95, 99)
    ]
    assert_same_rows(list(map(itemgetter(0, 1, 3), rows)), expected)
    for channel, percentile, delay, _ in rows:
        exact = np.array(delays[channel])
        assert delay in exact
        assert (
            (exact < delay).mean() - 0.005
            <= percentile / 100
            <= (exact <= delay).mean() + 0.005
        )


def _check_sketch_rollup(rows, fetch):
    day_end = f"{sql.floor_to('s', 86400)} + 86400"
    exact = fetch(f"""
        SELECT 'hour', {sql.HOUR_END}, count(DISTINCT user_id) FROM {_VISITS_SQL} GROUP BY ALL
        UNION ALL SELECT 'day', {day_end}, count(DISTINCT user_id) FROM {_VISITS_SQL} GROUP BY ALL
        UNION ALL SELECT 'all', max({day_end}), count(DISTINCT user_id) FROM {_VISITS_SQL}
        HAVING count(*) > 0""")
    for actual, expected in zip(sorted(rows), sorted(exact), strict=True):
        assert actual == (*expected[:2], pytest.approx(expected[2], rel=0.05, abs=2))


def _check_new_visitors(rows, fetch):
    exact = fetch(f"""
        SELECT day, count(*), count(*) FILTER (is_first) FROM (
            SELECT day, day = min(day) OVER (PARTITION BY user_id) AS is_first
            FROM (SELECT DISTINCT user_id, {sql.utc_date("s")} AS day FROM {_VISITS_SQL}))
        GROUP BY ALL ORDER BY ALL""")
    for actual, (day, visitors, new_visitors) in zip(sorted(rows), exact, strict=True):
        assert actual[:2] == (day, visitors)
        assert (
            max(new_visitors - max(0.02 * new_visitors, 3), 0)
            <= actual[2]
            <= new_visitors
        )


def _build_history_sql(condition: str) -> str:
    """Build a subquery of behavior events matching ``condition``, with ``day`` and ``last_day``."""
    return f"""(
        SELECT *, {sql.utc_date("s")} AS day, max(day) OVER () AS last_day
        FROM {sql.with_epoch_times("behavior_events")} WHERE s IS NOT NULL AND {condition})"""


def _check_fraud_scores(rows, fetch):
    expected = fetch(
        """
        SELECT DISTINCT user_id,
            if(is_fraud IS NULL, 'unlabeled', if(user_id % 5 = 0, 'holdout', 'train'))
        FROM ad_clicks LEFT JOIN fraud_labels USING (user_id) WHERE user_id IS NOT NULL"""
    )
    assert_same_rows(list(map(itemgetter(0, 2), rows)), expected)
    assert all(0 <= score <= 1 for _, score, _ in rows)


def _check_propensity(rows, fetch):
    events_sql = _build_history_sql("user_id IS NOT NULL")
    expected = fetch(
        f"SELECT DISTINCT user_id, last_day FROM {events_sql} WHERE day < last_day"
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= score <= 1 for *_, score in rows)


def _check_recommendations(rows, fetch):
    events_sql = _build_history_sql("user_id IS NOT NULL AND item_id IS NOT NULL")
    history_sql = f"SELECT user_id, list(item_id) FROM {events_sql} WHERE day < last_day GROUP BY ALL"
    seen_by_user = dict(fetch(history_sql))
    items = set().union(*seen_by_user.values())
    recs_by_user = {
        user: list(recs) for user, recs in groupby(sorted(rows), itemgetter(0))
    }
    assert recs_by_user.keys() <= seen_by_user.keys()
    for user, seen in seen_by_user.items():
        unseen, recs = items.difference(seen), recs_by_user.get(user, [])
        assert [rank for _, rank, _ in recs] == list(range(1, min(len(unseen), 10) + 1))
        assert len({item for *_, item in recs} & unseen) == len(recs)


def _check_segments(rows, fetch):
    count_exprs = [
        f"count(*) FILTER (behavior = '{behavior}')"
        for behavior in ("pv", "cart", "fav", "buy")
    ]
    expected = fetch(f"""
        SELECT user_id, {", ".join(count_exprs)} FROM behavior_events
        WHERE user_id IS NOT NULL GROUP BY ALL""")
    assert_same_rows([row[:5] for row in rows], expected)
    assert {row[5] for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})


def _check_forecast(rows, fetch):
    expected = fetch(
        f"""
        WITH views AS {_build_history_sql("behavior = 'pv' AND category_id IS NOT NULL")}
        SELECT category_id, (last_day - DATE '1970-01-01') * 86400 + 3600 * hour AS window_end,
            count(*) FILTER ({sql.HOUR_END} = (last_day - DATE '1970-01-01') * 86400 + 3600 * hour)
        FROM views, range(1, 25) AS hours(hour) GROUP BY 1, 2 HAVING bool_or(day < last_day)"""
    )
    assert_same_rows(list(map(itemgetter(0, 1, 3), rows)), expected)
    assert all(0 <= forecast < np.inf for _, _, forecast, _ in rows)


_CHECKS = {
    "login_fail_bursts": _check_fail_bursts,
    "login_fail_bursts_job": partial(_check_fail_bursts, logins=ON_TIME_ATTEMPTS),
    "order_status_live": _check_live_verdicts,
    "tx_match_one_to_one": _check_one_to_one_matches,
    "login_attack_rings": _check_attack_rings,
    "page_importance": _check_page_importance,
    "page_heavy_hitters": _check_heavy_hitters,
    "receipt_delay_quantiles": _check_delay_quantiles,
    "uv_sketch_rollup": _check_sketch_rollup,
    "new_visitors_approx": _check_new_visitors,
    "click_fraud_scores": _check_fraud_scores,
    "purchase_propensity": _check_propensity,
    "item_recommendations": _check_recommendations,
    "visitor_segments": _check_segments,
    "pv_forecast": _check_forecast,
}
