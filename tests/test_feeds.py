"""Tests for log line parsing and validation. All malformed lines are synthetic."""

import random
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from shopstream.sources.feeds import ACCESS, BEHAVIOR, ORDER, parse_lines, rejects
from tests.support.frames import events, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

LINES_SCHEMA = "seq BIGINT, feed STRING, line STRING"

VALIDATION_CASES = [
    ("behavior", "7,42,2,pv,1704067200", None),
    ("behavior", "+7,-042,0,,0,extra,,", None),
    ("behavior", f"{2**63 - 1},{-(2**63)},{2**31 - 1},pv,4102444799", None),
    ("behavior", "", "too_few_fields"),
    ("behavior", "x,42,2,pv", "too_few_fields"),
    ("behavior", "7;42;2;pv;1704067200", "too_few_fields"),
    ("behavior", f"{2**63},42,2,pv,1704067200", "bad_number"),
    ("behavior", f"7,42,{2**31},pv,1704067200", "bad_number"),
    ("behavior", " 7,42,2,pv,1704067200", "bad_number"),
    ("behavior", '"7",42,2,pv,soon', "bad_number"),
    ("behavior", "٧,42,2,pv,1704067200", "bad_number"),
    ("behavior", "7,42,2,pv,1704067200\n", "bad_time"),
    ("behavior", "7,42,2,pv,1704067200000", "bad_time"),
    ("behavior", "7,42,2,pv,4102444800", "bad_time"),
    ("behavior", "7,42,2,pv,-1", "bad_time"),
    ("behavior", f"7,42,2,pv,{2**63 - 1}", "bad_time"),
    ("behavior", None, "not_text"),
    ("access", "192.0.2.1 - - 29/02/2024:23:59:59 +0800 GET /a b", None),
    ("access", "   01/01/1970:00:00:00   ", None),
    ("access", "192.0.2.1\t-\t-\t01/01/2024:00:00:00\t+0000\tGET\t/", "too_few_fields"),
    ("access", "192.0.2.1  - - 01/01/2024:00:00:00 +0000 GET /", "bad_time"),
    ("access", "192.0.2.1 - - 29/02/2023:00:00:00 +0000 GET /", "bad_time"),
    ("access", "192.0.2.1 - - 01/01/2024:24:00:00 +0000 GET /", "bad_time"),
    ("access", "192.0.2.1 - - 01/01/2024:00:00:60 +0000 GET /", "bad_time"),
    ("access", "192.0.2.1 - - 1/1/2024:00:00:00 +0000 GET /", "bad_time"),
    ("access", "192.0.2.1 - - 01/01/2100:00:00:00 +0000 GET /", "bad_time"),
    ("Behavior", "7,42,2,pv,1704067200", "unknown_feed"),
]


@pytest.fixture(scope="module")
def lines(harsh):
    return events(harsh, LINES_SCHEMA, [case[:2] for case in VALIDATION_CASES])


def test_invalid_lines_are_rejected_with_first_validation_error(lines):
    expected = [
        (seq, reason) for seq, (_, _, reason) in enumerate(VALIDATION_CASES) if reason
    ]
    assert collect_sorted_tuples(rejects(lines), "seq", "reason") == expected


@pytest.mark.parametrize("feed", [BEHAVIOR, ACCESS], ids=lambda feed: feed.name)
def test_parser_flags_or_drops_only_invalid_lines(lines, feed):
    expected = [
        (seq, reason)
        for seq, (name, _, reason) in enumerate(VALIDATION_CASES)
        if name == feed.name
    ]
    assert (
        collect_sorted_tuples(parse_lines(lines, feed, "keep"), "seq", "reason")
        == expected
    )
    assert collect_sorted_tuples(parse_lines(lines, feed, "drop"), "seq") == [
        (seq,) for seq, reason in expected if not reason
    ]


@pytest.mark.parametrize(
    ("feed", "line"),
    [
        (BEHAVIOR, "7,42,2,pv,1704067200"),
        (ACCESS, "::1 - - 28/02/2023:23:59:59 +0000 GET /"),
    ],
    ids=["behavior", "access"],
)
def test_every_fuzzed_line_is_either_parsed_or_rejected(spark, feed, line):
    rng, fuzzed_rows = random.Random(0), []
    for _ in range(5000):
        characters = list(line)
        for index in rng.sample(range(len(line)), rng.randint(1, 3)):
            characters[index] = rng.choice(
                [*"0123469+-, /:\n\t.x٣", "", "9" * 10, "9" * 19]
            )
        fuzzed_rows.append((feed.name, "".join(characters)))
    lines_df = events(spark, LINES_SCHEMA, fuzzed_rows)
    valid = collect_sorted_tuples(parse_lines(lines_df, feed, "drop"), "seq")
    invalid = collect_sorted_tuples(rejects(lines_df), "seq")
    assert valid and invalid
    assert sorted(valid + invalid) == [(seq,) for seq in range(len(fuzzed_rows))]


def test_rejects_only_invalid_calendar_dates(spark):
    dates = [f"{day:02}/{month:02}/2023" for month in range(14) for day in range(33)]
    lines_df = events(
        spark,
        LINES_SCHEMA,
        [("access", f"::1 - - {day}:00:00:00 Z GET /") for day in dates],
    )
    valid_dates = {
        f"{date(2023, 1, 1) + timedelta(offset):%d/%m/%Y}" for offset in range(365)
    }
    assert {
        dates[seq] for (seq,) in collect_sorted_tuples(rejects(lines_df), "seq")
    } == set(dates) - valid_dates


def test_preserves_text_fields_and_parses_log_times_as_utc(lines):
    assert collect_sorted_tuples(parse_lines(lines, ACCESS, "drop").drop("seq")) == [
        ("", "", "", "", 0),
        ("192.0.2.1", "-", "GET", "/a", 1709251199),
    ]


def test_keep_mode_retains_valid_fields_and_raw_line(spark):
    parsed_df = parse_lines(
        events(spark, LINES_SCHEMA, [("order", "x,pay,,5"), ("order", "1,,,5")]),
        ORDER,
        "keep",
    )
    assert collect_sorted_tuples(parsed_df) == [
        (0, None, "pay", "", 5, "bad_number", "x,pay,,5"),
        (1, 1, "", "", 5, None, None),
    ]


def test_invalid_line_fails_job_by_default(spark):
    with pytest.raises(
        SparkRuntimeException, match=r"invalid order line 0 \(bad_time\): 1,,,x"
    ):
        parse_lines(events(spark, LINES_SCHEMA, [("order", "1,,,x")]), ORDER).collect()


def test_unknown_on_error_mode_raises(lines):
    with pytest.raises(ValueError, match="on_error"):
        parse_lines(lines, ORDER, "ignore")
