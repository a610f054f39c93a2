"""Tests for text file and message topic sources."""

import os

import pytest

from shopstream.jobs.ingest import ingest, scan_text
from shopstream.sources import topic
from shopstream.sources.text import read_text
from shopstream.streaming.runner import Runner
from tests.support.frames import events, make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent


def write(path, lines, modified):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(path, (modified, modified))


def test_lines_are_numbered_by_file_mtime_and_position_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {index}" if index % 7 else "" for index in range(600)]
    write(tmp_path / "b.log", lines[:400], modified=1000)
    write(tmp_path / "a.log", lines[400:], modified=2000)
    assert collect_sorted_tuples(
        read_text(session, str(tmp_path), "ad"), "seq", "line"
    ) == list(enumerate(lines))


def test_scan_reads_each_file_once_and_continues_sequence(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "out")
    write(landing_dir / "ad" / "1.log", [" ü,\t", "", ""], modified=2_000_000)
    with Runner(spark, output) as runner:
        scan_text(runner, str(landing_dir))
    # A file that is weeks older than those already processed must not be skipped.
    write(landing_dir / "login" / "old file.log", ['"quoted"'], modified=1000)
    for _ in range(2):
        with Runner(spark, output) as runner:
            lines_table = scan_text(runner, str(landing_dir))
    expected = [
        (0, "ad", " ü,\t"),
        (1, "ad", ""),
        (2, "ad", ""),
        (3, "login", '"quoted"'),
    ]
    assert collect_sorted_tuples(lines_table.read()) == expected


def test_job_accepts_single_text_file(spark, tmp_path):
    write(tmp_path / "receipts.csv", ["t1,card,5", "header", "t2,,6"], modified=1000)
    with Runner(spark, str(tmp_path / "out"), text_input=True) as runner:
        receipts_table = ingest(
            runner, str(tmp_path / "receipts.csv"), feed="receipt", on_error="drop"
        )
    assert collect_sorted_tuples(receipts_table.read()) == [
        (0, "t1", "card", 5),
        (2, "t2", "", 6),
    ]


def test_lines_are_encoded_as_kafka_records_with_null_keys(spark):
    lines_df = events(spark, "seq BIGINT, line STRING", [(" ü ",), ("",)])
    records_df = topic.to_kafka(topic.to_messages(lines_df, "clicks"))
    assert records_df.columns == ["topic", "key", "value"]
    assert collect_sorted_tuples(records_df) == [
        ("clicks", None, b""),
        ("clicks", None, " ü ".encode()),
    ]


def test_kafka_records_are_decoded_and_deduplicated(spark):
    schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    payloads = {0: "ü".encode(), 1: b"", 2: b"\xff", 3: None}
    records_df = make_dataframe(
        spark,
        schema,
        [(None, payloads[offset], 4, offset, 9) for offset in (0, 1, 2, 3, 0)],
    )
    decoded = collect_sorted_tuples(topic.decode(topic.from_kafka(records_df)))
    assert decoded == [(4, 0, "ü", 9), (4, 1, "", 9), (4, 2, None, 9), (4, 3, None, 9)]


def test_kafka_uri_is_parsed_into_brokers_and_options():
    uri = "kafka://one.example:9092,two.example:9092?maxOffsetsPerTrigger=500"
    assert topic.is_kafka(uri) and not topic.is_kafka("/data/kafka")
    assert topic.parse_kafka_options(uri) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "maxOffsetsPerTrigger": "500",
    }
