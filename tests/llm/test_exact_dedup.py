"""Tests for exact deduplication: parity with a Python reference, snapshots and the fuse filter."""

import hashlib
import json
import random
import shutil
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substring

from shopstream.llm import exact_dedup, fuse_filter
from tests.llm.corpus import EDGE_CASE_TEXTS, add_extra_columns, numbered, words
from tests.support.frames import (
    make_dataframe,
    measure_shuffle_bytes,
    collect_sorted_tuples,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING"
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def compute_expected_groups(rows):
    by_content = defaultdict(list)
    for doc_id, text in rows:
        by_content["".join(words(text))].append((-len(text or ""), doc_id))
    return sorted(
        (
            doc_id,
            min(group)[1],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).digest(),
        )
        for content, group in by_content.items()
        for rank, (_, doc_id) in enumerate(sorted(group))
    )


def make_whitespace_duplicates():
    rng = random.Random(0)
    texts = ["".join(rng.choices("aB \n", k=rng.randrange(8))) for _ in range(200)]
    texts += EDGE_CASE_TEXTS * 2 + ["hot"] * 100 + ["x" * 2_000_000, "x " * 2_000_000]
    return [*enumerate(texts), *[(-1, "repeated")] * 4]


@pytest.mark.concurrent
@pytest.mark.parametrize("count", [1, 3])
def test_groups_match_reference_regardless_of_batching(harsh, count):
    rows = make_whitespace_duplicates()
    batches = [
        add_extra_columns(
            make_dataframe(harsh, DOCS_SCHEMA, rows[n::count]), "digest", "rank"
        )
        for n in range(count)
    ]
    assert collect_sorted_tuples(
        exact_dedup.deduplicate(batches)
    ) == compute_expected_groups(rows)


@pytest.mark.concurrent
def test_deduplicates_new_batch_against_stored_snapshot(spark, tmp_path):
    exact_dedup.write_snapshot(
        numbered(spark, ["a b", "c", "d"]), str(tmp_path / "first"), keys_per_shard=1
    )
    session = spark.newSession()
    history = [exact_dedup.open_snapshot(session, str(tmp_path / "first"))]
    new_df = make_dataframe(
        session, DOCS_SCHEMA, [(7, "ab"), (8, " c"), (9, "e"), (None, "e")]
    )
    result_df = exact_dedup.deduplicate([new_df, new_df.limit(0)], history)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (None, 9, 2, False),
        (7, 0, 2, False),
        (8, 8, 2, True),
        (9, 9, 2, True),
    ]


@pytest.mark.concurrent
def test_reads_legacy_snapshot_bucketed_by_content(spark, tmp_path):
    current_dir = tmp_path / "newer"
    legacy_dir = tmp_path / "older"
    snapshot_df = exact_dedup.write_snapshot(
        numbered(spark, ["a b", "ab", "c"]), str(current_dir)
    ).rows
    agg_exprs = F.count("*").alias("copies"), F.min("rank").alias("best")
    texts_df = snapshot_df.groupBy("digest", "content").agg(
        *agg_exprs, F.min("checksum").alias("checksum")
    )
    texts_df.write.bucketBy(3, "digest", "content").saveAsTable(
        "older_texts", path=f"{legacy_dir}/texts"
    )
    spark.sql("DROP TABLE older_texts")
    shutil.copytree(current_dir / "filters", legacy_dir / "filters")
    metadata = json.loads((current_dir / "snapshot.json").read_text())
    metadata |= {"schema": texts_df.schema.toNullable().toDDL(), "buckets": 3}
    del metadata["row_schema"]
    (legacy_dir / "snapshot.json").write_text(json.dumps(metadata))

    history = [exact_dedup.open_snapshot(spark, str(legacy_dir))]
    result_df = exact_dedup.deduplicate(
        [make_dataframe(spark, DOCS_SCHEMA, [(7, "ab"), (8, "d")])], history
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (7, 0, 3, False),
        (8, 8, 1, True),
    ]


@pytest.mark.concurrent
def test_groups_null_texts_null_ids_and_duplicate_rows_across_batches(spark):
    first = [(1, None), (None, "a"), (2, "b"), (2, "b")]
    second = [(1, " "), (None, "a"), (2, "c")]
    result_df = exact_dedup.deduplicate(
        [make_dataframe(spark, DOCS_SCHEMA, rows) for rows in (first, [], second)]
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        (None, None, 2, False),
        (None, None, 2, True),
        (1, 1, 2, False),
        (1, 1, 2, True),
        (2, 2, 1, True),
        (2, 2, 2, False),
        (2, 2, 2, True),
    ]


@pytest.mark.concurrent
def test_unique_texts_are_not_shuffled(spark):
    # Synthetic texts that compress poorly. A third of the rows are duplicates of one text.
    rng = random.Random(0)
    texts = [rng.randbytes(4000).hex() for _ in range(400)]
    rows = list(enumerate(texts + texts[:1] * 200))

    def run_dedup():
        batches = [make_dataframe(spark, DOCS_SCHEMA, rows[n::2]) for n in range(2)]
        assert collect_sorted_tuples(
            exact_dedup.deduplicate(batches)
        ) == compute_expected_groups(rows)

    assert 0 < measure_shuffle_bytes(spark, run_dedup) < sum(map(len, texts)) / 4


def test_compares_content_when_all_digests_collide(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda content: substring(content, 1, 0)
    )
    rows = make_whitespace_duplicates()[:200]
    result_df = exact_dedup.deduplicate(
        [make_dataframe(spark, DOCS_SCHEMA, rows[n::2]) for n in range(2)]
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        row[:4] for row in compute_expected_groups(rows)
    ]


def test_snapshots_compare_content_when_digest_and_checksum_collide(
    spark, tmp_path, monkeypatch
):
    original_fn = exact_dedup._described
    constant_hashes = {"digest": lit(b""), "checksum": lit(0)}
    monkeypatch.setattr(
        exact_dedup,
        "_described",
        lambda df: original_fn(df).withColumns(constant_hashes),
    )
    *history, incoming = (
        exact_dedup.write_snapshot(numbered(spark, list(texts)), str(tmp_path / texts))
        for texts in ("aab", "c", "cd")
    )
    assert collect_sorted_tuples(history[0].texts, "copies") == [(1,), (2,)]
    assert collect_sorted_tuples(
        exact_dedup.find_previously_seen_texts(incoming, history), "first_seen"
    ) == [(1,)]


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=count + 100_000, dtype=np.uint64
    )
    arrays = fuse_filter.build(np.tile(keys[:count], 2))
    assert fuse_filter.may_contain(arrays, keys[:count]).all()
    assert fuse_filter.may_contain(arrays, keys[count:]).mean() < 0.005
    assert arrays["table"].nbytes < 1.2 * count + 500
