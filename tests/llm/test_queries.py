"""Test the report queries and corpus pipeline on sample, edge-case and empty tables."""

import random
import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shopstream.llm import bpe, queries
from shopstream.llm.tables import read_documents, read_quality_labels
from shopstream.plans.lineage import stage
from shopstream.sources.archive import get_table_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    generate_words,
    words,
)
from tests.support.frames import make_arrow_table, collect_sorted_tuples

pytestmark = pytest.mark.concurrent

REPORT_QUERIES = [
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.shared_line_removal,
    queries.url_verdicts,
    queries.pseudonymised_texts,
    queries.near_duplicate_groups,
    queries.token_round_trip,
    queries.source_mix,
    queries.language_model_scores,
    queries.exact_duplicates,
]


def write_tables(data_dir, documents=()):
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, documents),
        "labels": make_arrow_table("doc_id BIGINT, quality INT, toxic INT", []),
        "pages": make_arrow_table("page_id BIGINT, url STRING, html STRING", []),
    }
    for name, table in tables.items():
        pq.write_table(table, get_table_path(data_dir, name))
    return str(data_dir)


def run_pipeline_stages(spark, docs_df, data_dir):
    for _, transform in corpus_pipeline.STAGES:
        yield (docs_df := stage(transform(spark, docs_df, data_dir)))


def test_each_pipeline_stage_transforms_sample_data(spark, sample_dir):
    docs_df = read_documents(spark, sample_dir)
    *stage_dfs, tokens_df = run_pipeline_stages(spark, docs_df, sample_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, cleaned, deduplicated, mixed = (
        collect_sorted_tuples(df, "doc_id", "text", "n_chars") for df in stage_dfs
    )

    passed_ids = {doc_id for doc_id, *_ in filtered}
    labels = collect_sorted_tuples(read_quality_labels(spark, sample_dir))
    label_matches = [(doc_id in passed_ids) == label for doc_id, label in labels]
    assert sum(label_matches) > 0.98 * len(label_matches)
    line_counts = Counter(
        line for _, text, _ in cleaned for line in set(text.split("\n")) if words(line)
    )
    assert len(cleaned) == len(filtered) and max(line_counts.values()) < 10
    assert all(len(text) == n_chars for _, text, n_chars in cleaned)
    assert set(deduplicated) < set(cleaned)
    assert max(Counter(t for _, t, _ in deduplicated if t).values()) == 1
    assert set(mixed) < set(deduplicated) and max(Counter(mixed).values()) in (2, 3)
    words_before, words_after = (
        sum(len(words(text)) for _, text, _ in rows) for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(words_before, abs=20)
    decoded = collect_sorted_tuples(
        bpe.decode(tokens_df, bpe.Tokenizer.load()), "doc_id", "decoded"
    )
    assert decoded == [(doc_id, text.encode()) for doc_id, text, _ in mixed]
    assert set(collect_sorted_tuples(tokens_df, "decodes_back")) == {(True,)}


def test_pipeline_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(0), 100_000))]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)] * 2
    data_dir = write_tables(tmp_path, [*rows, (None, "no id", "en", None, 5)])
    extra_columns = ["score", "n_lines", "size"]
    docs_df = add_extra_columns(read_documents(spark, data_dir), *extra_columns)
    *_, tokens_df = run_pipeline_stages(spark, docs_df, data_dir)
    expected = [(doc_id, len(text)) for doc_id, text in enumerate(texts) if words(text)]
    assert collect_sorted_tuples(tokens_df, "doc_id", "n_chars") == [
        (None, 5),
        *expected,
    ]
    assert_extra_columns_preserved(tokens_df, *extra_columns)


@pytest.mark.parametrize("query", [corpus_pipeline.run, *REPORT_QUERIES])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.shared_line_removal, queries.exact_duplicates]
)
def test_report_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as db:
        db.read_parquet(get_table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = db.sql(getattr(queries, f"{query.__name__.upper()}_SQL"))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns and collect_sorted_tuples(
            result_df
        ) == sorted(expected.fetchall())


def test_quality_rules_agree_with_labels(spark, sample_dir):
    verdicts_df = queries.quality_rule_verdicts(spark, sample_dir).filter(
        "NOT base_failed"
    )
    labels_df = read_quality_labels(spark, sample_dir)
    confusion_matrix = Counter(
        collect_sorted_tuples(verdicts_df.join(labels_df, "doc_id"), "label", "kept")
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = read_quality_labels(spark, sample_dir)
    rows = queries.quality_scores(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (row.label, row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]
    )


def test_blocks_suspicious_hosts_when_no_rule_matches(spark, sample_dir):
    rows = collect_sorted_tuples(
        queries.url_verdicts(spark, sample_dir).filter("rule IS NULL"),
        "host",
        "verdict",
    )
    verdicts_by_hyphen = {("-" in host, verdict) for host, verdict in rows}
    assert verdicts_by_hyphen == {(True, "block"), (False, "allow")}


def test_pseudonymisation_replaces_pii_and_preserves_pii_free_texts(spark, sample_dir):
    originals = dict(
        collect_sorted_tuples(read_documents(spark, sample_dir), "doc_id", "text")
    )
    for doc_id, text, _ in collect_sorted_tuples(
        queries.pseudonymised_texts(spark, sample_dir)
    ):
        pii_mentions = re.findall(
            r"\w+@\w+|\d+(?:\.\d+){3}|\d{3}-\d{4}|[0-9a-f]{16,}", originals[doc_id]
        )
        assert not any(mention in text for mention in pii_mentions)
        assert pii_mentions or text == originals[doc_id]
