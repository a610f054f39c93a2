"""Queries that run each corpus operator on a data directory, returning one row per input row."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, lower, pmod, sha2, xxhash64

from shopstream.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_model,
    line_dedup,
    mixing,
    quality_model,
    quality_rules,
    surrogates,
    url_filter,
)
from shopstream.llm.columns import WHITESPACE
from shopstream.llm.shingles import SimilarityConfig
from shopstream.llm.tables import read_documents, read_pages, read_quality_labels

URL_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)

# Spark config key for the surrogate secret. The default is public and only safe for sample data.
SURROGATE_SECRET = "spark.shopstream.surrogateSecret"

# Number of batches a static table is split into for incremental ingestion.
_DELIVERIES = 3

_SPACES_SQL = " || ".join(f"chr({ord(space)})" for space in WHITESPACE)
_CASES_SQL = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document metrics, with flags for failing the base rules and passing all rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    plan = quality_rules.plan_cascade(docs, quality_rules.STYLE_RULES)
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    style_passed = quality_rules.first_rejection(plan).isNull()
    verdicts = {"base_failed": base_failed, "kept": ~base_failed & style_passed}
    return quality_rules.with_text_metrics(docs).withColumns(verdicts).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, with one third ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_quality_labels(spark, data_dir).filter(~held_out)
    model = quality_model.train(docs, labels, metadata=["n_chars"])
    return docs.withColumn("score", quality_model.score(docs, model)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and the cleaned text's hash."""
    cleaned = line_dedup.drop_shared_lines(read_documents(spark, data_dir), min_docs=10)
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


SHARED_LINE_REMOVAL_SQL = f"""
WITH lines AS (
    SELECT doc_id, place, line, trim(translate(line, {_CASES_SQL}), {_SPACES_SQL}) AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a weakly supervised model."""
    pages = read_pages(spark, data_dir).select("page_id", "url")
    model = url_filter.train(url_filter.build_weak_labels(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    secret_key = spark.conf.get(SURROGATE_SECRET, "sample")
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return surrogates.replace_personal_data(docs, secret_key)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join.assign_components(
        read_documents(spark, data_dir), SimilarityConfig(4, 0.85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir), bpe.Tokenizer.load()).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2 and 3."""
    weights = mixing.cycling_weights(1, 2, 3)
    mix_plan = mixing.plan_mix(
        read_documents(spark, data_dir), weights, share=1.0, max_epochs=3
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, with one seventh ``held_out`` from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = language_model.train(docs.filter(~held_out), order=3)
    return language_model.with_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tables[0].occurrences).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the group's retained row."""
    docs = read_documents(spark, data_dir)
    batch_id = pmod(xxhash64("doc_id"), lit(_DELIVERIES))
    groups = exact_dedup.deduplicate(
        [docs.filter(batch_id == n) for n in range(_DELIVERIES)]
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, first(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
    row_number() OVER best = 1 AS kept, sha256(bare) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, translate(whole, {_SPACES_SQL}, '') AS bare
    FROM documents)
WINDOW best AS (PARTITION BY bare ORDER BY length(whole) DESC, doc_id)
"""


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, reproducible in any tool. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
