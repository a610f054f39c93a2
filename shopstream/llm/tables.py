"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.sources.archive import get_table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars`` and extra columns."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each reviewed document's ``doc_id`` and ``label`` (1 for high quality, otherwise 0)."""
    labels = spark.read.parquet(get_table_path(data_dir, "labels"))
    return labels.select("doc_id", labels["quality"].alias("label"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(get_table_path(data_dir, "pages"))
