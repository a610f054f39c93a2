"""Read plain-text log files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from shopstream.plans.lineage import materialize
from shopstream.plans.skew import LookupTable
from shopstream.plans.timeline import Timeline, total
from shopstream.sources.archive import stream_files

_SPLIT_COLUMNS = ["modified", "file", "block"]


def read_text(spark: SparkSession, path: str, feed: str | None = None) -> DataFrame:
    """Batch-read headerless UTF-8 files into ``seq``, ``feed`` and ``line`` columns.

    If ``feed`` is given, ``path`` holds that feed's files; otherwise, one directory per feed.
    """
    return add_line_numbers(
        materialize(_with_file_metadata(spark.read.text(_pattern(path, feed)))), feed
    )


def stream_text(
    spark: SparkSession,
    path: str,
    feed: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the same files as ``read_text``. Pass each micro-batch to ``add_line_numbers``."""
    text_df = stream_files(
        spark, _pattern(path, feed), "value STRING", "text", files_per_batch
    )
    return _with_file_metadata(text_df)


def add_line_numbers(
    text_df: DataFrame, feed: str | None, first_seq: int = 0
) -> DataFrame:
    """Number lines consecutively by file modification time, file name and position in the file.

    Only the line count of each file split is shuffled, not the lines. The input is scanned twice,
    so its partitioning must be deterministic, as it is for a micro-batch or a checkpoint.
    """
    indexed_df = text_df.withColumn("_place", monotonically_increasing_id())
    splits_df = indexed_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("_place").alias("_start"), count("*").alias("_n")
    )
    cumulative_counts = Timeline.of(
        materialize(splits_df), [], _SPLIT_COLUMNS
    ).preceding(_before=total(col("_n")))
    feed_from_path = regexp_extract("file", r"/(?:feed=)?([^/]+)/[^/]+$", 1)
    offsets_df = cumulative_counts.rows.select(
        *_SPLIT_COLUMNS,
        (lit(feed) if feed else feed_from_path).alias("feed"),
        (col("_before") - col("_start") + first_seq).alias("_shift"),
    )
    return (
        LookupTable(offsets_df, _SPLIT_COLUMNS)
        .join(indexed_df)
        .selectExpr("_place + _shift AS seq", "feed", "line")
    )


def _pattern(path: str, feed: str | None) -> str:
    return path if feed else f"{path.rstrip('/')}/*/*"


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("value").alias("line"),
        col("_metadata.file_modification_time").alias("modified"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
    )
