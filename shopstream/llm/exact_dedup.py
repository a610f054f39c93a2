"""Exact document deduplication, ignoring whitespace, within a batch and against earlier batches.

Each batch is written as an immutable ``Snapshot``: its rows in input order, the keys of its
distinct texts in a bucketed table, and a binary fuse filter of their SHA-256 digests. Texts in a
new batch are first checked against the earlier filters. Only filter hits are looked up in the
bucketed tables and compared byte for byte. History is never rewritten, and text content is shuffled
only if a filter flags it as a possible duplicate.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shopstream.llm import fuse_filter
from shopstream.llm.columns import text_or_empty, remove_whitespace
from shopstream.llm.shards import (
    RECEIPT,
    Shards,
    collect_receipts,
    shard_bits,
    shard_folder,
    shard_of,
    write_shard,
)
from shopstream.plans.lineage import fresh_folder, stage
from shopstream.plans.settings import get_shuffle_partitions
from shopstream.plans.skew import LookupTable
from shopstream.sinks.files import Files

_BYTES = ["digest", "content"]
# Join key for a text in tables without its content. The checksum guards against digest collisions.
_NAME = ["digest", "checksum"]

_KEYS_PER_SHARD = 2**20


@dataclass(frozen=True)
class Snapshot:
    """An immutable, persisted batch of documents.

    ``texts`` has one row per distinct text with its ``digest``, ``checksum``, number of ``copies``
    and ``best`` rank. ``rows`` has each document's ``content`` and ``rank`` under the same key.
    """

    texts: DataFrame
    rows: DataFrame
    filters: Shards


def write_snapshot(
    docs: DataFrame, folder: str, keys_per_shard: int = _KEYS_PER_SHARD
) -> Snapshot:
    """Group a batch's duplicates by content and write a snapshot to ``folder``, which must be new.

    Duplicates are combined map-side, so a heavily duplicated text does not cause skew.
    """
    spark = docs.sparkSession
    num_buckets = get_shuffle_partitions(docs.sparkSession)
    hashed_docs = _described(docs)
    hashed_docs.write.parquet(f"{folder}/rows", compression="zstd")
    rows = spark.read.schema(hashed_docs.schema).parquet(f"{folder}/rows")
    texts = _distinct_texts(rows).repartition(num_buckets, *_NAME)
    table_name = _temp_table_name()
    writer = texts.write.bucketBy(num_buckets, *_NAME).option("compression", "zstd")
    writer.saveAsTable(table_name, "parquet", path=f"{folder}/texts")
    bucketed_texts = _detach_table(spark, table_name)
    filter_folder = shard_folder(spark, f"{folder}/filters")

    bits = shard_bits(bucketed_texts.count(), keys_per_shard)
    receipts = _write_filters(bucketed_texts, xxhash64("digest"), bits, filter_folder)
    manifest = {
        "schema": bucketed_texts.schema.toDDL(),
        "buckets": num_buckets,
        "bits": bits,
    }
    manifest["row_schema"] = rows.schema.toDDL()
    manifest["filters"] = [receipt.asDict() for receipt in receipts]
    Files(spark, folder).keep_json(f"{folder}/snapshot.json", manifest)
    return Snapshot(
        bucketed_texts, rows, Shards.of(spark, filter_folder, bits, receipts)
    )


def open_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Load an existing snapshot. A partially written snapshot cannot be opened."""
    manifest = Files(spark, folder).read_json(f"{folder}/snapshot.json")
    table_name = _temp_table_name()
    if "row_schema" in manifest:
        rows = spark.read.schema(manifest["row_schema"]).parquet(f"{folder}/rows")
        bucket_cols = _NAME
    else:
        # Legacy snapshots store the content of each text's best-ranked row in the bucketed table.
        best_rows = spark.read.schema(manifest["schema"]).parquet(f"{folder}/texts")
        rows = best_rows.withColumnRenamed("best", "rank")
        bucket_cols = _BYTES
    location = f"{folder}/texts".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({manifest['schema']}) USING parquet "
        f"CLUSTERED BY ({', '.join(bucket_cols)}) INTO {manifest['buckets']} BUCKETS "
        f"LOCATION '{location}'"
    )
    filter_folder = shard_folder(spark, f"{folder}/filters")
    filters = Shards.of(spark, filter_folder, manifest["bits"], manifest["filters"])
    return Snapshot(_detach_table(spark, table_name), rows, filters)


def find_previously_seen_texts(
    incoming: Snapshot, history: Sequence[Snapshot]
) -> DataFrame:
    """Return the ``digest`` and ``checksum`` of incoming texts found byte for byte in ``history``.

    ``first_seen`` is the index in ``history`` of the first snapshot that contains the text.
    """
    if not history:
        return incoming.texts.select(*_NAME, lit(0).alias("first_seen")).limit(0)
    filter_hits = _probe_filters(
        [snapshot.filters for snapshot in history], xxhash64("digest")
    )
    probed = incoming.texts.select(*_NAME, "best", filter_hits.alias("passed"))
    positives = stage(probed.filter(array_contains("passed", True)))
    texts_to_verify = [positives]
    for index, snapshot in enumerate(history):
        candidates = positives.filter(col("passed")[index]).hint("shuffle_hash")
        texts_to_verify.append(snapshot.texts.join(candidates, _NAME, "left_semi"))

    # Duplicates within a snapshot were verified on write, so the best-ranked row represents them.
    snapshots = [*history, incoming]
    candidate_keys = _union(
        texts.select(xxhash64("digest", "best").alias("key"))
        for texts in texts_to_verify
    )
    is_candidate = _might_contain(
        xxhash64("digest", "rank"), candidate_keys, positives.count() * len(snapshots)
    )
    contents = _union(
        snapshot.rows.filter(is_candidate).select(
            *_NAME, "content", lit(index).alias("place")
        )
        for index, snapshot in enumerate(snapshots)
    )
    aggs = F.min("place").alias("first_seen"), F.max("place").alias("last_seen")
    content_groups = contents.groupBy(*_NAME, "content").agg(*aggs)
    is_previously_seen = (col("first_seen") < len(history)) & (
        col("last_seen") == len(history)
    )
    return content_groups.filter(is_previously_seen).select(*_NAME, "first_seen")


def deduplicate(
    batches: Sequence[DataFrame], history: Sequence[Snapshot] = ()
) -> DataFrame:
    """Return one row per input row, labeled with its duplicate group.

    The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` of
    the text without whitespace. Each group, including its rows in ``history``, keeps the row with
    the most code points, breaking ties by smallest id, nulls last. Null, empty and blank texts are
    treated as equal. Identical rows are counted separately, and at most one of them is kept.
    """
    snapshots = list(history)
    for docs in batches:
        snapshots.append(write_snapshot(docs, fresh_folder(docs.sparkSession)))
    text_stats = []
    for index, snapshot in enumerate(snapshots):
        seen_texts = find_previously_seen_texts(snapshot, snapshots[:index])
        texts = snapshot.texts.select(*_NAME, "copies", "best").join(
            seen_texts, _NAME, "left"
        )
        text_stats.append(
            texts.fillna({"first_seen": index}).withColumn("place", lit(index))
        )
    # Each window partition has at most one row per snapshot.
    window = Window.partitionBy(*_NAME, "first_seen")
    aggs = F.sum("copies").over(window).alias("size"), F.min("best").over(window).alias(
        "keeper"
    )
    duplicate_groups = (
        _union(text_stats).select("place", *_NAME, *aggs).filter("size > 1")
    )

    rows = _union(
        snapshots[index].rows.select(lit(index).alias("place"), *_NAME, "rank")
        for index in range(len(history), len(snapshots))
    )
    rows = LookupTable(duplicate_groups, ["place", *_NAME]).join(rows, "left")
    best_rank = coalesce("keeper", "rank")
    is_first = (
        row_number().over(Window.partitionBy(*_NAME, "rank").orderBy("place")) == 1
    )
    return rows.select(
        "rank.doc_id",
        best_rank["doc_id"].alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        ((col("rank") == best_rank) & is_first).alias("kept"),
        "digest",
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _described(docs: DataFrame) -> DataFrame:
    """Return each row's normalized content, its hashes and a ``rank``. The lowest rank is kept."""
    rank = struct(
        (-length(text_or_empty())).alias("shortness"),
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").alias("doc_id"),
    )
    rows = docs.select(remove_whitespace(text_or_empty()).cast("binary"), rank).toDF(
        "content", "rank"
    )
    return rows.withColumns(
        {"digest": _digest(rows.content), "checksum": xxhash64("content")}
    )


def _distinct_texts(rows: DataFrame) -> DataFrame:
    """Return each distinct text's count and best rank. Unique digests need no content comparison."""
    key = xxhash64("digest")
    duplicate_keys = rows.groupBy(key.alias("key")).count().filter("count > 1")
    maybe_duplicate = _might_contain(key, duplicate_keys, rows.count() // 2)
    aggs = count("*").alias("copies"), F.min("rank").alias("best")
    verified = (
        rows.filter(maybe_duplicate)
        .groupBy(*_NAME, "content")
        .agg(*aggs)
        .drop("content")
    )
    return verified.union(rows.filter(~maybe_duplicate).select(*_NAME, lit(1), "rank"))


def _might_contain(key: Column, keys: DataFrame, max_keys: int) -> Column:
    """Test whether ``key`` is in ``keys``, with no false negatives and a 1/256 false positive rate.

    Unlike a join, the filter needs neither a shuffle of the rows nor a broadcast of the keys.
    """
    spark = keys.sparkSession
    bits = shard_bits(max_keys, _KEYS_PER_SHARD)
    folder = shard_folder(spark)
    receipts = _write_filters(keys, col("key"), bits, folder)
    return _probe_filters([Shards.of(spark, folder, bits, receipts)], key)[0]


def _write_filters(rows: DataFrame, key: Column, bits: int, folder: str) -> list[Row]:
    """Write one fuse filter per shard of ``key`` hashes and return the shard receipts."""

    def write_filter_shard(shard_keys: pa.Table) -> pa.Table:
        arrays = fuse_filter.build(shard_keys["key"].to_numpy().view(np.uint64))
        return write_shard(folder, shard_keys["shard"][0].as_py(), arrays)

    keys = rows.select(key.alias("key"), shard_of(key, bits).alias("shard"))
    return collect_receipts(
        keys.groupBy("shard").applyInArrow(write_filter_shard, RECEIPT)
    )


def _probe_filters(filters: Sequence[Shards], key: Column) -> Column:
    """Return an array column with one boolean per filter: whether it may contain ``key``."""

    def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            keys = batch.to_numpy().view(np.uint64)
            hits = np.zeros((len(keys), len(filters)), bool)
            for filter_index, shards in enumerate(filters):
                for shard, key_indices in shards.route(keys):
                    hits[key_indices, filter_index] = fuse_filter.may_contain(
                        shard, keys[key_indices]
                    )
            yield pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * len(filters), hits.ravel()
            )

    return arrow_udf(probe, "ARRAY<BOOLEAN>").asNondeterministic()(key)


def _temp_table_name() -> str:
    return f"shopstream_snapshot_{uuid.uuid4().hex}"


def _detach_table(spark: SparkSession, name: str) -> DataFrame:
    """Load an external table and drop its catalog entry, preserving its bucketing and data files."""
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _union(dfs) -> DataFrame:
    return reduce(DataFrame.union, dfs)
