"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. ``pigeonhole`` then buckets the rest
so that every similar pair shares a bucket. Candidate pairs are never materialized, because a bucket
may hold a third of the corpus. Instead, documents that share their largest bucket form a *group*,
groups are split into *blocks* of bounded size, and a document is replicated once to each block that
contains one of its candidates. Two blocks form a *tile*, whose sets one task compares exactly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from shopstream.llm.batches import limit_arrow_batch_size, offsets, per_text
from shopstream.llm.columns import adaptive_join, row_key, text_or_empty, with_fields
from shopstream.llm.pigeonhole import INDEXED, PROBES, find_buckets
from shopstream.llm.shingles import SimilarityConfig
from shopstream.operators.graphs import connected_components
from shopstream.plans.lineage import stage
from shopstream.plans.sizing import repartition_for_growth
from shopstream.plans.skew import LookupTable, salted_inner_join

# Lower bound on a document's weight (its shingle count), which caps the documents per block.
_MIN_WEIGHT = 256
# A block fits roughly this many documents, no matter how long they are.
_MIN_PER_BLOCK = 8

# A group is keyed by its bucket's minimum id, or by its own once it is known to be connected.
_GROUP_KEY = ["anchor", "is_linked"]


@dataclass(frozen=True)
class TuningConfig:
    """Settings that control how the work is partitioned. They do not affect results.

    ``sample_rate`` is the fraction of documents used to estimate the shingle frequencies that guide
    probing.
    """

    sample_rate: float = 0.02
    records_per_shard: int = 2**20
    shingles_per_block: int = 2**16


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tuning: TuningConfig = TuningConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents that have each set.

    The first DataFrame has the ids ``a`` < ``b`` of two representatives and their ``jaccard``. The
    second has each row's ``doc_id``, ``n_shingles`` and ``representative``: the smallest id with
    the same set. If only the clusters are needed, use ``assign_components``, which skips
    comparisons within groups already known to be connected.
    """
    search = _SimilaritySearch(docs, similarity, tuning)
    pairs = search.compare(search.tiles(search.grouped), spanning=False)
    pairs = pairs.groupBy("a", "b").agg(F.max("jaccard").alias("jaccard"))
    return pairs, search.members.select("doc_id", "n_shingles", "representative")


def assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.
    A text without words has no edges. A row with a null id has no edges and no component. Rows that
    share an id are treated as one document with the edges of all its texts.
    """
    search = _SimilaritySearch(docs, similarity, tuning)
    large_components = search.merge_crowds()
    regrouped = search.grouped.join(
        large_components.toDF("doc_id", "leader"), "doc_id", "left"
    )
    regrouped = regrouped.withColumns(
        {"anchor": coalesce("leader", "anchor"), "is_linked": isnotnull("leader")}
    )
    edges = search.compare(search.tiles(regrouped), spanning=True).select("a", "b")
    duplicate_edges = search.members.select("doc_id", "representative")
    labels = _label_components(
        edges.union(large_components).union(duplicate_edges)
    ).toDF("doc_id", "leader", "size")
    return search.members.join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tuning: TuningConfig = TuningConfig(),
) -> DataFrame:
    """Keep one row per connected component, the one with the smallest id, and all null-id rows."""
    id_counts = (
        assign_components(docs, similarity, tuning)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = stage(
        id_counts.filter("doc_id != component_id OR count > 1 AND doc_id IS NOT NULL")
    )
    unique_docs = adaptive_join(
        docs, col("doc_id"), duplicates.select("doc_id"), "anti"
    )
    repeated_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    rows_by_id = adaptive_join(docs, col("doc_id"), repeated_ids, "semi").groupBy(
        "doc_id"
    )
    return unique_docs.union(
        rows_by_id.agg(min_by(struct("*"), text_or_empty()).alias("row")).select(
            "row.*"
        )
    )


class _SimilaritySearch:
    """Intermediate DataFrames shared by all comparisons, each computed once.

    ``members`` has one row per input row. ``postings`` lists the documents in each bucket that has
    a candidate pair. ``grouped`` and ``texts`` have one row for each of those documents.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, tuning: TuningConfig
    ):
        self._similarity = similarity
        self._block = tuning.shingles_per_block
        docs = docs.select(col("doc_id").cast("long"), text_or_empty()).toDF(
            "doc_id", "text"
        )
        self.members = _assign_representatives(limit_arrow_batch_size(docs), similarity)
        is_searchable = expr(
            "doc_id <=> representative AND doc_id IS NOT NULL AND n_shingles > 0"
        )
        searchable = self.members.filter(is_searchable)
        total_shingles = searchable.agg(F.sum("n_shingles")).first()[0] or 0
        distinct_docs = adaptive_join(
            docs, row_key(), self.members.filter(~is_searchable).select("key"), "anti"
        )

        postings = stage(
            find_buckets(
                distinct_docs,
                similarity,
                total_shingles,
                tuning.sample_rate,
                tuning.records_per_shard,
            )
        )
        unsized = postings.filter("size IS NULL").drop("size", "anchor")
        bucket_stats = unsized.groupBy("bucket").agg(
            count("*").alias("size"),
            F.min("doc_id").alias("anchor"),
            expr(
                f"bit_or(role) = {INDEXED | PROBES} AND min(doc_id) < max(doc_id) AS has_pair"
            ),
        )
        sized = LookupTable(
            bucket_stats.filter("has_pair").drop("has_pair"), ["bucket"]
        ).join(unsized)
        self.postings = postings.filter("size IS NOT NULL").unionByName(sized)

        doc_buckets = self.postings.groupBy("doc_id").agg(
            F.min(struct(-col("size"), "anchor"))["anchor"].alias("anchor"),
            F.max("size").alias("fullest"),
            array(*map(_sample_bucket, range(2))).alias("drawn"),
        )
        shingle_counts = searchable.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n")
        )
        weight_expr = f"greatest(least(n, {self._block // _MIN_PER_BLOCK}), {_MIN_WEIGHT}) AS weight"
        grouped = doc_buckets.join(shingle_counts, "doc_id").selectExpr(
            *doc_buckets.columns, weight_expr
        )
        self.grouped = stage(grouped.withColumn("is_linked", lit(False)))
        candidate_ids = self.grouped.select("doc_id")
        self.texts = stage(
            adaptive_join(
                distinct_docs, col("doc_id"), candidate_ids, "semi"
            ).distinct()
        )

    def merge_crowds(self) -> DataFrame:
        """Find large clusters of connected documents and return each ``doc_id`` with its ``leader``.

        Each document in a bucket larger than a block samples two of its buckets, favoring large
        ones, and is compared with a block of documents that sampled the same bucket. This takes
        linear work and connects a cluster of near-duplicates even if they share no single bucket.
        """
        hot_bucket_docs = self.grouped.filter(f"fullest * weight > {self._block}")
        if hot_bucket_docs.isEmpty():
            return hot_bucket_docs.selectExpr("doc_id", "anchor AS leader").limit(0)
        doc_blocks = self._with_blocks(
            hot_bucket_docs.withColumn("anchor", explode("drawn"))
        )
        doc_tiles = doc_blocks.selectExpr("doc_id", "block AS tile")
        components = _label_components(
            self.compare(doc_tiles, spanning=True).select("a", "b")
        )
        components = components.withColumnRenamed("node", "doc_id").join(
            hot_bucket_docs, "doc_id"
        )
        return stage(
            components.filter(f"4 * size * weight >= {self._block}").select(
                "doc_id", "leader"
            )
        )

    def tiles(self, grouped: DataFrame) -> DataFrame:
        """Assign each ``doc_id`` to every ``tile`` in which it has a candidate match.

        A group with ``is_linked`` set is not compared with itself. Groups are joined to blocks
        instead of documents to each other, so a large bucket costs no more than its documents.
        """
        group_key = struct(*_GROUP_KEY).alias("group")
        doc_blocks = self._with_blocks(grouped).select("doc_id", "block", group_key)
        block_postings = stage(
            self.postings.select("bucket", "doc_id", "role").join(doc_blocks, "doc_id")
        )
        target_blocks = block_postings.groupBy("bucket", "group", "block").agg(
            bit_or("role")
        )
        target_blocks = target_blocks.toDF("bucket", "host_group", "host", "host_role")
        source_groups = target_blocks.select(
            "bucket", col("host_group").alias("group")
        ).distinct()
        group_block_pairs = source_groups.join(target_blocks, "bucket")
        group_block_pairs = stage(
            group_block_pairs.filter("group != host_group OR NOT group.is_linked")
        )
        assignments = salted_inner_join(
            block_postings, group_block_pairs, ["bucket", "group"]
        )
        assignments = assignments.filter(f"role | host_role = {INDEXED | PROBES}")
        tile_id = xxhash64(least("block", "host"), greatest("block", "host"))
        return assignments.select("doc_id", tile_id.alias("tile")).distinct()

    def compare(self, doc_tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return each tile's similar pairs or, if ``spanning``, just enough to keep connectivity."""
        similarity = self._similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            is_similar, jaccard = similarity.matches(
                similarity.sets(tile["text"].combine_chunks())
            )
            a, b = (
                _spanning_edges(is_similar)
                if spanning
                else np.nonzero(np.triu(is_similar))
            )
            ids = tile["doc_id"].to_numpy()
            edges = pa.table({"a": ids[a], "b": ids[b], "jaccard": jaccard[a, b]})
            return edges.filter(ids[a] != ids[b])

        tiles = repartition_for_growth(
            doc_tiles.join(self.texts, "doc_id"), "tile"
        ).groupBy("tile")
        return tiles.applyInArrow(compare_tile, "a BIGINT, b BIGINT, jaccard DOUBLE")

    def _with_blocks(self, grouped: DataFrame) -> DataFrame:
        """Hash each document to a ``block`` in its group. The block count scales with group weight."""
        num_blocks = ceil(F.sum("weight") / self._block).alias("blocks")
        large_groups = LookupTable(
            grouped.groupBy(*_GROUP_KEY).agg(num_blocks).filter("blocks > 1"),
            _GROUP_KEY,
        )
        salt = pmod(xxhash64("anchor", "doc_id"), coalesce("blocks", lit(1)))
        return large_groups.join(grouped, "left").withColumn(
            "block", xxhash64(*_GROUP_KEY, salt)
        )


def _sample_bucket(seed: int) -> Column:
    """Return an aggregate that samples and hashes one of a document's buckets, favoring large ones."""
    uniform = pmod(xxhash64(lit(seed), "doc_id", "bucket"), lit(2**50)) / 2**50
    return xxhash64(lit(seed), max_by("bucket", col("size") * uniform))


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_shingle_sets(texts: pa.Array) -> dict:
        sets = similarity.sets(texts)
        doc_shingles = np.split(sets.tokens, offsets(sets.sizes)[1:-1])
        return {
            "n_shingles": sets.sizes,
            "digest": pa.array(map(xxhash.xxh3_128_digest, doc_shingles)),
        }

    rows = with_fields(
        docs,
        per_text(hash_shingle_sets, "n_shingles BIGINT, digest BINARY", col("text")),
    )
    rows = stage(rows.withColumn("key", row_key()).drop("text"))
    digest_groups = rows.filter("n_shingles > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("doc_id").alias("least"), count("*").alias("copies")
    )
    rows = LookupTable(digest_groups.filter("copies > 1"), ["digest"]).join(
        rows, "left"
    )
    representative = when(isnotnull("doc_id"), coalesce("least", "doc_id"))
    return rows.select(
        "doc_id", "key", "n_shingles", representative.alias("representative")
    )


def _spanning_edges(is_similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each node of an adjacency matrix with the smallest node in its connected component."""
    nodes = roots = np.arange(len(is_similar))
    while True:
        min_roots = np.where(is_similar, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots, nodes
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]


def _label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its component's ``leader`` (minimum node) and ``size``."""
    components = stage(connected_components(edges.toDF("a", "b")))
    aggs = F.min("node").alias("leader"), count("*").alias("size")
    component_stats = components.groupBy("component").agg(*aggs)
    return (
        LookupTable(component_stats, ["component"])
        .join(components)
        .select("node", "leader", "size")
    )
