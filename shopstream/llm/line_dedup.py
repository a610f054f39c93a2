"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Texts are split on line feeds; a null or empty text is a single empty line. A line's *key* is the
line with ASCII whitespace trimmed and ASCII letters lower-cased. Only 128-bit key hashes are
shuffled to compute document frequencies. The frequencies are indexed by minimal perfect hashes and
looked up map-side, so no text is shuffled, joined or regrouped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from shopstream.llm import perfect_hash
from shopstream.llm.batches import (
    limit_arrow_batch_size,
    downcast_counts,
    offsets,
    segment_ids,
    per_text,
    slice_batches,
)
from shopstream.llm.columns import text_or_empty, with_fields
from shopstream.llm.shards import (
    RECEIPT,
    Shards,
    collect_receipts,
    shard_bits,
    shard_folder,
    shard_of,
    write_shard,
)
from shopstream.plans.lineage import stage, unstage

# Keys that occur in at least this many documents are stored in separate shards. They are a small
# fraction of all keys, and the only ones that a boilerplate lookup needs to load.
_COMMON_MIN_DOCS = 5


@dataclass(frozen=True)
class LineIndex:
    """Document frequency of every distinct line key in a corpus."""

    common: Shards
    rare: Shards

    def documents(
        self, high: np.ndarray, low: np.ndarray, min_docs: int = 1
    ) -> np.ndarray:
        """Look up each key hash's document count. Counts below ``min_docs`` may be returned as 0."""
        counts = np.zeros(len(high), np.int64)
        for tier in (
            [self.common] if min_docs >= _COMMON_MIN_DOCS else [self.common, self.rare]
        ):
            for shard, positions in tier.route(high):
                slots = perfect_hash.index_of(shard, high[positions], low[positions])
                is_member = shard["fingerprints"][slots] == low[positions]
                counts[positions[is_member]] = shard["counts"][slots[is_member]]
        return counts


class _HashedLines:
    """The lines of a batch of texts, each with its text index and high and low key hash halves."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        self.lines = line_lists.flatten()
        self.per_text = line_lists.value_lengths().to_numpy()
        self.owner = segment_ids(self.per_text)
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(self.lines)).cast(
            pa.large_binary()
        )
        self.has_key = pc.binary_length(keys).to_numpy() > 0
        digests = b"".join(
            map(xxhash.xxh3_128_digest, keys.to_numpy(zero_copy_only=False))
        )
        self.high, self.low = np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def index_lines(docs: DataFrame, keys_per_shard: int = 2**20) -> LineIndex:
    """Build an index of how many rows contain each non-empty key. Duplicate rows each count."""
    texts = limit_arrow_batch_size(docs).select(text_or_empty().alias("text"))
    keys = texts.mapInArrow(_count_keys, "high BIGINT, low BIGINT, docs BIGINT")
    counts = stage(keys.groupBy("high", "low").agg(F.sum("docs").alias("docs")))
    is_common = col("docs") >= _COMMON_MIN_DOCS
    n_common, n_rare = counts.agg(count_if(is_common), count_if(~is_common)).first()
    index = LineIndex(
        _write_index_shards(
            counts.filter(is_common), shard_bits(n_common, keys_per_shard)
        ),
        _write_index_shards(
            counts.filter(~is_common), shard_bits(n_rare, keys_per_shard)
        ),
    )
    unstage(counts)
    return index


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashed = _HashedLines(batch["text"])
        hash_columns = {
            "high": hashed.high.view(np.int64),
            "low": hashed.low.view(np.int64),
        }
        keys = pa.table({**hash_columns, "owner": hashed.owner}).filter(hashed.has_key)
        counts = keys.group_by(list(hash_columns), use_threads=False)
        counts = counts.aggregate([("owner", "count_distinct")])
        yield from counts.rename_columns({"owner_count_distinct": "docs"}).to_batches()


def _write_index_shards(counts: DataFrame, bits: int) -> Shards:
    folder = shard_folder(counts.sparkSession)

    def build_shard(keys: pa.Table) -> pa.Table:
        high, low = (keys[name].to_numpy().view(np.uint64) for name in ("high", "low"))
        arrays = perfect_hash.build(high, low)
        order = np.argsort(perfect_hash.index_of(arrays, high, low))
        arrays |= {
            "fingerprints": low[order],
            "counts": downcast_counts(keys["docs"].to_numpy()[order]),
        }
        return write_shard(folder, keys["shard"][0].as_py(), arrays)

    sharded = counts.withColumn("shard", shard_of(col("high"), bits)).groupBy("shard")
    receipts = collect_receipts(sharded.applyInArrow(build_shard, RECEIPT))
    return Shards.of(counts.sparkSession, folder, bits, receipts)


def drop_shared_lines(
    docs: DataFrame, min_docs: int = 10, index: LineIndex | None = None
) -> DataFrame:
    """Remove from ``text`` every line whose key occurs in at least ``min_docs`` documents.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. Blank lines are always kept. A
    text that is null or loses all its lines becomes empty, and its row is kept. ``index`` is built
    from ``docs`` by default; pass an existing index to clean new documents without a shuffle.
    """
    return with_fields(
        limit_arrow_batch_size(docs),
        deduplicate_lines(index or index_lines(docs), min_docs),
    )


def deduplicate_lines(index: LineIndex, min_docs: int) -> Column:
    """Return a struct of ``text`` with shared lines removed, ``n_lines`` and ``n_dropped``."""
    if min_docs < 1:
        raise ValueError(f"min_docs must be at least 1, got {min_docs}")

    def clean_texts(texts: pa.Array) -> dict:
        hashed = _HashedLines(texts)
        keep_mask = index.documents(hashed.high, hashed.low, min_docs) < min_docs
        n_kept = np.bincount(hashed.owner[keep_mask], minlength=len(texts))
        kept_lines = pa.ListArray.from_arrays(
            offsets(n_kept), hashed.lines.filter(keep_mask)
        )
        return {
            "text": pc.binary_join(kept_lines, pa.scalar("\n", texts.type)),
            "n_lines": hashed.per_text.astype(np.int64),
            "n_dropped": hashed.per_text - n_kept,
        }

    return per_text(
        clean_texts, "text STRING, n_lines BIGINT, n_dropped BIGINT", text_or_empty()
    )
