"""Test in-task hashing and sorting, the packed-record shuffle, and shard access."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from shopstream.llm import shards
from shopstream.llm.batches import hash_words, mix64, sort_order
from shopstream.llm.exchange import Exchange
from shopstream.llm.shards import Shards, write_shard
from tests.llm.corpus import lower, numbered, words
from tests.support.frames import collect_sorted_tuples


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.text("aAb\0é\x08\x0e \t\r", max_size=60)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [
        *texts,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        " ".join("a" * n for n in range(30)),
    ]
    hashes, counts = hash_words(pa.array(["cut off", *texts])[1:])
    words_per_text = [words(lower(text)) for text in texts]
    assert counts.tolist() == list(map(len, words_per_text))
    all_words = [word for text_words in words_per_text for word in text_words]
    assert (
        len(set(zip(all_words, hashes.tolist())))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.append(mix64(np.arange(1000)), np.arange(500, 0, -1, dtype=np.uint64))
    order, sorted_hashes = sort_order(hashes)
    assert hashes[order].tolist() == sorted_hashes.tolist() == sorted(hashes.tolist())


@pytest.mark.concurrent
@pytest.mark.parametrize(("bits", "fan_bits"), [(0, 10), (5, 10), (5, 2)])
def test_exchange_routes_records_to_shards_in_key_order(harsh, bits, fan_bits):
    record_dtype = np.dtype([("key", np.uint64), ("doc_id", np.int64)])

    def emit_records(batch):
        ids = batch["doc_id"].to_numpy()
        return np.rec.fromarrays([mix64(ids), ids], dtype=record_dtype)[ids >= 20]

    def reduce_shard(shard, records):
        return pa.table({"shard": [shard], "ids": [records["doc_id"].tolist()]})

    exchange = Exchange(record_dtype, bits, fan_bits=fan_bits)
    docs_df = numbered(harsh, ["x"] * 300)
    actual = collect_sorted_tuples(
        exchange.run(docs_df, emit_records, reduce_shard, "shard LONG, ids ARRAY<LONG>")
    )
    expected = sorted(zip(mix64(np.arange(20, 300)).tolist(), range(20, 300)))
    assignments = [(shard, doc_id) for shard, ids in actual for doc_id in ids]
    assert assignments == [(key >> 64 - bits, doc_id) for key, doc_id in expected]


@pytest.mark.parametrize("copy_bytes", [0, 10**6])
def test_shards_on_unmounted_storage_are_copied_within_size_limit(
    spark, tmp_path, monkeypatch, copy_bytes
):
    monkeypatch.setattr(shards, "_is_mounted", lambda shard_dir: False)
    session = spark.newSession()
    shard_dir = tmp_path.as_uri()
    session.conf.set(shards.COPY_BYTES, copy_bytes)
    shard_metadata = [
        write_shard(shard_dir, n, {"own": np.array([n])}).to_pylist()[0]
        for n in range(40)
    ]
    table = Shards.of(session, shard_dir, 6, shard_metadata)
    assert table.is_copied == bool(copy_bytes)
    hashes = np.arange(64, dtype=np.uint64) << 58
    for _ in range(2):
        routed = [(*shard["own"], *indices) for shard, indices in table.route(hashes)]
        assert routed == [(n, n) for n in range(40)]
