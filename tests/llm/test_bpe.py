"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import lit

from shopstream.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    add_extra_columns,
    numbered,
)
from tests.support.frames import make_dataframe, collect_sorted_tuples


def build_tiktoken_encoding(ranks=None, name="byte_bpe_50k.tiktoken"):
    if ranks is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as vocab_file:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, vocab_file)
            }
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(harsh, name):
    rng = random.Random(0)
    fragments = [
        *"aeht sS'1²\n\t\r.,!é漢😀\xa0\x1c\x85\u2028\u0301",
        "'ll",
        "'RE",
        "   ",
        "<|endoftext|>",
    ]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(fragments, k=80)) for _ in range(40)
    ]
    texts += [
        "a" * 9001,
        " " * 5000 + "=" * 4097,
        "".join(rng.choices("acgt", k=30_000)),
    ]
    docs_df = add_extra_columns(numbered(harsh, texts), "n_tokens", "ids")
    result_df = bpe.round_trip(docs_df, bpe.Tokenizer.load(name))
    reference = build_tiktoken_encoding(name=name)
    expected_ids = [reference.encode_ordinary(text or "") for text in texts]
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_tokens", "token_ids", "decoded"
    ) == [
        (doc_id, len(ids), pack_token_ids(ids), (text or "").encode())
        for doc_id, (text, ids) in enumerate(zip(texts, expected_ids))
    ]
    assert_extra_columns_preserved(result_df, "ids")


@pytest.mark.concurrent
def test_handles_edge_case_ids_invalid_utf8_and_empty_input(spark):
    tokenizer = bpe.Tokenizer.load()
    tokens_df = make_dataframe(
        spark,
        "id INT, token_ids BINARY",
        enumerate([None, b"", pack_token_ids([0]), pack_token_ids([0, 60_000])]),
    )
    assert collect_sorted_tuples(bpe.decode(tokens_df, tokenizer), "id", "decoded") == [
        (0, b""),
        (1, b""),
        (2, b"!"),
        (3, None),
    ]
    # Deliberately corrupted text: the byte 0xff never occurs in UTF-8.
    malformed_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert collect_sorted_tuples(
        bpe.round_trip(malformed_df, tokenizer), "decoded"
    ) == [("a\ufffd".encode(),)]
    assert bpe.encode(numbered(spark, []), tokenizer).isEmpty()


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    merges = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merges, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=length)) for length in range(60)]
    actual = bpe.Tokenizer(ranks).encode(pa.array(texts))["token_ids"].to_pylist()
    assert actual == [
        pack_token_ids(ids)
        for ids in map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    ]


def test_million_character_pre_token_round_trips():
    text = "".join(random.Random(0).choices("etaoin", k=1_000_000))
    result = bpe.Tokenizer.load().round_trip(pa.array([text]))
    assert result["decoded"].to_pylist() == [text.encode()]
