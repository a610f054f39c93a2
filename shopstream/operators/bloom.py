"""A Bloom filter stored as a table, so it stays distributed and can keep growing.

Each member sets a few bits in a single 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). A row holds the ``bits`` at index ``word`` of a filter of
size ``words``. When a filter fills up, new members go into an additional, larger filter, and
lookups probe all of them (Almeida et al., "Scalable Bloom filters", 2007). A full filter has a
false positive rate of about 0.1%; there are no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shopstream.functions.hashing import word_and_bit

SCHEMA = "words BIGINT, word BIGINT, bits BIGINT"

_BITS_PER_MEMBER = 8
_MEMBERS_PER_WORD = 3


def compute_num_words(num_members: int) -> int:
    """Return the size of the filter to insert into, given the member count across all filters."""
    return 1 << (num_members // _MEMBERS_PER_WORD).bit_length()


def build(df: DataFrame, key_col: str, num_words: int) -> DataFrame:
    """Build a Bloom filter from ``key_col``. Filters can be merged by unioning their rows."""
    word_keys = [
        lit(num_words).cast("long").alias("words"),
        _word_index(key_col, lit(num_words)).alias("word"),
    ]
    return df.groupBy(*word_keys).agg(bit_or(_bit_mask(key_col)).alias("bits"))


def filter_definitely_absent(
    df: DataFrame, key_col: str, filters: DataFrame
) -> DataFrame:
    """Return rows whose key is definitely absent from all filters. Expects one row per key."""
    # Safe to collect: sizes are powers of two, so there are fewer than 64 of them.
    sizes = [size for (size,) in filters.select("words").distinct().collect()]
    if not sizes:
        return df
    probes = df.withColumn("words", explode(lit(sizes).cast("array<long>")))
    merged_filters = filters.groupBy("words", "word").agg(bit_or("bits").alias("bits"))
    might_contain = col("bits").bitwiseAND(_bit_mask(key_col)) == _bit_mask(key_col)
    return (
        probes.withColumn("word", _word_index(key_col, col("words")))
        .join(merged_filters, ["words", "word"], "left")
        .groupBy(*df.columns)
        .agg(count_if(might_contain).alias("_hits"))
        .filter("_hits = 0")
        .drop("_hits")
    )


def _word_index(key_col: str, num_words: Column) -> Column:
    return pmod(xxhash64(lit("word"), key_col), num_words)


def _bit_mask(key_col: str) -> Column:
    hashed = xxhash64(lit("mask"), key_col)
    mask = lit(0).cast("long")
    for index in range(_BITS_PER_MEMBER):
        _, bit = word_and_bit(shiftright(hashed, 6 * index))
        mask = mask.bitwiseOR(bit)
    return mask
