"""Text column expressions and helpers for adding result columns to a DataFrame of any schema."""

import string
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    xxhash64,
)

from shopstream.plans.skew import LookupTable

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def characters(text: Column) -> Column:
    """Split text into an array of strings, one per code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches as a bigint."""
    return regexp_count(text, lit(pattern)).cast("long")


def remove_whitespace(text: Column) -> Column:
    """Remove all ``WHITESPACE`` characters from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, even if ``body`` reads it per array item."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_name = temp_column_name()
    return flatten_struct(df.withColumn(temp_name, struct_col), temp_name)


def flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    """Replace a struct column with its fields."""
    fields = df.schema[col_name].dataType.names
    return df.withColumns({field: col(col_name)[field] for field in fields}).drop(
        col_name
    )


def row_key() -> Column:
    """Build a non-null key that distinguishes documents even if their ids are null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def adaptive_join(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join a wide ``df`` to ``lookup_df``, whose first column holds a nearly unique ``join_key``.

    The lookup table's size is measured, and ``df`` is shuffled only if the lookup table is too
    large to broadcast.
    """
    key_name = temp_column_name()
    lookup = LookupTable(
        lookup_df.withColumnRenamed(lookup_df.columns[0], key_name), [key_name]
    )
    right_df = broadcast(lookup.rows) if lookup.is_broadcast else lookup.rows
    return (
        df.withColumn(key_name, join_key).join(right_df, key_name, how).drop(key_name)
    )
