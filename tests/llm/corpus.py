"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support.frames import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Covers null, empty and blank texts, all ASCII whitespace, space-like characters that are not
# word delimiters, and non-ASCII letters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    " One\ttwo\x0bTHREE\x0cfour\r\nfive ",
    "no\xa0break\u2003wide\x1cfile\x85next",
    "ÉCOLE école İstanbul ß 漢字 😀😀 a\x00b",
    "go go go go",
]

_SYLLABLES = "ban ken din mon lun bar ker dir mor lur".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    """Split a text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    """Generate ``length`` synthetic words with a skewed frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(length))
    return ["".join(_SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks]


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_dataframe(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def add_extra_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add the named columns, a map column, and a column whose name needs quoting."""
    extra_cols = [lit(f"my {name}").alias(name) for name in (*col_names, "a.b c")]
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("tags"))


def assert_extra_columns_preserved(df: DataFrame, *col_names: str) -> None:
    """Assert that these ``add_extra_columns`` columns are unchanged and column names are unique."""
    assert len(set(df.columns)) == len(df.columns)
    row = df.first()
    assert all(row[name] == f"my {name}" for name in (*col_names, "a.b c"))
    assert row["tags"] == {1: 2}
