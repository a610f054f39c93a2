"""From raw documents to a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the document schema. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shopstream.llm import bpe, jaccard_join, line_dedup, mixing, quality_model
from shopstream.llm.columns import text_or_empty
from shopstream.llm.shingles import SimilarityConfig
from shopstream.llm.tables import read_documents, read_quality_labels
from shopstream.plans.lineage import stage, unstage
from shopstream.session import get_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and keep documents that score at least 0.5.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    model = quality_model.train(
        docs, read_quality_labels(spark, sf_dir), metadata=["n_chars"]
    )
    return docs.filter(quality_model.score(docs, model) >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and update ``n_chars``.

    No rows are dropped. Text that is null or has all its lines removed becomes an empty string.
    """
    cleaned = docs.withColumn(
        "text", line_dedup.deduplicate_lines(line_dedup.index_lines(docs), 10)["text"]
    )
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the smallest id in each cluster.

    Exact duplicates collapse to one row. Rows with no words or no id are not clustered and are
    always kept.
    """
    return jaccard_join.drop_near_duplicates(
        docs, SimilarityConfig(words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 1, 2 and 3, keeping the total word count.

    Each document yields one row per time it is sampled: at most three, and none if it has no words.
    """
    return mixing.mix_sources(
        docs, mixing.cycling_weights(1, 2, 3), share=1.0, max_epochs=3
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and packed ``token_ids``. Null text yields no tokens.

    ``decodes_back`` is true if the ids decode to the original text. Only invalid UTF-8 fails this.
    """
    encoded = bpe.round_trip(docs, bpe.Tokenizer.load())
    matches_original = col("decoded") == text_or_empty().cast("binary")
    return encoded.withColumn("decodes_back", matches_original).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results."""
    docs = read_documents(spark, sf_dir)
    for _, transform in STAGES[:-1]:
        docs, previous_docs = stage(transform(spark, docs, sf_dir)), docs
        unstage(previous_docs)
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables of documents and labels"
    )
    parser.add_argument("output", help="a new folder for the tokenised rows")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
