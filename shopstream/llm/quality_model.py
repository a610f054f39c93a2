"""Score document quality with a factorisation machine over words, structure and metadata.

Every feature has a weight and a latent vector, and each pair of a document's features interacts
through the dot product of their vectors. The sum over all pairs is half the difference between the
squared sum and the sum of squares, so scoring is linear in the number of features (Rendle,
"Factorization machines", ICDM 2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    col,
    lit,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shopstream.llm.batches import (
    hash_words,
    limit_arrow_batch_size,
    offsets,
    segment_ids,
    per_text,
    top_bits,
)
from shopstream.llm.columns import text_or_empty, with_fields

# Feature vector layout: hashed words, then hashed metadata, then the text statistics' spline knots.
_WORD_BITS = 16
_METADATA_SLOTS = 2**10
_NUM_KNOTS = 8

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = (
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b"#*$%&|<>{}[]=_~^\\",
    b".,;:",
    b"!?",
    b"\n",
    bytes(range(128, 256)),
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 4
_KNOT_OFFSET = 2**_WORD_BITS + _METADATA_SLOTS
_NUM_FEATURES = _KNOT_OFFSET + _NUM_STATISTICS * _NUM_KNOTS


class SparseFeatures(NamedTuple):
    """Sparse rows as concatenated ``ids`` and ``values``, with per-row entry counts in ``sizes``."""

    sizes: np.ndarray
    ids: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training uses a seeded sample of at most ``max_examples`` labelled documents with at most
    ``max_entries`` feature entries in total. Only these features are collected to the driver.
    """

    max_examples: int = 12_000
    max_entries: int = 6_000_000
    rank: int = 8
    steps: int = 500
    batch_size: int = 48
    learning_rate: float = 0.1
    decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A weight and a column of ``factors`` per feature, plus the ``metadata`` columns to read.

    No bias term is needed, because each statistic's knot values sum to one in every document.
    """

    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, rows: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's probability of label 1 and its per-factor sums of feature terms."""
        starts = offsets(rows.sizes)[:-1]
        terms = self.factors.take(rows.ids, axis=1) * rows.values
        factor_sums = np.add.reduceat(terms, starts, axis=1)
        unary_terms = (
            self.weights[rows.ids] * rows.values - np.square(terms).sum(axis=0) / 2
        )
        logits = (
            np.add.reduceat(unary_terms, starts, dtype=float)
            + np.square(factor_sums).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def train(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    how: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to ``labels``, which has a ``doc_id`` and a ``label`` of 0 or 1.

    Null ids and other labels are ignored, and multiple labels for one id are averaged. With no
    labelled documents, every score is 0.5. Numeric ``metadata`` is binned on a log scale, other
    types are hashed as is, and null is treated as its own category.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sample_key = xxhash64(lit(how.seed), "doc_id")
    sampled_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    sampled_labels = sampled_labels.orderBy(sample_key).limit(how.max_examples)

    inputs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        _hash_metadata(docs, metadata).alias("tags"),
    )
    schema = "ids ARRAY<INT>, values ARRAY<FLOAT>"
    examples = limit_arrow_batch_size(inputs).join(broadcast(sampled_labels), "doc_id")
    examples = with_fields(
        examples, per_text(_features_as_list_arrays, schema, col("text"), col("tags"))
    )
    examples = examples.select(sample_key.alias("draw"), "ids", "values", "label")
    examples = examples.groupBy("draw").agg(
        F.min(struct("ids", "values", "label")).alias("one")
    )
    cumulative_entries = F.sum(size("one.ids")).over(Window.orderBy("draw"))
    examples = examples.withColumn("entries", cumulative_entries).filter(
        col("entries") <= how.max_entries
    )

    sample = examples.select("one.*").toArrow()
    rows = SparseFeatures(
        pc.list_value_length(sample["ids"]).to_numpy(),
        pc.list_flatten(sample["ids"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
    )
    return QualityModel(*fit(rows, sample["label"].to_numpy(), how), tuple(metadata))


def fit(
    rows: SparseFeatures, labels: np.ndarray, how: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and factors by minimising the logistic loss with mini-batch AdaGrad."""
    rng = np.random.default_rng(how.seed)
    parameters = np.zeros((1 + how.rank, _NUM_FEATURES), np.float32)
    seen_ids = np.unique(rows.ids)
    parameters[1:, seen_ids] = rng.normal(0, 0.02, (how.rank, len(seen_ids)))
    model = QualityModel(parameters[0], parameters[1:])
    grad_sq_sums = np.ones_like(parameters)
    starts = offsets(rows.sizes)

    for _ in range(how.steps if len(labels) else 0):
        batch_rows = rng.integers(len(labels), size=how.batch_size)
        sizes = rows.sizes[batch_rows]
        row_idx = segment_ids(sizes)
        entry_idx = (
            np.arange(len(row_idx))
            + (starts[batch_rows] - offsets(sizes)[:-1])[row_idx]
        )
        batch = SparseFeatures(sizes, rows.ids[entry_idx], rows.values[entry_idx])
        probabilities, factor_sums = model.forward(batch)

        active_ids, inverse = np.unique(batch.ids, return_inverse=True)
        error = (probabilities - labels[batch_rows])[row_idx] * batch.values
        gradient = np.stack(
            [
                np.bincount(inverse, error * coef)
                for coef in (1, *factor_sums[:, row_idx])
            ]
        )
        current = parameters[:, active_ids]
        gradient[1:] -= current[1:] * np.bincount(inverse, error * batch.values)
        gradient += how.decay * how.batch_size * current
        grad_sq_sums[:, active_ids] = scale = grad_sq_sums[:, active_ids] + np.square(
            gradient
        )
        parameters[:, active_ids] = current - how.learning_rate * gradient / np.sqrt(
            scale
        )
    return model.weights, model.factors


def score(docs: DataFrame, model: QualityModel) -> Column:
    """Return the probability that each full text in ``docs`` is high quality, without a shuffle.

    A null text is scored as an empty one, on its statistics and metadata. Duplicate rows get the
    same score.
    """

    def score_batch(texts: pa.Array, tags: pa.Array) -> dict:
        return {"score": model.forward(features(texts, tags))[0]}

    tags = _hash_metadata(limit_arrow_batch_size(docs), model.metadata)
    return per_text(score_batch, "score DOUBLE", text_or_empty(), tags)["score"]


def features(texts: pa.Array, tags: pa.Array) -> SparseFeatures:
    """Extract sparse features from texts and their hashed metadata ``tags``.

    Words are weighted by the square root of their relative term frequency. Each statistic is
    linearly interpolated between two adjacent knots.
    """
    n_texts = len(texts)
    hashes, n_words = hash_words(texts)
    row_word_keys = segment_ids(n_words) << _WORD_BITS | top_bits(hashes, _WORD_BITS)
    row_word_keys, term_counts = np.unique(row_word_keys, return_counts=True)
    word_rows, word_ids = np.divmod(row_word_keys, 2**_WORD_BITS)
    term_freqs = term_counts / n_words[word_rows]

    knot_positions = np.clip(
        _compute_text_statistics(texts, n_words, word_rows, term_freqs), 0, 1 - 1e-9
    ) * (_NUM_KNOTS - 1)
    lower_knot_ids = (
        _KNOT_OFFSET
        + _NUM_KNOTS * np.arange(_NUM_STATISTICS)
        + knot_positions.astype(int)
    )
    tag_ids = (
        2**_WORD_BITS + tags.flatten().to_numpy().reshape(n_texts, -1) % _METADATA_SLOTS
    )
    other_ids = np.hstack([lower_knot_ids, lower_knot_ids + 1, tag_ids])
    other_values = np.hstack(
        [1 - knot_positions % 1, knot_positions % 1, np.ones(tag_ids.shape)]
    )

    row_idx = np.concatenate(
        [word_rows, segment_ids(np.full(n_texts, other_ids.shape[1]))]
    )
    order = np.argsort(row_idx, kind="stable")
    return SparseFeatures(
        np.bincount(row_idx),
        np.concatenate([word_ids, other_ids.ravel()])[order].astype(np.int32),
        np.concatenate([np.sqrt(term_freqs), other_values.ravel()])[order].astype(
            np.float32
        ),
    )


def _compute_text_statistics(
    texts: pa.Array, n_words: np.ndarray, word_rows: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics, scaled to roughly 0-1.

    These are word count, mean word length, type-token ratio, maximum term frequency and byte class
    frequencies.
    """
    text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.stack(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in text_bytes
        ]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    safe_n_words = np.maximum(n_words, 1)
    max_term_freq = np.zeros(len(texts))
    np.maximum.at(max_term_freq, word_rows, term_freqs)
    return np.column_stack(
        [
            np.log1p(n_words) / 10,
            n_bytes / safe_n_words / 20,
            np.bincount(word_rows, minlength=len(texts)) / safe_n_words,
            np.sqrt(max_term_freq),
            *[
                np.sqrt(byte_counts[:, list(byte_class)].sum(axis=1) / n_bytes)
                for byte_class in _BYTE_CLASSES
            ],
        ]
    )


def _features_as_list_arrays(texts: pa.Array, tags: pa.Array) -> dict:
    rows = features(texts, tags)
    starts = offsets(rows.sizes)
    return {
        "ids": pa.ListArray.from_arrays(starts, rows.ids),
        "values": pa.ListArray.from_arrays(starts, rows.values),
    }


def _hash_metadata(docs: DataFrame, metadata: Sequence[str]) -> Column:
    def to_categorical(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return col(name)
        return F.round(asinh(col(name).cast("double")))

    return array(
        *[xxhash64(lit(name), to_categorical(name)) for name in metadata]
    ).cast("array<long>")
