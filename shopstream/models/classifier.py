"""Fit logistic regression as a column expression and evaluate its scores."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, exp, lit

from shopstream.plans.lineage import materialize

# Task completion order adds floating-point noise to coefficients, so round to a stable precision.
ROUNDING_DIGITS = 6


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a model and return a column expression for the probability that ``label_col`` is true.

    If either class is missing from the examples, the probability is a constant.
    """
    vector = array_to_vector(
        array(*[col(name).cast("double") for name in feature_cols])
    )
    train_df = materialize(
        examples.select(vector.alias("features"), _cast_label(label_col))
    )
    positives, negatives = _count_classes(train_df)
    if not (positives and negatives):
        return lit((positives + 1) / (positives + negatives + 2))
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(train_df)
    weights = model.coefficients.toArray().round(ROUNDING_DIGITS).tolist()
    margin = sum(weight * col(name) for weight, name in zip(weights, feature_cols))
    return 1 / (1 + exp(-margin - round(model.intercept, ROUNDING_DIGITS)))


def evaluate_scores(predictions: DataFrame, label_col: str) -> dict[str, Any]:
    """Return the class counts and, if both classes are present, the ROC AUC of ``score``."""
    eval_df = materialize(predictions.select("score", _cast_label(label_col)))
    positives, negatives = _count_classes(eval_df)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(eval_df) if positives and negatives else None
    return {"positives": positives, "negatives": negatives, "area_under_roc": auc}


def _cast_label(label_col: str) -> Column:
    return col(label_col).cast("double").alias("label")


def _count_classes(df: DataFrame) -> tuple[int, int]:
    return tuple(
        df.agg(count_if(col("label") == 1), count_if(col("label") == 0)).first()
    )
