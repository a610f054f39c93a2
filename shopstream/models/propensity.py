"""Next-day purchase propensity for known shoppers."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from shopstream.analytics.shoppers import BEHAVIOR_COUNTS, behavior_counts
from shopstream.functions.filters import is_behavior, all_not_null
from shopstream.functions.time import date_at
from shopstream.models.backtest import BacktestSplit, hold_out_last_day
from shopstream.models.classifier import fit_classifier, evaluate_scores
from shopstream.plans.lineage import materialize


def split_for_backtest(behavior: DataFrame) -> BacktestSplit:
    """Drop events with a null ``user_id`` or ``ts``, then hold out the last day."""
    return hold_out_last_day(behavior.filter(all_not_null("user_id", "ts")))


def compute_purchase_scores(split: BacktestSplit, training_days: int = 3) -> DataFrame:
    """Predict each previously seen shopper's purchase probability on the target date.

    The model trains on each of the last ``training_days`` days, using features from earlier days.
    """
    age = datediff(split.target_date, date_at("ts")).alias("age")
    daily_counts = split.history.groupBy("user_id", age).agg(
        *behavior_counts(*BEHAVIOR_COUNTS)
    )

    # Build one example per user and prediction date; "ago" is 0 for the target date.
    lag = col("age") - col("ago")
    is_history = lag > 0
    tenure = F.max(lag)
    features = {
        "tenure": log(tenure),
        "absence": log(F.min(when(is_history, lag))),
        "active_share": count_if(is_history) / (F.abs(tenure) + 1),
        "buying_share": count_if(is_history & (col("buys") > 0)) / (F.abs(tenure) + 1),
    }
    for name in BEHAVIOR_COUNTS:
        features[f"all_{name}"] = log1p(F.sum(when(is_history, col(name))))
        features[f"last_{name}"] = log1p(F.sum(when(lag == 1, col(name)).otherwise(0)))
    examples = materialize(
        daily_counts.withColumn("ago", explode(sequence(lit(0), lit(training_days))))
        .groupBy("user_id", "ago")
        .agg(
            bool_or((lag == 0) & (col("buys") > 0)).alias("bought"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .filter(all_not_null("absence"))
    )
    score = fit_classifier(examples.filter("ago > 0"), list(features), "bought")
    return examples.filter("ago = 0").select(
        "user_id", split.target_date.alias("target_date"), score.alias("score")
    )


def evaluate_target_day(scores: DataFrame, split: BacktestSplit) -> dict[str, Any]:
    """Evaluate the propensity scores against actual purchases on the target date."""
    buyers = split.target.filter(is_behavior("buy")).groupBy("user_id").count()
    outcomes = scores.join(buyers, "user_id", "left").withColumn(
        "bought", all_not_null("count")
    )
    return evaluate_scores(outcomes, "bought")
