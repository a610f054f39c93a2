"""Click-fraud scoring that also detects bots staying under the daily click cap."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, log1p, when, zeroifnull

from shopstream.analytics.ads import DAILY_CAP
from shopstream.functions.filters import all_not_null
from shopstream.functions.time import whole_seconds_between
from shopstream.models.classifier import fit_classifier, evaluate_scores
from shopstream.plans.lineage import materialize


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user features for click volume, concentration and rate.

    In the column names, a "bout" is one user's clicks on one ad in one day.
    """
    daily_ad_clicks = (
        clicks.filter(all_not_null("user_id"))
        .groupBy("user_id", "ad_id", DAILY_CAP.day().alias("click_date"))
        .agg(
            count("*").alias("clicks"),
            zeroifnull(whole_seconds_between(F.min("ts"), F.max("ts"))).alias(
                "seconds"
            ),
        )
    )
    lifetime_days = zeroifnull(datediff(F.max("click_date"), F.min("click_date")))
    return daily_ad_clicks.groupBy("user_id").agg(
        log1p(F.sum("clicks")).alias("volume"),
        log1p(count("*")).alias("bouts"),
        log1p(F.max("clicks")).alias("largest_bout"),
        log1p(F.sum("clicks") / count("*")).alias("mean_bout"),
        log1p(F.sum("seconds") / F.sum("clicks")).alias("pause"),
        log1p(lifetime_days).alias("lifetime"),
    )


def compute_fraud_scores(
    clicks: DataFrame, labels: DataFrame, holdout_every: int = 5
) -> DataFrame:
    """Return a fraud ``score`` from 0 to 1 and the split (``label_use``) for each user with clicks.

    Labels for users whose id is a multiple of ``holdout_every`` are held out for evaluation.
    """
    features = build_click_features(clicks)
    split = (
        when(col("is_fraud").isNull(), "unlabeled")
        .when(col("user_id") % holdout_every == 0, "holdout")
        .otherwise("train")
    )
    users = materialize(
        features.join(labels, "user_id", "left").withColumn("label_use", split)
    )
    score = fit_classifier(
        users.filter("label_use = 'train'"), features.columns[1:], "is_fraud"
    )
    return users.select("user_id", score.alias("score"), "label_use")


def evaluate_holdout(scores: DataFrame, labels: DataFrame) -> dict[str, Any]:
    """Evaluate the fraud scores against the held-out labels."""
    held_out = scores.filter("label_use = 'holdout'").join(labels, "user_id")
    return evaluate_scores(held_out, "is_fraud")
