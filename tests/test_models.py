"""Tests that evaluate models on holdout data and check for data leakage."""

import json
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds, xxhash64

from shopstream.functions.time import DAY
from shopstream.jobs import models as jobs
from shopstream.models import click_fraud, propensity, recommendations
from shopstream.models.forecast import forecast_views
from shopstream.models.segments import segment_shoppers
from shopstream.sources.archive import read_table, get_table_path
from shopstream.streaming.runner import Runner
from tests.support.frames import make_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def behavior(large_sample_dir):
    events_pdf = pd.read_parquet(
        get_table_path(large_sample_dir, "behavior_events"), dtype_backend="pyarrow"
    )
    events_pdf = events_pdf.dropna(subset="ts")
    return events_pdf.assign(
        is_target=events_pdf.ts.dt.date == events_pdf.ts.max().date()
    )


def run_model(spark, output_dir: Path, job, data_dir: str, *table_names: str):
    with Runner(spark, str(output_dir)) as runner:
        table = job(runner, *[get_table_path(data_dir, name) for name in table_names])
    return table.read().toArrow().to_pandas(), json.loads(
        (output_dir / "quality.json").read_text()
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.to_numpy(bool)
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / num_negatives


def test_fraud_scores_meet_auc_threshold_on_holdout(spark, large_sample_dir, tmp_path):
    table_names = "ad_clicks", "fraud_labels"
    scores_pdf, metrics = run_model(
        spark, tmp_path, jobs.score_click_fraud, large_sample_dir, *table_names
    )
    labels_pdf = pd.read_parquet(get_table_path(large_sample_dir, "fraud_labels"))
    holdout_pdf = scores_pdf[scores_pdf.label_use == "holdout"].merge(labels_pdf)
    auc = area_under_roc(holdout_pdf.score, holdout_pdf.is_fraud)
    assert auc >= 0.8
    assert metrics["area_under_roc"] == pytest.approx(auc)


def test_fraud_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, sample_dir
):
    clicks_df = read_table(spark, sample_dir, "ad_clicks")
    labels_df = read_table(spark, sample_dir, "fraud_labels")
    flipped_df = labels_df.withColumn("is_fraud", expr("is_fraud != (user_id % 5 = 0)"))
    scores = collect_sorted_tuples(
        click_fraud.compute_fraud_scores(clicks_df, labels_df)
    )
    assert (
        collect_sorted_tuples(
            click_fraud.compute_fraud_scores(clicks_df.repartition(5), flipped_df)
        )
        == scores
    )


def test_single_class_labels_produce_constant_fraud_score(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "fraud_labels").where("is_fraud")
    scores_df = click_fraud.compute_fraud_scores(
        read_table(spark, sample_dir, "ad_clicks"), labels_df
    )
    assert scores_df.select("score").distinct().count() == 1


def test_purchase_scores_meet_auc_threshold_on_next_day_buyers(
    spark, large_sample_dir, behavior, tmp_path
):
    job = jobs.score_purchases
    scores_pdf, metrics = run_model(
        spark, tmp_path, job, large_sample_dir, "behavior_events"
    )
    buyers = behavior[
        behavior.is_target & (behavior.behavior == "buy")
    ].user_id.dropna()
    auc = area_under_roc(scores_pdf.score, scores_pdf.user_id.isin(set(buyers)))
    assert auc >= 0.68
    assert metrics["area_under_roc"] == pytest.approx(auc)


def test_recommendations_beat_popularity_baseline(
    spark, large_sample_dir, behavior, tmp_path
):
    job = jobs.recommend_items
    recommendations_pdf, metrics = run_model(
        spark, tmp_path, job, large_sample_dir, "behavior_events"
    )
    interactions_pdf = (
        behavior[["user_id", "item_id", "is_target"]]
        .dropna()
        .drop_duplicates()
        .astype("int64")
    )
    history_pdf = interactions_pdf[interactions_pdf.is_target == 0]
    seen_by_user = history_pdf.groupby("user_id").item_id.agg(set)
    targets_by_user = (
        interactions_pdf[interactions_pdf.is_target == 1]
        .groupby("user_id")
        .item_id.agg(set)
        .to_dict()
    )
    users_per_item = history_pdf.groupby("item_id").size().to_dict()
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )

    def count_hits(items_by_user: dict) -> int:
        return sum(
            not targets_by_user.get(user, set()).isdisjoint(items)
            for user, items in items_by_user.items()
        )

    baseline = {
        user: [
            item
            for item in popular_items[: len(seen_items) + 10]
            if item not in seen_items
        ][:10]
        for user, seen_items in seen_by_user.items()
    }
    personalized = recommendations_pdf.groupby("user_id").item_id.agg(set).to_dict()
    assert count_hits(personalized) > count_hits(baseline)
    assert (metrics["hit"], metrics["hit_by_baseline"]) == (
        count_hits(personalized),
        count_hits(baseline),
    )


def test_recommends_unseen_long_tail_items_to_crawler(spark):
    crawler_rows = [(1, item, 5) for item in range(9000)]
    shopper_rows = [(2, item, None) for item in (0, 9002, 9001, 9000)]
    history_df = make_dataframe(
        spark,
        "user_id BIGINT, item_id BIGINT, category_id INT",
        crawler_rows + shopper_rows,
    )
    actual = collect_sorted_tuples(
        recommendations.Recommender(history_df).personal(n=4)
    )
    assert actual[:3] == [(1, 1, 9000), (1, 2, 9001), (1, 3, 9002)]
    assert actual[3:] == [(2, rank, rank) for rank in range(1, 5)]


def test_segments_are_compact_and_deterministic(spark, large_sample_dir):
    events_df = read_table(spark, large_sample_dir, "behavior_events")
    rows = collect_sorted_tuples(segment_shoppers(events_df))
    assert collect_sorted_tuples(segment_shoppers(events_df.repartition(5))) == rows
    features = np.log1p([row[1:5] for row in rows])
    segment_ids = np.array([row[5] for row in rows])
    assert set(segment_ids) == set(range(5))
    centroids = np.array(
        [features[segment_ids == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert (
        (features - centroids[segment_ids]) ** 2
    ).sum() <= 0.35 * total_sum_of_squares


def test_forecast_beats_historical_mean_baseline(spark, large_sample_dir, behavior):
    events_df = read_table(spark, large_sample_dir, "behavior_events")
    forecast_pdf = forecast_views(events_df).toArrow().to_pandas()
    history_pdf = behavior[(behavior.behavior == "pv") & ~behavior.is_target].dropna(
        subset="category_id"
    )
    mean_hourly_views = history_pdf.groupby("category_id").size() / (
        24 * history_pdf.ts.dt.date.nunique()
    )
    baseline_error = (
        (forecast_pdf.category_id.map(mean_hourly_views) - forecast_pdf.actual)
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.forecast - forecast_pdf.actual
    ).abs().sum() <= 0.9 * baseline_error


PREDICTORS = {
    "propensity": lambda events_df: propensity.compute_purchase_scores(
        propensity.split_for_backtest(events_df)
    ),
    "recommendations": lambda events_df: recommendations.Recommender(
        recommendations.backtest(events_df).history
    ).personal(),
    "forecast": lambda events_df: forecast_views(events_df).drop("actual"),
}


@pytest.mark.parametrize("model", PREDICTORS)
def test_target_day_events_do_not_leak_into_predictions(spark, sample_dir, model):
    events_df = read_table(spark, sample_dir, "behavior_events")
    max_event_time = events_df.agg(F.max(unix_seconds("ts"))).first()[0]
    target_day_start = datetime.fromtimestamp(max_event_time // DAY * DAY, UTC)
    downsampled_df = events_df.where(
        (col("ts") < target_day_start) | (xxhash64("seq") % 3 == 0)
    )
    assert collect_sorted_tuples(
        PREDICTORS[model](downsampled_df)
    ) == collect_sorted_tuples(PREDICTORS[model](events_df))
