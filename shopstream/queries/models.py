"""Machine learning queries: scoring, segmentation, forecasting and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.jobs import models as jobs
from shopstream.models.forecast import forecast_views
from shopstream.models.segments import segment_shoppers
from shopstream.queries.support import run_job
from shopstream.sources.archive import read_table


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user with ad clicks for fraud, using a model trained on the labeled subset."""
    return run_job(spark, data_dir, jobs.score_click_fraud, "ad_clicks", "fraud_labels")


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and predict each known shopper's last-day purchase probability."""
    return run_job(spark, data_dir, jobs.score_purchases, "behavior_events")


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and recommend ten unseen items per shopper for the last day."""
    return run_job(spark, data_dir, jobs.recommend_items, "behavior_events")


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into five segments by view, add-to-cart, favorite and purchase activity."""
    return segment_shoppers(read_table(spark, data_dir, "behavior_events"))


def pv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly views per category from earlier days, alongside actuals."""
    return forecast_views(read_table(spark, data_dir, "behavior_events"))
