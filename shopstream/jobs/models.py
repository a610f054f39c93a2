"""Train models on archived tables and write their predictions and evaluation metrics.

These jobs run once per output directory.
"""

import logging
from typing import Any

from pyspark.sql import DataFrame

from shopstream.models import click_fraud, propensity, recommendations
from shopstream.sinks.tables import AppendTable
from shopstream.sources.archive import SCHEMAS, read_files
from shopstream.streaming.runner import Runner

log = logging.getLogger(__name__)


def score_click_fraud(run: Runner, clicks: str, labels: str) -> AppendTable:
    """Write fraud ``scores`` for all users who clicked ads and evaluate them on holdout labels."""
    run.pin("score_click_fraud", clicks=clicks, labels=labels)
    events = _read(run, clicks, "ad_clicks")
    fraud_labels = _read(run, labels, "fraud_labels")
    scores = _write_table(
        run, "scores", click_fraud.compute_fraud_scores(events, fraud_labels)
    )
    _report_quality(run, click_fraud.evaluate_holdout(scores.read(), fraud_labels))
    return scores


def score_purchases(run: Runner, behavior: str) -> AppendTable:
    """Write per-shopper purchase propensity ``scores`` for the last day and evaluate them."""
    run.pin("score_purchases", behavior=behavior)
    split = propensity.split_for_backtest(_read(run, behavior, "behavior_events"))
    scores = _write_table(run, "scores", propensity.compute_purchase_scores(split))
    _report_quality(run, propensity.evaluate_target_day(scores.read(), split))
    return scores


def recommend_items(run: Runner, behavior: str, *, n: int = 10) -> AppendTable:
    """Write ``recommendations`` for the last day and compare their hits to a popularity baseline."""
    run.pin("recommend_items", behavior=behavior, n=n)
    split = recommendations.backtest(_read(run, behavior, "behavior_events"))
    model = recommendations.Recommender(split.history)
    table = _write_table(run, "recommendations", model.personal(n))
    _report_quality(
        run, recommendations.evaluate_hits(table.read(), model.popular(n), split)
    )
    return table


def _read(run: Runner, path: str, table_name: str) -> DataFrame:
    return read_files(run.spark, path, SCHEMAS[table_name])


def _write_table(run: Runner, name: str, df: DataFrame) -> AppendTable:
    table = run.append_table(name, df.schema)
    table.append(df, 0)
    return table


def _report_quality(run: Runner, metrics: dict[str, Any]) -> None:
    path = f"{run.output}/quality.json"
    log.info("Model quality, also in %s: %s", path, run.files.keep_json(path, metrics))
