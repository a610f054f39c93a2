"""Helpers for running a job to completion from a query."""

from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from shopstream.functions.time import timestamps_to_epoch_seconds
from shopstream.plans.lineage import fresh_folder
from shopstream.sources.archive import get_table_path
from shopstream.streaming.runner import Runner

Result = TypeVar("Result")


def execute_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Result],
    *tables: str,
    **settings: Any
) -> Result:
    """Run a job on the named tables, writing to a new shared directory, and return its output."""
    with Runner(spark, fresh_folder(spark)) as runner:
        return job(
            runner, *[get_table_path(data_dir, name) for name in tables], **settings
        )


def run_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., Any],
    *tables: str,
    **settings: Any
) -> DataFrame:
    """Run a job and read its main output table, converting timestamps to epoch seconds."""
    return timestamps_to_epoch_seconds(
        execute_job(spark, data_dir, job, *tables, **settings).read()
    )
