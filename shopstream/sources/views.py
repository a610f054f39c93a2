"""Expose the behavior events loaded by a job as SQL views in any later session."""

from pyspark.sql import DataFrame, SparkSession

from shopstream.analytics.item_views_sql import ranking_sql, register_views
from shopstream.operators.windows import SlidingWindows
from shopstream.plans.settings import clone_session
from shopstream.sinks.files import Files
from shopstream.sinks.tables import AppendTable
from shopstream.sources.archive import SCHEMAS

_JOBS_WITH_VIEWS = ("hot_items_sql", "load_item_events")


def open_views(spark: SparkSession, output_dir: str) -> str:
    """Register the views over a job's output and return its ranking query."""
    settings = Files(spark, output_dir).read_json(f"{output_dir}/state/settings.json")
    if settings["job"] not in _JOBS_WITH_VIEWS:
        raise ValueError(
            f"{output_dir} belongs to the job {settings['job']}, which has no views"
        )
    windows = SlidingWindows(**settings["windows"])
    events_table = AppendTable(
        spark, f"{output_dir}/events", SCHEMAS["behavior_events"], time="ts"
    )
    register_views(events_table.read(), windows)
    return ranking_sql("item_events", windows, settings["n"])


def run_statement(
    spark: SparkSession, output_dir: str, statement: str | None = None
) -> DataFrame:
    """Run a SQL query against a job's views, defaulting to the ranking query.

    The query runs in a new session to avoid overwriting same-named views in the caller's session.
    """
    session = clone_session(spark)
    ranking_query = open_views(session, output_dir.rstrip("/"))
    return session.sql(statement or ranking_query)
