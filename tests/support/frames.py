"""Helpers for building small test DataFrames and collecting results as tuples."""

import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopstream.functions.time import timestamps_to_epoch_seconds, micros
from shopstream.plans import settings


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session with a low hot-key threshold, no broadcasts and a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(settings.MIN_SLICE_ROWS, "4")
    session.conf.set(settings.BROADCAST_BYTES, "0")
    session.conf.set(settings.SHORTLIST_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema and rows with timestamps in epoch seconds."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_arrow_value(field: pa.Field, value):
        return (
            micros(value)
            if pa.types.is_timestamp(field.type) and value is not None
            else value
        )

    records = [
        {f.name: to_arrow_value(f, value) for f, value in zip(arrow_schema, row)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows with timestamps in epoch seconds."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def events(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Like ``make_dataframe``, but fill the first column, ``seq``, with a zero-based row number."""
    return make_dataframe(spark, schema, [(seq, *row) for seq, row in enumerate(rows)])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, nulls first.

    Timestamps are converted to epoch seconds.
    """
    rows = timestamps_to_epoch_seconds(df.select(*columns or ["*"])).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle write bytes of the jobs triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages)
