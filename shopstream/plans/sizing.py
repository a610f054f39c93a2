"""Choose task counts for workloads that adaptive query execution (AQE) cannot size."""

import math

from pyspark.sql import DataFrame, SparkSession

from shopstream.plans.settings import clone_session, get_shuffle_partitions

_BYTES_PER_TASK = 16 * 2**20

_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Unsafe for broadcast decisions."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_tasks(df: DataFrame, growth: int = 1) -> int:
    """Estimate the number of tasks needed for ``growth`` times the size of ``df``.

    The estimate is raised to use all cores, then capped at the number of shuffle partitions.
    """
    spark = df.sparkSession
    max_tasks = get_shuffle_partitions(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if max_tasks <= num_cores:
        return max_tasks
    return min(
        max(estimate_bytes(df) * growth // _BYTES_PER_TASK, num_cores), max_tasks
    )


def repartition_for_growth(
    df: DataFrame, *keys: str, growth: int = 1, min_tasks: int = 1
) -> DataFrame:
    """Repartition by ``keys`` for downstream work that is larger than the input size suggests.

    AQE sees only the shuffled bytes, and would coalesce partitions that are about to expand.
    """
    return df.repartition(max(estimate_num_tasks(df, growth), min_tasks), *keys)


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Clone the session with small tasks, for sorts and hash tables that buffer all of a task's rows.

    Spark sizes tasks by compressed bytes, but rows are many times larger in memory.
    """
    session = clone_session(spark)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name in _TASK_SIZES:
        session.conf.set(name, min(parse_bytes(spark.conf.get(name)), _BYTES_PER_TASK))
    # Tasks read whole Parquet row groups, so small tasks require files with small row groups.
    session.conf.set("parquet.block.size", _BYTES_PER_TASK // 2)
    return session


def scale_shuffle_partitions(table: DataFrame) -> None:
    """Increase the session's shuffle partitions to one per ``_BYTES_PER_TASK`` of a stored table."""
    spark = table.sparkSession
    required_partitions = math.ceil(estimate_bytes(table) / _BYTES_PER_TASK)
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set("spark.sql.shuffle.partitions", required_partitions)
