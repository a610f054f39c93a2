"""Tests that queries with intermediate results can recover from executor loss."""

import pytest

from tests.support.expected import QUERIES, verify
from tests.support.frames import create_stress_session

QUERY_NAMES = [
    "login_attack_rings",
    "login_fail_bursts",
    "page_transitions",
    "ranking_changelog",
    "tx_double_charges",
    "uv_running",
]


def clear_shuffles_and_caches(spark) -> None:
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_result_can_be_recomputed_from_shared_storage(spark, odd_dir, name):
    result_df = QUERIES[name](create_stress_session(spark), odd_dir)
    row_count = len(result_df.toArrow())
    clear_shuffles_and_caches(spark)
    assert verify(name, result_df, odd_dir) == row_count > 0
