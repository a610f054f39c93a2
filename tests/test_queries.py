"""Tests that run every predefined query on sample, edge-case and empty tables."""

import re

import pytest

from tests.support.expected import QUERIES, verify
from tests.support.frames import create_stress_session

pytestmark = [pytest.mark.concurrent, pytest.mark.parametrize("name", QUERIES)]


def test_query_on_sample_tables(name, spark, sample_dir):
    result_df = QUERIES[name](spark.newSession(), sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert verify(name, result_df, sample_dir) > 0


def test_query_on_edge_case_tables_with_large_scale_plans(name, spark, odd_dir):
    assert (
        verify(name, QUERIES[name](create_stress_session(spark), odd_dir), odd_dir) > 0
    )


def test_query_on_empty_tables(name, spark, empty_dir):
    verify(name, QUERIES[name](spark.newSession(), empty_dir), empty_dir)
