"""Tests for cloning a SparkSession."""

from pyspark.sql import SparkSession

from shopstream.plans.settings import MIN_SLICE_ROWS, clone_session


def test_clone_inherits_core_configs_set_by_builder(spark, tmp_path):
    builder_options = {"spark.checkpoint.dir": str(tmp_path), MIN_SLICE_ROWS: "7"}
    original = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), builder_options
    )
    clone = clone_session(original)
    assert {key: clone.conf.get(key) for key in builder_options} == builder_options

    clone.conf.set(MIN_SLICE_ROWS, "8")
    assert original.conf.get(MIN_SLICE_ROWS) == "7"
