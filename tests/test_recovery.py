"""Fault tolerance tests: results must not depend on executor-local state."""

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import assert_same_rows
from trackmill.queries import QUERIES


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output and drop cached blocks to simulate an executor failure."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["csv_scan", "updates_with_artist_state", "genre_propagation"]
)
def test_result_is_unchanged_after_executor_loss(spark, hostile, at_scale, name):
    result_df = QUERIES[name](spark, hostile.folder)
    rows_before = result_df.collect()
    simulate_executor_loss(spark)
    assert rows_before
    assert_same_rows(result_df.collect(), rows_before)
