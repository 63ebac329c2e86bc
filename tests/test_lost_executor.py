"""Tests that partial shuffle output loss (e.g. executor failure) never drops or duplicates rows."""

import pytest
from pyspark.sql.functions import col
from openbell.operators.joins import salted_join
from tests.helpers import assert_same_rows


def assert_recovers_from_shuffle_loss(spark, df):
    """Assert that `df` returns the same rows after every second map output is unregistered."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    expected = df.collect()
    new_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
    assert new_shuffle_ids
    for shuffle_id in new_shuffle_ids:
        for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
            tracker.unregisterMapOutput(shuffle_id, map_index, block_manager_id)
    assert_same_rows(df.collect(), expected)


def test_partition_salted_join_with_rebalance_recovers_from_shuffle_loss(spark):
    facts_df = spark.range(40_000).repartition(8, "id").withColumn("key", col("id") % 3)
    lookup_df = spark.range(3).toDF("key")
    joined_df = salted_join(facts_df, lookup_df, ["key"], rows_per_task=500)
    assert_recovers_from_shuffle_loss(spark, joined_df.hint("rebalance", "key"))
