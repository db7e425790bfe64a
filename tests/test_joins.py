import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from liftwise.operators import joins
from liftwise.session import scoped_settings
from tests.support import assert_rows_equal, get_executed_plan, rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_skewed_and_null_keys_without_changing_rows(
    spark, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    bucket = col("id") % 3
    join_key = when(bucket == 0, 7).when(bucket == 1, col("id") % 500).alias("key")
    facts = spark.range(12_000, numPartitions=40).select(join_key, "id")
    lookup = spark.range(400).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        joined = joins.salted_join(facts, lookup, "key", how)
        assert_rows_equal(joined, rows(facts.join(lookup, "key", how)))
        partition_sizes = [
            size for _, size in rows(joined.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("limit, is_broadcast", [(100, True), (3, False)])
def test_merge_broadcasts_only_small_batches(spark, monkeypatch, limit, is_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    target, updates = (
        spark.range(*ids).withColumn("n", lit(1)) for ids in ((0, 6), (4, 8))
    )
    with scoped_settings(spark, SHUFFLE_JOIN_CONF):
        merged = joins.merge_by_key(
            target,
            updates,
            "id",
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )
        assert ("BroadcastExchange" in get_executed_plan(merged)) == is_broadcast
    assert_rows_equal(merged, enumerate([1, 1, 1, 1, 2, 2, 1, 1]))
