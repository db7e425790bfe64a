"""Check that query plans stay distributed and large-data code paths return the same results."""

import re
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, spark_partition_id, when

from liftwise.operators import joins
from liftwise.plans.exports import sort_by_user_and_time
from liftwise.queries.catalog import QUERIES
from liftwise.session import scoped_settings
from liftwise.sources import csv_files, versioned
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    plans_run,
    rows,
    get_reference_sql,
)

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Lower thresholds so small inputs trigger salting, shuffles, file splits and compaction."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 20)
    monkeypatch.setattr(versioned, "COMPACTION_SPANS", (2,))
    with scoped_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "cohort_activity",
        "revenue_average_rank",
        "segment_ab_tests",
        "event_volume_anomalies",
        "rollout_backtest",
        "user_table_upsert",
        "incremental_user_state",
        "csv_reject_report",
        "sorted_fact_export",
        "stream_event_ingest",
        "stream_cohort_retention",
        "stream_hourly_stage_counts",
    ],
)
def test_large_data_paths_match_reference_sql(spark, awkward_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_folder), awkward_folder, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name, facts, columns",
    [
        ("funnel_by_group", "app_events", ["user_id", "event_name"]),
        ("funnel_step_times", "app_events", ["user_id", "event_time", "event_name"]),
        ("cohort_retention", "app_events", ["user_id", "event_time", "event_name"]),
        ("rolling_active_users", "app_events", ["user_id", "event_time", "event_name"]),
        (
            "user_sessions",
            "app_events",
            ["event_id", "user_id", "event_time", "event_name"],
        ),
        ("arpu_uplift_drivers", "app_payments", ["user_id", "amount"]),
        (
            "cuped_uplift",
            "shop_orders",
            ["order_id", "user_id", "order_date", "amount"],
        ),
        ("segment_cube", "app_payments", ["user_id", "amount"]),
        ("ab_test", "app_payments", ["user_id", "amount"]),
        ("winsorized_arpu", "app_payments", ["user_id", "amount"]),
        ("effect_over_time", "app_payments", ["user_id", "payment_date", "amount"]),
    ],
)
def test_fact_table_is_scanned_once_and_aggregated_before_shuffle(
    spark, small_folder, name, facts, columns
):
    plan = get_executed_plan(QUERIES[name](spark, small_folder))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|BroadcastExchange", plan)
    (scan,) = re.finditer(rf"FileScan parquet \[(.*?)\].*{facts}", plan)
    assert re.findall(r"(\w+)#", scan.group(1)) == columns
    first_stage = plan[: scan.start()].rsplit("Exchange", 1)[1]
    assert "HashAggregate" in first_stage


@pytest.mark.parametrize("name", ["data_quality_report", "event_volume_anomalies"])
def test_quality_checks_scan_events_twice(spark, small_folder, name):
    with plans_run(spark) as plans:
        QUERIES[name](spark, small_folder).collect()
    assert len(re.findall("Location.*app_events", "".join(plans))) == 2


def test_sorted_export_writes_only_csv(spark, small_folder):
    with plans_run(spark) as plans:
        QUERIES["sorted_fact_export"](spark, small_folder).collect()
    assert set(re.findall(r"Arguments: file:\S+, false, (\w+)", "".join(plans))) == {
        "CSV"
    }


def test_sorted_export_splits_skewed_key_across_partitions(spark):
    skewed_key = when(col("id") % 2 == 0, 5000).otherwise(col("id"))
    facts_df = spark.range(20_000, numPartitions=40).select(
        *(skewed_key.alias(name) for name in ("event_id", "user_id", "time"))
    )
    partition_sizes = rows(
        sort_by_user_and_time(facts_df, "time").groupBy(spark_partition_id()).count(),
        "count",
    )
    assert max(partition_sizes) < (20_000 / 4,)


def simulate_shuffle_output_loss(spark) -> None:
    """Unregister each shuffle's first map output, as the scheduler does on executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split():
        # Spark may have just cleaned up a shuffle from an earlier test.
        with suppress(Py4JJavaError):
            tracker.unregisterMapOutput(int(shuffle_id), 0, block_manager_id)


@pytest.mark.parametrize(
    "name",
    ["ordered_funnel", "user_sessions", "revenue_average_rank", "randomization_test"],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_folder, name):
    result = QUERIES[name](spark, awkward_folder)
    expected = rows(result)
    simulate_shuffle_output_loss(spark)
    assert_rows_equal(result, expected)
