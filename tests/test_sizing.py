"""Check that larger inputs increase the task count rather than the task size."""

import re
from pathlib import Path

import pytest

from liftwise import sizing
from liftwise.queries.catalog import QUERIES
from liftwise.session import scoped_settings, get_shuffle_partitions
from liftwise.sources.warehouse import EVENTS_TABLE, Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    plans_run,
    rows,
    get_reference_sql,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
NO_ADAPTIVE_BROADCAST_CONF = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
MB = 2**20
NUM_TASKS = 32


@pytest.fixture
def large_folder(awkward_folder, monkeypatch) -> str:
    """Return the data folder with the task size lowered so its events span `NUM_TASKS` tasks."""
    events_bytes = Path(awkward_folder, f"{EVENTS_TABLE}.parquet").stat().st_size
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", events_bytes // NUM_TASKS)
    return awkward_folder


@pytest.mark.parametrize(
    "name",
    [
        "data_quality_report",
        "event_volume_anomalies",
        "stream_hourly_stage_counts",
        "user_sessions",
    ],
)
def test_shuffle_partitions_scale_with_input_without_estimate_based_broadcasts(
    spark, large_folder, name
):
    with scoped_settings(spark, NO_ADAPTIVE_BROADCAST_CONF), plans_run(spark) as plans:
        original_settings = spark.conf.getAll
        assert_matches_sql(
            QUERIES[name](spark, large_folder), large_folder, get_reference_sql(name)
        )
        assert spark.conf.getAll == original_settings
    partition_counts = re.findall(
        r"hashpartitioning\(.*, (\d+)\), ENSURE", "".join(plans)
    )
    assert min(map(int, partition_counts)) >= 2 * get_shuffle_partitions(spark)
    assert not re.search("BroadcastHashJoin (Inner|LeftOuter)", "".join(plans))


def test_sized_warehouse_reads_same_rows_with_more_partitions(spark, large_folder):
    default_warehouse = Warehouse(spark, large_folder)
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        sized_warehouse = default_warehouse.sized_for(EVENTS_TABLE)
    assert sized_warehouse.spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sized_warehouse.events.rdd.getNumPartitions() >= NUM_TASKS
    assert default_warehouse.events.rdd.getNumPartitions() == 1
    assert_rows_equal(sized_warehouse.events, rows(default_warehouse.events))


@pytest.mark.parametrize(
    "own, input_mb, expected",
    [
        ({}, 0, (12 * MB, 12 * MB, 8)),
        ({}, 1_200, (12 * MB, 12 * MB, 100)),
        ({}, 7_200, (12 * MB, 12 * MB, 600)),
        ({}, 2_000_000, (100 * MB, 64 * MB, 20_000)),
        (
            {
                MAX_PARTITION_BYTES_KEY: "1m",
                ADVISORY_PARTITION_SIZE_KEY: "16KB",
                INITIAL_PARTITION_NUM_KEY: "500",
            },
            1_200,
            (MB, 16_384, 500),
        ),
    ],
)
def test_task_sizes_scale_with_input_up_to_session_limits(
    spark, own, input_mb, expected
):
    with scoped_settings(spark, own):
        settings = sizing.compute_task_settings(spark, input_mb * MB)
    assert (
        tuple(
            int(settings[key])
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                INITIAL_PARTITION_NUM_KEY,
            )
        )
        == expected
    )
