"""Tests that incremental tables stay correct under any batching, ordering, replay or failure."""

import re

import pytest
from pyspark.sql.functions import pmod, raise_error, xxhash64

from liftwise.operators import joins
from liftwise.plans.incremental import RetentionTable, UserState, UserTable
from liftwise.sources.versioned import VersionedFolder
from liftwise.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    plans_run,
    rows,
    get_reference_sql,
)

# Batch IDs in delivery order. Batches are split by row hash, not time, and two are replayed.
DELIVERIES = [2, 0, 2, 1, 0]


@pytest.fixture
def data(spark, awkward_folder):
    return Warehouse(spark, awkward_folder)


@pytest.fixture
def folder(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path))


@pytest.fixture(
    params=[joins.MAX_BROADCAST_KEYS, 0], ids=["small batches", "large batches"]
)
def batch_size(request, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", request.param)


def part(df, batch_id: int):
    return df.filter(pmod(xxhash64(*df.columns), 3) == batch_id)


def test_user_table_upsert_is_idempotent(data, folder, batch_size):
    UserTable(folder).initialise(data.users)
    applied = [
        UserTable(folder).merge(str(n), part(data.user_updates, n)) for n in DELIVERIES
    ]
    assert applied == [True, True, False, True, False]
    UserTable(folder).merge(
        "the first again, under a new name", part(data.user_updates, 2)
    )
    assert_matches_sql(
        UserTable(folder).read(), data.folder, get_reference_sql("user_table_upsert")
    )


def test_failed_merge_leaves_user_table_readable(data, folder):
    table = UserTable(folder)
    table.initialise(data.users)
    failing_df = data.user_updates.withColumn(
        "channel", raise_error("lost disk").cast("string")
    )
    with pytest.raises(Exception, match="lost disk"):
        table.merge("all", failing_df)
    assert_rows_equal(table.read().drop("updated_at"), rows(data.users))
    assert table.merge("all", data.user_updates)


def test_user_state_matches_full_recompute(data, folder):
    for n in DELIVERIES:
        UserState(folder).merge(str(n), part(data.events, n), part(data.payments, n))
    assert folder.current().batches == ["2", "0", "1"]
    expected = get_reference_sql("incremental_user_state")
    assert_matches_sql(UserState(folder).read(), data.folder, expected)


def test_retention_table_matches_full_recompute(data, folder, batch_size):
    table = RetentionTable(folder)
    for n in DELIVERIES:
        table.merge(str(n), data.users, part(data.events, n))
    current = table.read().drop("previous_active_users")
    assert_matches_sql(current, data.folder, get_reference_sql("cohort_retention"))


def test_small_batch_is_scanned_once_and_appended_without_rewrite(spark, data, folder):
    state = UserState(folder)
    state.merge("history", data.events, data.payments)
    original_paths = folder.current().paths("user_state")
    with plans_run(spark) as plans:
        state.merge(
            "one",
            data.events.filter("user_id = 1"),
            data.payments.filter("user_id = 1"),
        )
    assert len(re.findall(r"Scan parquet \nOutput", "".join(plans))) == 2
    *existing_paths, new_path = folder.current().paths("user_state")
    assert (
        existing_paths == original_paths and spark.read.parquet(new_path).count() == 1
    )


def test_update_does_not_rewrite_base_user_files(data, folder):
    table = UserTable(folder)
    table.initialise(data.users)
    original_paths = folder.current().paths("users")
    table.merge("one update", data.user_updates.filter("update_id = 0"))
    assert folder.current().paths("users") == original_paths
    assert folder.current().read("changes").count() == 1
