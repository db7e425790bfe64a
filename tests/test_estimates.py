"""Tests that approximate queries stay within their error bounds of the exact results."""

import pytest
from pyspark.sql.functions import col, when

from liftwise.operators import sketches
from liftwise.queries import cohorts, funnels, inspection, money
from liftwise.queries.fragments_sql import (
    ACTIVITY,
    MEMBER_ACTIVITY,
    COHORT_MEMBERS,
    USERS_WITH_REVENUE,
    STAGE_NAMES,
)
from tests.support import rows, run_duckdb, table


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[tuple], folder: str, statement: str) -> None:
    """Assert that keys match the exact SQL result and each count is within 5% or 5 users."""
    exact = {row[:-1]: row[-1] for row in run_duckdb(folder, statement).fetchall()}
    assert len(estimated) == len(exact) > 0
    for *key, estimate in estimated:
        assert estimate >= 1 and estimate == pytest.approx(
            exact.pop(tuple(key)), rel=0.05, abs=5
        )


def test_segment_funnel(spark, folder):
    assert_close_counts(
        rows(funnels.approx_segment_funnel(spark, folder)),
        folder,
        f"""SELECT ab_group, channel, platform, event_name, count(DISTINCT user_id)
            FROM app_events JOIN app_users USING (user_id)
            WHERE event_name IN {STAGE_NAMES} GROUP BY ALL""",
    )


def test_retention_per_channel(spark, folder):
    retention_rows = rows(cohorts.approx_cohort_retention(spark, folder))
    assert all(
        rate == min(active / size, 1) for *_, size, active, rate in retention_rows
    )
    assert_close_counts(
        [row[:-1] for row in retention_rows],
        folder,
        f"""SELECT channel, cohort_week, week_number,
                   (SELECT count(*) FROM {COHORT_MEMBERS}
                    WHERE channel IS NOT DISTINCT FROM a.channel AND cohort_week = a.cohort_week),
                   count(DISTINCT user_id)
            FROM {MEMBER_ACTIVITY} a GROUP BY channel, cohort_week, week_number""",
    )


def test_active_users_per_period(spark, folder):
    periods = [
        f"'{unit}', date_trunc('{unit}', day)::DATE"
        for unit in ("day", "week", "month")
    ]
    assert_close_counts(
        rows(cohorts.approx_active_users(spark, folder)),
        folder,
        " UNION ALL ".join(
            f"SELECT {period}, count(DISTINCT user_id) FROM {ACTIVITY} GROUP BY ALL"
            for period in [*periods, "'all', NULL"]
        ),
    )


def test_revenue_quantiles(spark, folder):
    statement = f"""SELECT ab_group, list(paid::DOUBLE) FROM {USERS_WITH_REVENUE}
                    WHERE paid > 0 AND ab_group NOTNULL GROUP BY ALL"""
    revenues = dict(run_duckdb(folder, statement).fetchall())
    quantiles = rows(money.approx_revenue_quantiles(spark, folder))
    assert len(quantiles) == 5 * len(revenues)
    for group, percentile, buyers, revenue in quantiles:
        assert buyers == len(revenues[group]) and revenue in revenues[group]
        assert (
            sum(r < revenue for r in revenues[group])
            <= buyers * (percentile + 0.1) / 100 + 1
        )
        assert (
            sum(r <= revenue for r in revenues[group])
            >= buyers * (percentile - 0.1) / 100 - 1
        )


def test_heavy_users(spark, folder):
    statement = """SELECT user_id, ab_group, count(*) FROM app_events
                   LEFT JOIN app_users USING (user_id) WHERE user_id NOTNULL GROUP BY ALL"""
    exact = {user: rest for user, *rest in run_duckdb(folder, statement).fetchall()}
    total = sum(count for _, count in exact.values())
    estimated = {
        user: rest for user, *rest in rows(inspection.approx_heavy_users(spark, folder))
    }
    assert {user for user, (_, count) in exact.items() if count > total / 1000} <= set(
        estimated
    )
    for user, (group, estimate) in estimated.items():
        assert exact[user] == [group, pytest.approx(estimate, abs=total / 2000)]
        assert exact[user][1] >= total / 2000


def test_heavy_users_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 3)
    row_id = col("id")
    user_id = when(row_id % 990 == 0, -1).when(row_id % 2020 == 1, -2).otherwise(row_id)
    events = spark.range(600_000, numPartitions=8).select(user_id.alias("user_id"))
    heavy_hitters = sketches.heavy_users(table(spark, "app_users", "user_id"), events)
    assert rows(heavy_hitters) == [(-1, None, pytest.approx(607, abs=300))]
