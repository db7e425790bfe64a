"""Tests for the five core analyses against examples with known results."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from liftwise.operators import experiment, funnel, retention, revenue, summary
from liftwise.vocabulary import Arms, Stage
from tests.support import assert_rows_equal, rows, make_user_revenue_df, table


@pytest.fixture(scope="module")
def checkout_test(spark):
    """Return revenue for 6,000 users. Buyers pay 99 initially and 79 per repeat purchase."""

    def build_revenues(*users_by_payment_count: int) -> list[int]:
        amounts = [0, *range(99, 500, 79)]
        return [
            amount
            for amount, user_count in zip(amounts, users_by_payment_count)
            for _ in range(user_count)
        ]

    return make_user_revenue_df(
        spark,
        control=build_revenues(2708, 182, 100, 22),
        test=build_revenues(2637, 212, 100, 33, 4, 2),
    )


@pytest.fixture(scope="module")
def users(spark):
    return table(
        spark,
        "app_users",
        "user_id signup_date ab_group channel platform",
        (1, "2026-01-01", "control", "organic", "web"),
        (2, "2026-01-04", "control", "organic", "web"),  # signs up on a Sunday
        (3, "2026-01-05", "control", "email", "ios"),  # no events, no payments
        (4, "2026-01-05", "test", "organic", "web"),
        (
            5,
            "2026-01-06",
            "test",
            "referral",
            "android",
        ),  # pays without a purchase event
        (
            6,
            "2026-01-12",
            "test",
            "email",
            "ios",
        ),  # only user in a cohort with no activity
    )


@pytest.fixture(scope="module")
def events(spark):
    return table(
        spark,
        "app_events",
        "user_id event_time event_name",
        (1, "2026-01-01 09:00", "visit"),
        (1, "2026-01-01 09:30", "visit"),
        (1, "2026-01-01 10:00", "signup"),
        (1, "2026-01-01 11:00", "onboarding_complete"),
        (1, "2026-01-02 10:00", "purchase"),  # precedes add_payment_method
        (1, "2026-01-03 10:00", "add_payment_method"),
        (2, "2026-01-04 22:00", "signup"),  # no visit
        (
            2,
            "2026-01-05 00:00",
            "app_open",
        ),  # two hours after signup, but in calendar week 1
        (4, "2026-01-04 12:00", "app_open"),  # week -1 is clamped to 0
        (4, "2026-01-13 12:00", "purchase"),
        (4, "2026-03-09 12:00", "app_open"),  # week 9 is clamped to 5
        (5, "2026-02-09 12:00", "app_open"),  # week 5
        (
            5,
            "2026-03-02 12:00",
            "app_open",
        ),  # week 8 is clamped to 5; the user is counted once
        (6, "2026-01-12 08:00", "visit"),
        (6, None, "app_open"),  # null event_time must not count as week 0
        (99, "2026-01-07 12:00", "purchase"),  # unknown user
    )


@pytest.fixture(scope="module")
def per_user(spark, users):
    payments = [
        (1, 99),
        (4, 99),
        (4, 79),
        (5, 99),
        (6, 50),
        (6, -50),
        (99, 500),
        (None, 7),
    ]
    return revenue.user_revenue(
        users, table(spark, "app_payments", "user_id amount", *payments)
    )


def test_checkout_experiment_group_metrics(checkout_test):
    assert_rows_equal(
        revenue.group_metrics(checkout_test),
        [
            (
                "control",
                3012,
                304,
                41472.0,
                13.768924302789,
                0.100929614874,
                136.421052631579,
            ),
            (
                "test",
                2988,
                351,
                49443.0,
                16.547188755020,
                0.117469879518,
                140.863247863248,
            ),
        ],
        ordered=True,
    )


def test_checkout_experiment_p_values(checkout_test):
    conversion, arpu = experiment.ab_test(checkout_test).collect()
    assert conversion.relative_uplift == pytest.approx(0.163879201014585, abs=1e-12)
    assert conversion.p_value == pytest.approx(0.044136198014696, abs=1e-12)
    assert arpu.relative_uplift == pytest.approx(0.201777887011007, abs=1e-12)
    assert arpu.p_value == pytest.approx(0.038639380123687, abs=1e-12)
    assert experiment.chi_square_test(checkout_test).first().chi2 == pytest.approx(
        4.051343793787
    )
    assert experiment.mann_whitney_test(checkout_test).first().u_statistic == 4424865


def test_swapping_arms_preserves_p_values(checkout_test):
    swapped_df = experiment.ab_test(checkout_test, Arms(control="test", test="control"))
    assert_rows_equal(
        rows(swapped_df, "metric", "p_value"),
        rows(experiment.ab_test(checkout_test), "metric", "p_value"),
    )


def test_findings_format_currency_to_two_decimals_and_p_values_to_four(
    checkout_test, per_user
):
    summary_df = summary.experiment_summary(
        experiment.ab_test(checkout_test), revenue.segment_metrics(per_user)
    )
    lines = [line for (line,) in rows(summary.findings_text(summary_df))]
    assert "| Conversion | 10.09% | 11.75% | 16.39% | 0.0441 |" in lines
    assert "| ARPU | 13.77 | 16.55 | 20.18% | 0.0386 |" in lines
    assert "Best segment: organic / web, earning 277.00." in lines
    assert lines[-1].startswith("The test arm does better.")


def test_funnel_stages_are_counted_independently(users, events):
    assert rows(funnel.funnel(users, events)) == [
        ("control", 3, 1, 2, 1, 1, 1, 0.3333, 0.3333, 0.3333),
        ("test", 3, 1, 0, 0, 0, 1, 0.0, 0.0, 0.3333),
    ]


def test_funnel_supports_custom_stages_and_grouping_columns(users, events):
    stages = [Stage("visit", "came"), Stage("app_open", "returned", "return_rate")]
    assert rows(funnel.funnel(users, events, ["platform"], stages)) == [
        ("android", 1, 0, 1, 1.0),
        ("ios", 2, 1, 1, 0.5),
        ("web", 3, 1, 2, 0.6667),
    ]


def test_fully_refunded_user_is_not_counted_as_buyer(per_user):
    assert rows(
        revenue.segment_metrics(per_user), "channel", "users", "buyers", "revenue"
    ) == [
        ("organic", 3, 2, 277.0),
        ("referral", 1, 1, 99.0),
        ("email", 2, 0, 0.0),
    ]


def test_chi_square_and_mann_whitney_on_small_sample(per_user):
    assert rows(experiment.chi_square_test(per_user)) == [(1, 2, 2, 1, 0.0, 1.0)]
    result = experiment.mann_whitney_test(per_user)
    assert_rows_equal(
        rows(result, "u_statistic", "p_value"), [(2.5, 0.4795001221869535)]
    )


def test_chi_square_and_mann_whitney_on_large_sample_with_ties(spark):
    """The zero-revenue tie count cubed exceeds 64 bits. The tests nearly agree on binary revenue."""
    arm_size = 3_000_000
    control_buyers = 300_000
    test_buyers = 301_500
    is_control = col("id") < arm_size
    index_in_arm = col("id") % arm_size
    is_buyer = index_in_arm < when(is_control, control_buyers).otherwise(test_buyers)
    revenue_df = spark.range(2 * arm_size).select(
        when(is_control, "control").otherwise("test").alias("ab_group"),
        is_buyer.alias("is_buyer"),
        is_buyer.cast("decimal(28,2)").alias("revenue"),
    )
    result = experiment.mann_whitney_test(revenue_df).first()
    assert (
        result.u_statistic == arm_size * (arm_size + control_buyers - test_buyers) / 2
    )
    assert result.z**2 == pytest.approx(
        experiment.chi_square_test(revenue_df).first().chi2, rel=0.002
    )


@pytest.mark.parametrize(
    "revenues",
    [
        {"control": [0, 5]},
        {"control": [0, 0], "test": [0], "holdout": [9]},
        {"control": [5, 5], "test": [5]},
    ],
    ids=["empty arm", "no buyers", "all equal"],
)
def test_p_values_are_null_when_statistics_are_undefined(spark, revenues):
    assert rows(
        experiment.ab_test(make_user_revenue_df(spark, **revenues)), "p_value"
    ) == [(None,), (None,)]


def test_retention_uses_calendar_weeks_and_clamps_them(users, events):
    first_cohort = date(2025, 12, 29)
    second_cohort = date(2026, 1, 5)
    retention_df = retention.cohort_retention(users, events)
    assert rows(retention_df) == [
        (first_cohort, 0, 1, 2, 1 / 2),
        (first_cohort, 1, 1, 2, 1 / 2),
        (second_cohort, 0, 1, 3, 1 / 3),
        (second_cohort, 1, 1, 3, 1 / 3),
        (second_cohort, 5, 2, 3, 2 / 3),
    ]
    assert_rows_equal(
        retention.retention_matrix(retention_df),
        [
            (first_cohort, 0.5, 0.5, 0.0, 0.0, 0.0, 0.0),
            (second_cohort, 1 / 3, 1 / 3, 0.0, 0.0, 0.0, 2 / 3),
        ],
    )


@pytest.mark.parametrize("last_week", [0, 5, 70])
def test_retention_with_cohorts_spanning_multiple_years(spark, last_week):
    mondays = [date(1969, 6, 2) + timedelta(weeks=week) for week in range(140)]
    week_offsets = [-70, 2, 4, 69, 200]
    users_df = table(spark, "app_users", "signup_date", *([day] for day in mondays))
    app_opens = [
        (user, day + timedelta(weeks=offset, days=6), "app_open")
        for user, day in enumerate(mondays, 1)
        for offset in week_offsets
    ]
    events_df = table(spark, "app_events", "user_id event_time event_name", *app_opens)
    expected_weeks = {min(max(offset, 0), last_week) for offset in week_offsets}
    assert_rows_equal(
        retention.cohort_retention(users_df, events_df, last_week=last_week),
        [(day, week, 1, 1, 1.0) for day in mondays for week in expected_weeks],
    )
