"""Tests for statistical formulas against hand-calculated values and simulations."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from liftwise.operators.attribution import arpu_drivers, cuped_uplift
from liftwise.operators.effects import power_analysis, sequential_test
from liftwise.operators.ledger import find_duplicate_charges
from tests.support import assert_rows_equal, rows, make_user_revenue_df, table

COUNT_COLUMNS = ["control_users", "control_buyers", "test_users", "test_buyers"]


def compute_anytime_p_values(spark, *daily_counts: tuple) -> list[float]:
    records = [(day, *counts) for day, counts in enumerate(daily_counts)]
    daily_df = spark.createDataFrame(records, ["as_of_date", *COUNT_COLUMNS])
    return [row.anytime_p_value for row in sorted(sequential_test(daily_df).collect())]


def test_small_first_day_sample_does_not_cause_false_positive(spark):
    assert compute_anytime_p_values(spark, (20, 2, 1, 1), (2020, 202, 2001, 201)) == [
        1.0,
        1.0,
    ]


def test_sequential_test_detects_true_effect(spark):
    # The variance is 0.11 * 0.89 / 5000, so the likelihood ratio is sqrt(21.429) * exp(-9.7378).
    assert compute_anytime_p_values(spark, (10_000, 1000, 10_000, 1200)) == [
        pytest.approx(2.732e-4, 1e-3)
    ]


def test_sequential_test_controls_false_positive_rate_in_aa_simulation(spark):
    rng = np.random.default_rng(1)
    runs = 1000
    days = 60
    rollout = np.minimum(2 ** np.arange(days), 400)
    columns = {
        "run": np.repeat(range(runs), days),
        "as_of_date": np.tile(range(days), runs),
    }
    for arm, signups in (("control", np.full(days, 400)), ("test", rollout)):
        columns[f"{arm}_users"] = np.tile(signups.cumsum(), runs)
        columns[f"{arm}_buyers"] = (
            rng.binomial(signups, 0.1, (runs, days)).cumsum(1).ravel()
        )
    result = sequential_test(spark.createDataFrame(pa.table(columns)), by=["run"])
    false_positives = (
        result.filter("anytime_p_value < 0.05").select("run").distinct().count()
    )
    assert 0 < false_positives <= 0.05 * runs


def test_power_analysis_matches_hand_calculation(spark):
    revenue_df = make_user_revenue_df(
        spark, control=[10] * 10 + [0] * 90, test=[10] * 20 + [0] * 80
    )
    # The conversion variances are 9/99 and 16/99, and the minimum detectable effect is
    # 1.95996 + 0.84162 standard errors.
    conversion, arpu = rows(power_analysis(revenue_df).drop("metric"))
    assert conversion == pytest.approx((0.140785, 1.40785, 79_282), rel=1e-5)
    assert arpu == pytest.approx((1.40785, 1.40785, 79_282), rel=1e-5)


def test_finds_duplicate_charges(spark):
    payments = table(
        spark,
        "app_payments",
        "user_id payment_date product_type amount",
        (1, "2026-01-02", "plus", 99),
        *[(1, "2026-01-01", "plus", 99)] * 3,
        (1, "2026-01-01", "basic", 99),
        (1, "2026-01-01", "plus", 79),
        *[(2, "2026-01-01", "plus", -99), (None, "2026-01-01", "plus", 99)] * 2,
    )
    actual = rows(
        find_duplicate_charges(payments),
        "user_id",
        "charges",
        "first_transaction_id",
        "excess",
    )
    assert actual == [(1, 3, 2, 198.0)]


def test_arpu_drivers_split_interaction_effect_equally(spark):
    users = table(
        spark, "app_users", "ab_group", ["control"], ["control"], ["test"], ["test"]
    )
    payments = table(spark, "app_payments", "user_id amount", (1, 10), (3, 30), (4, 30))
    assert_rows_equal(
        rows(arpu_drivers(users, payments), "driver", "contribution"),
        dict(
            payer_rate=10.0, charges_per_payer=0.0, mean_charge=15.0, kept_share=0.0
        ).items(),
    )


def test_cuped_with_perfect_covariate_recovers_exact_effect(spark):
    revenue_df = make_user_revenue_df(
        spark, control=[2, 4, 12], test=[5, 7, 15]
    ).withColumn(
        "earlier_spending",
        (col("revenue") - (col("ab_group") == "test").cast("int") * 3) / 2,
    )
    arpu = cuped_uplift(revenue_df).filter("metric = 'arpu'").first()
    assert (arpu.theta, arpu.adjusted_difference) == pytest.approx((2, 3))
    assert arpu.variance_reduction == pytest.approx(1)
