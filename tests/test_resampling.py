import itertools
import math

import numpy as np
import pytest

from liftwise.operators.assignment import aa_calibration
from liftwise.operators.resampling import bootstrap_intervals, randomization_test
from liftwise.session import scoped_settings
from tests.support import rows, make_user_revenue_df


@pytest.fixture(scope="module")
def revenues():
    rng = np.random.default_rng(5)

    def sample_revenue(size: int, conversion_rate: float) -> np.ndarray:
        amounts = rng.lognormal(4, 1, size).round(2) - 10
        return np.where(rng.random(size) < conversion_rate, amounts, 0).round(2)

    return {
        "control": sample_revenue(900, 0.15),
        "test": sample_revenue(700, 0.19),
        "holdout": sample_revenue(50, 0.9),
    }


@pytest.fixture(scope="module")
def per_user(spark, revenues):
    return make_user_revenue_df(spark, **revenues)


def test_bootstrap_matches_user_level_resampling(per_user, revenues):
    rng = np.random.default_rng(6)
    intervals = {row.metric: row for row in bootstrap_intervals(per_user).collect()}
    for metric, metric_fn in (
        ("purchase_conversion", lambda revenue: revenue > 0),
        ("arpu", np.asarray),
    ):
        control, test = metric_fn(revenues["control"]), metric_fn(revenues["test"])
        means = [
            rng.choice(arm, (10_000, len(arm))).mean(axis=1) for arm in (control, test)
        ]
        differences = means[1] - means[0]
        interval = intervals[metric]
        assert interval.difference == pytest.approx(test.mean() - control.mean())
        assert interval.std_error == pytest.approx(differences.std(), rel=0.06)
        assert (differences < interval.low).mean() == pytest.approx(0.025, abs=0.012)
        assert (differences > interval.high).mean() == pytest.approx(0.025, abs=0.012)


def test_randomization_p_value_matches_exact_enumeration(spark):
    control = [0, 0, 0.1, 0.2, 0, -5]
    test = [0, 0.3, 99, 0.1, 79]
    values = np.array(control + test)
    observed = np.mean(test) - np.mean(control)
    masks = np.array(list(itertools.product([False, True], repeat=len(values))))[1:-1]
    exact_p = np.mean(
        [abs(values[m].mean() - values[~m].mean()) >= observed - 1e-9 for m in masks]
    )
    result = randomization_test(
        make_user_revenue_df(spark, control=control, test=test), replicates=20_000
    )
    assert rows(result) == [(pytest.approx(observed), pytest.approx(exact_p, abs=0.01))]


def test_results_do_not_depend_on_partitioning(spark, per_user):
    expected = rows(bootstrap_intervals(per_user)), rows(randomization_test(per_user))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = per_user.repartition(5)
        assert (
            rows(bootstrap_intervals(repartitioned_df)),
            rows(randomization_test(repartitioned_df)),
        ) == expected


def test_empty_arm_returns_null(spark):
    control_only_df = make_user_revenue_df(spark, control=[0, 5, 9])
    assert [row[1:] for row in rows(bootstrap_intervals(control_only_df))] == [
        (None,) * 4
    ] * 2
    assert rows(randomization_test(control_only_df)) == [(None, None)]


def test_aa_calibration_has_low_false_positive_rate(per_user, revenues):
    splits = aa_calibration(per_user).orderBy("split_no").toPandas()
    num_users = len(revenues["control"])
    num_buyers = (revenues["control"] > 0).sum()
    assert list(splits.split_no) == list(range(1, 201))
    assert (splits.a_users + splits.b_users == num_users).all()
    assert (splits.a_buyers + splits.b_buyers == num_buyers).all()
    assert splits.a_users.mean() == pytest.approx(num_users / 2, abs=4)
    assert splits.a_users.std() == pytest.approx(math.sqrt(num_users) / 2, rel=0.2)
    assert (splits.p_value < 0.05).sum() <= 20 and (splits.p_value < 0.5).sum() >= 65
    split = splits.iloc[0]
    corrected_diff = (
        abs(split.a_buyers * split.b_users - split.b_buyers * split.a_users)
        - num_users / 2
    )
    marginal_product = (
        split.a_users * split.b_users * num_buyers * (num_users - num_buyers)
    )
    chi2 = num_users * max(corrected_diff, 0) ** 2 / marginal_product
    assert split.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
