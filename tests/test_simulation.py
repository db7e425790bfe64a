"""Tests for seeded random draws and the synthetic dataset."""

import math
from dataclasses import replace
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from liftwise.functions.draws import Draws
from liftwise.operators.assignment import assign
from liftwise.queries import simulation
from liftwise.sources import synthetic
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.synthetic import CHECKOUT_TEST
from liftwise.sources.warehouse import Warehouse
from tests.support import rows

NUM_USERS = 40_000


def assert_proportion_close(outcomes: pd.Series, expected: float) -> None:
    """Assert that the observed proportion is within four standard errors of `expected`."""
    std_error = math.sqrt(expected * (1 - expected) / len(outcomes))
    assert outcomes.mean() == pytest.approx(expected, abs=4 * std_error)


def test_draws_follow_their_distributions_and_are_independent(spark, medium_folder):
    draws = (
        simulation.seeded_random_columns(spark, medium_folder)
        .drop("user_id")
        .toPandas()
    )
    poisson_pmf = [math.exp(-0.45) * 0.45**k / math.factorial(k) for k in range(20)]
    expected_cdfs = {
        "day_offset": lambda x: (x + 1) / 90,
        "flag": lambda x: 1 if x else 0.28,
        "factor": NormalDist(1.06, 0.08).cdf,
        "amount": lambda x: NormalDist(3.05, 0.55).cdf(math.log(x)),
        "repeats": lambda x: sum(poisson_pmf[: x + 1]),
    }
    sampling_error = 1 / math.sqrt(len(draws))
    for name, expected_cdf in expected_cdfs.items():
        empirical_cdf = draws[name].rank(method="max", pct=True)
        assert (
            empirical_cdf - draws[name].map(expected_cdf)
        ).abs().max() < 2 * sampling_error
    assert (
        np.abs(draws.astype(float).corr().to_numpy() - np.eye(5)).max()
        < 4 * sampling_error
    )


def test_assignment_proportions_match_weights(spark, medium_folder):
    assigned = simulation.weighted_assignment(spark, medium_folder).toPandas()
    for offer, weight in {"basic": 0.55, "plus": 0.32, "premium": 0.13}.items():
        for group in ("control", "test"):
            assert_proportion_close(
                (assigned.offer == offer) & (assigned.new_group == group), weight / 2
            )


def test_assignment_depends_only_on_seed_and_user(spark, awkward_folder):
    users = Warehouse(spark, awkward_folder).users
    weights = {"arm": {"a": 1, "never": 0, "b": 3, "nor this": 0}}
    all_assignments = set(rows(assign(users, weights, seed=1)))
    assert {arm for _, arm in all_assignments} == {"a", "b"}
    assert (
        set(rows(assign(users.where("user_id > 50").repartition(3), weights, seed=1)))
        < all_assignments
    )
    assert set(rows(assign(users, weights, seed=2))) != all_assignments


def test_negative_weight_is_rejected(spark):
    with pytest.raises(ValueError, match="weights"):
        Draws(1).choice("arm", {"a": 2, "b": -1})


@pytest.fixture(scope="module")
def dataset(spark):
    """Generate the default scenario without price floors, which would mask the amount variance."""
    scenario = replace(
        CHECKOUT_TEST,
        first_price=replace(CHECKOUT_TEST.first_price, minimum=0.0),
        repeat_price=replace(CHECKOUT_TEST.repeat_price, minimum=0.0),
    )
    tables = synthetic.generate_dataset(spark, NUM_USERS, scenario)
    for name, schema in ANALYSIS_INPUTS.items():
        assert tables[name].schema.simpleString() == schema.simpleString()
    users, events, payments = (df.toPandas() for df in tables.values())
    stage_events = events[events.event_name != "app_open"]
    stage_times = stage_events.pivot(
        index="user_id", columns="event_name", values="event_time"
    )
    return users.set_index("user_id").join(stage_times), events, payments


def test_user_attributes_match_scenario(dataset):
    users, events, payments = dataset
    assert list(users.index) == list(range(100_001, 100_001 + NUM_USERS))
    assert events.event_id.is_unique and payments.transaction_id.is_unique
    assert users.signup_date.min() == CHECKOUT_TEST.first_signup
    assert users.signup_date.max() == CHECKOUT_TEST.last_signup
    for column, shares in CHECKOUT_TEST.mix.items():
        for label, share in shares.items():
            assert_proportion_close(users[column] == label, share)


def test_funnel_stages_are_nested_and_match_conversion_rates(dataset):
    users = dataset[0]
    assert users.add_payment_method[users.purchase.notna()].notna().all()
    assert users.onboarding_complete[users.add_payment_method.notna()].notna().all()
    baseline = users.query(
        "channel == 'organic' and platform == 'web' and ab_group == 'control'"
    )
    assert_proportion_close(baseline.onboarding_complete.notna(), 0.72)
    assert_proportion_close(baseline.add_payment_method.notna(), 0.72 * 0.47)
    assert_proportion_close(baseline.purchase.notna(), 0.72 * 0.47 * 0.31)


def test_stage_times_cover_configured_ranges(dataset):
    users = dataset[0]
    assert set(users.signup.dt.hour) == set(range(8, 23))
    offset_ranges = {
        "visit": ("min", -239, -5),
        "onboarding_complete": ("min", 10, 179),
        "add_payment_method": ("D", 1, 2),
        "purchase": ("D", 1, 9),
    }
    for stage, (unit, low, high) in offset_ranges.items():
        offsets = (users[stage] - users.signup).dropna() / pd.Timedelta(1, unit)
        assert set(offsets) == set(range(low, high + 1))


def test_app_activity_decays_weekly(dataset):
    users, events, _ = dataset
    opens = events[events.event_name == "app_open"].join(users.signup, on="user_id")
    opens = opens.assign(week=(opens.event_time - opens.signup).dt.days // 7)
    assert not opens.duplicated(["user_id", "week"]).any() and set(opens.week) == set(
        range(6)
    )
    for week, active_ids in opens.groupby("week").user_id:
        for mask, initial_rate in (
            (users.purchase.notna(), 0.58),
            (users.purchase.isna(), 0.31),
        ):
            assert_proportion_close(
                users.index[mask].isin(active_ids), initial_rate * 0.72**week
            )


def test_first_and_repeat_payments_match_scenario(dataset):
    users, _, payments = dataset
    user_payments = payments.join(users, on="user_id").assign(
        log=np.log(payments.amount.astype(float))
    )
    delay_days = (
        pd.to_datetime(user_payments.payment_date)
        - user_payments.purchase.dt.normalize()
    ).dt.days
    first_payments = user_payments[delay_days == 0]
    repeat_payments = user_payments[delay_days != 0]
    assert sorted(first_payments.user_id) == list(users.index[users.purchase.notna()])
    assert set(delay_days) == {0, *range(7, 45)}
    assert (repeat_payments.log.mean(), repeat_payments.log.std()) == pytest.approx(
        (2.85, 0.5), abs=0.04
    )
    assert_proportion_close(first_payments.product_type == "premium", 0.13)
    for arm, mean_repeats, log_mean in (("control", 0.45, 3.05), ("test", 0.58, 3.105)):
        buyers = first_payments[first_payments.ab_group == arm]
        assert sum(repeat_payments.ab_group == arm) / len(buyers) == pytest.approx(
            mean_repeats, abs=0.06
        )
        assert buyers.log.mean() == pytest.approx(log_mean, abs=0.04)


def test_synthetic_export_matches_source_user_count(spark, awkward_folder):
    num_users = Warehouse(spark, awkward_folder).users.count()
    summary_df = simulation.synthetic_dataset_export(spark, awkward_folder)
    expected = {
        name: df.count()
        for name, df in synthetic.generate_dataset(spark, num_users).items()
    }
    assert dict(rows(summary_df, "table_name", "row_count")) == expected
    assert expected["users"] == num_users
