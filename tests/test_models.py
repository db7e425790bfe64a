"""Tests for the odds ratio, uplift, raking and clustering models against user-level data."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from liftwise.functions.draws import Draws
from liftwise.models import clusters, conversion, predictions, raking, regression
from liftwise.models.regression import Factor, aggregate_cells
from liftwise.queries import modelling
from liftwise.queries.fragments_sql import (
    ACTIVITY,
    ENROLLED_USERS,
    USERS_WITH_REVENUE,
    STAGE_NAMES,
)
from liftwise.session import scoped_settings
from liftwise.sources import synthetic
from liftwise.sources.warehouse import Warehouse
from liftwise.vocabulary import ARMS, ATTRIBUTE_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    rows,
    run_duckdb,
    make_user_revenue_df,
)


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_odds_model_minimises_penalised_log_loss(spark, folder):
    users = run_duckdb(folder, f"FROM {ENROLLED_USERS}").df()
    terms = {
        "intercept": np.ones(len(users)),
        "test": users.ab_group == "test",
        **{
            c: users.channel == c
            for c in ("paid_search", "social_ads", "referral", "email")
        },
        **{platform: users.platform == platform for platform in ("ios", "android")},
    }
    design_matrix = np.column_stack(list(terms.values()))
    fitted = modelling.conversion_odds_model(spark, folder).toPandas().set_index("term")
    coefficients = np.log(fitted.odds_ratio[list(terms)].to_numpy())
    errors = 1 / (1 + np.exp(-design_matrix @ coefficients)) - (users.paid > 0)
    assert design_matrix.T @ errors + np.r_[0, coefficients[1:]] == pytest.approx(
        0, abs=1e-7
    )
    assert list(fitted.users[list(terms)]) == list(design_matrix.sum(axis=0))


@pytest.mark.parametrize("amount", [0, 5])
def test_odds_ratios_are_empty_for_single_class_outcome(spark, amount):
    assert (
        rows(
            conversion.estimate_odds_ratios(
                make_user_revenue_df(spark, control=[amount] * 9, test=[amount])
            )
        )
        == []
    )


def test_aggregate_cells_rejects_design_too_large_to_collect(spark):
    with pytest.raises(ValueError, match="cells"):
        aggregate_cells(
            spark.range(1).toDF("user_id"), [Factor(lit(0), 99)] * 3, lit(1)
        )


@pytest.mark.parametrize("ios_effect", [0.05, 0.25])
def test_uplift_recovers_simulated_treatment_effects(spark, ios_effect):
    effect = when(col("platform") == "ios", ios_effect).otherwise(0.05)
    purchase_probability = when(ARMS.is_test, 0.1 + effect).otherwise(0.1)
    users = synthetic.users(spark.range(80_000).toDF("user_id")).withColumns(
        {"effect": effect, "is_buyer": Draws(9).bernoulli("buys", purchase_probability)}
    )
    scored = conversion.score_uplift(users).join(users, "user_id")
    count, mae = scored.agg(
        F.count("*"), avg(F.abs(col("uplift") - col("effect")))
    ).first()
    assert count == 80_000 and mae < 0.01


def test_uplift_scores_every_user_but_requires_both_arms(spark, awkward_folder):
    scores = modelling.user_uplift_model(spark, awkward_folder)
    assert_rows_equal(
        rows(scores.where(F.abs("uplift") < 1), "user_id", "ab_group"),
        rows(Warehouse(spark, awkward_folder).users, "user_id", "ab_group"),
    )
    single_arm_scores = conversion.score_uplift(
        make_user_revenue_df(spark, control=[0, 5])
    )
    assert rows(single_arm_scores, "uplift") == [(None,), (None,)]


def compute_reference_raking_weights(folder: str, iterations: int) -> list[tuple]:
    users = run_duckdb(folder, f"FROM {ENROLLED_USERS}").df().assign(weight=1.0)
    arm_sizes = users.groupby("ab_group").weight.transform("size")
    for attribute in ATTRIBUTE_COLUMNS * iterations:
        target_share = users.groupby(attribute, dropna=False).weight.transform(
            "size"
        ) / len(users)
        weight_sum = users.groupby(
            ["ab_group", attribute], dropna=False
        ).weight.transform("sum")
        users["weight"] *= target_share * arm_sizes / weight_sum
    return list(zip(users.user_id, users.ab_group, users.weight))


def test_raking_in_memory(spark, folder):
    assert_rows_equal(
        modelling.arm_raking_weights(spark, folder),
        compute_reference_raking_weights(folder, 20),
    )


def test_raking_falls_back_to_joins_above_memory_limit(spark, awkward_folder):
    users = Warehouse(spark, awkward_folder).users
    weights = raking.raking_weights(users, max_local_bytes=0)
    assert_rows_equal(weights, compute_reference_raking_weights(awkward_folder, 20))


def test_behaviour_clusters_are_converged_and_deterministic(spark, folder):
    result = modelling.behaviour_clusters(spark, folder)
    assert_matches_sql(
        result.drop("cluster"),
        folder,
        f"""SELECT user_id,
                   (SELECT count(DISTINCT day) FROM {ACTIVITY} WHERE user_id = u.user_id)
                       AS active_days,
                   (SELECT count(DISTINCT event_name) FROM app_events
                    WHERE user_id = u.user_id AND event_name IN {STAGE_NAMES}) AS stages,
                   paid::DOUBLE AS revenue
            FROM {USERS_WITH_REVENUE} u""",
    )
    users = result.toPandas()
    features = np.c_[
        np.log1p(users.active_days), users.stages, np.log1p(users.revenue.clip(0))
    ]
    features /= features.std(axis=0)
    assert set(users.cluster) == set(range(5))
    centroids = np.array(
        [features[users.cluster == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == users.cluster).mean() >= 0.995
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows_equal(modelling.behaviour_clusters(spark, folder), rows(result))


@pytest.mark.parametrize(
    "values, expected",
    [([7.0] * 4, 1), ([1.0, 2.0, 2.0, 9.0], 3), ([5 + i / 1e4 for i in range(9)], 5)],
    ids=["one point", "fewer points than clusters", "all in one grid cell"],
)
def test_k_means_produces_no_empty_clusters(spark, values, expected):
    points = spark.createDataFrame(
        [(value, 0.3) for value in values], "x double, constant double"
    )
    assignments = set(
        rows(clusters.k_means(points, ["x", "constant"], 5, seed=1), "x", "cluster")
    )
    assert {cluster for _, cluster in assignments} == set(range(expected))
    assert len(assignments) == len(set(values))


def test_predicted_revenue_matches_actual_total_on_training_set(
    spark, medium_folder, monkeypatch
):
    original_split = predictions._split
    monkeypatch.setattr(
        predictions, "_split", lambda *args: [original_split(*args)[0]] * 2
    )
    scored = modelling.revenue_prediction(spark, medium_folder)
    predicted, actual = scored.agg(F.sum("predicted"), F.sum("later_revenue")).first()
    assert predicted == pytest.approx(actual)


def test_non_convergence_raises(spark, awkward_folder, monkeypatch):
    monkeypatch.setattr(regression, "MAX_NEWTON_STEPS", 1)
    monkeypatch.setattr(clusters, "_MAX_PASSES", 1)
    for query in (modelling.conversion_odds_model, modelling.behaviour_clusters):
        with pytest.raises(ArithmeticError):
            query(spark, awkward_folder)
