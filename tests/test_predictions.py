"""Tests for prediction models: feature and label correctness, holdout accuracy and data leakage."""

from dataclasses import dataclass
from datetime import date

import pytest

from liftwise.queries.catalog import QUERIES
from tests.support import (
    TABLE_SCHEMAS,
    assert_matches_sql,
    assert_rows_equal,
    rows,
    run_duckdb,
)


@dataclass(frozen=True)
class PredictionCase:
    query: str
    first_hidden_day: int
    # Reference SQL returning each user's signup date, main feature and label.
    statement: str
    # Grouping expression for the group-mean baseline model.
    rival_key: str


CASES = [
    PredictionCase(
        "purchase_prediction",
        2,
        """SELECT user_id, signup_date,
                  count(DISTINCT event_name) FILTER (day < 2 AND event_name IN
                      ('visit', 'signup', 'onboarding_complete', 'add_payment_method')) AS stages,
                  count(*) FILTER (event_name = 'purchase' AND day BETWEEN 2 AND 30) > 0
                      AS purchased
           FROM (SELECT *, event_time::DATE - signup_date AS day
                 FROM app_users LEFT JOIN app_events USING (user_id))
           GROUP BY ALL
           HAVING count(*) FILTER (event_name = 'purchase' AND day < 2) = 0""",
        "stages",
    ),
    PredictionCase(
        "churn_prediction",
        14,
        """SELECT user_id, signup_date,
                  count(DISTINCT day) FILTER (day BETWEEN 0 AND 13) AS active_days,
                  count(*) FILTER (day BETWEEN 14 AND 41) = 0 AS churned
           FROM (SELECT *, CASE WHEN event_name IN ('app_open', 'purchase')
                                THEN event_time::DATE - signup_date END AS day
                 FROM app_users LEFT JOIN app_events USING (user_id))
           GROUP BY ALL""",
        "active_days",
    ),
    PredictionCase(
        "revenue_prediction",
        7,
        """SELECT user_id, signup_date,
                  coalesce(sum(amount) FILTER (day < 7), 0)::DOUBLE AS early_revenue,
                  coalesce(sum(amount) FILTER (day BETWEEN 7 AND 59), 0)::DOUBLE AS later_revenue
           FROM (SELECT *, payment_date - signup_date AS day
                 FROM app_users LEFT JOIN app_payments USING (user_id))
           GROUP BY ALL""",
        "early_revenue > 0",
    ),
]

SCORING_FILTER = "signup_date >= '2026-03-01'"

pytestmark = pytest.mark.parametrize("case", CASES, ids=lambda case: case.query)


def test_features_and_labels_match_reference_sql(spark, awkward_folder, case):
    result = QUERIES[case.query](spark, awkward_folder)
    statement = (
        f"SELECT * EXCLUDE (signup_date) FROM ({case.statement}) WHERE {SCORING_FILTER}"
    )
    assert_matches_sql(
        result.dropna().drop(result.columns[-1]), awkward_folder, statement
    )


def test_holdout_error_is_no_worse_than_group_mean_baseline(spark, medium_folder, case):
    scored = QUERIES[case.query](spark, medium_folder).toPandas()
    *_, label_col, score_col = scored.columns
    train = run_duckdb(
        medium_folder, f"FROM ({case.statement}) WHERE NOT {SCORING_FILTER}"
    ).df()
    group_means = train[label_col].groupby(train.eval(case.rival_key)).mean()
    baseline = (
        scored.eval(case.rival_key).map(group_means).fillna(train[label_col].mean())
    )
    model_mse = ((scored[score_col] - scored[label_col]) ** 2).mean()
    baseline_mse = ((baseline - scored[label_col]) ** 2).mean()
    assert len(scored) > 1000 and model_mse <= 1.01 * baseline_mse


def test_future_data_does_not_leak_into_scores(spark, awkward_folder, tmp_path, case):
    time_cols = {"app_events": "event_time", "app_payments": "payment_date"}
    for name in TABLE_SCHEMAS:
        is_future = f"""EXISTS (FROM app_users u WHERE u.user_id = t.user_id AND {SCORING_FILTER}
                     AND {time_cols.get(name)}::DATE - signup_date >= {case.first_hidden_day})"""
        query = (
            f"FROM {name} t WHERE NOT {is_future}"
            if name in time_cols
            else f"FROM {name}"
        )
        run_duckdb(awkward_folder, f"COPY ({query}) TO '{tmp_path}/{name}.parquet'")
    full_df, truncated_df = (
        QUERIES[case.query](spark, str(path)) for path in (awkward_folder, tmp_path)
    )
    *_, label_col, score_col = full_df.columns
    assert (
        len(set(rows(truncated_df, label_col)))
        == 1
        < len(set(rows(full_df, label_col)))
    )
    assert_rows_equal(
        rows(truncated_df, "user_id", score_col), rows(full_df, "user_id", score_col)
    )


def test_scores_are_null_without_training_data(spark, awkward_folder, case):
    result = QUERIES[case.query](spark, awkward_folder, train_before=date(2000, 1, 1))
    assert set(rows(result, result.columns[-1])) == {(None,)}
