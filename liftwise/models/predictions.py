"""Predict purchase, churn and revenue for new users from their early activity.

Each model is trained on users who signed up before a cutoff date and scores all later users. Days
are counted from the signup date. Features use only the days before the outcome window. The output
includes the outcome observed so far alongside the score, for model evaluation.

One strong predictor is only lightly regularised. Attributes and finer-grained behavioural features
contribute only to the extent that they improve the cross-validation loss.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    isnotnull,
    lit,
    log,
    to_date,
    when,
)

from liftwise.functions.calendar import days_between
from liftwise.functions.labels import is_event
from liftwise.functions.numbers import clamp, sum_or_zero
from liftwise.models.regression import Factor, fit
from liftwise.operators.activity import activity
from liftwise.operators.journeys import first_event_times
from liftwise.sources.scratch import materialize
from liftwise.vocabulary import (
    ADD_PAYMENT_METHOD,
    APP_OPEN,
    ARMS,
    KNOWN_LABELS,
    ONBOARDING,
    PURCHASE,
    STAGE_EVENTS,
)

_LIGHT_PENALTY = 0.1

_PROFILE = ["user_id", "signup_date", ARMS.column, *KNOWN_LABELS]


def _select_profiles(users: DataFrame) -> DataFrame:
    return users.filter(isnotnull("signup_date")).select(*_PROFILE)


def _with_first_event_days(
    users: DataFrame, events: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add a column per event name with the days from signup to the event's first occurrence."""
    day_cols = [
        days_between("signup_date", f"first_{i}").alias(name)
        for i, name in enumerate(names)
    ]
    return users.join(first_event_times(events, names), "user_id", "left").select(
        *users.columns, *day_cols
    )


def _split(features: DataFrame, train_before: date) -> tuple[DataFrame, DataFrame]:
    """Materialise the features and split them into training and scoring sets by signup date."""
    materialized = materialize(features, "features")
    is_train = col("signup_date") < train_before
    return materialized.filter(is_train), materialized.filter(~is_train)


def _attribute_factors() -> list[Factor]:
    factors = [
        Factor.of_labels(column, labels) for column, labels in KNOWN_LABELS.items()
    ]
    return [Factor.of_flag(ARMS.is_test), *factors]


def predict_purchase(
    users: DataFrame,
    events: DataFrame,
    train_before: date,
    first_day: int = 2,
    last_day: int = 30,
) -> DataFrame:
    """Predict the probability of a first purchase from `first_day` to `last_day`.

    Earlier buyers are excluded. `stages` counts the funnel stages reached before `first_day`.
    """

    def has_early_event(name: str) -> Column:
        return coalesce(col(name) < first_day, lit(False))

    features = (
        _with_first_event_days(
            _select_profiles(users), events, [*STAGE_EVENTS, APP_OPEN]
        )
        .filter(~has_early_event(PURCHASE))
        .withColumns(
            {
                "stages": sum(
                    has_early_event(name).cast("long") for name in STAGE_EVENTS[:-1]
                ),
                "purchased": coalesce(col(PURCHASE) <= last_day, lit(False)),
            }
        )
    )
    factors = [
        Factor(col("stages"), len(STAGE_EVENTS), _LIGHT_PENALTY),
        *(
            Factor.of_flag(has_early_event(name))
            for name in (ONBOARDING, ADD_PAYMENT_METHOD, APP_OPEN)
        ),
        *_attribute_factors(),
    ]
    train_df, scoring_df = _split(features, train_before)
    model = fit(train_df, factors, col("purchased").cast("int"), logistic=True)
    return scoring_df.select(
        "user_id", "stages", "purchased", model.prediction().alias("score")
    )


def predict_churn(
    users: DataFrame,
    events: DataFrame,
    train_before: date,
    first_day: int = 14,
    last_day: int = 41,
) -> DataFrame:
    """Predict the probability of no activity from `first_day` to `last_day`.

    `active_days` counts the days with activity from signup up to, but excluding, `first_day`.
    """
    daily_activity = (
        activity(events)
        .groupBy("user_id", to_date("event_time").alias("date"))
        .agg(bool_or(is_event(PURCHASE)).alias("purchased"))
    )
    day = days_between("signup_date", "date")
    in_feature_window = day.between(0, first_day - 1)
    features = (
        _select_profiles(users)
        .join(daily_activity, "user_id", "left")
        .groupBy(*_PROFILE)
        .agg(
            count_if(in_feature_window).alias("active_days"),
            F.max(when(in_feature_window, day)).alias("last_active_day"),
            bool_or(in_feature_window & col("purchased")).alias("purchased"),
            (count_if(day.between(first_day, last_day)) == 0).alias("churned"),
        )
    )
    factors = [
        Factor(col("active_days"), first_day + 1, _LIGHT_PENALTY),
        Factor(floor(col("last_active_day") * 3 / first_day), 3),
        Factor.of_flag(col("purchased")),
        *_attribute_factors(),
    ]
    train_df, scoring_df = _split(features, train_before)
    model = fit(train_df, factors, col("churned").cast("int"), logistic=True)
    return scoring_df.select(
        "user_id", "active_days", "churned", model.prediction().alias("score")
    )


def predict_revenue(
    users: DataFrame,
    events: DataFrame,
    payments: DataFrame,
    train_before: date,
    first_day: int = 7,
    last_day: int = 59,
) -> DataFrame:
    """Predict each user's revenue from `first_day` to `last_day`, net of refunds.

    The model is fitted on uncapped revenue, so predictions on the training set sum to its actual
    revenue.
    """
    profiles = _select_profiles(users)
    daily_revenue = payments.groupBy("user_id", "payment_date").agg(
        F.sum("amount").alias("amount")
    )
    day = days_between("signup_date", "payment_date")
    amount = col("amount")
    user_revenue = (
        profiles.select("user_id", "signup_date")
        .join(daily_revenue, "user_id")
        .groupBy("user_id")
        .agg(
            sum_or_zero(when(day < first_day, amount)).alias("early_revenue"),
            sum_or_zero(when(day.between(first_day, last_day), amount)).alias(
                "later_revenue"
            ),
        )
    )
    milestones = (ONBOARDING, ADD_PAYMENT_METHOD, PURCHASE, APP_OPEN)
    features = (
        _with_first_event_days(profiles, events, milestones)
        .join(user_revenue, "user_id", "left")
        .fillna(0, subset=["early_revenue", "later_revenue"])
    )
    has_paid = col("early_revenue") > 0
    factors = [
        Factor.of_flag(has_paid, _LIGHT_PENALTY),
        Factor(clamp(floor(log("early_revenue")), 0, 9), 10),
        *(Factor.of_flag(col(name) < first_day, "milestones") for name in milestones),
        *_attribute_factors(),
    ]
    train_df, scoring_df = _split(features, train_before)
    model = fit(train_df, factors, col("later_revenue"), logistic=False)
    return scoring_df.select(
        "user_id",
        col("early_revenue").cast("double"),
        col("later_revenue").cast("double"),
        model.prediction().alias("predicted"),
    )
