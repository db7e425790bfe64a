"""User-level modelling queries: odds ratios, raking, predictions, clustering and uplift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftwise.models import clusters, conversion, predictions, raking
from liftwise.queries.inputs import read_per_user
from liftwise.sources.warehouse import Warehouse

# Train on signups from the experiment's first two months and score later signups.
TRAIN_BEFORE = date(2026, 3, 1)


def conversion_odds_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate conversion odds ratios for the test arm, channel and platform."""
    return conversion.estimate_odds_ratios(read_per_user(spark, folder))


def user_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each user's conversion uplift under the test arm, for rollout targeting."""
    return conversion.score_uplift(read_per_user(spark, folder))


def arm_raking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute raking weights that balance user attributes across both arms."""
    return raking.raking_weights(Warehouse(spark, folder).users)


def behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into five segments by activity, funnel depth and spend."""
    events = Warehouse(spark, folder).events
    return clusters.cluster_users_by_behaviour(read_per_user(spark, folder), events)


def purchase_prediction(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each new user's 30-day purchase probability from their first two days."""
    warehouse = Warehouse(spark, folder)
    return predictions.predict_purchase(warehouse.users, warehouse.events, train_before)


def churn_prediction(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each new user's probability of four inactive weeks after their first two weeks."""
    warehouse = Warehouse(spark, folder)
    return predictions.predict_churn(warehouse.users, warehouse.events, train_before)


def revenue_prediction(
    spark: SparkSession, folder: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict each new user's revenue through day 59 from their first week."""
    warehouse = Warehouse(spark, folder)
    return predictions.predict_revenue(
        warehouse.users, warehouse.events, warehouse.payments, train_before
    )
