"""Funnel and user journey queries."""

from pyspark.sql import DataFrame, SparkSession

from liftwise.models import journey_chain
from liftwise.operators import funnel, journeys, sessions, sql_reports
from liftwise.sources.warehouse import EVENTS_TABLE, Warehouse
from liftwise.vocabulary import STAGE_EVENTS


def funnel_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return user counts for the five funnel stages and three conversion rates per A/B group."""
    warehouse = Warehouse(spark, folder)
    return funnel.funnel(warehouse.users, warehouse.events)


def funnel_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel per A/B group with Spark SQL over the `users` and `events` views."""
    warehouse = Warehouse(spark, folder)
    views = {"users": warehouse.users, "events": warehouse.events}
    return sql_reports.run_sql(spark, sql_reports.FUNNEL_REPORT, views)


def funnel_stages_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funnel in long format for charting, with one row per A/B group and stage."""
    warehouse = Warehouse(spark, folder)
    users_with_mask = funnel.with_stage_mask(
        warehouse.users, warehouse.events, STAGE_EVENTS
    )
    return funnel.stages_long(funnel.count_stages(users_with_mask))


def funnel_dropoff_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by the furthest stage they reached, per channel and platform."""
    warehouse = Warehouse(spark, folder)
    return funnel.dropoff(warehouse.users, warehouse.events)


def ordered_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users who completed the stages in order, with step-to-step conversion rates."""
    warehouse = Warehouse(spark, folder)
    return journeys.ordered_funnel(warehouse.users, warehouse.events)


def funnel_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per observed funnel path, including paths that skip or reorder stages."""
    warehouse = Warehouse(spark, folder)
    return journeys.paths(warehouse.users, warehouse.events)


def funnel_step_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return quantiles of the time from signup to each later stage."""
    warehouse = Warehouse(spark, folder)
    return journeys.step_duration_quantiles(warehouse.users, warehouse.events)


def approx_segment_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count users per funnel stage for each arm, channel and platform.

    The counts are exact in this implementation. Events must be shuffled by user anyway to look
    up their segment, and one bitmask per user shuffles less data than building sketches would.
    """
    warehouse = Warehouse(spark, folder)
    return funnel.segment_stages(warehouse.users, warehouse.events).withColumnRenamed(
        "users", "approx_users"
    )


def purchase_reach_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase probability after each event type and the conversion if it is removed."""
    return journey_chain.absorption_probabilities(Warehouse(spark, folder).events)


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the stored event log, including late-arriving events."""
    return sessions.sessions(Warehouse(spark, folder).sized_for(EVENTS_TABLE).events)
