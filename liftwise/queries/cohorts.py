"""Cohort, retention and active user queries."""

from pyspark.sql import DataFrame, SparkSession

from liftwise.models import curves
from liftwise.operators import activity, retention, sketches
from liftwise.queries.inputs import create_output_folder
from liftwise.sources.warehouse import Warehouse


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count signups per calendar week."""
    return retention.cohort_sizes(Warehouse(spark, folder).users)


def cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each activity event with its cohort week, event week and the offset in weeks."""
    warehouse = Warehouse(spark, folder)
    return retention.cohort_activity(warehouse.users, warehouse.events)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each signup cohort that is active in each week after signup."""
    warehouse = Warehouse(spark, folder)
    return retention.cohort_retention(warehouse.users, warehouse.events)


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot retention rates into a cohort-by-week matrix for a heat map."""
    warehouse = Warehouse(spark, folder)
    bitmaps = retention.build_week_bitmaps(activity.activity(warehouse.events))
    counts = retention.count_retained(
        retention.build_member_week_flags(warehouse.users, bitmaps)
    )
    return retention.retention_matrix(counts)


def approx_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention per acquisition channel.

    Despite the name, the counts are exact. The cohort join already requires a shuffle by user,
    and one week bitmap per user is cheaper than a sketch per channel, cohort and week.
    """
    warehouse = Warehouse(spark, folder)
    bitmaps = retention.build_week_bitmaps(activity.activity(warehouse.events))
    group_columns = ["channel"]
    counts = retention.count_retained(
        retention.build_member_week_flags(warehouse.users, bitmaps, group_columns),
        group_columns,
    )
    renames = {"active_users": "approx_active_users", "retention_rate": "approx_rate"}
    columns = ["channel", "cohort_week", "week_number", "cohort_size", *renames]
    return counts.select(*columns).withColumnsRenamed(renames)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active users, and stickiness (DAU/MAU)."""
    return activity.rolling_active_users(Warehouse(spark, folder).events)


def weekly_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week."""
    return activity.growth_accounting(Warehouse(spark, folder).events)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write one user sketch per day and use the sketches to estimate active users per period."""
    daily_sketches = sketches.build_daily_user_sketches(Warehouse(spark, folder).events)
    with create_output_folder(spark, "active-users").next_version() as draft:
        stored_sketches = draft.replace("days", daily_sketches)
    return sketches.estimate_active_users_by_period(stored_sketches)


def purchase_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cumulative conversion by days since signup, accounting for right-censoring."""
    warehouse = Warehouse(spark, folder)
    return curves.survival_curve(warehouse.users, warehouse.events)


def retention_decay_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a geometric decay curve to weekly app usage for buyers and non-buyers in each group."""
    warehouse = Warehouse(spark, folder)
    return curves.fit_retention_decay(warehouse.users, warehouse.events)
