"""Weekly retention of signup cohorts.

Calendar weeks start on Monday, so a Sunday signup who returns the next day is active in week 1.
Activity before the signup week counts as week 0, and the last week includes all later activity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    posexplode,
)

from liftwise.functions.bit_sets import BLOCK_SIZE, bit_mask, block_index, has_bit
from liftwise.functions.calendar import week_index, week_number, week_start
from liftwise.functions.numbers import clamp, ratio
from liftwise.operators.activity import activity
from liftwise.operators.joins import salted_join
from liftwise.vocabulary import ACTIVITY_EVENTS, LAST_RETENTION_WEEK


def week_columns(last_week: int = LAST_RETENTION_WEEK) -> list[str]:
    """Return one column name per week since signup, from week 0 through `last_week`."""
    return [f"week_{week}" for week in range(last_week + 1)]


def with_cohort(users: DataFrame) -> DataFrame:
    """Filter to users with a signup date and add the Monday of that week as `cohort_week`."""
    users_with_signup = users.filter(isnotnull("signup_date"))
    return users_with_signup.withColumn("cohort_week", week_start("signup_date"))


def cohort_sizes(users: DataFrame) -> DataFrame:
    """Count signups per calendar week, including users who never became active."""
    return (
        with_cohort(users).groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    )


def cohort_activity(
    users: DataFrame,
    events: DataFrame,
    event_names: Sequence[str] = ACTIVITY_EVENTS,
    last_week: int = LAST_RETENTION_WEEK,
) -> DataFrame:
    """Return all activity events, including duplicates, with cohort, event week and week offset.

    Events cannot be pre-aggregated before this join, so high-volume user IDs are salted.
    """
    activity_events = activity(events, event_names).select(
        "event_id", "user_id", "event_time", "event_name"
    )
    cohorts = with_cohort(users).select("user_id", "cohort_week")
    return (
        salted_join(activity_events, cohorts, "user_id")
        .select(
            *activity_events.columns,
            "cohort_week",
            week_start("event_time").alias("event_week"),
        )
        .withColumn("week_number", week_number("cohort_week", "event_week", last_week))
    )


def build_week_bitmaps(events: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Build bitmaps of each user's active calendar weeks, along with any extra aggregates.

    Each row covers 64 weeks, leaving about one row per user to join with the users table.
    """
    return (
        events.withColumn("week", week_index("event_time"))
        .groupBy("user_id", block_index("week").alias("block"))
        .agg(
            bit_or(bit_mask("week")).alias("weeks"),
            F.min("week").alias("earliest_week"),
            F.max("week").alias("latest_week"),
            *extra_aggregates,
        )
    )


def build_member_week_flags(
    users: DataFrame,
    week_bitmaps: DataFrame,
    by: Sequence[str] = (),
    last_week: int = LAST_RETENTION_WEEK,
) -> DataFrame:
    """Build `week_<n>` activity flags for every cohort member from `build_week_bitmaps` output."""
    signup_week = col("signup_week")
    signup_bit = col("signup_bit")

    def is_active(week: int) -> Column:
        if week in (0, last_week):
            boundary_week = col("earliest_week" if week == 0 else "latest_week")
            return clamp(boundary_week - signup_week, 0, last_week) == week
        return has_bit("weeks", signup_bit + week)

    flags = [
        bool_or(is_active(n)).alias(name)
        for n, name in enumerate(week_columns(last_week))
    ]
    return (
        with_cohort(users)
        .join(week_bitmaps, "user_id", "left")
        .withColumn("signup_week", week_index("cohort_week"))
        .withColumn("signup_bit", signup_week - col("block") * BLOCK_SIZE)
        .groupBy("user_id", *by, "cohort_week")
        .agg(*flags)
    )


def count_retained(
    members: DataFrame, by: Sequence[str] = (), last_week: int = LAST_RETENTION_WEEK
) -> DataFrame:
    """Compute retention from `build_member_week_flags` output, omitting weeks with no active users."""
    active_counts = array(*map(count_if, week_columns(last_week)))
    return (
        members.groupBy(*by, "cohort_week")
        .agg(count("*").alias("cohort_size"), active_counts.alias("by_week"))
        .select("*", posexplode("by_week").alias("number", "active_users"))
        .filter(col("active_users") > 0)
        .select(
            *by,
            "cohort_week",
            col("number").cast("long").alias("week_number"),
            "active_users",
            "cohort_size",
            ratio("active_users", "cohort_size").alias("retention_rate"),
        )
    )


def cohort_retention(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = (),
    event_names: Sequence[str] = ACTIVITY_EVENTS,
    last_week: int = LAST_RETENTION_WEEK,
) -> DataFrame:
    """Compute the retention rate per week since signup for each cohort within `by`."""
    members = build_member_week_flags(
        users, build_week_bitmaps(activity(events, event_names)), by, last_week
    )
    return count_retained(members, by, last_week).orderBy(
        *by, "cohort_week", "week_number"
    )


def retention_matrix(
    retention: DataFrame, last_week: int = LAST_RETENTION_WEEK
) -> DataFrame:
    """Pivot `cohort_retention` to one row per cohort and one column per week, filling nulls with 0."""
    return (
        retention.groupBy("cohort_week")
        .pivot("week_number", list(range(last_week + 1)))
        .max("retention_rate")
        .toDF("cohort_week", *week_columns(last_week))
        .fillna(0.0)
    )
