"""Active user metrics over calendar time, including unregistered users.

Events are first deduplicated to one row per user and day or week, so window partitions are
bounded by the date range regardless of how many events a user has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from liftwise.functions.calendar import days_between, week_start
from liftwise.functions.labels import is_event
from liftwise.functions.numbers import ratio, sum_or_zero
from liftwise.operators.shaping import stack_records
from liftwise.vocabulary import ACTIVITY_EVENTS

# Lookback window of each rolling count in days, including the current day.
ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 28}


def activity(events: DataFrame, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Filter to activity events with a non-null `user_id` and `event_time`."""
    return events.filter(
        is_event(*names) & isnotnull("user_id") & isnotnull("event_time")
    )


def active_weeks(
    events: DataFrame, names: Sequence[str] = ACTIVITY_EVENTS
) -> DataFrame:
    """Return one row per user and `week_start` with activity."""
    week = week_start("event_time").alias("week_start")
    return activity(events, names).select("user_id", week).distinct()


def active_days(events: DataFrame, names: Sequence[str] = ACTIVITY_EVENTS) -> DataFrame:
    """Return one row per user and `day` with activity."""
    day = to_date("event_time").alias("day")
    return activity(events, names).select("user_id", day).distinct()


def rolling_active_users(
    events: DataFrame, names: Sequence[str] = ACTIVITY_EVENTS
) -> DataFrame:
    """Compute exact DAU, 7-day WAU, 28-day MAU and stickiness for each date with activity.

    Each active day covers the dates until the user's next one, so a user is counted at most once
    per date. This turns distinct counts into sums, and only the counts per day and gap length
    are exploded over the following dates, rather than user-level rows.
    """
    max_window_days = max(ROLLING_DAYS.values())
    next_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days_covered = least(days_between("day", next_day), lit(max_window_days))
    return (
        active_days(events, names)
        .withColumn("days", days_covered)
        .groupBy("day", "days")
        .agg(count("*").alias("users"))
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("day", "age").alias("activity_date"))
        .agg(
            *(
                F.sum(when(col("age") < days, col("users"))).alias(name)
                for name, days in ROLLING_DAYS.items()
            )
        )
        .filter(isnotnull("dau"))
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def growth_accounting(
    events: DataFrame, names: Sequence[str] = ACTIVITY_EVENTS
) -> DataFrame:
    """Split weekly active users into new, retained and returning, and count lapsed users."""
    previous_week = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    weekly_counts = (
        active_weeks(events, names)
        .withColumn("pause", days_between(previous_week, "week_start"))
        .groupBy(col("week_start").alias("active_week"))
        .agg(
            count("*").alias("active"),
            count_if(isnull("pause")).alias("new"),
            count_if(col("pause") == 7).alias("retained"),
        )
    )
    # Also emit each week's counts under the next week, which needs them to derive lapsed users.
    stacked_counts = stack_records(
        weekly_counts,
        ["active", "new", "retained"],
        [
            {"week_start": col("active_week"), "is_own": lit(True)},
            {"week_start": date_add("active_week", 7), "is_own": lit(False)},
        ],
    )
    active, new, retained = (
        sum_or_zero(when(col("is_own"), col(name)))
        for name in ("active", "new", "retained")
    )
    previous_active = sum_or_zero(when(~col("is_own"), col("active")))
    return stacked_counts.groupBy("week_start").agg(
        active.alias("active_users"),
        new.alias("new_users"),
        retained.alias("retained_users"),
        (active - new - retained).alias("returning_users"),
        (previous_active - retained).alias("lapsed_users"),
    )
