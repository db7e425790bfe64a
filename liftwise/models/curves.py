"""Conversion and retention decay curves by time since signup."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    product,
    regr_intercept,
    regr_slope,
    to_date,
    when,
)

from liftwise.functions.calendar import days_between
from liftwise.functions.labels import is_event
from liftwise.functions.numbers import ratio
from liftwise.operators.journeys import first_event_times
from liftwise.vocabulary import APP_OPEN, GROUP, LAST_RETENTION_WEEK, PURCHASE


def survival_curve(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = GROUP,
    goal_event: str = PURCHASE,
) -> DataFrame:
    """Estimate each group's Kaplan-Meier cumulative conversion rate on days with a conversion.

    The observation period ends on the latest `received_at` date. Users who have not converted by
    then are right-censored: they count as at risk only for the days they were observed.
    """
    cutoff = events.agg(to_date(F.max("received_at"))).scalar()
    conversion_date = to_date("first_0")
    duration = greatest(
        days_between("signup_date", least(conversion_date, "cutoff")), lit(0)
    )
    # Both windows run over one row per day since signup.
    day_window = Window.partitionBy(*by).orderBy("day_number")
    at_risk_window = day_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        users.dropna(subset=list(by))
        .withColumn("cutoff", cutoff)
        .filter(col("signup_date") <= col("cutoff"))
        .join(first_event_times(events, [goal_event]), "user_id", "left")
        .groupBy(*by, duration.cast("long").alias("day_number"))
        .agg(
            count("*").alias("leaving"),
            count_if(conversion_date <= col("cutoff")).alias("conversions"),
        )
        .select(
            *by,
            "day_number",
            F.sum("leaving").over(at_risk_window).alias("at_risk"),
            "conversions",
        )
        .filter(col("conversions") > 0)
        .withColumn(
            "converted_share",
            1 - product(1 - ratio("conversions", "at_risk")).over(day_window),
        )
    )


def fit_retention_decay(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = GROUP,
    last_week: int = LAST_RETENTION_WEEK,
) -> DataFrame:
    """Fit `base * decay ** week` to weekly app-open retention, for buyers and non-buyers.

    Weeks are relative to each user's signup date. The fit is a log-linear regression on the
    non-zero retention rates and requires at least two of them.
    """
    opened_on = when(is_event(APP_OPEN), to_date("event_time")).alias("opened_on")
    distinct_events = (
        events.filter(is_event(APP_OPEN, PURCHASE))
        .select("user_id", opened_on, is_event(PURCHASE).alias("is_purchase"))
        .distinct()
    )
    open_week = floor(days_between("signup_date", "opened_on") / 7)
    weeks = range(last_week + 1)
    per_user = (
        users.dropna(subset=["signup_date", *by])
        .join(distinct_events, "user_id", "left")
        .groupBy("user_id", *by)
        .agg(
            (count_if("is_purchase") > 0).alias("purchased"),
            *(bool_or(open_week == week).alias(f"week_{week}") for week in weeks),
        )
    )
    active_counts = array(*(count_if(f"week_{week}") for week in weeks))
    log_rate = log(ratio("active", "users"))
    return (
        per_user.groupBy(*by, "purchased")
        .agg(count("*").alias("users"), active_counts.alias("by_week"))
        .select("*", posexplode("by_week").alias("week", "active"))
        .groupBy(*by, "purchased", "users")
        .agg(
            count(log_rate).alias("weeks"),
            exp(regr_intercept(log_rate, "week")).alias("base"),
            exp(regr_slope(log_rate, "week")).alias("decay"),
        )
    )
