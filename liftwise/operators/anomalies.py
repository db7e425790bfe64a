"""Anomaly detection on daily event volumes per platform, to catch broken tracking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from liftwise.functions.labels import is_event
from liftwise.operators.joins import salted_join
from liftwise.sources.scratch import materialize
from liftwise.vocabulary import APP_OPEN, STAGE_EVENTS

MONITORED_EVENTS = (*STAGE_EVENTS, APP_OPEN)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

_SERIES_KEYS = ("platform", "event_name")


def daily_volumes(
    users: DataFrame, events: DataFrame, names: Sequence[str] = MONITORED_EVENTS
) -> DataFrame:
    """Count registered users' distinct `events` by platform, event name and first received date.

    Every series is zero-filled from the first to the last received date in the whole event log.
    """
    day = unix_date(to_date("received_at"))
    is_monitored = is_event(*names)
    # A single aggregation gives both the date range and the skewed user IDs that need salting.
    user_stats = events.groupBy("user_id").agg(
        count_if(is_monitored).alias("rows"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
    )
    user_stats = materialize(user_stats, "senders")
    first_day, last_day = user_stats.agg(F.min("first"), F.max("last")).first()
    user_platforms = users.select("user_id", "platform").join(user_stats, "user_id")
    monitored = events.filter(is_monitored).select(
        "event_id", "user_id", "event_name", day.alias("day")
    )
    return (
        salted_join(monitored, user_platforms, "user_id", counted_in="rows")
        .groupBy(*_SERIES_KEYS, "event_id")
        .agg(F.min("day").alias("day"))
        .groupBy(*_SERIES_KEYS, "day")
        .count()
        .groupBy(*_SERIES_KEYS)
        .agg(map_from_entries(collect_list(struct("day", "count"))).alias("counts"))
        .withColumn("day", explode(sequence(lit(first_day or 0), lit(last_day or 0))))
        .select(
            *_SERIES_KEYS,
            date_from_unix_date("day").alias("received_date"),
            zeroifnull(try_element_at("counts", "day")).alias("events"),
        )
    )


def _median(values: Column, count: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (count - 1) // 2) + get(sorted_values, count // 2)) / 2


def flag_anomalies(
    volumes: DataFrame, days: int = 14, threshold: float = 3.5
) -> DataFrame:
    """Flag outliers in `daily_volumes` against the rolling median of the preceding `days` days.

    `score` is a robust z-score whose standard deviation is floored at the Poisson noise and at 1.
    `alert` is `spike`, `drop` or `none`, and is null until a full lookback window of history is
    available.
    """
    lookback = (
        Window.partitionBy(*_SERIES_KEYS)
        .orderBy("received_date")
        .rowsBetween(-days, -1)
    )
    history = col("history")
    expected = col("expected")
    score = col("score")
    robust_std = greatest(_MAD_TO_SIGMA * col("spread"), sqrt(expected), lit(1.0))
    alert = when(score > threshold, "spike").when(score < -threshold, "drop")
    return (
        volumes.withColumn("history", collect_list("events").over(lookback))
        .withColumn("expected", when(size(history) == days, _median(history, days)))
        .withColumn(
            "spread", _median(transform(history, lambda n: F.abs(n - expected)), days)
        )
        .withColumn("score", (col("events") - expected) / robust_std)
        .withColumn("alert", alert.when(score.isNotNull(), "none"))
        .drop("history")
    )
