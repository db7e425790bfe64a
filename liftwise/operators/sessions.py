"""Sessionisation of user events by inactivity gap.

Events are grouped into time buckets (`slot`) as wide as the session gap. A user's events in one
bucket always belong to the same session, so windows run over buckets instead of events, and each
user's window size is bounded by the time range rather than the event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from liftwise.functions.calendar import time_bucket
from liftwise.functions.labels import is_event
from liftwise.operators.joins import salted_join
from liftwise.vocabulary import PURCHASE

# Inclusive: a gap of exactly this length does not start a new session.
SESSION_GAP = timedelta(minutes=30)


def _time_bucket(time_column: str, gap: timedelta) -> Column:
    return time_bucket(time_column, int(gap.total_seconds()))


def _aggregate_intervals(
    intervals: DataFrame, keys: Sequence[str], *counts: Column
) -> DataFrame:
    return intervals.groupBy("user_id", *keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *counts,
        bool_or("has_purchase").alias("has_purchase"),
    )


def _to_point_intervals(events: DataFrame, gap: timedelta) -> DataFrame:
    return events.select(
        "user_id",
        "event_id",
        _time_bucket("event_time", gap).alias("slot"),
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        coalesce(is_event(PURCHASE), lit(False)).alias("has_purchase"),
    )


def build_event_intervals(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the interval from the first to the last event for each user and time bucket.

    `deliveries` counts the rows with a non-null event ID, including duplicates.
    """
    deliveries = count("event_id").alias("deliveries")
    return _aggregate_intervals(
        _to_point_intervals(events, gap), ["slot"], deliveries
    ).drop("slot")


def _assign_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add `opened_at`, the start time of the session that each interval belongs to."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("session_start") > max_prior_end + gap, lit(True))
    with_starts = intervals.withColumn(
        "opened_at", when(is_new_session, col("session_start"))
    )
    return with_starts.withColumn("opened_at", F.max("opened_at").over(user_window))


def merge_intervals(intervals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's intervals that overlap or are at most `gap` apart."""
    # The intervals are already sorted, so a window uses less memory than a hash aggregation.
    ordered_window = Window.partitionBy("user_id", "opened_at").orderBy("session_start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = _assign_sessions(intervals, gap).select(
        "user_id",
        "session_start",
        F.max("session_end").over(full_window).alias("session_end"),
        F.sum("deliveries").over(full_window).alias("deliveries"),
        bool_or("has_purchase").over(full_window).alias("has_purchase"),
        (row_number().over(ordered_window) == 1).alias("is_first"),
    )
    return merged.filter("is_first").drop("is_first")


def with_event_counts(
    intervals: DataFrame,
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    may_be_hot: Column | None = None,
) -> DataFrame:
    """Count the distinct event IDs in each merged interval.

    Each event matches one interval through its time bucket. Only intervals with multiple deliveries
    can contain duplicates, so only those are joined. `may_be_hot` is a predicate on `event_time`
    that must cover every skewed bucket.
    """
    may_have_duplicates = col("deliveries") > 1
    duplicate_free = intervals.filter(~may_have_duplicates).withColumnRenamed(
        "deliveries", "events"
    )
    intervals = intervals.filter(may_have_duplicates).drop("deliveries")
    bucket_range = sequence(
        _time_bucket("session_start", gap), _time_bucket("session_end", gap)
    )
    # Hash the user and bucket into a single join key so that hot keys can be detected and salted.
    join_key = xxhash64("user_id", "slot")
    buckets = (
        intervals.withColumn("slot", explode(bucket_range))
        .withColumn("place", join_key)
        .drop("slot")
    )
    keyed_events = (
        events.filter(isnotnull("event_id"))
        .withColumn("slot", _time_bucket("event_time", gap))
        .select(
            join_key.alias("place"),
            col("user_id").alias("owner"),
            "event_time",
            "event_id",
        )
    )
    is_in_interval = col("event_time").between(col("session_start"), col("session_end"))
    return (
        salted_join(keyed_events, buckets, "place", may_be_hot=may_be_hot)
        .filter((col("owner") == col("user_id")) & is_in_interval)
        .groupBy(*intervals.columns)
        .agg(count_distinct("event_id").alias("events"))
        .unionByName(duplicate_free)
        .select("user_id", "session_start", "session_end", "events", "has_purchase")
    )


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its start, end, distinct event count and purchase flag.

    Events are scanned once and never joined. An event ID is counted in a bucket unless the user's
    previous bucket with that ID belongs to the same session.
    """
    point_intervals = _to_point_intervals(
        events.dropna(subset=["user_id", "event_time"]), gap
    )
    prev_bucket = lag("slot").over(
        Window.partitionBy("user_id", "event_id").orderBy("slot")
    )
    per_event = _aggregate_intervals(point_intervals, ["event_id", "slot"]).withColumn(
        "sent_before", prev_bucket
    )
    buckets = _aggregate_intervals(
        per_event, ["slot", "sent_before"], count("event_id").alias("ids")
    )
    is_duplicate = col("sent_before") >= _time_bucket("opened_at", gap)
    event_count = F.sum(when(is_duplicate, 0).otherwise(col("ids"))).alias("events")
    return _aggregate_intervals(
        _assign_sessions(buckets, gap), ["opened_at"], event_count
    ).drop("opened_at")
