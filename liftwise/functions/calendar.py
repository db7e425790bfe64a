"""Date and timestamp arithmetic on timezone-naive values.

Spark's `date_trunc`, `timestamp_diff` and `unix_seconds` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    floor,
    hour,
    lit,
    make_dt_interval,
    trunc,
    unix_date,
)

from liftwise.functions.numbers import as_column, clamp


def week_start(ts: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its calendar week."""
    return trunc(as_column(ts).cast("date"), "week")


def week_index(ts: Column | str) -> Column:
    """Return the week of a date or timestamp as an integer index that increments every Monday."""
    # The Unix epoch is a Thursday, three days after the start of its week.
    return floor((unix_date(as_column(ts).cast("date")) + 3) / 7).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    ts = as_column(ts)
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def week_number(cohort_week: Column | str, week: Column | str, max_week: int) -> Column:
    """Return the weeks from `cohort_week` to `week` (both Mondays), clamped to [0, `max_week`]."""
    return clamp(floor(days_between(cohort_week, week) / 7), 0, max_week)


def time_literal(ts: datetime | None) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal. `F.lit` would use the local zone."""
    return lit(ts.isoformat() if ts else None).cast("timestamp_ntz")


def time_bucket(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    # Counting from year 1 keeps the difference positive, so the cast rounds it down.
    return floor(
        (as_column(ts) - time_literal(datetime.min)).cast("long") / bucket_seconds
    )
