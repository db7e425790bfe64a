"""Lateness predicates that compare event time with arrival time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# An event that takes longer than this to arrive is late.
ALLOWED_LATENESS = timedelta(hours=72)


def is_late(max_delay: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether the arrival delay exceeds `max_delay`; false if either timestamp is null."""
    return coalesce(col("event_time") < col("received_at") - max_delay, lit(False))


def is_on_time(max_delay: timedelta = ALLOWED_LATENESS) -> Column:
    """Return whether the arrival delay is in [0, `max_delay`]; false if a timestamp is null."""
    received = col("received_at")
    return coalesce(
        col("event_time").between(received - max_delay, received), lit(False)
    )
