"""Hourly monitoring of a running experiment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from liftwise.functions.arrival import ALLOWED_LATENESS, is_on_time
from liftwise.functions.calendar import hour_start, time_literal
from liftwise.functions.labels import is_event
from liftwise.operators.joins import prefilter_by_keys, salted_join
from liftwise.sources.scratch import cached
from liftwise.sources.versioned import Draft
from liftwise.streaming.job import StreamInput, UserLookupJob
from liftwise.vocabulary import GROUP, STAGE_EVENTS

_GROUP_KEYS = ("hour_start", *GROUP, "event_name")

# How long after its start an hourly window can still receive on-time events.
_WINDOW_CLOSE_DELAY = ALLOWED_LATENESS + timedelta(hours=1)


class HourlyStageCounts(UserLookupJob):
    """Counts distinct funnel events per hour, group and stage.

    The watermark tracks arrival time rather than event time, so a device clock far in the future
    cannot make on-time rows look late. Rows that are not on time are quarantined in the `set_aside`
    table. The `counted` table holds deduplication state for the windows that are still open.
    """

    @property
    def inputs(self) -> list[StreamInput]:
        return [
            StreamInput("events", condition=is_event(*STAGE_EVENTS) | ~is_on_time())
        ]

    def merge(self, batch: DataFrame, draft: Draft) -> None:
        draft.append("set_aside", batch.filter(~is_on_time()))
        stage_events = batch.filter(is_event(*STAGE_EVENTS) & is_on_time())
        with cached(stage_events) as events:
            new_events = self._remember_new(events, draft)
        increments = new_events.select(
            *_GROUP_KEYS, lit(1).cast("long").alias("events")
        )
        counts = increments.unionByName(draft.read("counts", like=increments))
        draft.replace(
            "counts", counts.groupBy(*_GROUP_KEYS).agg(F.sum("events").alias("events"))
        )

    def result(self) -> DataFrame:
        return self.tables.current().read("counts")

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows that arrived too late, too early or without a timestamp."""
        return self.tables.current().read("set_aside")

    def _remember_new(self, events: DataFrame, draft: Draft) -> DataFrame:
        """Append the (group keys, event id) rows not yet in `counted`, and return them."""
        watermark = draft.watermark("events")
        first_open_hour = watermark - _WINDOW_CLOSE_DELAY if watermark else None
        latest_arrival = self.note_arrivals(draft, "events", events)
        (user_groups,) = prefilter_by_keys(
            events, "user_id", self.users.select("user_id", *GROUP)
        )
        keyed_events = (
            salted_join(events, user_groups, "user_id", "left")
            .withColumn("hour_start", hour_start("event_time"))
            .select(*_GROUP_KEYS, "event_id")
        )
        is_open = col("hour_start") >= time_literal(first_open_hour)
        counted = draft.read("counted", like=keyed_events).filter(is_open)
        new_events = draft.append(
            "counted", keyed_events.distinct().subtract(counted), until=latest_arrival
        )
        draft.expire("counted", first_open_hour)
        return new_events
