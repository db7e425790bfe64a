"""Sessions from the event stream."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct, when

from liftwise.functions.arrival import ALLOWED_LATENESS, is_on_time
from liftwise.functions.calendar import time_literal
from liftwise.operators.joins import (
    MAX_BROADCAST_KEYS,
    ROWS_PER_SALT,
    prefilter_by_keys,
)
from liftwise.operators.sessions import (
    SESSION_GAP,
    build_event_intervals,
    merge_intervals,
    with_event_counts,
)
from liftwise.operators.shaping import union_all
from liftwise.sources.scratch import cached
from liftwise.sources.versioned import Draft, Version
from liftwise.streaming.job import StreamInput, StreamJob

# Ids stay in `events` for this long. That covers every session that lasts under a day.
_LOOKBACK_WINDOW = ALLOWED_LATENESS + SESSION_GAP + timedelta(days=1)

_ID_COLUMNS = ("user_id", "event_time", "event_id")

# This watermark is the latest end of a span that had enough events to flood a slot.
_LARGE_INTERVALS = "large_spans"


def _compute_time_bounds(spans: DataFrame, *conditions: Column) -> Row:
    """For each condition, the first `start` and last `end` of its spans, all in one pass."""
    reaches = (
        struct(
            F.min(when(holds, col("session_start"))).alias("start"),
            F.max(when(holds, col("session_end"))).alias("end"),
        )
        for holds in conditions
    )
    return spans.agg(*reaches).first()


def _build_hot_bucket_filter(version: Version, start: datetime | None) -> Column:
    """Which events from `start` on may lie in a flooded slot. A plain false spares the scan."""
    until = version.watermark(_LARGE_INTERVALS)
    if start is None or until is None or until < start:
        return lit(False)
    return col("event_time") <= time_literal(until)


class UserSessions(StreamJob):
    """Cuts each user's timely events into sessions. Events must come in `received_at` order.

    A session stays in the table `open`, as just its span, while a timely event could still extend
    it or unite it with another. Then its events are counted, once, and it moves to `closed`. An
    account that never pauses thus costs one row per batch, not its whole history. The table
    `events` keeps everyone's recent ids. Older ones stay, in `long_running`, only for users whose
    session is still open. A batch that covers weeks, as in a backfill, stores only its last days.
    """

    @property
    def inputs(self) -> list[StreamInput]:
        return [StreamInput("events")]

    def merge(self, batch: DataFrame, draft: Draft) -> None:
        since = draft.watermark("events") or datetime.min
        newest = self.note_arrivals(draft, "events", batch)
        timely = batch.filter(is_on_time() & isnotnull("user_id"))
        unstored = self._store_recent(timely, draft, since, newest)
        arrived = build_event_intervals(timely)
        was_open = self._open_spans(draft, like=arrived)
        last_chance = col("session_end") + (SESSION_GAP + ALLOWED_LATENESS)
        is_over = last_chance < time_literal(draft.watermark("events"))
        is_large = col("deliveries") > ROWS_PER_SALT
        with cached(merge_intervals(arrived.unionByName(was_open))) as spans:
            still_open = draft.replace("open", spans.filter(~is_over))
            closing, staying, large = _compute_time_bounds(
                spans, is_over, ~is_over, is_large
            )
            if large.end:
                draft.advance_watermark(_LARGE_INTERVALS, large.end)
            draft.append(
                "closed",
                self._counted(spans.filter(is_over), closing, draft, *unstored),
            )
        self._forget(still_open, staying.start, draft, *unstored)

    def result(self) -> DataFrame:
        """All sessions, with those still open as they stand."""
        version = self.tables.current()
        still_open = self._open_spans(version)
        (reach,) = _compute_time_bounds(still_open, lit(True))
        return version.read("closed").unionByName(
            self._counted(still_open, reach, version)
        )

    @staticmethod
    def _open_spans(version: Version, like: DataFrame | None = None) -> DataFrame:
        spans = version.read("open", like=like)
        if "deliveries" in spans.columns:
            return spans
        # Spans that were stored without their size may have any, so they are taken for large.
        return spans.withColumn("deliveries", lit(ROWS_PER_SALT + 1))

    @staticmethod
    def _store_recent(
        timely: DataFrame, draft: Draft, since: datetime, newest: datetime
    ) -> list[DataFrame]:
        """Append to `events` the recent ids of a batch that arrived between the two times.

        Returns the ids left out, which only a batch of several days has.
        """
        watermark = draft.watermark("events") or since
        unstored = []
        if watermark - since > _LOOKBACK_WINDOW:
            is_recent = col("event_time") >= time_literal(watermark - _LOOKBACK_WINDOW)
            unstored.append(timely.filter(~is_recent).select(*_ID_COLUMNS))
            timely = timely.filter(is_recent)
        draft.append("events", timely.select(*_ID_COLUMNS), until=newest)
        return unstored

    @staticmethod
    def _forget(
        still_open: DataFrame,
        oldest: datetime | None,
        draft: Draft,
        *unstored: DataFrame
    ) -> None:
        for name in ("events", "long_running"):
            draft.expire(name, oldest or datetime.max)
        if oldest is None:
            return
        horizon = draft.watermark("events") - _LOOKBACK_WINDOW
        overdue = [
            ids
            for ids in (draft.expire("events", horizon), *unstored)
            if ids is not None
        ]
        if overdue and oldest < horizon:
            long_open = still_open.filter(col("session_start") < time_literal(horizon))
            if long_open.count() <= MAX_BROADCAST_KEYS:
                long_open = broadcast(long_open)
            needed = union_all(overdue).join(long_open, "user_id", "semi")
            draft.append("long_running", needed, until=horizon)

    @staticmethod
    def _counted(
        spans: DataFrame, reach: Row, version: Version, *unstored: DataFrame
    ) -> DataFrame:
        start, end = reach
        in_reach = col("event_time").between(time_literal(start), time_literal(end))
        recent = version.read("events", since=start)
        ids = union_all(
            [recent, version.read("long_running", like=recent, since=start), *unstored]
        )
        (events,) = prefilter_by_keys(spans, "user_id", ids.filter(in_reach))
        return with_event_counts(
            spans, events, may_be_hot=_build_hot_bucket_filter(version, start)
        )
