"""Event stream ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from liftwise.functions.arrival import is_late
from liftwise.sources.versioned import Draft
from liftwise.streaming.deliveries import deduplicate_events
from liftwise.streaming.job import StreamInput, StreamJob


class EventIngest(StreamJob):
    """Stores each event exactly once, regardless of late or duplicate deliveries.

    Deduplication keeps the earliest row from the first batch containing the event. This is its
    first delivery if batches arrive in `received_at` order.
    """

    @property
    def inputs(self) -> list[StreamInput]:
        return [StreamInput("events")]

    def merge(self, batch: DataFrame, draft: Draft) -> None:
        derived_columns = {"event_date": to_date("event_time"), "is_late": is_late()}
        draft.append(
            "events", deduplicate_events(batch, draft).withColumns(derived_columns)
        )

    def result(self) -> DataFrame:
        return self.tables.current().read("events")
