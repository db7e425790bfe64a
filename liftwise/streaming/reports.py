"""Streaming jobs that incrementally update the experiment reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, lit

from liftwise.functions.labels import is_event
from liftwise.functions.numbers import sum_or_zero
from liftwise.operators.funnel import with_rates
from liftwise.operators.joins import prefilter_by_keys
from liftwise.operators.revenue import build_group_report
from liftwise.operators.shaping import union_all
from liftwise.plans.incremental import RetentionTable, merge_retention
from liftwise.sources.scratch import cached
from liftwise.sources.versioned import Draft
from liftwise.streaming.job import StreamInput, UserLookupJob
from liftwise.streaming.running import totals_before_and_after, track_totals
from liftwise.vocabulary import ACTIVITY_EVENTS, FUNNEL, GROUP, STAGE_EVENTS


def _update_group_totals(
    users: DataFrame, deltas: DataFrame, draft: Draft, table: str
) -> DataFrame:
    """Return the stored per-group totals plus the cached per-user deltas. Measures start at 0."""
    measures = [name for name in deltas.columns if name != "user_id"]
    user_groups = users.select("user_id", *GROUP)
    previous = (
        draft.read(table)
        if table in draft.tables
        else user_groups.withColumn("users", lit(1))
    )
    (changed_users,) = prefilter_by_keys(deltas, "user_id", user_groups)
    return (
        union_all([previous, changed_users.join(deltas, "user_id")])
        .groupBy(*GROUP)
        .agg(*(sum_or_zero(name).alias(name) for name in ("users", *measures)))
    )


class StreamingFunnel(UserLookupJob):
    """Funnel counts per group. A user is counted in a stage when they first reach it."""

    @property
    def inputs(self) -> list[StreamInput]:
        return [
            StreamInput("events", ["user_id", "event_name"], is_event(*STAGE_EVENTS))
        ]

    def transform(self, events: DataFrame) -> DataFrame:
        counts = {stage.column: is_event(stage.event).cast("int") for stage in FUNNEL}
        return track_totals(events, "user_id", counts)

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        entry_flags = {
            name: (col(f"{name}_before") == 0) & (col(f"{name}_after") > 0)
            for name in (stage.column for stage in FUNNEL)
        }
        stage_entries = (
            totals_before_and_after(batch_df, "user_id", list(entry_flags))
            .filter(greatest(*entry_flags.values()))
            .select(
                "user_id",
                *(flag.cast("int").alias(name) for name, flag in entry_flags.items()),
            )
        )
        with cached(stage_entries) as deltas:
            counts = _update_group_totals(self.users, deltas, draft, "funnel")
            draft.replace("funnel", with_rates(counts))

    def result(self) -> DataFrame:
        return self.tables.current().read("funnel").orderBy(*GROUP)


class StreamingGroupMetrics(UserLookupJob):
    """Buyers and revenue per group. A refund can turn a buyer back into a non-buyer."""

    @property
    def inputs(self) -> list[StreamInput]:
        return [StreamInput("payments", ["user_id", "amount"], isnotnull("amount"))]

    def transform(self, payments: DataFrame) -> DataFrame:
        return track_totals(payments, "user_id", {"paid": col("amount")})

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        before = col("paid_before")
        after = col("paid_after")
        user_deltas = totals_before_and_after(batch_df, "user_id", ["paid"]).select(
            "user_id",
            ((after > 0).cast("int") - (before > 0).cast("int")).alias("buyers"),
            (after - before).alias("revenue"),
        )
        with cached(user_deltas) as deltas:
            draft.replace(
                "totals", _update_group_totals(self.users, deltas, draft, "totals")
            )

    def result(self) -> DataFrame:
        totals = self.tables.current().read("totals").dropna(subset=list(GROUP))
        return build_group_report(totals).orderBy(*GROUP)


class StreamingRetention(UserLookupJob):
    """Weekly cohort retention. Events are counted regardless of how late they arrive."""

    @property
    def inputs(self) -> list[StreamInput]:
        columns = ["user_id", "event_time", "event_name"]
        return [StreamInput("events", columns, is_event(*ACTIVITY_EVENTS))]

    def merge(self, batch_df: DataFrame, draft: Draft) -> None:
        merge_retention(self.users, batch_df, draft)

    def result(self) -> DataFrame:
        return RetentionTable(self.tables).read().drop("previous_active_users")
