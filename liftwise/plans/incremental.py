"""Incremental tables that merge each new batch without reprocessing earlier ones.

Every batch has an ID. A merge commits the new table and that ID atomically, so a retried or
replayed batch is applied exactly once, and an interruption leaves the previous version readable.

A merge appends one row per user in the batch. Only recent batches are rewritten, by periodic
compaction. Each user's rows are merged on read.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from liftwise.functions.labels import is_event
from liftwise.functions.numbers import ratio, sum_or_zero
from liftwise.operators.activity import activity
from liftwise.operators.joins import merge_by_key, prefilter_by_keys
from liftwise.operators.retention import (
    cohort_sizes,
    build_member_week_flags,
    week_columns,
    build_week_bitmaps,
)
from liftwise.operators.shaping import union_all
from liftwise.sources.schemas import USERS
from liftwise.sources.scratch import cached
from liftwise.sources.versioned import Draft, VersionedFolder
from liftwise.vocabulary import (
    ACTIVITY_EVENTS,
    ADD_PAYMENT_METHOD,
    ONBOARDING,
    PURCHASE,
    SIGNUP,
    VISIT,
)

# Maps each first-occurrence timestamp column to its funnel event.
MILESTONES = {
    "first_visit": VISIT,
    "first_signup": SIGNUP,
    "first_onboarding": ONBOARDING,
    "first_payment_method": ADD_PAYMENT_METHOD,
    "first_purchase": PURCHASE,
}


class UserTable:
    """User table maintained from inserts, updates and deletes that may arrive out of order.

    A delete is stored as a tombstone, so an older update that arrives after it cannot restore
    the user.
    """

    _VERSION_COLUMNS = ("updated_at", "update_id")

    def __init__(self, folder: VersionedFolder):
        self.folder = folder

    def initialise(self, users: DataFrame) -> bool:
        """Write the initial snapshot, before any updates, as the first version."""
        snapshot = users.select(*USERS.names).withColumns(
            {
                "updated_at": lit(None).cast("timestamp_ntz"),
                "update_id": lit(None).cast("long"),
                "is_deleted": lit(False),
            }
        )
        return self.folder.apply_once(
            "initial", lambda draft: draft.replace("users", snapshot)
        )

    def merge(self, batch_id: str, updates: DataFrame) -> bool:
        """Apply a batch of updates and return whether the batch was new."""

        def apply_batch(draft: Draft) -> None:
            draft.append("changes", self._newest(updates))
            draft.compact("changes", self._newest)

        return self.folder.apply_once(batch_id, apply_batch)

    def read(self) -> DataFrame:
        """Return the current users, with a null `updated_at` for those never updated."""
        version = self.folder.current()
        snapshot = version.read("users")
        changes = version.read("changes", like=snapshot)
        merged = merge_by_key(snapshot, changes, "user_id", self._newest)
        return merged.filter(~col("is_deleted")).select(*USERS.names, "updated_at")

    @classmethod
    def _newest(cls, df: DataFrame) -> DataFrame:
        record = struct(*cls._VERSION_COLUMNS, "is_deleted", *USERS.names[1:])
        return (
            df.groupBy("user_id")
            .agg(F.max(record).alias("row"))
            .select("user_id", "row.*")
        )


class UserState:
    """Funnel milestones, last activity and payment totals per user, including unregistered users.

    Every aggregate is a min, max or sum, so late data and batch boundaries do not affect results.
    """

    def __init__(self, folder: VersionedFolder):
        self.folder = folder

    def merge(self, batch_id: str, events: DataFrame, payments: DataFrame) -> bool:
        """Merge a batch of events and payments and return whether the batch was new."""
        event_time = col("event_time")
        event_facts = events.select(
            "user_id",
            *(
                when(is_event(name), event_time).alias(column)
                for column, name in MILESTONES.items()
            ),
            when(is_event(*ACTIVITY_EVENTS), event_time).alias("last_active"),
        )
        payment_facts = payments.select(
            "user_id", lit(1).alias("payments"), col("amount").alias("revenue")
        )
        facts = union_all([event_facts, payment_facts]).filter(isnotnull("user_id"))

        def apply_batch(draft: Draft) -> None:
            draft.append("user_state", self._combine(facts))
            draft.compact("user_state", self._combine)

        return self.folder.apply_once(batch_id, apply_batch)

    def read(self) -> DataFrame:
        """Return one row per user seen so far."""
        user_state = self._combine(self.folder.current().read("user_state"))
        return user_state.withColumn("revenue", zeroifnull("revenue").cast("double"))

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(
            *(F.min(column).alias(column) for column in MILESTONES),
            F.max("last_active").alias("last_active"),
            sum_or_zero("payments").alias("payments"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        )


def _get_active_user_weeks(users: DataFrame, week_bitmaps: DataFrame) -> DataFrame:
    """Return one row per cohort member and `week_number` in which they were active."""
    exploded_flags = posexplode(array(*week_columns())).alias("number", "is_active")
    return (
        build_member_week_flags(users, week_bitmaps)
        .select("user_id", "cohort_week", exploded_flags)
        .filter("is_active")
        .select(
            "user_id", "cohort_week", col("number").cast("long").alias("week_number")
        )
    )


def merge_retention(users: DataFrame, events: DataFrame, draft: Draft) -> None:
    """Merge new events, however late they arrive, into the draft's `retention` table.

    The `retained` table tracks the (user, week number) pairs already counted, with at most one
    row per pair. Only new pairs are appended to it and added to the retention counts.
    """
    with cached(build_week_bitmaps(activity(events))) as week_bitmaps:
        retained = draft.read(
            "retained", like=_get_active_user_weeks(users, week_bitmaps)
        )
        batch_users, existing_pairs = prefilter_by_keys(
            week_bitmaps, "user_id", users, retained
        )
        batch_pairs = _get_active_user_weeks(batch_users, week_bitmaps)
        new_pairs = batch_pairs.join(
            existing_pairs, ["user_id", "week_number"], "left_anti"
        )
        appended = draft.append("retained", new_pairs).withColumn("added", lit(1))
    draft.compact("retained")
    previous_retention = draft.read(
        "retention", like=appended.withColumn("active_users", lit(0))
    )
    updated_retention = (
        union_all([previous_retention, appended])
        .groupBy("cohort_week", "week_number")
        .agg(
            sum_or_zero("active_users").alias("previous_active_users"),
            (sum_or_zero("active_users") + count("added")).alias("active_users"),
        )
        .join(cohort_sizes(users), "cohort_week")
        .withColumn("retention_rate", ratio("active_users", "cohort_size"))
    )
    draft.replace("retention", updated_retention)


class RetentionTable:
    """Weekly cohort retention, published after every run. Users must arrive before their events."""

    def __init__(self, folder: VersionedFolder):
        self.folder = folder

    def merge(self, batch_id: str, users: DataFrame, events: DataFrame) -> bool:
        """Merge a batch of events and return whether the batch was new."""
        return self.folder.apply_once(batch_id, partial(merge_retention, users, events))

    def read(self) -> DataFrame:
        """Return the retention table, including active user counts from before the last run."""
        return (
            self.folder.current()
            .read("retention")
            .orderBy("cohort_week", "week_number")
        )
