"""Skew-tolerant scans over each user's events in time order.

A window or collected list per user would send all events of a hot user to one task. Instead, events
are range partitioned by user and time, which splits a hot user across consecutive partitions. Each
task scans its partition in one vectorised pass, which no built-in operator can do without another
shuffle, and emits fixed-size summaries. Spark then merges the summaries for each user.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from liftwise.functions.labels import is_event, label_index

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_SORT_COLUMNS = ("user_id", "event_time", "step")
_USER, _TIME, _STEP = range(len(_SORT_COLUMNS))


def _build_timeline(events: DataFrame, event_names: Sequence[str]) -> DataFrame:
    """Sort events globally by `user_id`, `event_time` and `step`; `piece` is the partition ID."""
    return (
        events.filter(
            is_event(*event_names) & isnotnull("user_id") & isnotnull("event_time")
        )
        .select(
            "user_id",
            "event_time",
            label_index("event_name", event_names).alias("step"),
            # Acts as a salt, so range partitioning can split even a large run of identical rows.
            spark_partition_id().alias("origin"),
        )
        .repartitionByRange(*_SORT_COLUMNS, "origin")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .select(*_SORT_COLUMNS, spark_partition_id().alias("piece"))
    )


def _find_user_offsets(user_ids: np.ndarray) -> np.ndarray:
    """Return the offset of each user's first row in a sorted array of user IDs."""
    return np.flatnonzero(np.r_[True, user_ids[1:] != user_ids[:-1]])


def _build_transition_tables(
    steps: np.ndarray, start_offsets: np.ndarray, step_count: int
) -> np.ndarray:
    """Build a state transition table for each user.

    Entry [u, s] is the number of steps completed after user u's rows, given s completed before.
    """
    end_offsets = np.r_[start_offsets[1:], len(steps)]
    step_offsets = [
        np.r_[np.flatnonzero(steps == step), len(steps)] for step in range(step_count)
    ]
    tables = np.tile(np.arange(step_count + 1, dtype=np.int32), (len(start_offsets), 1))
    for initial_state in range(step_count):
        cursor = start_offsets
        for step in range(initial_state, step_count):
            cursor = step_offsets[step][np.searchsorted(step_offsets[step], cursor)]
            tables[:, initial_state] += cursor < end_offsets
    return tables


def _summarise_progress(step_count: int, batches: Batches) -> Batches:
    def build_batch(
        user_ids: np.ndarray, piece: int, tables: np.ndarray
    ) -> pa.RecordBatch:
        offsets = np.arange(len(user_ids) + 1, dtype=np.int32) * (step_count + 1)
        return pa.record_batch(
            {
                "user_id": user_ids,
                "piece": np.full(len(user_ids), piece, dtype=np.int32),
                "progress": pa.ListArray.from_arrays(offsets, tables.ravel()),
            }
        )

    # Buffer the last user of each batch, since their rows may continue in the next batch.
    pending = None
    for batch in batches:
        piece = batch["piece"][0].as_py()
        start_offsets = _find_user_offsets(batch["user_id"].to_numpy())
        user_ids = batch["user_id"].to_numpy()[start_offsets]
        tables = _build_transition_tables(
            batch["step"].to_numpy(), start_offsets, step_count
        )
        if pending is not None and pending[0][0] == user_ids[0]:
            tables[0] = tables[0][pending[2][0]]
        elif pending is not None:
            yield build_batch(*pending)
        pending = (user_ids[-1:], piece, tables[-1:])
        yield build_batch(user_ids[:-1], piece, tables[:-1])
    if pending is not None:
        yield build_batch(*pending)


def count_ordered_steps(events: DataFrame, event_names: Sequence[str]) -> DataFrame:
    """Return `steps_passed` per user: the length of the prefix of `event_names` completed in order.

    Events with equal timestamps count as in order. Events with a null timestamp are ignored.
    """
    summaries = _build_timeline(events, event_names).mapInArrow(
        partial(_summarise_progress, len(event_names)),
        "user_id long, piece int, progress array<int>",
    )
    ordered_tables = sort_array(collect_list(struct("piece", "progress")))["progress"]
    steps_passed = aggregate(ordered_tables, lit(0), lambda state, table: table[state])
    return summaries.groupBy("user_id").agg(steps_passed.alias("steps_passed"))


def _filter_journey_rows(rows: np.ndarray, goal_step: int) -> np.ndarray:
    """Drop duplicate rows and any rows after a user's first goal event."""
    rows = rows[np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)]]
    is_goal = rows[:, _STEP] == goal_step
    prior_goals = np.cumsum(is_goal) - is_goal
    start_offsets = _find_user_offsets(rows[:, _USER])
    goals_at_user_start = np.repeat(
        prior_goals[start_offsets], np.diff(np.r_[start_offsets, len(rows)])
    )
    return rows[prior_goals == goals_at_user_start]


class _TransitionCounter:
    """Counts transitions in one partition, whose first and last users may span adjacent partitions.

    The first user's transitions are counted separately, since they must be discarded if that user
    reached the goal in an earlier partition. The first user's incoming transition and both users'
    outgoing transitions are resolved later, in `count_transitions`.
    """

    def __init__(self, step_count: int, piece: int, first_row: np.ndarray):
        self.goal = step_count - 1
        self.outside = step_count
        self.piece = piece
        self.first_row = self.first_users_end = self.last_row = first_row
        shape = (2, step_count + 1, step_count + 1)
        self.first_users_moves, self.other_moves = np.zeros(shape, dtype=np.int64)

    def add(self, rows: np.ndarray) -> None:
        rows = _filter_journey_rows(np.vstack([self.last_row, rows]), self.goal)
        self.last_row = rows[-1]
        is_first_user = rows[:, _USER] == self.first_row[_USER]
        if is_first_user.any():
            self.first_users_end = rows[is_first_user][-1]

        step = rows[:-1, _STEP]
        next_step = rows[1:, _STEP]
        is_same_user = rows[:-1, _USER] == rows[1:, _USER]
        target = np.where(is_same_user, next_step, self.outside)
        within_first_user = is_first_user[1:]
        from_other_user = ~is_first_user[:-1]
        np.add.at(
            self.first_users_moves,
            (step[within_first_user], target[within_first_user]),
            1,
        )
        np.add.at(self.other_moves, (step[from_other_user], target[from_other_user]), 1)
        np.add.at(self.other_moves, (self.outside, next_step[~is_same_user]), 1)

    def summaries(self) -> Iterator[dict]:
        """Yield a summary for the first user and, if different, one for the last user.

        The last user's summary includes the transitions of every user except the first.
        """
        yield self._summary(
            self.first_row, self.first_users_end, self.first_users_moves
        )
        if self.last_row[_USER] != self.first_row[_USER]:
            yield self._summary(None, self.last_row, self.other_moves)

    def _summary(
        self, entry_row: np.ndarray | None, end_row: np.ndarray, counts: np.ndarray
    ) -> dict:
        return {
            "user_id": end_row[_USER],
            "piece": self.piece,
            "entry": (
                None
                if entry_row is None
                else {"step": entry_row[_STEP], "time": entry_row[_TIME]}
            ),
            "end": {"step": end_row[_STEP], "time": end_row[_TIME]},
            "moves": counts.ravel(),
        }


def _summarise_transitions(step_count: int, batches: Batches) -> Batches:
    counter = None
    for batch in batches:
        rows = np.column_stack([batch[name].cast(pa.int64()) for name in _SORT_COLUMNS])
        counter = counter or _TransitionCounter(
            step_count, batch["piece"][0].as_py(), rows[0]
        )
        counter.add(rows)
    if counter:
        yield pa.RecordBatch.from_pylist(list(counter.summaries()))


def count_transitions(events: DataFrame, event_names: Sequence[str]) -> DataFrame:
    """Count journey transitions from `source` to `target`, both indices into `event_names`.

    A journey is a user's distinct timestamped events in time order, up to the first occurrence of
    the goal, `event_names[-1]`. Ties follow the order of `event_names`. Index `len(event_names)` is
    a sentinel: every journey starts with a transition from it and ends with a transition to it.
    """
    sentinel = len(event_names)
    state_count = len(event_names) + 1
    # `entry` and `end` are a user's first and last journey events within a partition.
    event_schema = "struct<step: long, time: long>"
    summaries = _build_timeline(events, event_names).mapInArrow(
        partial(_summarise_transitions, len(event_names)),
        f"user_id long, piece long, entry {event_schema}, end {event_schema}, moves array<long>",
    )
    user_window = Window.partitionBy("user_id").orderBy("piece")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    entry = col("entry")
    end = col("end")
    previous_end = col("before")
    linked_summaries = (
        summaries.withColumn(
            "is_void", count_if(end["step"] == sentinel - 1).over(preceding_window) > 0
        )
        .filter(~col("is_void"))
        .withColumns(
            {"before": lag(end).over(user_window), "after": lead(end).over(user_window)}
        )
    )
    # Add the transitions at partition boundaries, ignoring rows duplicated across a boundary.
    previous_step = coalesce(previous_end["step"], lit(sentinel))
    boundary_indices = [
        when(
            ~entry.eqNullSafe(previous_end), previous_step * state_count + entry["step"]
        ),
        when(isnull("after"), end["step"] * state_count + sentinel),
    ]
    boundary_count = sum(
        col("move").eqNullSafe(index).cast("long") for index in boundary_indices
    )
    return (
        linked_summaries.select("*", posexplode("moves").alias("move", "inside"))
        .groupBy(
            floor(col("move") / state_count).alias("source"),
            (col("move") % state_count).alias("target"),
        )
        .agg(F.sum(col("inside") + boundary_count).alias("moves"))
        .filter(col("moves") > 0)
    )
