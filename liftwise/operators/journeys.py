"""Funnel analyses based on the order and timing of each user's events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from liftwise.functions.calendar import seconds_between
from liftwise.functions.labels import is_event
from liftwise.functions.numbers import ratio
from liftwise.operators.ordering import exact_quantiles
from liftwise.operators.sequences import count_ordered_steps
from liftwise.operators.shaping import stack_records
from liftwise.vocabulary import GROUP, SIGNUP, STAGE_EVENTS


def first_event_times(events: DataFrame, event_names: Sequence[str]) -> DataFrame:
    """Return each user's earliest timestamp for `event_names[i]` in column `first_<i>`."""
    first_times = [
        F.min(when(is_event(name), col("event_time"))).alias(f"first_{position}")
        for position, name in enumerate(event_names)
    ]
    return events.filter(is_event(*event_names)).groupBy("user_id").agg(*first_times)


def ordered_funnel(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = GROUP,
    event_names: Sequence[str] = STAGE_EVENTS,
) -> DataFrame:
    """Compute a strict funnel, where each step must occur at or after the previous step.

    `step_rate` is relative to users at the previous step, `total_rate` to all users in the group.
    """
    steps_passed = coalesce("steps_passed", lit(0))
    step_counts = (
        users.join(count_ordered_steps(events, event_names), "user_id", "left")
        .groupBy(*by)
        .agg(
            *(
                count_if(steps_passed >= step).alias(f"step_{step}")
                for step in range(len(event_names) + 1)
            )
        )
    )
    return stack_records(
        step_counts,
        by,
        (
            {
                "step": lit(step).cast("long"),
                "stage": lit(name),
                "users": col(f"step_{step}"),
                "step_rate": ratio(f"step_{step}", f"step_{step - 1}"),
                "total_rate": ratio(f"step_{step}", "step_0"),
            }
            for step, name in enumerate(event_names, start=1)
        ),
    )


def paths(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = GROUP,
    event_names: Sequence[str] = STAGE_EVENTS,
) -> DataFrame:
    """Count users by the order they first reached each stage, e.g. `visit>purchase>signup`.

    Ties follow the order of `event_names`. Users with no timestamped stage event get path `none`.
    """
    stage_structs = [
        struct(
            col(f"first_{position}").alias("time"),
            lit(position).alias("position"),
            when(isnotnull(f"first_{position}"), name).alias("name"),
        )
        for position, name in enumerate(event_names)
    ]
    path = concat_ws(">", sort_array(array(*stage_structs))["name"])
    return (
        users.join(first_event_times(events, event_names), "user_id", "left")
        .groupBy(*by, path.alias("path"))
        .agg(count("*").alias("users"))
        .replace("", "none", subset=["path"])
        .withColumn(
            "share", ratio("users", F.sum("users").over(Window.partitionBy(*by)))
        )
    )


def step_duration_quantiles(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = GROUP,
    start_event: str = SIGNUP,
    target_events: Sequence[str] = STAGE_EVENTS[2:],
) -> DataFrame:
    """Compute the exact median and p90 duration in seconds from `start_event` to each target.

    Uses each event's first occurrence per user. Negative durations are excluded from that stage.
    """
    durations = stack_records(
        users.join(first_event_times(events, [start_event, *target_events]), "user_id"),
        by,
        (
            {
                "stage": lit(name),
                "seconds": seconds_between("first_0", f"first_{position}"),
            }
            for position, name in enumerate(target_events, start=1)
        ),
    ).filter(col("seconds") >= 0)
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    return exact_quantiles(
        durations, "seconds", percentiles, [*by, "stage"]
    ).withColumnRenamed("rows", "users")
