"""Unordered funnel: each stage is counted independently, regardless of event order or timing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count, count_if, lit, when

from liftwise.functions.labels import is_event, map_labels
from liftwise.functions.numbers import ratio, rounded_ratio
from liftwise.vocabulary import FUNNEL, GROUP, SEGMENT_COLUMNS, STAGE_EVENTS, Stage

RATE_DECIMALS = 4


def stage_bit(names: Sequence[str] = STAGE_EVENTS) -> Column:
    """Map an event named `names[i]` to the bit flag `1 << i`, and any other event to null."""
    return map_labels(
        "event_name", {name: 1 << position for position, name in enumerate(names)}
    )


def with_stage_mask(
    users: DataFrame, events: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Add `stage_mask`: the bitwise OR of a user's stage bits, or null with no stage events."""
    mask = bit_or(stage_bit(names)).alias("stage_mask")
    user_masks = events.filter(is_event(*names)).groupBy("user_id").agg(mask)
    return users.join(user_masks, "user_id", "left")


def reached(position: int) -> Column:
    """Check whether the bit at `position` is set in `stage_mask`."""
    return col("stage_mask").bitwiseAND(1 << position) != 0


def count_stages(
    users_with_mask: DataFrame,
    by: Sequence[str] = GROUP,
    stages: Sequence[Stage] = FUNNEL,
) -> DataFrame:
    """Compute each group's total users, users per stage and conversion rates from `stage_mask`."""
    counts = users_with_mask.groupBy(*by).agg(
        count("*").alias("users"),
        *(count_if(reached(i)).alias(stage.column) for i, stage in enumerate(stages)),
    )
    return with_rates(counts, stages)


def funnel(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = GROUP,
    stages: Sequence[Stage] = FUNNEL,
) -> DataFrame:
    """Compute the funnel per group, including users without events and groups with null keys."""
    users_with_mask = with_stage_mask(users, events, [stage.event for stage in stages])
    return count_stages(users_with_mask, by, stages).orderBy(*by)


def with_rates(counts: DataFrame, stages: Sequence[Stage] = FUNNEL) -> DataFrame:
    """Add conversion rates to funnel counts, relative to all users, not the previous stage."""
    return counts.withColumns(
        {
            stage.rate_column: rounded_ratio(stage.column, "users", RATE_DECIMALS)
            for stage in stages
            if stage.rate_column
        }
    )


def stages_long(
    funnel_table: DataFrame, by: Sequence[str] = GROUP, stages: Sequence[Stage] = FUNNEL
) -> DataFrame:
    """Unpivot a funnel to one row per group and stage, for use in bar charts."""
    stage_columns = [stage.column for stage in stages]
    return funnel_table.unpivot(list(by), stage_columns, "stage", "stage_users")


def segment_stages(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = GROUP + SEGMENT_COLUMNS,
    names: Sequence[str] = STAGE_EVENTS,
) -> DataFrame:
    """Count `users` per segment and `stage`, omitting zero counts."""
    stages = [Stage(name, name) for name in names]
    counts = count_stages(with_stage_mask(users, events, names), by, stages)
    return counts.unpivot(list(by), list(names), "stage", "users").filter(
        col("users") > 0
    )


def dropoff(
    users: DataFrame,
    events: DataFrame,
    by: Sequence[str] = SEGMENT_COLUMNS,
    names: Sequence[str] = STAGE_EVENTS,
) -> DataFrame:
    """Compute each group's user count and share by furthest stage reached, or `none`."""
    reached_stages_desc = [when(reached(i), name) for i, name in enumerate(names)][::-1]
    return (
        with_stage_mask(users, events, names)
        .groupBy(*by, coalesce(*reached_stages_desc, lit("none")).alias("last_stage"))
        .agg(count("*").alias("users"))
        .withColumn(
            "share", ratio("users", F.sum("users").over(Window.partitionBy(*by)))
        )
    )
