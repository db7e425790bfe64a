"""Approximate metrics from mergeable, bounded-size sketches, for exploring very large event logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    trunc,
)

from liftwise.functions.calendar import week_start
from liftwise.operators.activity import activity
from liftwise.operators.shaping import stack_records
from liftwise.sources.scratch import materialize
from liftwise.vocabulary import ACTIVITY_EVENTS, GROUP

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch of this size has a count error below 1/4,000 of the total row count.
_TRACKED_KEYS = 10_000
_REPORTED_KEYS = 2_000

# Merge fan-in: the number of per-task sketches (about 200 KB each) that one task merges.
SKETCHES_PER_MERGE = 500

# A quantile's rank error is at most 1/2,000 of the row count.
_QUANTILE_ACCURACY = 2_000


def build_daily_user_sketches(
    events: DataFrame, names: Sequence[str] = ACTIVITY_EVENTS
) -> DataFrame:
    """Build one HyperLogLog `sketch` of active users per `day`."""
    day = to_date("event_time").alias("day")
    sketch = hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch")
    return activity(events, names).groupBy(day).agg(sketch)


def estimate_active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and all-time active users from daily sketches.

    A day may have multiple sketches, such as one from each load that contained events for it.
    """
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": trunc("day", "month"),
        "all": lit(None).cast("date"),
    }
    periods = (
        {"period": lit(name), "period_start": start}
        for name, start in period_starts.items()
    )
    return (
        stack_records(sketches, ["sketch"], periods)
        .groupBy("period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users"))
    )


def find_frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the 2,000 most frequent non-null keys with `approx_rows` and the overall `total_rows`.

    Only one sketch per task is shuffled. A two-level merge avoids sending them all to one task.
    """
    sketch_size = lit(_TRACKED_KEYS)
    sketch = col("sketch")
    top_keys = call_function("approx_top_k_estimate", sketch, lit(_REPORTED_KEYS))
    return (
        df.filter(isnotnull(key))
        .select(
            key, (spark_partition_id() / SKETCHES_PER_MERGE).cast("int").alias("merge")
        )
        .groupBy("merge")
        .agg(
            call_function("approx_top_k_accumulate", col(key), sketch_size).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Without a grouping key, empty partitions would emit an empty sketch, on which Spark fails.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", sketch, sketch_size).alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(inline(top_keys).alias(key, "approx_rows"), "total_rows")
    )


def heavy_users(
    users: DataFrame,
    events: DataFrame,
    min_share: float = 0.001,
    by: Sequence[str] = GROUP,
) -> DataFrame:
    """Return the heavy hitters: users with more than `min_share` of all events.

    Counts are approximate, but users with less than half of `min_share` are never returned.
    """
    if min_share < 2 / _REPORTED_KEYS:
        raise ValueError(f"the sketch cannot resolve shares below {2 / _REPORTED_KEYS}")
    is_heavy = col("approx_rows") > col("total_rows") * (0.75 * min_share)
    # Materialize, because re-merging the sketches could change the result for borderline users.
    heavy_hitters = materialize(
        find_frequent_keys(events, "user_id").filter(is_heavy), "heavy-users"
    )
    # Both broadcasts are bounded by the reported keys, so `users` is scanned without a shuffle.
    user_groups = users.join(broadcast(heavy_hitters), "user_id", "left_semi").select(
        "user_id", *by
    )
    return heavy_hitters.join(broadcast(user_groups), "user_id", "left").select(
        "user_id", *by, "approx_rows"
    )


def estimate_revenue_quantiles(
    per_user: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    by: Sequence[str] = GROUP,
) -> DataFrame:
    """Estimate revenue percentiles among the buyers in each non-null group."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("revenue").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    group_quantiles = (
        per_user.filter("is_buyer")
        .dropna(subset=list(by))
        .groupBy(*by)
        .agg(count("*").alias("buyers"), quantiles.alias("quantiles"))
    )
    return stack_records(
        group_quantiles,
        by,
        (
            {
                "percent": lit(percentile).cast("long"),
                "buyers": col("buyers"),
                "revenue": col("quantiles")[index],
            }
            for index, percentile in enumerate(percentiles)
        ),
    )
