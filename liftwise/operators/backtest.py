"""Backtest of a rollout strategy that launches in the highest-revenue segments first."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when, zeroifnull

from liftwise.functions.numbers import ratio, sum_or_zero
from liftwise.operators.experiment import arm_means
from liftwise.operators.ordering import BAND, with_range_bands, with_running_aggregate
from liftwise.vocabulary import ARMS, SEGMENT_COLUMNS, Arms


def rollout_backtest(
    users: DataFrame,
    payments: DataFrame,
    cutoff_date: date,
    arms: Arms = ARMS,
    by: Sequence[str] = SEGMENT_COLUMNS,
) -> DataFrame:
    """Rank segments by revenue before `cutoff_date`, using signups from that date on as a holdout.

    `gain` is the incremental revenue if all of a segment's holdout users were in test rather than
    control. Rolling out through `position` reaches `user_share` of the holdout and earns
    `cumulative_gain`. The ranking helps where that exceeds `untargeted_gain`, the baseline for a
    random rollout of the same size. Users with a null signup date or segment are excluded.
    """
    pre_cutoff_amount = when(col("payment_date") < cutoff_date, col("amount"))
    payment_totals = payments.groupBy("user_id").agg(
        F.sum("amount").alias("paid"), F.sum(pre_cutoff_amount).alias("paid_early")
    )
    is_holdout = col("signup_date") >= cutoff_date
    agg_exprs = {"early_revenue": sum_or_zero(when(~is_holdout, col("paid_early")))}
    for side, in_arm in arms.sides():
        agg_exprs[f"{side}_users"] = count_if(is_holdout & in_arm)
        agg_exprs[f"{side}_revenue"] = sum_or_zero(
            when(is_holdout & in_arm, col("paid"))
        )
    control, test = arm_means("revenue")
    segments = (
        arms.enrolled(users)
        .dropna(subset=["signup_date", *by])
        .join(payment_totals, "user_id", "left")
        .groupBy(*by)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("later_users", col("control_users") + col("test_users"))
        .withColumn("gain", col("later_users") * (test - control))
    )
    order = [desc("early_revenue"), *by]
    increments = {
        "position": lit(1),
        "reached": col("later_users"),
        "won": zeroifnull("gain"),
    }
    ranked = with_running_aggregate(
        with_range_bands(segments, order),
        F.sum,
        increments,
        by=(),
        band=col(BAND),
        order=order,
    )
    user_share = ratio("reached", "reached_overall")
    return ranked.select(
        *by,
        "position",
        col("early_revenue").cast("double"),
        "later_users",
        "gain",
        user_share.alias("user_share"),
        col("won").alias("cumulative_gain"),
        (user_share * col("won_overall")).alias("untargeted_gain"),
    )
