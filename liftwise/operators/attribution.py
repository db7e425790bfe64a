"""Attribution of ARPU uplift to its drivers, and CUPED variance reduction using prior spending."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    covar_samp,
    lit,
    regr_slope,
    sqrt,
    var_samp,
    when,
)

from liftwise.functions.numbers import ratio, relative_uplift, sum_or_zero
from liftwise.functions.significance import Z_95
from liftwise.operators.effects import metric_values
from liftwise.operators.experiment import SIDES, arm_counts, arm_means
from liftwise.operators.shaping import stack_records
from liftwise.vocabulary import ARMS, Arms

# The four ratios whose product is ARPU, as (numerator, denominator) pairs.
ARPU_DRIVERS = {
    "payer_rate": ("payers", "users"),
    "charges_per_payer": ("charges", "payers"),
    "mean_charge": ("charged", "charges"),
    "kept_share": ("kept", "charged"),
}


def _shapley_value(driver: str) -> Column:
    """Return a driver's marginal contribution to the ARPU change, averaged over all orderings."""
    others = [name for name in ARPU_DRIVERS if name != driver]
    weighted_terms = (
        math.prod(
            col(f"{'test' if name in coalition else 'control'}_{name}")
            for name in others
        )
        / (len(ARPU_DRIVERS) * math.comb(len(others), coalition_size))
        for coalition_size in range(len(ARPU_DRIVERS))
        for coalition in combinations(others, coalition_size)
    )
    return (col(f"test_{driver}") - col(f"control_{driver}")) * sum(weighted_terms)


def arpu_drivers(users: DataFrame, payments: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Decompose the ARPU difference into payer rate, charges per payer, mean charge and refunds.

    A charge is a payment with a positive amount. The four contributions sum to the difference, and
    are null if either arm has no charges.
    """
    amount = col("amount")
    payment_totals = payments.groupBy("user_id").agg(
        bool_or(amount > 0).cast("int").alias("payers"),
        count_if(amount > 0).alias("charges"),
        F.sum(when(amount > 0, amount)).alias("charged"),
        F.sum(amount).alias("kept"),
    )
    sum_exprs = [
        sum_or_zero(when(in_arm, col(name))).alias(f"{side}_{name}")
        for name in payment_totals.columns[1:]
        for side, in_arm in arms.sides()
    ]
    driver_ratios = [
        ratio(f"{side}_{numerator}", f"{side}_{denominator}").alias(f"{side}_{driver}")
        for driver, (numerator, denominator) in ARPU_DRIVERS.items()
        for side in SIDES
    ]
    records = (
        {
            "driver": lit(driver),
            "control": col(f"control_{driver}"),
            "test_value": col(f"test_{driver}"),
            "relative_uplift": relative_uplift(f"control_{driver}", f"test_{driver}"),
            "contribution": _shapley_value(driver),
        }
        for driver in ARPU_DRIVERS
    )
    per_arm = (
        arms.enrolled(users)
        .join(payment_totals, "user_id", "left")
        .agg(*arm_counts(arms), *sum_exprs)
    )
    return stack_records(per_arm.select(*driver_ratios), [], records)


def with_earlier_spending(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `earlier_spending`: the sum of the user's distinct orders before their signup date."""
    daily_spending = (
        orders.dropna(subset=["user_id", "order_date"])
        .select("order_id", "user_id", "order_date", "amount")
        .distinct()
        .groupBy("user_id", "order_date")
        .agg(F.sum("amount").alias("spent"))
    )
    pre_signup_amount = when(col("order_date") < col("signup_date"), col("spent"))
    return (
        users.join(daily_spending, "user_id", "left")
        .groupBy(*users.columns)
        .agg(sum_or_zero(pre_signup_amount).alias("earlier_spending"))
    )


def cuped_uplift(
    per_user: DataFrame,
    covariate: str = "earlier_spending",
    arms: Arms = ARMS,
    z: float = Z_95,
) -> DataFrame:
    """Estimate the treatment effect on each metric, with and without covariate adjustment.

    Uses CUPED (Deng et al., 2013). The covariate must be fixed before arm assignment.
    `theta` is the least-squares slope over both arms. The adjusted moments are derived from
    variances and covariances, so only one pass over the data is needed.
    """
    x = col(covariate)
    moments = {}
    for name, value in {"x": x, **metric_values()}.items():
        slope = when(F.min(x) < F.max(x), regr_slope(value, x))
        moments[f"{name}_theta"] = coalesce(slope, lit(0.0))
        for side, in_arm in arms.sides():
            arm_value = when(in_arm, value)
            moments[f"{side}_{name}"] = F.sum(arm_value)
            moments[f"{side}_{name}_variance"] = var_samp(arm_value)
            moments[f"{side}_{name}_covariance"] = covar_samp(arm_value, x)

    def mean_difference(name: str) -> Column:
        control, test = arm_means(name)
        return test - control

    def build_record(metric: str) -> dict[str, Column]:
        theta = col(f"{metric}_theta")
        variance = sum(arm_means(f"{metric}_variance"))
        covariance = sum(arm_means(f"{metric}_covariance"))
        x_variance = sum(arm_means("x_variance"))
        # Floating-point error can make the variance slightly negative for a perfect fit.
        adjusted_variance = F.abs(
            variance - 2 * theta * covariance + theta**2 * x_variance
        )
        adjusted_diff = mean_difference(metric) - theta * mean_difference("x")
        adjusted_se = sqrt(adjusted_variance)
        return {
            "metric": lit(metric),
            "theta": theta,
            "difference": mean_difference(metric),
            "std_error": sqrt(variance),
            "adjusted_difference": adjusted_diff,
            "adjusted_std_error": adjusted_se,
            "low": adjusted_diff - z * adjusted_se,
            "high": adjusted_diff + z * adjusted_se,
            "variance_reduction": 1 - ratio(adjusted_variance, variance),
        }

    agg_exprs = (moment.alias(name) for name, moment in moments.items())
    arm_stats = arms.enrolled(per_user).agg(*arm_counts(arms), *agg_exprs)
    return stack_records(arm_stats, [], map(build_record, metric_values()))
