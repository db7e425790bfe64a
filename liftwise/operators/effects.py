"""Treatment effect estimation: confidence intervals, robust estimators and effects over time."""

import operator
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    exp,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
    zeroifnull,
)

from liftwise.functions.calendar import week_start
from liftwise.functions.numbers import ratio, relative_uplift, sum_or_zero
from liftwise.functions.significance import Z_95
from liftwise.operators.experiment import (
    ARPU,
    CONVERSION,
    SIDES,
    arm_counts,
    arm_means,
    revenue_histogram,
    proportion_p_value,
)
from liftwise.operators.ordering import value_band, with_running_aggregate
from liftwise.operators.shaping import stack_records, union_all
from liftwise.vocabulary import ARMS, SEGMENT_COLUMNS, Arms


def metric_values() -> dict[str, Column]:
    """Map each metric to the per-user expression that it averages."""
    return {CONVERSION: col("is_buyer").cast("int"), ARPU: col("revenue")}


def arm_moments(
    per_user: DataFrame, arms: Arms = ARMS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and metric with each arm's user count, mean and sample variance."""
    agg_exprs = [
        expr
        for metric, value in metric_values().items()
        for side, in_arm in arms.sides()
        for expr in (
            sum_or_zero(when(in_arm & (value != 0), value)).alias(f"{side}_{metric}"),
            var_samp(when(in_arm, value)).alias(f"{side}_{metric}_variance"),
        )
    ]
    return stack_records(
        arms.enrolled(per_user).groupBy(*by).agg(*arm_counts(arms), *agg_exprs),
        [*by, "control_users", "test_users"],
        (
            {
                "metric": lit(metric),
                **{
                    f"{side}_mean": mean for side, mean in zip(SIDES, arm_means(metric))
                },
                **{
                    f"{side}_variance": col(f"{side}_{metric}_variance")
                    for side in SIDES
                },
            }
            for metric in metric_values()
        ),
    )


def _variance_of_mean(side: str) -> Column:
    return ratio(f"{side}_variance", f"{side}_users")


def relative_uplifts(
    per_user: DataFrame, arms: Arms = ARMS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric's mean per arm and relative uplift, without the cost of a rank test."""
    return arm_moments(per_user, arms, by).select(
        *by,
        "metric",
        col("control_mean").alias("control"),
        col("test_mean").alias("test_value"),
        relative_uplift("control_mean", "test_mean").alias("relative_uplift"),
    )


def power_analysis(
    per_user: DataFrame,
    arms: Arms = ARMS,
    target_uplift: float = 0.05,
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the minimum detectable effect (MDE) and required sample size for each metric.

    `detectable_difference` and `detectable_uplift` are the MDE of a two-sided test of means at the
    given `power`. `users_per_arm` is the sample size to detect `target_uplift` at the same power.
    """
    z_multiplier = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    mde = z_multiplier * sqrt(sum(map(_variance_of_mean, SIDES)))
    variance = col("control_variance") + col("test_variance")
    sample_size = ratio(
        z_multiplier**2 * variance, (col("control_mean") * target_uplift) ** 2
    )
    return arm_moments(per_user, arms).select(
        "metric",
        mde.alias("detectable_difference"),
        ratio(mde, F.abs("control_mean")).alias("detectable_uplift"),
        ceil(sample_size).alias("users_per_arm"),
    )


def confidence_intervals(
    per_user: DataFrame, arms: Arms = ARMS, z: float = Z_95
) -> DataFrame:
    """Compute normal confidence intervals for the absolute and relative (delta method) effects."""
    control = col("control_mean")
    test = col("test_mean")
    control_var, test_var = map(_variance_of_mean, SIDES)
    difference = test - control
    std_error = sqrt(control_var + test_var)
    uplift = relative_uplift(control, test)
    uplift_std_error = ratio(
        sqrt(test_var + control_var * (uplift + 1) ** 2), F.abs(control)
    )
    return arm_moments(per_user, arms).select(
        "metric",
        difference.alias("difference"),
        std_error.alias("std_error"),
        (difference - z * std_error).alias("difference_low"),
        (difference + z * std_error).alias("difference_high"),
        uplift.alias("relative_uplift"),
        (uplift - z * uplift_std_error).alias("uplift_low"),
        (uplift + z * uplift_std_error).alias("uplift_high"),
    )


def stratified_uplift(
    per_user: DataFrame, arms: Arms = ARMS, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Estimate the effect post-stratified by segment and signup week, weighted by user count.

    This removes chance imbalance between the arms. A stratum needs at least two users per arm.
    """
    with_week = per_user.withColumn("signup_week", week_start("signup_date"))
    strata = arm_moments(with_week, arms, [*by, "signup_week"]).filter(
        least("control_users", "test_users") >= 2
    )
    stratum_size = col("control_users") + col("test_users")
    terms = {
        "strata": lit(1),
        "users": stratum_size,
        "effect": stratum_size * (col("test_mean") - col("control_mean")),
        "noise": stratum_size**2 * sum(map(_variance_of_mean, SIDES)),
    }
    pooled = strata.agg(
        *(
            sum_or_zero(when(col("metric") == metric, term)).alias(f"{metric}_{name}")
            for metric in metric_values()
            for name, term in terms.items()
        )
    )
    return stack_records(
        pooled,
        [],
        (
            {
                "metric": lit(metric),
                "strata": col(f"{metric}_strata"),
                "users": col(f"{metric}_users"),
                "difference": ratio(f"{metric}_effect", f"{metric}_users"),
                "std_error": ratio(sqrt(f"{metric}_noise"), f"{metric}_users"),
            }
            for metric in metric_values()
        ),
    )


def winsorized_arpu(
    per_user: DataFrame, arms: Arms = ARMS, percentile: int = 99
) -> DataFrame:
    """Compute ARPU per arm, capping revenue at an exact percentile of buyers across both arms."""
    revenue = col("revenue")
    buyers = when(revenue > 0, col("control_users") + col("test_users")).otherwise(0)
    ranked = with_running_aggregate(
        revenue_histogram(per_user, arms),
        F.sum,
        {"up_to": buyers},
        by=(),
        band=value_band(revenue),
        order=["revenue"],
    )
    scaled_cap_rank = col("up_to_overall") * percentile
    cap = F.min(when((revenue > 0) & (col("up_to") * 100 >= scaled_cap_rank), revenue))
    above_cap = (revenue > 0) & ((col("up_to") - buyers) * 100 >= scaled_cap_rank)

    def build_arm_row(side: str, label: str) -> Column:
        users = col(f"{side}_users")
        capped_users = sum_or_zero(when(above_cap, users))
        capped_revenue = sum_or_zero(when(~above_cap, revenue * users)) + zeroifnull(
            cap * capped_users
        )
        return struct(
            lit(label).alias(arms.column),
            F.sum(users).alias("users"),
            cap.cast("double").alias("cap"),
            capped_users.alias("capped_users"),
            ratio(F.sum(revenue * users), F.sum(users)).alias("arpu"),
            ratio(capped_revenue, F.sum(users)).alias("capped_arpu"),
        )

    arm_rows = array(
        *(build_arm_row(side, label) for side, label in arms.labels.items())
    )
    return (
        ranked.agg(arm_rows.alias("arms"))
        .select(inline("arms"))
        .filter(col("users") > 0)
    )


def effect_over_time(
    users: DataFrame, payments: DataFrame, arms: Arms = ARMS
) -> DataFrame:
    """Compute cumulative results as of the end of each day with a signup or a payment.

    Per-user deltas are aggregated by day and then accumulated into running totals. Both windows
    run over one row per calendar day.
    """
    enrolled = arms.enrolled(users).filter(isnotnull("signup_date"))
    daily_payments = (
        payments.dropna(subset=["user_id", "payment_date"])
        .groupBy("user_id", "payment_date")
        .agg(sum_or_zero("amount").alias("amount"))
    )
    balance = F.sum("amount").over(
        Window.partitionBy("user_id").orderBy("payment_date")
    )
    buyer_delta = (balance > 0).cast("int") - (balance - col("amount") > 0).cast("int")
    enrolled_payments = enrolled.join(
        daily_payments.withColumn("buyers", buyer_delta), "user_id"
    )
    # Pre-signup payments are attributed to the signup date, but the payment date still gets a row.
    payment_deltas = stack_records(
        enrolled_payments,
        [arms.column],
        [
            {
                "as_of_date": greatest("payment_date", "signup_date"),
                "buyers": col("buyers"),
                "revenue": col("amount"),
            },
            {
                "as_of_date": col("payment_date"),
                "buyers": lit(None),
                "revenue": lit(None),
            },
        ],
    )
    signups = enrolled.select(
        arms.column, col("signup_date").alias("as_of_date"), lit(1).alias("users")
    )
    daily_deltas = {
        f"{side}_{name}": sum_or_zero(when(in_arm, col(name)))
        for name in ("users", "buyers", "revenue")
        for side, in_arm in arms.sides()
    }
    window = Window.orderBy("as_of_date")
    control_arpu, test_arpu = arm_means("revenue")
    return (
        union_all([signups, payment_deltas])
        .groupBy("as_of_date")
        .agg(
            *(
                F.sum(delta).over(window).alias(name)
                for name, delta in daily_deltas.items()
            )
        )
        .withColumns(
            {
                "control_arpu": control_arpu,
                "test_arpu": test_arpu,
                "conversion_uplift": relative_uplift(*arm_means("buyers")),
                "arpu_uplift": relative_uplift(control_arpu, test_arpu),
                "p_value": proportion_p_value("buyers"),
            }
        )
        .drop("control_revenue", "test_revenue")
    )


def sequential_test(
    daily: DataFrame,
    expected_effect: float = 0.02,
    min_users: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute an always-valid p-value for conversion from the output of `effect_over_time`.

    Stopping as soon as a fixed-horizon p-value drops below 0.05 inflates the false positive rate
    well above 5%. This uses the mixture sequential probability ratio test (mSPRT; Johari et al.,
    2017), which is most sensitive to conversion differences of about `expected_effect`.

    It relies on a normal approximation with pooled variance, so a day contributes no evidence until
    each arm has `min_users` buyers and `min_users` non-buyers. `by` identifies each experiment.
    """
    control, test = arm_means("buyers")
    users, buyers = (
        [col(f"{side}_{name}") for side in SIDES] for name in ("users", "buyers")
    )
    pooled_rate = ratio(sum(buyers), sum(users))
    null_var = sum(
        ratio(pooled_rate * (1 - pooled_rate), arm_size) for arm_size in users
    )
    mixture_var = null_var + expected_effect**2
    exponent = ratio(
        (expected_effect * (test - control)) ** 2, 2 * null_var * mixture_var
    )
    has_min_users = least(*buyers, *map(operator.sub, users, buyers)) >= min_users
    likelihood_ratio = when(
        has_min_users, sqrt(ratio(mixture_var, null_var)) * exp(-exponent)
    )
    window = Window.partitionBy(*by).orderBy("as_of_date")
    return daily.select(
        *by,
        "as_of_date",
        (test - control).alias("difference"),
        F.min(least(likelihood_ratio, lit(1.0))).over(window).alias("anytime_p_value"),
    )
