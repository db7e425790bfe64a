"""A/B significance tests: chi-square for conversion and Mann-Whitney U for revenue.

The unit of analysis is the user, including non-paying users. `per_user` is the output of
`liftwise.operators.revenue.user_revenue`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sqrt, try_divide, when

from liftwise.functions.numbers import ratio, relative_uplift, sum_or_zero
from liftwise.functions.significance import (
    chi_square_p_value,
    two_sided_p_value,
    yates_chi_square,
)
from liftwise.operators.joins import salted_join
from liftwise.operators.ordering import (
    BAND,
    cumulative_value_counts,
    value_band,
    with_range_bands,
    with_running_aggregate,
)
from liftwise.operators.shaping import stack_records
from liftwise.sources.scratch import materialize
from liftwise.vocabulary import ARMS, SEGMENT_COLUMNS, Arms

CONVERSION = "purchase_conversion"
ARPU = "arpu"

SIDES = ("control", "test")


def arm_counts(arms: Arms, **flags: Column) -> list[Column]:
    """Build count expressions for `control_users`, `test_users` and each flag per arm."""
    return [
        count_if(in_arm & flag).alias(f"{side}_{name}")
        for name, flag in {"users": lit(True), **flags}.items()
        for side, in_arm in arms.sides()
    ]


def arm_means(name: str) -> tuple[Column, Column]:
    """Return `control_<name>` and `test_<name>`, each divided by its arm's user count."""
    return ratio(f"control_{name}", "control_users"), ratio(
        f"test_{name}", "test_users"
    )


def _chi_square(name: str) -> Column:
    return yates_chi_square(
        f"control_{name}", "control_users", f"test_{name}", "test_users"
    )


def proportion_p_value(name: str) -> Column:
    """Return the p-value for equal proportions across arms of a flag counted by `arm_counts`."""
    return chi_square_p_value(_chi_square(name))


def revenue_histogram(
    per_user: DataFrame, arms: Arms = ARMS, by: Sequence[str] = ()
) -> DataFrame:
    """Count each arm's users per revenue value. Partial aggregation avoids shuffle skew at 0."""
    return arms.enrolled(per_user).groupBy(*by, "revenue").agg(*arm_counts(arms))


def contingency_table(per_user: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Return one row per arm with counts of `buyers` and non-buyers (`others`)."""
    counts = arms.enrolled(per_user).agg(*arm_counts(arms, buyers=col("is_buyer")))
    rows = (
        {
            arms.column: lit(label),
            "buyers": col(f"{side}_buyers"),
            "others": col(f"{side}_users") - col(f"{side}_buyers"),
        }
        for side, label in arms.labels.items()
    )
    return stack_records(counts, [], rows)


def chi_square_test(per_user: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Return one row: buyers and non-buyers per arm, Yates-corrected chi-square and p-value."""
    cells = [
        column
        for side in SIDES
        for column in (
            col(f"{side}_buyers"),
            (col(f"{side}_users") - col(f"{side}_buyers")).alias(f"{side}_others"),
        )
    ]
    return (
        arms.enrolled(per_user)
        .agg(*arm_counts(arms, buyers=col("is_buyer")))
        .select(*cells, _chi_square("buyers").alias("chi2"))
        .withColumn("p_value", chi_square_p_value("chi2"))
    )


def _arm_statistics(per_user: DataFrame, arms: Arms, by: Sequence[str]) -> DataFrame:
    """Compute each arm's users, buyers and revenue, and the Mann-Whitney U and z, per group.

    U counts the pairs in which the control user paid more, plus half the ties. Pairs within a
    revenue band are counted in its window partition. Cross-band pairs are derived from band totals.
    """
    control = col("control_users")
    test = col("test_users")
    revenue = col("revenue")
    tie_count = (control + test).cast("double")
    cumulative_test = F.sum(test).over(Window.partitionBy(*by, BAND).orderBy("revenue"))
    terms = {
        "control_users": control,
        "test_users": test,
        "control_buyers": when(revenue > 0, control),
        "test_buyers": when(revenue > 0, test),
        "control_revenue": revenue * control,
        "test_revenue": revenue * test,
        "values": lit(1),
        "tie_term": F.pow(tie_count, 3) - tie_count,
        "u_statistic": control * (cumulative_test - test / 2),
    }
    sum_exprs = [sum_or_zero(name).alias(name) for name in terms]
    test_in_lower_bands = F.sum(test).over(Window.partitionBy(*by).orderBy(BAND)) - test
    totals = (
        revenue_histogram(per_user, arms, by)
        .withColumn(BAND, value_band(revenue))
        .withColumns(terms)
        .groupBy(*by, BAND)
        .agg(*sum_exprs)
        .withColumn(
            "u_statistic",
            col("u_statistic") + control.cast("double") * test_in_lower_bands,
        )
        .groupBy(*by)
        .agg(*sum_exprs)
    )
    n_pairs = control.cast("double") * test
    n_users = (control + test).cast("double")
    variance = (
        n_pairs / 12 * (n_users + 1 - try_divide("tie_term", n_users * (n_users - 1)))
    )
    z = try_divide(F.abs(col("u_statistic") - n_pairs / 2) - 0.5, sqrt(variance))
    return totals.withColumn("z", when(col("values") > 1, z))


def mann_whitney_test(per_user: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Run a two-sided Mann-Whitney U test on revenue, with tie and continuity corrections.

    Returns one row. The normal approximation is used regardless of sample size. `z` and `p_value`
    are null if an arm is empty or all revenues are equal.
    """
    return _arm_statistics(per_user, arms, ()).select(
        "control_users",
        "test_users",
        "u_statistic",
        "z",
        two_sided_p_value("z").alias("p_value"),
    )


def _run_significance_tests(
    per_user: DataFrame, arms: Arms, by: Sequence[str]
) -> DataFrame:
    def build_result(
        metric: str, total_name: str, z: Column, test_name: str
    ) -> dict[str, Column]:
        control, test = arm_means(total_name)
        return {
            "metric": lit(metric),
            "users": col("control_users") + col("test_users"),
            "control": control,
            "test_value": test,
            "z": z,
            "statistical_test": lit(test_name),
        }

    results = [
        build_result(CONVERSION, "buyers", sqrt(_chi_square("buyers")), "chi_square"),
        build_result(ARPU, "revenue", col("z"), "mann_whitney_u"),
    ]
    return stack_records(_arm_statistics(per_user, arms, by), by, results).select(
        *by,
        "metric",
        "users",
        "control",
        "test_value",
        relative_uplift("control", "test_value").alias("relative_uplift"),
        two_sided_p_value("z").alias("p_value"),
        "statistical_test",
    )


def ab_test(per_user: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Return one row each for conversion and ARPU, with arm means, relative uplift and p-value.

    The ARPU row reports means but tests ranks; `resampling.randomization_test` tests the means.
    """
    return _run_significance_tests(per_user, arms, ()).drop("users")


def with_q_values(
    tests: DataFrame, family: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Add `q_value`: the Benjamini-Hochberg adjustment of `p_value` within each family.

    `key` identifies a test within its family. Tests with a null p-value are not counted.
    """
    p_value = col("p_value")
    order = [p_value.desc(), *key]
    window_kwargs = {"by": family, "band": col(BAND), "order": order}
    banded = with_range_bands(tests, [*family, *order])
    with_counts = with_running_aggregate(
        banded, F.sum, {"seen": p_value.isNotNull().cast("long")}, **window_kwargs
    )
    rank = col("seen_overall") - col("seen") + 1
    scaled_p = p_value * col("seen_overall") / rank
    return with_running_aggregate(
        with_counts, F.min, {"q_value": scaled_p}, **window_kwargs
    ).select(*tests.columns, when(p_value.isNotNull(), col("q_value")).alias("q_value"))


def segment_ab_tests(
    per_user: DataFrame, arms: Arms = ARMS, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Run both tests for each segment with non-null keys, correcting for multiple comparisons."""
    tests = _run_significance_tests(per_user.dropna(subset=list(by)), arms, by).drop(
        "statistical_test"
    )
    return with_q_values(tests, ["metric"], by)


def average_ranks(per_user: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Rank users by revenue across both arms, starting at 1. Ties get their average rank."""
    enrolled = arms.enrolled(per_user).select("user_id", arms.column, "revenue")
    avg_rank = (col("up_to") - (col("ties") - 1) / 2).alias("average_rank")
    ranks = materialize(
        cumulative_value_counts(enrolled, "revenue").select(
            "revenue", "ties", avg_rank
        ),
        "ranks",
    )
    return salted_join(enrolled, ranks, "revenue", counted_in="ties").select(
        "user_id", arms.column, col("revenue").cast("double"), "average_rank"
    )
