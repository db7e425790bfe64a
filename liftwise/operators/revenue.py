"""Revenue metrics per user, group and segment.

Revenue is summed as decimals so that results do not depend on summation order, and is cast to
double only in the final report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    grouping,
    lit,
    nullifzero,
    row_number,
    when,
)

from liftwise.functions.labels import segment_label
from liftwise.functions.numbers import ratio, sum_or_zero
from liftwise.vocabulary import ATTRIBUTE_COLUMNS, GROUP, SEGMENT_COLUMNS


def user_revenue(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Return every user with their exact lifetime `revenue`, net of refunds, and `is_buyer`.

    A buyer has revenue above 0, which excludes fully refunded users. Operators that take
    `per_user` expect this DataFrame.
    """
    payment_totals = payments.groupBy("user_id").agg(F.sum("amount").alias("revenue"))
    revenue = coalesce("revenue", lit(0))
    return users.join(payment_totals, "user_id", "left").withColumns(
        {"revenue": revenue, "is_buyer": revenue > 0}
    )


def totals(per_user: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return `users`, `buyers` and exact `revenue` per group, additive across groups and batches."""
    return per_user.groupBy(*by).agg(
        F.count("*").alias("users"),
        count_if("is_buyer").alias("buyers"),
        # Most users never pay, so skipping zeros avoids a high-precision decimal addition for each.
        sum_or_zero(nullifzero("revenue")).alias("revenue"),
    )


def _report_columns(*rate_names: str) -> list[Column]:
    ratio_operands = {
        "conversion_rate": ("buyers", "users"),
        "arpu": ("revenue", "users"),
        "arppu": ("revenue", "buyers"),
    }
    return [
        col("users"),
        col("buyers"),
        col("revenue").cast("double"),
        *(ratio(*ratio_operands[name]).alias(name) for name in rate_names),
    ]


def build_group_report(group_totals: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Add ARPU, conversion rate and ARPPU to the output of `totals`."""
    return group_totals.select(
        *by, *_report_columns("arpu", "conversion_rate", "arppu")
    )


def group_metrics(per_user: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Return users, buyers, revenue, ARPU, conversion rate and ARPPU for each non-null group."""
    return build_group_report(totals(per_user.dropna(subset=list(by)), by), by).orderBy(
        *by
    )


def revenue_sort_order(by: Sequence[str]) -> list[Column]:
    """Return the sort order for ranking segments: revenue descending, with ties broken by label."""
    return [desc("revenue"), *(asc(name) for name in by)]


def segment_metrics(
    per_user: DataFrame, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return users, buyers, revenue, conversion rate and ARPU per segment, highest revenue first.

    Users with a null in any `by` column are excluded.
    """
    return (
        totals(per_user.dropna(subset=list(by)), by)
        .select(*by, *_report_columns("conversion_rate", "arpu"))
        .orderBy(*revenue_sort_order(by))
    )


def top_segments(
    segments: DataFrame, count: int = 10, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return the top `count` rows of `segment_metrics` by revenue, with a rank and chart label."""
    position = row_number().over(Window.orderBy(*revenue_sort_order(by))).cast("long")
    top_rows = segments.orderBy(*revenue_sort_order(by)).limit(count)
    return top_rows.select(
        position.alias("position"), segment_label(by).alias("segment"), "*"
    )


def segment_cube(
    per_user: DataFrame, dimensions: Sequence[str] = GROUP + ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Compute revenue metrics for every subset of `dimensions`, identified by `grouped_by`.

    Users are pre-aggregated at the finest grain, so only those rows are expanded per grouping set.
    """
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    sums = [F.sum(name).alias(name) for name in ("users", "buyers", "revenue")]
    return (
        totals(per_user, dimensions)
        .cube(*dimensions)
        .agg(grouping_set.alias("grouped_by"), *sums)
        .replace("", "all", subset=["grouped_by"])
        .select("grouped_by", *dimensions, *_report_columns("conversion_rate", "arpu"))
    )
