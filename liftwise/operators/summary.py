"""Key experiment metrics, as a single-row summary and as a Markdown report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    lit,
    split,
    when,
)

from liftwise.functions.labels import segment_label
from liftwise.functions.numbers import fixed_text, percent_text
from liftwise.operators.experiment import ARPU, CONVERSION
from liftwise.operators.revenue import revenue_sort_order
from liftwise.operators.shaping import union_all
from liftwise.vocabulary import SEGMENT_COLUMNS


def experiment_summary(
    test_results: DataFrame, segments: DataFrame, by: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Summarise the outputs of `ab_test` and `segment_metrics` in one row.

    The row contains the metrics of both arms, uplifts, p-values and the top segment by revenue.
    """
    top_segment = (
        segments.orderBy(*revenue_sort_order(by))
        .limit(1)
        .select(segment_label(by).alias("segment"), "revenue")
    )
    metric_columns = [
        F.max(when(col("metric") == metric, col(source_column))).alias(
            alias_template.format(name)
        )
        for name, metric in (("conversion", CONVERSION), ("arpu", ARPU))
        for source_column, alias_template in (
            ("control", "control_{}"),
            ("test_value", "test_{}"),
            ("relative_uplift", "{}_uplift"),
            ("p_value", "{}_p_value"),
        )
    ]
    return (
        union_all([test_results, top_segment])
        .agg(
            *metric_columns,
            F.max("segment").alias("best_segment"),
            F.max("revenue").alias("best_segment_revenue"),
        )
        .withColumns(
            {
                f"{name}_text": percent_text(name)
                for name in ("conversion_uplift", "arpu_uplift")
            }
        )
    )


def findings_text(summary: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Render `experiment_summary` as Markdown lines, ending with a rollout recommendation."""

    def format_line(template: str, *values: Column) -> Column:
        return format_string(
            template, *(coalesce(value, lit("n/a")) for value in values)
        )

    def format_metric_row(title: str, name: str, formatter) -> Column:
        return format_line(
            f"| {title} | %s | %s | %s | %s |",
            formatter(f"control_{name}", 2),
            formatter(f"test_{name}", 2),
            col(f"{name}_uplift_text"),
            fixed_text(f"{name}_p_value", 4),
        )

    conversion_delta, arpu_delta = (
        when(
            col(f"{name}_p_value") < alpha, col(f"test_{name}") - col(f"control_{name}")
        )
        for name in ("conversion", "arpu")
    )
    recommendation = (
        when(
            (conversion_delta < 0) | (arpu_delta < 0),
            "The test arm does worse. Do not roll it out.",
        )
        .when(
            (conversion_delta > 0) | (arpu_delta > 0),
            "The test arm does better. If the guardrails hold, roll it out segment by segment.",
        )
        .otherwise("Neither difference is significant. Keep the experiment running.")
    )
    lines = [
        lit("# Experiment findings\n"),
        lit(
            "| Metric | Control | Test | Uplift | p-value |\n| --- | --- | --- | --- | --- |"
        ),
        format_metric_row("Conversion", "conversion", percent_text),
        format_metric_row("ARPU", "arpu", fixed_text),
        format_line(
            "\nBest segment: %s, earning %s.\n",
            col("best_segment"),
            fixed_text("best_segment_revenue", 2),
        ),
        recommendation,
    ]
    return summary.select(explode(split(concat_ws("\n", *lines), "\n")).alias("value"))
