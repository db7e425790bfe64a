"""Run one analysis by name directly on an input folder, without computing the others."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import experiment, funnel, quality, retention, revenue
from liftwise.sources.inputs import InputFolder

Analysis = Callable[[InputFolder], DataFrame]


def _compute_funnel(inputs: InputFolder) -> DataFrame:
    return funnel.funnel(inputs.table("users"), inputs.table("events"))


def _compute_user_revenue(inputs: InputFolder) -> DataFrame:
    return revenue.user_revenue(inputs.table("users"), inputs.table("payments"))


def _compute_segment_metrics(inputs: InputFolder) -> DataFrame:
    return revenue.segment_metrics(_compute_user_revenue(inputs))


def _compute_retention(inputs: InputFolder) -> DataFrame:
    return retention.cohort_retention(inputs.table("users"), inputs.table("events"))


ANALYSES: Mapping[str, Analysis] = {
    "users_preview": lambda inputs: quality.preview_table(inputs.table("users")),
    "table_profile": lambda inputs: quality.profile_tables(inputs.tables()),
    "funnel_by_group": _compute_funnel,
    "funnel_stages_long": lambda inputs: funnel.stages_long(_compute_funnel(inputs)),
    "group_metrics": lambda inputs: revenue.group_metrics(
        _compute_user_revenue(inputs)
    ),
    "ab_test": lambda inputs: experiment.ab_test(_compute_user_revenue(inputs)),
    "segment_metrics": _compute_segment_metrics,
    "top_segments": lambda inputs: revenue.top_segments(
        _compute_segment_metrics(inputs)
    ),
    "cohort_retention": _compute_retention,
    "retention_matrix": lambda inputs: retention.retention_matrix(
        _compute_retention(inputs)
    ),
}


def run_single_analysis(
    spark: SparkSession, folder: str, name: str, multiline: bool = False
) -> DataFrame:
    """Run the named analysis on a folder of CSV or Parquet inputs, reading only those it needs.

    An unknown name, a missing input or column, or a malformed CSV record raises an error.
    """
    if name not in ANALYSES:
        raise ValueError(f"{name} is not one of the analyses {', '.join(ANALYSES)}")
    return ANALYSES[name](InputFolder(spark, folder, multiline))
