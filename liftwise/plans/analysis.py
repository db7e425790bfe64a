"""End-to-end experiment analysis, from three input tables to one published set of results.

A published version contains these tables:

    bundle/<result>   the five results as typed Parquet tables
    csv/<result>      the same results as CSV with headers
    charts/<chart>    the long-format funnel, the top segments and the retention matrix, as CSV
    summary           the key metrics, as CSV
    findings          the key metrics, as Markdown
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, desc, isnotnull, when

from liftwise.functions.labels import is_event
from liftwise.operators import experiment, funnel, retention, revenue, summary
from liftwise.operators.shaping import unpivot_measures, union_all
from liftwise.plans.parallel import run_in_parallel
from liftwise.sources.inputs import InputFolder
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.scratch import materialize, temporary_folder
from liftwise.sources.versioned import Draft, Version, VersionedFolder
from liftwise.vocabulary import ACTIVITY_EVENTS, GROUP, SEGMENT_COLUMNS, STAGE_EVENTS

# The key columns that uniquely identify a row of each result.
RESULT_KEYS = {
    "funnel": GROUP,
    "ab_metrics": GROUP,
    "segments": SEGMENT_COLUMNS,
    "ab_test": ("metric",),
    "retention": ("cohort_week", "week_number"),
}

# Maps each chart to its source result and the transform that reshapes it.
CHARTS: Mapping[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "funnel_stages": ("funnel", funnel.stages_long),
    "top_segments": ("segments", revenue.top_segments),
    "retention_matrix": ("retention", retention.retention_matrix),
}


def sort_for_report(result_name: str, stored_df: DataFrame) -> DataFrame:
    """Sort a materialized result, avoiding a range shuffle if it was written as a single file."""
    sort_orders = {
        "segments": revenue.revenue_sort_order(SEGMENT_COLUMNS),
        "ab_test": [desc("metric")],
    }
    df = stored_df.coalesce(1) if len(stored_df.inputFiles()) == 1 else stored_df
    return df.orderBy(*sort_orders.get(result_name, RESULT_KEYS[result_name]))


def _summarise_user_events(events: DataFrame) -> DataFrame:
    """Aggregate events into the per-user stages and active weeks needed for funnel and retention."""
    relevant_events = events.filter(
        is_event(*STAGE_EVENTS, *ACTIVITY_EVENTS)
    ).withColumn("event_time", when(is_event(*ACTIVITY_EVENTS), col("event_time")))
    return retention.build_week_bitmaps(
        relevant_events, bit_or(funnel.stage_bit()).alias("stage_mask")
    )


def _build_results(
    per_user: DataFrame, event_summary: DataFrame
) -> dict[str, DataFrame]:
    stage_masks = (
        event_summary.filter(isnotnull("stage_mask"))
        .groupBy("user_id")
        .agg(bit_or("stage_mask").alias("stage_mask"))
    )
    week_flags = retention.build_member_week_flags(
        per_user, event_summary.filter(isnotnull("weeks"))
    )
    return {
        "funnel": funnel.count_stages(per_user.join(stage_masks, "user_id", "left")),
        "ab_metrics": revenue.group_metrics(per_user),
        "segments": revenue.segment_metrics(per_user),
        "ab_test": experiment.ab_test(per_user),
        "retention": retention.count_retained(week_flags),
    }


def _write_tables(draft: Draft, outputs: list[tuple[str, DataFrame, str]]) -> None:
    """Write tables in parallel, each given as a (name, DataFrame, format) tuple."""
    run_in_parallel(draft.spark, lambda output: draft.replace(*output), outputs)


def _write_presentation(draft: Draft) -> None:
    """Write the CSV files, chart data and summary derived from the draft's bundle."""
    results = {name: draft.read(f"bundle/{name}") for name in RESULT_KEYS}
    summary_df = summary.experiment_summary(results["ab_test"], results["segments"])
    outputs = [
        ("findings", summary.findings_text(summary_df), "text"),
        ("summary", summary_df, "csv"),
        *(
            (f"csv/{name}", sort_for_report(name, results[name]), "csv")
            for name in results
        ),
        *(
            (f"charts/{name}", transform(results[source]), "csv")
            for name, (source, transform) in CHARTS.items()
        ),
    ]
    _write_tables(draft, outputs)


def compute_results(
    users: DataFrame, events: DataFrame, payments: DataFrame, temp_folder: str
) -> dict[str, DataFrame]:
    """Compute the five results from per-user aggregates materialized in `temp_folder`.

    Each input is read only once.
    """
    profiles = users.select("user_id", "signup_date", *GROUP, *SEGMENT_COLUMNS)
    materialize_aggregate = partial(materialize, purpose="reduced", within=temp_folder)
    aggregates = [
        revenue.user_revenue(profiles, payments),
        _summarise_user_events(events),
    ]
    return _build_results(
        *run_in_parallel(users.sparkSession, materialize_aggregate, aggregates)
    )


def write_results(
    draft: Draft, users: DataFrame, events: DataFrame, payments: DataFrame
) -> None:
    """Write all outputs of the analysis."""
    with temporary_folder(draft.spark) as temp_folder:
        results = compute_results(users, events, payments, temp_folder)
        _write_tables(
            draft, [(f"bundle/{name}", df, "parquet") for name, df in results.items()]
        )
    _write_presentation(draft)


def run_analysis(
    spark: SparkSession, input_folder: str, output_folder: str, multiline: bool = False
) -> Version:
    """Analyse the data in `input_folder` and publish all outputs as one version in `output_folder`.

    `multiline` allows line breaks in quoted CSV values, at the cost of a second pass.
    """
    inputs = InputFolder(spark, input_folder, multiline)
    with VersionedFolder(spark, output_folder).next_version() as draft:
        write_results(draft, *run_in_parallel(spark, inputs.table, ANALYSIS_INPUTS))
    return draft


def read_published_measures(version: Version) -> DataFrame:
    """Read the published CSV results as one row per numeric value, labelled by `result` name."""
    return union_all(
        unpivot_measures(version.read(f"csv/{name}"), keys, result=name)
        for name, keys in RESULT_KEYS.items()
    )
