"""Load a raw CSV export into typed tables and quarantine invalid lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit, when

from liftwise.operators.shaping import union_all
from liftwise.operators.validation import validate_lines
from liftwise.plans.analysis import write_results
from liftwise.plans.parallel import run_in_parallel
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.versioned import Draft, Version, VersionedFolder

QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "reason", "line_text")


def _load_source(draft: Draft, source: str, lines: DataFrame) -> None:
    schema = ANALYSIS_INPUTS[source]
    quarantine_table = f"{source}_quarantine"
    draft.split(
        validate_lines(lines, schema),
        when(isnull("reason"), source).otherwise(quarantine_table),
        {source: [*schema.names, "line_id"], quarantine_table: QUARANTINE_COLUMNS},
    )


def _load(draft: Draft, export: Mapping[str, DataFrame]) -> None:
    run_in_parallel(
        draft.spark, lambda source: _load_source(draft, source, export[source]), export
    )


def load_export(export: Mapping[str, DataFrame], output: VersionedFolder) -> Version:
    """Validate each source's raw lines and publish `<source>` and `<source>_quarantine`.

    The sources are `users`, `events` and `payments`, or a subset. Valid lines are deduplicated
    by ID, keeping the first one delivered.
    """
    with output.next_version() as draft:
        _load(draft, export)
    return draft


def report_rejects(export: Mapping[str, DataFrame], output: VersionedFolder) -> Version:
    """Publish the rejected lines from all sources as a single `quarantine` table."""
    rejected_dfs = (
        validate_lines(lines, ANALYSIS_INPUTS[source])
        .filter(isnotnull("reason"))
        .select(lit(source).alias("source"), *QUARANTINE_COLUMNS)
        for source, lines in export.items()
    )
    with output.next_version() as draft:
        draft.replace("quarantine", union_all(rejected_dfs))
    return draft


def analyse_export(export: Mapping[str, DataFrame], output: VersionedFolder) -> Version:
    """Load all three sources, analyse the valid rows and publish all tables in one version."""
    with output.next_version() as draft:
        _load(draft, export)
        write_results(draft, *(draft.read(source) for source in ANALYSIS_INPUTS))
    return draft
