"""CSV ingestion and export: load and analyse a raw export, and write sorted fact tables."""

from pyspark.sql import DataFrame, SparkSession

from liftwise.plans import analysis, exports, raw_export
from liftwise.queries.inputs import create_output_folder
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.warehouse import Warehouse


def _read_raw_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        source: Warehouse(spark, folder).raw_lines(source) for source in ANALYSIS_INPUTS
    }


def _load_source(spark: SparkSession, folder: str, source: str) -> DataFrame:
    export = {source: Warehouse(spark, folder).raw_lines(source)}
    return raw_export.load_export(
        export, create_output_folder(spark, f"load-{source}")
    ).read(source)


def load_users_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw user CSV lines into a typed table and quarantine invalid lines."""
    return _load_source(spark, folder, "users")


def load_events_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw event CSV lines into a typed table and quarantine invalid lines."""
    return _load_source(spark, folder, "events")


def load_payments_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw payment CSV lines into a typed table and quarantine invalid lines.

    Amounts are stored as exact decimals.
    """
    return _load_source(spark, folder, "payments")


def csv_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rejected CSV line with its file name, line number and rejection reason."""
    output = create_output_folder(spark, "rejects")
    return raw_export.report_rejects(_read_raw_export(spark, folder), output).read(
        "quarantine"
    )


def raw_export_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, load and analyse the raw export, and return all published measures."""
    output = create_output_folder(spark, "raw-analysis")
    return analysis.read_published_measures(
        raw_export.analyse_export(_read_raw_export(spark, folder), output)
    )


def sorted_fact_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export events and payments as CSV sorted by user and time, and return the rows as written."""
    warehouse = Warehouse(spark, folder)
    facts = {"events": warehouse.events, "payments": warehouse.payments}
    return exports.read_exported_facts(
        exports.export_tables(facts, create_output_folder(spark, "facts"))
    )
