"""Incrementally maintained tables, built here by replaying the stored history in batches."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from liftwise.plans import dashboard
from liftwise.plans.incremental import RetentionTable, UserState, UserTable
from liftwise.queries.inputs import create_output_folder
from liftwise.sources.arrivals import build_equal_period_filters, build_period_filters
from liftwise.sources.scratch import scratch_folder
from liftwise.sources.warehouse import Warehouse
from liftwise.streaming.catalog import read_input_history, open_job

# Retention and the dashboard are first published when the experiment stops taking signups.
SIGNUPS_CLOSED = datetime(2026, 4, 1)


def user_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all inserts, updates and deletes into the user table and return the result."""
    warehouse = Warehouse(spark, folder)
    table = UserTable(create_output_folder(spark, "user-table"))
    table.initialise(warehouse.users)
    for index, in_period in enumerate(
        build_equal_period_filters([warehouse.user_updates], 2, "updated_at")
    ):
        table.merge(f"period-{index}", warehouse.user_updates.filter(in_period))
    return table.read()


def incremental_user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build per-user milestones and revenue by merging events and payments in arrival order."""
    warehouse = Warehouse(spark, folder)
    state = UserState(create_output_folder(spark, "user-state"))
    for index, in_period in enumerate(
        build_equal_period_filters([warehouse.events, warehouse.payments])
    ):
        state.merge(
            f"period-{index}",
            warehouse.events.filter(in_period),
            warehouse.payments.filter(in_period),
        )
    return state.read()


def incremental_cohort_retention(
    spark: SparkSession, folder: str, first_run: datetime = SIGNUPS_CLOSED
) -> DataFrame:
    """Build cohort retention as of `first_run`, then merge in the events received since."""
    warehouse = Warehouse(spark, folder)
    table = RetentionTable(create_output_folder(spark, "retention"))
    for index, in_period in enumerate(build_period_filters([first_run])):
        table.merge(
            f"period-{index}", warehouse.users, warehouse.events.filter(in_period)
        )
    return table.read()


def dashboard_refresh(
    spark: SparkSession, folder: str, first_run: datetime = SIGNUPS_CLOSED
) -> DataFrame:
    """Compare the metrics at the dashboard's fixed paths after its first and latest refreshes."""
    warehouse = Warehouse(spark, folder)
    metrics_dashboard = dashboard.Dashboard(spark, scratch_folder(spark, "dashboard"))
    in_first_run, _ = build_period_filters([first_run])
    metrics_dashboard.refresh(
        warehouse.users,
        warehouse.events.filter(in_first_run),
        warehouse.payments.filter(in_first_run),
    )
    previous_metrics = metrics_dashboard.figures()
    metrics_dashboard.refresh(warehouse.users, warehouse.events, warehouse.payments)
    return dashboard.changes(previous_metrics, metrics_dashboard.figures())


def _run_backfill(name: str, spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    job = open_job(name, warehouse, scratch_folder(spark, name))
    return job.backfill(*read_input_history(job, warehouse))


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event stream, storing each event exactly once."""
    return _run_backfill("event_ingest", spark, folder)


def stream_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the funnel per A/B group incrementally from the event stream."""
    return _run_backfill("funnel", spark, folder)


def stream_group_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue metrics per A/B group incrementally from the payment stream."""
    return _run_backfill("group_metrics", spark, folder)


def stream_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention incrementally from the event stream."""
    return _run_backfill("cohort_retention", spark, folder)


def stream_hourly_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count funnel events per hour and A/B group, excluding duplicate and clock-skewed events."""
    return _run_backfill("hourly_stage_counts", spark, folder)


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the event stream per user and flag sessions that contain a purchase."""
    return _run_backfill("user_sessions", spark, folder)


def stream_purchase_payment_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match purchase events to their payments to detect unpaid and double-charged checkouts."""
    return _run_backfill("purchase_payment_match", spark, folder)


def stream_checkout_abandonment(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per user who added a payment method but had not purchased a week later."""
    return _run_backfill("checkout_abandonment", spark, folder)
