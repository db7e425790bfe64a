"""Registry of streaming jobs, with helpers to set them up on the warehouse tables."""

from pyspark.sql import DataFrame

from liftwise.sources.warehouse import Warehouse
from liftwise.streaming.checkout import CheckoutAbandonment, PurchasePaymentMatch
from liftwise.streaming.hourly import HourlyStageCounts
from liftwise.streaming.ingest import EventIngest
from liftwise.streaming.job import StreamJob, UserLookupJob
from liftwise.streaming.reports import (
    StreamingFunnel,
    StreamingGroupMetrics,
    StreamingRetention,
)
from liftwise.streaming.sessions import UserSessions

JOBS: dict[str, type[StreamJob]] = {
    "event_ingest": EventIngest,
    "funnel": StreamingFunnel,
    "group_metrics": StreamingGroupMetrics,
    "cohort_retention": StreamingRetention,
    "hourly_stage_counts": HourlyStageCounts,
    "user_sessions": UserSessions,
    "purchase_payment_match": PurchasePaymentMatch,
    "checkout_abandonment": CheckoutAbandonment,
}


def open_job(name: str, warehouse: Warehouse, folder: str) -> StreamJob:
    """Create the named job, with its checkpoint and tables in `folder`."""
    job_cls = JOBS[name]
    return job_cls(
        warehouse.users if issubclass(job_cls, UserLookupJob) else warehouse.spark,
        folder,
    )


def read_input_history(job: StreamJob, warehouse: Warehouse) -> list[DataFrame]:
    """Return the warehouse table for each of the job's inputs."""
    tables = {"events": warehouse.events, "payments": warehouse.payments}
    return [tables[source.name] for source in job.inputs]
