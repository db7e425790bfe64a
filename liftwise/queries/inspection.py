"""Table profiling and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftwise.operators import anomalies, quality, sketches
from liftwise.operators.shaping import union_all
from liftwise.sources.warehouse import (
    EVENTS_TABLE,
    PAYMENTS_TABLE,
    USERS_TABLE,
    Warehouse,
)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and stored column count of each input table."""
    warehouse = Warehouse(spark, folder)
    table_names = (USERS_TABLE, EVENTS_TABLE, PAYMENTS_TABLE)
    return quality.profile_tables({name: warehouse.table(name) for name in table_names})


def users_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five users with the lowest IDs."""
    return quality.preview_table(Warehouse(spark, folder).users)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report nulls, duplicate IDs, unknown users and implausible rows in the three input tables."""
    warehouse = Warehouse(spark, folder).sized_for(
        USERS_TABLE, EVENTS_TABLE, PAYMENTS_TABLE
    )
    check_results = {
        USERS_TABLE: quality.check_users(warehouse.users),
        EVENTS_TABLE: quality.check_events(warehouse.events, warehouse.users),
        PAYMENTS_TABLE: quality.check_payments(warehouse.payments, warehouse.users),
    }
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in check_results.items()
    )


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find misspelt arms and attributes that split a segment or drop users from the experiment."""
    return quality.find_label_variants(Warehouse(spark, folder).users)


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters in the event log, such as shared or automated accounts."""
    warehouse = Warehouse(spark, folder)
    return sketches.heavy_users(warehouse.users, warehouse.events)


def event_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily events per platform and event type, and flag anomalous volumes."""
    warehouse = Warehouse(spark, folder).sized_for(USERS_TABLE, EVENTS_TABLE)
    return anomalies.flag_anomalies(
        anomalies.daily_volumes(warehouse.users, warehouse.events)
    )
