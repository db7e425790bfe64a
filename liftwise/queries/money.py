"""Revenue and payment queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from liftwise.operators import ledger, revenue, sketches, sql_reports
from liftwise.queries.inputs import read_per_user
from liftwise.sources.warehouse import Warehouse


def user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user with lifetime revenue and a buyer flag."""
    return read_per_user(spark, folder).withColumn(
        "revenue", col("revenue").cast("double")
    )


def group_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute users, buyers, revenue, ARPU, conversion rate and ARPPU per experiment group."""
    return revenue.group_metrics(read_per_user(spark, folder))


def segment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue metrics per channel and platform, sorted by descending revenue."""
    return revenue.segment_metrics(read_per_user(spark, folder))


def segment_metrics_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Run the SQL segment report, with rounded rates, over the `users` and `payments` views."""
    warehouse = Warehouse(spark, folder)
    views = {"users": warehouse.users, "payments": warehouse.payments}
    return sql_reports.run_sql(spark, sql_reports.SEGMENT_REPORT, views)


def top_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten segments by revenue, with chart labels."""
    return revenue.top_segments(segment_metrics(spark, folder))


def segment_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue metrics by arm, channel, platform, region and age, with all subtotals."""
    return revenue.segment_cube(read_per_user(spark, folder))


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of revenue per buyer in each group."""
    return sketches.estimate_revenue_quantiles(read_per_user(spark, folder))


def product_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate charges, refunds and net revenue per group and product."""
    warehouse = Warehouse(spark, folder)
    return ledger.product_mix(warehouse.users, warehouse.payments)


def repeat_payment_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first and repeat revenue, repeat rate and mean days to second payment per group."""
    warehouse = Warehouse(spark, folder)
    return ledger.repeat_payments(warehouse.users, warehouse.payments)


def cohort_revenue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative ARPU by weeks since signup, per cohort and group."""
    warehouse = Warehouse(spark, folder)
    return ledger.cohort_revenue_curve(warehouse.users, warehouse.payments)


def buyer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find users whose purchase events do not reconcile with their payments."""
    warehouse = Warehouse(spark, folder)
    return ledger.reconcile_buyers(
        warehouse.users, warehouse.events, warehouse.payments
    )


def double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate charges and the amounts potentially owed to users."""
    return ledger.find_duplicate_charges(Warehouse(spark, folder).payments)


def arm_crossover_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue from users while in a group other than their assigned one."""
    warehouse = Warehouse(spark, folder)
    return ledger.crossover_revenue(
        warehouse.users, warehouse.payments, warehouse.user_updates
    )
