"""Seeded random assignments for real users, and synthetic data with the same user count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, to_date

from liftwise.operators import assignment
from liftwise.operators.shaping import union_all
from liftwise.plans.exports import FACT_TIME_COLUMNS, export_tables
from liftwise.queries.inputs import create_output_folder
from liftwise.sources import synthetic
from liftwise.sources.synthetic import CHECKOUT_TEST
from liftwise.sources.warehouse import Warehouse


def weighted_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each user an arm and a product offer for the next experiment."""
    weights = {
        "new_group": CHECKOUT_TEST.mix["ab_group"],
        "offer": CHECKOUT_TEST.first_price.products,
    }
    return assignment.assign(
        Warehouse(spark, folder).users, weights, CHECKOUT_TEST.seed
    )


def seeded_random_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Draw one seeded sample per user from each distribution type used in the simulation."""
    scenario = CHECKOUT_TEST
    sampler = CHECKOUT_TEST.draws
    price = CHECKOUT_TEST.first_price
    max_day_offset = (scenario.last_signup - scenario.first_signup).days
    return Warehouse(spark, folder).users.select(
        "user_id",
        sampler.integer("day_offset", 0, max_day_offset).alias("day_offset"),
        sampler.bernoulli("flag", scenario.onboarding.base).alias("flag"),
        sampler.normal("factor", *scenario.test_price_factor).alias("factor"),
        sampler.log_normal("amount", price.log_mean, price.log_deviation).alias(
            "amount"
        ),
        sampler.poisson("repeats", scenario.control_repeats).alias("repeats"),
    )


def propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's assumed probability of completing each optional funnel stage."""
    scored_users = synthetic.with_propensities(Warehouse(spark, folder).users)
    return scored_users.select(
        "user_id", *(f"p_{stage}" for stage in CHECKOUT_TEST.chances)
    )


def synthetic_dataset_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export a synthetic dataset matching the real user count and return per-table statistics."""
    tables = synthetic.generate_dataset(spark, Warehouse(spark, folder).users.count())
    export = export_tables(tables, create_output_folder(spark, "synthetic"))
    time_columns = {"users": "signup_date", **FACT_TIME_COLUMNS}
    return union_all(
        export.read(name).select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            to_date(F.min(time_col)).alias("first_date"),
            to_date(F.max(time_col)).alias("last_date"),
        )
        for name, time_col in time_columns.items()
    )
