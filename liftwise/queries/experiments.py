"""Queries for experiment validity checks, treatment effects and rollout decisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftwise.operators import (
    assignment,
    attribution,
    backtest,
    effects,
    experiment,
    guardrails,
    resampling,
    revenue,
    summary,
)
from liftwise.queries.inputs import create_output_folder, read_per_user
from liftwise.sources.warehouse import Warehouse
from liftwise.vocabulary import ATTRIBUTE_COLUMNS

# The backtest selects its segments using the first two months of signups.
BACKTEST_DECISION = date(2026, 3, 1)


def ab_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion and ARPU for both arms, with the relative uplift and a p-value."""
    return experiment.ab_test(read_per_user(spark, folder))


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Count buyers and non-buyers in each arm."""
    return experiment.contingency_table(read_per_user(spark, folder))


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyer and non-buyer counts per arm, with the chi-square statistic and p-value."""
    return experiment.chi_square_test(read_per_user(spark, folder))


def mann_whitney_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue per user between arms with a two-sided Mann-Whitney U test."""
    return experiment.mann_whitney_test(read_per_user(spark, folder))


def revenue_average_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all users in the experiment by revenue, assigning ties their average rank."""
    return experiment.average_ranks(read_per_user(spark, folder))


def segment_ab_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test conversion and revenue per channel and platform, correcting for multiple comparisons."""
    return experiment.segment_ab_tests(read_per_user(spark, folder))


def experiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the summary metrics as a table and as text, and return the table."""
    per_user = read_per_user(spark, folder)
    summary_metrics = summary.experiment_summary(
        experiment.ab_test(per_user), revenue.segment_metrics(per_user)
    )
    with create_output_folder(spark, "summary").next_version() as draft:
        stored_summary = draft.replace("summary", summary_metrics)
        draft.replace("findings", summary.findings_text(stored_summary), "text")
    return stored_summary


def relative_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion and ARPU for both arms, and the relative uplift of test over control."""
    return effects.relative_uplifts(read_per_user(spark, folder))


def experiment_power(spark: SparkSession, folder: str) -> DataFrame:
    """Compute minimum detectable effects and the sample size needed to detect a 5% uplift."""
    return effects.power_analysis(read_per_user(spark, folder))


def uplift_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% confidence intervals for absolute and relative effects on conversion and ARPU."""
    return effects.confidence_intervals(read_per_user(spark, folder))


def stratified_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the pooled treatment effect, stratified by channel, platform and signup week."""
    return effects.stratified_uplift(read_per_user(spark, folder))


def cuped_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the treatment effect with CUPED, using pre-signup shop spend to reduce variance."""
    orders = Warehouse(spark, folder).shop_orders
    per_user = read_per_user(spark, folder).drop(*ATTRIBUTE_COLUMNS)
    return attribution.cuped_uplift(attribution.with_earlier_spending(per_user, orders))


def arpu_uplift_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute the ARPU difference to payers, charge count, charge size and refunds."""
    warehouse = Warehouse(spark, folder)
    return attribution.arpu_drivers(warehouse.users, warehouse.payments)


def winsorized_arpu(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ARPU per arm after capping the revenue of the top spenders."""
    return effects.winsorized_arpu(read_per_user(spark, folder))


def effect_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative experiment results as of the end of each day."""
    warehouse = Warehouse(spark, folder)
    return effects.effect_over_time(warehouse.users, warehouse.payments)


def sequential_conversion_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a daily always-valid p-value for conversion, which allows stopping at any time."""
    return effects.sequential_test(effect_over_time(spark, folder))


def bootstrap_effect_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the effect on conversion and ARPU."""
    return resampling.bootstrap_intervals(read_per_user(spark, folder))


def randomization_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test the difference in mean revenue by randomly reassigning users to arms."""
    return resampling.randomization_test(read_per_user(spark, folder))


def sample_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check for sample ratio mismatch against an even split, overall and per signup day."""
    return assignment.sample_ratio_check(Warehouse(spark, folder).users)


def covariate_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the arms are balanced on channel, platform, region and age."""
    return assignment.covariate_balance(Warehouse(spark, folder).users)


def aa_test_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Check the conversion test for false positives on 200 random A/A splits of the control arm."""
    return assignment.aa_calibration(read_per_user(spark, folder))


def funnel_stage_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the arms at each funnel stage."""
    warehouse = Warehouse(spark, folder)
    return guardrails.stage_uplift(warehouse.users, warehouse.events)


def retention_guardrail(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether weekly retention differs between the test and control arms."""
    warehouse = Warehouse(spark, folder)
    return guardrails.retention_guardrail(warehouse.users, warehouse.events)


def support_load_guardrail(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether more users contact support in the test arm."""
    warehouse = Warehouse(spark, folder)
    return guardrails.support_load(warehouse.users, warehouse.events)


def rollout_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend launch, wait or stop per channel and platform, highest-earning segments first."""
    return guardrails.rollout_plan(
        read_per_user(spark, folder), Warehouse(spark, folder).events
    )


def rollout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Select the highest-earning segments from early signups and backtest them on later ones."""
    warehouse = Warehouse(spark, folder)
    return backtest.rollout_backtest(
        warehouse.users, warehouse.payments, BACKTEST_DECISION
    )
