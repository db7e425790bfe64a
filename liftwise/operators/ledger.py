"""Transaction-level analyses: product mix, repeat payments, timing and event reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    when,
    zeroifnull,
)

from liftwise.functions.calendar import days_between, week_number, week_start
from liftwise.functions.labels import is_event
from liftwise.functions.numbers import ratio, sum_or_zero
from liftwise.operators.joins import null_safe_join
from liftwise.operators.retention import with_cohort
from liftwise.operators.shaping import stack_records, union_all
from liftwise.sources.scratch import materialize
from liftwise.vocabulary import GROUP, LAST_RETENTION_WEEK, PURCHASE


def product_mix(
    users: DataFrame, payments: DataFrame, by: Sequence[str] = GROUP
) -> DataFrame:
    """Summarize charges, payers, refunds, net revenue and gross share per group and product."""
    amount = col("amount")
    per_payer = (
        payments.filter(amount.isNotNull())
        .groupBy("user_id", "product_type")
        .agg(
            count_if(amount > 0).alias("charges"),
            F.sum(when(amount > 0, amount)).alias("gross"),
            F.sum(when(amount < 0, -amount)).alias("refunded"),
        )
    )
    product_totals = materialize(
        users.join(per_payer, "user_id")
        .groupBy(*by, "product_type")
        .agg(
            F.sum("charges").alias("charges"),
            count("gross").alias("payers"),
            sum_or_zero("gross").alias("gross"),
            sum_or_zero("refunded").alias("refunded"),
        ),
        "products",
    )
    group_totals = product_totals.groupBy(*by).agg(F.sum("gross").alias("group_gross"))
    return null_safe_join(product_totals, group_totals, by).select(
        *by,
        "product_type",
        "charges",
        "payers",
        col("gross").cast("double"),
        col("refunded").cast("double"),
        (col("gross") - col("refunded")).cast("double").alias("net"),
        ratio("gross", "group_gross").alias("gross_share"),
    )


def repeat_payments(
    users: DataFrame, payments: DataFrame, by: Sequence[str] = GROUP
) -> DataFrame:
    """Summarize first and repeat dated charges per group, with mean days to the second charge."""
    daily_charges = (
        payments.filter((col("amount") > 0) & isnotnull("payment_date"))
        .groupBy("user_id", "payment_date")
        .agg(
            count("*").alias("charges"),
            F.sum("amount").alias("total"),
            min_by("amount", "transaction_id").alias("first_amount"),
        )
    )
    # One row per user and day bounds the window partition size, even for high-volume accounts.
    user_window = Window.partitionBy("user_id").orderBy("payment_date")
    days_to_next = days_between("payment_date", lead("payment_date").over(user_window))
    daily_charges = daily_charges.withColumns(
        {
            "is_first": row_number().over(user_window) == 1,
            "days_to_next": when(col("charges") > 1, 0).otherwise(days_to_next),
        }
    )
    days_to_second = when(col("is_first"), col("days_to_next"))
    payers = count_if("is_first")
    repeat_payers = count(days_to_second)
    first_revenue = F.sum(when(col("is_first"), col("first_amount")))
    return (
        users.join(daily_charges, "user_id")
        .groupBy(*by)
        .agg(
            payers.alias("payers"),
            repeat_payers.alias("repeat_payers"),
            ratio(repeat_payers, payers).alias("repeat_rate"),
            first_revenue.cast("double").alias("first_revenue"),
            (F.sum("total") - first_revenue).cast("double").alias("repeat_revenue"),
            avg(days_to_second).alias("mean_days_to_second"),
        )
    )


def cohort_revenue_curve(
    users: DataFrame,
    payments: DataFrame,
    by: Sequence[str] = GROUP,
    last_week: int = LAST_RETENTION_WEEK,
) -> DataFrame:
    """Compute revenue and cumulative ARPU by week since signup for each cohort and group."""
    cohort_keys = ["cohort_week", *by]
    members = with_cohort(users.dropna(subset=list(by))).select("user_id", *cohort_keys)
    weekly_payments = (
        payments.filter(isnotnull("payment_date"))
        .groupBy("user_id", week_start("payment_date").alias("week"))
        .agg(F.sum("amount").alias("amount"))
    )
    cohort_payments = members.join(weekly_payments, "user_id").select(
        *cohort_keys,
        week_number("cohort_week", "week", last_week).alias("number"),
        "amount",
    )
    week_columns = [f"week_{week}" for week in range(last_week + 1)]
    pivoted_revenue = (
        union_all([members, cohort_payments])
        .groupBy(*cohort_keys)
        .agg(
            count("user_id").alias("cohort_size"),
            *(
                sum_or_zero(when(col("number") == week, col("amount"))).alias(name)
                for week, name in enumerate(week_columns)
            ),
        )
    )
    return stack_records(
        pivoted_revenue,
        cohort_keys,
        (
            {
                "week_number": lit(week).cast("long"),
                "cohort_size": col("cohort_size"),
                "revenue": col(name).cast("double"),
                "cumulative_arpu": ratio(
                    sum(map(col, week_columns[: week + 1])), "cohort_size"
                ),
            }
            for week, name in enumerate(week_columns)
        ),
    )


def count_distinct_events(
    events: DataFrame, event_name: str, output_column: str
) -> DataFrame:
    """Count each user's `event_name` events, deduplicating redeliveries by event ID."""
    event_count = count_distinct("event_id").alias(output_column)
    return events.filter(is_event(event_name)).groupBy("user_id").agg(event_count)


def reconcile_buyers(
    users: DataFrame, events: DataFrame, payments: DataFrame, by: Sequence[str] = GROUP
) -> DataFrame:
    """Return users who have either a purchase event or positive net revenue, but not both.

    `issue` is `no_event` for revenue without an event, `refunded` for an event whose user was
    charged and refunded, and `no_payment` for an event whose user was never charged.
    """
    payment_totals = payments.groupBy("user_id").agg(
        F.sum("amount").alias("revenue"),
        bool_or(col("amount") > 0).alias("was_charged"),
    )
    purchases = count_distinct_events(events, PURCHASE, "purchase_events")
    event_count = zeroifnull("purchase_events")
    revenue = zeroifnull("revenue")
    issue = (
        when(revenue > 0, "no_event")
        .when(col("was_charged"), "refunded")
        .otherwise("no_payment")
    )
    mismatches = purchases.join(payment_totals, "user_id", "full").filter(
        (event_count > 0) != (revenue > 0)
    )
    return users.join(mismatches, "user_id").select(
        "user_id",
        *by,
        event_count.alias("purchase_events"),
        revenue.cast("double").alias("revenue"),
        issue.alias("issue"),
    )


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find duplicate charges with the same user, date, product and amount.

    `excess` is the total amount charged beyond the first charge.
    """
    charge_count = count("*")
    return (
        payments.filter(col("amount") > 0)
        .dropna(subset=["user_id", "payment_date"])
        .groupBy("user_id", "payment_date", "product_type", "amount")
        .agg(
            charge_count.alias("charges"),
            F.min("transaction_id").alias("first_transaction_id"),
            ((charge_count - 1) * col("amount")).cast("double").alias("excess"),
        )
        .filter(col("charges") > 1)
        .withColumn("amount", col("amount").cast("double"))
    )


def crossover_revenue(
    users: DataFrame,
    payments: DataFrame,
    updates: DataFrame,
    group_column: str = GROUP[0],
) -> DataFrame:
    """Aggregate payments by each user's assigned group and their group as of the payment date.

    Updates take effect from the start of their day. After a deletion, the current group is null.
    """
    daily_payments = (
        payments.dropna(subset=["user_id", "payment_date", "amount"])
        .groupBy("user_id", col("payment_date").alias("day"))
        .agg(count("*").alias("payments"), F.sum("amount").alias("revenue"))
    )
    new_group = when(~col("is_deleted"), col(group_column)).alias("group")
    daily_changes = updates.groupBy("user_id", to_date("updated_at").alias("day")).agg(
        F.max(struct("updated_at", "update_id", new_group)).alias("change")
    )
    # A window-based as-of join avoids fan-out: at most two rows per user and day, change first.
    as_of_window = Window.partitionBy("user_id").orderBy("day", isnull("change"))
    enriched_payments = (
        union_all([daily_payments, daily_changes])
        .withColumn("latest", last("change", ignorenulls=True).over(as_of_window))
        .filter(isnotnull("payments"))
    )
    current_group = when(isnull("latest"), col(group_column)).otherwise(
        col("latest.group")
    )
    return (
        users.join(enriched_payments, "user_id")
        .groupBy(
            col(group_column).alias("assigned_group"),
            current_group.alias("current_group"),
        )
        .agg(
            F.sum("payments").alias("payments"),
            count_distinct("user_id").alias("payers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
