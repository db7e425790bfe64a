"""Input profiling and data quality checks to run before an analysis."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collate,
    count_if,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    to_date,
    when,
)

from liftwise.functions.arrival import is_late
from liftwise.functions.bit_sets import bit_mask, block_index
from liftwise.functions.numbers import sum_or_zero
from liftwise.operators.shaping import stack_records, union_all
from liftwise.vocabulary import ARMS, ATTRIBUTE_COLUMNS, GROUP, Arms


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            lit(len(df.columns)).cast("long").alias("column_count"),
        )
        for name, df in tables.items()
    )


def preview_table(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest IDs, so the preview is independent of storage layout."""
    return df.orderBy(df.columns[0]).limit(num_rows)


def find_label_variants(
    users: DataFrame, attributes: Sequence[str] = GROUP + ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Find labels that differ from a more common one only in case, padding or Unicode form.

    Analyses match labels exactly, so each variant splits a segment or drops users from an arm.
    Frequency ties for `usual_label` are broken by code point order. Padding is any leading or
    trailing Unicode whitespace. Control and format characters, such as a zero-width space, make
    a label distinct.
    """
    stripped = regexp_replace("label", r"(?U)\A\s+|\s+\z", "")
    # The collation ignores control and format characters, so mask them and compare them separately.
    masked = regexp_replace(stripped, r"[\p{Cc}\p{Cf}]", "\N{REPLACEMENT CHARACTER}")
    match_keys = [
        collate(masked, "UNICODE_CI"),
        regexp_replace(stripped, r"[^\p{Cc}\p{Cf}]", ""),
    ]
    variant_window = Window.partitionBy("attribute", *match_keys).orderBy(
        desc("users"), "label"
    )
    return (
        users.groupBy(*attributes)
        .agg(F.count("*").alias("users"))
        .unpivot("users", list(attributes), "attribute", "label")
        .groupBy("attribute", "label")
        .agg(F.sum("users").alias("users"))
        .withColumn("usual_label", first("label").over(variant_window))
        .filter(col("label") != col("usual_label"))
    )


def _build_count_aggregates(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> list[Column]:
    """Build aggregates that count total rows, nulls per column and rows failing each check."""
    null_conditions = {f"null_{name}": isnull(name) for name in df.columns}
    conditions = {"total_rows": lit(True), **null_conditions, **failure_conditions}
    return [count_if(condition).alias(name) for name, condition in conditions.items()]


def _build_check_results(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Unpivot the single row of `counts` to one row per check, adding a duplicate ID check."""
    id_column = df.columns[0]
    block_counts = df.groupBy(block_index(id_column)).agg(
        bit_count(bit_or(bit_mask(id_column))).alias("ids")
    )
    distinct_id_count = block_counts.agg(sum_or_zero("ids")).scalar()
    counts = counts.withColumn("repeated_id", col("total_rows") - distinct_id_count)
    check_names = counts.drop("total_rows").columns
    records = (
        {"check_name": lit(name), "failed_rows": col(name)} for name in check_names
    )
    return stack_records(counts, ["total_rows"], records).select(
        "check_name", "failed_rows", "total_rows"
    )


def _check_facts(
    facts: DataFrame, users: DataFrame, time_column: str, **failure_conditions: Column
) -> DataFrame:
    """Check a fact table via daily per-user counts, also counting unknown-user and pre-signup rows."""
    daily_counts = facts.groupBy("user_id", to_date(time_column).alias("day")).agg(
        *_build_count_aggregates(facts, failure_conditions)
    )
    known_users = users.select("user_id", "signup_date", lit(True).alias("known"))
    row_count = col("total_rows")
    counts = {
        name: col(name) for name in daily_counts.drop("user_id", "day").columns
    } | {
        "unknown_user": when(isnotnull("user_id") & isnull("known"), row_count),
        "before_signup": when(col("day") < col("signup_date"), row_count),
    }
    totals = (sum_or_zero(count).alias(name) for name, count in counts.items())
    return _build_check_results(
        facts, daily_counts.join(known_users, "user_id", "left").agg(*totals)
    )


def check_users(users: DataFrame, arms: Arms = ARMS) -> DataFrame:
    """Count users with nulls, duplicate IDs or a group that is neither control nor test."""
    failure_conditions = {"unknown_arm": ~(arms.is_control | arms.is_test)}
    return _build_check_results(
        users, users.agg(*_build_count_aggregates(users, failure_conditions))
    )


def check_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Count events with nulls, duplicate IDs, unknown users or implausible timestamps."""
    is_future = col("event_time") > col("received_at")
    return _check_facts(
        events, users, "event_time", future_time=is_future, late=is_late()
    )


def check_payments(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Count payments with nulls, duplicate IDs, unknown users or negative amounts."""
    return _check_facts(
        payments, users, "payment_date", negative_amount=col("amount") < 0
    )
