"""Helpers for building test tables and comparing query results."""

import importlib
import importlib.util
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from liftwise.operators.revenue import user_revenue
from liftwise.queries.catalog import QUERIES
from liftwise.session import build_session
from liftwise.sources import schemas

TABLE_SCHEMAS = {
    "app_users": schemas.USERS,
    "app_events": schemas.DELIVERED_EVENTS,
    "app_payments": schemas.DELIVERED_PAYMENTS,
    "user_updates": schemas.USER_UPDATES,
    "shop_orders": schemas.SHOP_ORDERS,
    "users_csv_lines": schemas.RAW_LINES,
    "events_csv_lines": schemas.RAW_LINES,
    "payments_csv_lines": schemas.RAW_LINES,
}

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}


def start_session() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # The DST gap (02:00 to 03:00 on 2026-03-08) exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
        # The tests run many small plans, so code generation dominates their runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "4g",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def make_arrow_table(schema: StructType, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the given schema.

    Dates, timestamps and decimals may be given as strings. A missing ID (the first column)
    defaults to the 1-based row number.
    """

    def parse_value(field, value):
        parser = _PARSERS.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    with_ids = [
        {schema.names[0]: row_id} | record for row_id, record in enumerate(records, 1)
    ]
    rows = [
        {f.name: parse_value(f, record.get(f.name)) for f in schema}
        for record in with_ids
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, name: str, columns: str, *values: Sequence) -> DataFrame:
    """Build the named warehouse table from row values for the space-separated `columns`."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in values]
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS[name], records), TABLE_SCHEMAS[name]
    )


def make_user_revenue_df(spark: SparkSession, **revenues: Sequence) -> DataFrame:
    """Build a `user_revenue` DataFrame from per-user revenues, keyed by A/B group."""
    user_rows = [
        (group, amount) for group, amounts in revenues.items() for amount in amounts
    ]
    users = table(spark, "app_users", "ab_group", *([group] for group, _ in user_rows))
    payment_rows = [
        (user_id, amount) for user_id, (_, amount) in enumerate(user_rows, 1) if amount
    ]
    return user_revenue(
        users, table(spark, "app_payments", "user_id amount", *payment_rows)
    )


def write_tables(folder: Path, **records: list[dict]) -> str:
    """Write every warehouse table as Parquet. Tables without records are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, records.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb(folder: str, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection.execute(statement)


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module):
        return getattr(importlib.import_module(module), name.upper(), None)
    return None


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(
    actual: DataFrame | Sequence, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that rows match, comparing floats with a tolerance and other values exactly."""

    def sort_key(row: Sequence) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, folder: str, statement: str, ordered: bool = False
) -> None:
    expected = run_duckdb(folder, statement)
    assert result.columns == [column[0] for column in expected.description]
    assert_rows_equal(result, expected.fetchall(), ordered)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans executed in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    ]
