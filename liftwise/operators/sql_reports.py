"""Spark SQL reports for analysts, and helpers for running custom SQL scripts."""

import re
from collections.abc import Callable, Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from liftwise.operators.funnel import RATE_DECIMALS
from liftwise.vocabulary import FUNNEL, STAGE_EVENTS

# Matches line comments and quoted text as whole tokens, so semicolons inside them are ignored.
# Otherwise matches a block comment opener or a single non-whitespace character.
_SCRIPT_TOKEN = re.compile(
    r"""--[^\r\n]* | /\* | \b[rR]'[^']*' | \b[rR]"[^"]*" | `[^`]*`
        | '(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | \S""",
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any existing one. No data is copied."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register `tables` as views, run the query and return its result."""
    register_views(tables)
    return spark.sql(query)


def split_statements(script: str) -> list[str]:
    """Split on semicolons outside quotes and comments, skipping empty or comment-only statements."""
    statements = []
    start = 0
    position = 0
    has_code = False
    comment_depth = 0
    while token := (_COMMENT_DELIMITER if comment_depth else _SCRIPT_TOKEN).search(
        script, position
    ):
        position = token.end()
        if token[0] in ("/*", "*/"):
            comment_depth += 1 if token[0] == "/*" else -1
        elif token[0] == ";":
            statements += [script[start : token.start()]] * has_code
            start, has_code = position, False
        elif not token[0].startswith("--"):
            has_code = True
    return statements + [script[start:]] * (has_code or comment_depth > 0)


def run_script(
    spark: SparkSession,
    script: str,
    tables: Mapping[str, DataFrame],
    on_result: Callable[[int, DataFrame], object],
) -> None:
    """Run each statement in order, calling `on_result` with its 1-based number and its result.

    `on_result` should display or write the result. Execution stops at the first failure with a
    `ValueError` that includes the statement number.
    """
    register_views(tables)
    for number, statement in enumerate(split_statements(script), 1):
        try:
            on_result(number, spark.sql(statement))
        except (PySparkException, Py4JJavaError) as error:
            raise ValueError(f"statement {number} failed: {error}") from error


def _rounded_ratio_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Return SQL for a ratio rounded half away from zero, using integer arithmetic."""
    scale = 10**decimals
    scaled_numerator = f"{numerator} * {2 * scale} + IF({numerator} < 0, -{denominator}, {denominator})"
    return f"(({scaled_numerator}) DIV (2 * {denominator})) / {scale}D"


# Reads the views `users` and `payments`. Unlike `revenue.segment_metrics`, it rounds its rates
# and keeps users with a null channel or platform as separate segments.
SEGMENT_REPORT = f"""
SELECT channel, platform, members AS users, buyers, DOUBLE(earned) AS revenue,
       {_rounded_ratio_sql("buyers", "members", RATE_DECIMALS)} AS conversion_rate,
       {_rounded_ratio_sql("earned", "members", 2)} AS arpu
FROM (
    SELECT channel, platform, count(*) AS members, count_if(paid > 0) AS buyers,
           zeroifnull(sum(paid)) AS earned
    FROM users
    LEFT JOIN (SELECT user_id, sum(amount) AS paid FROM payments GROUP BY ALL) USING (user_id)
    GROUP BY ALL
)
ORDER BY earned DESC, channel, platform
"""


def _format_column_list(indent: int, columns: Iterable[str]) -> str:
    return f",\n{' ' * indent}".join(columns)


_STAGE_FLAGS = [
    f"any(event_name = '{stage.event}') AS has_{stage.event}" for stage in FUNNEL
]
_STAGE_COUNTS = [f"count_if(has_{stage.event}) AS {stage.column}" for stage in FUNNEL]
_STAGE_RATES = [
    f"{_rounded_ratio_sql(stage.column, 'users', RATE_DECIMALS)} AS {stage.rate_column}"
    for stage in FUNNEL
    if stage.rate_column
]

# Reads the views `users` and `events`. Equivalent to `funnel.funnel` with default arguments.
FUNNEL_REPORT = f"""
SELECT *,
       {_format_column_list(7, _STAGE_RATES)}
FROM (
    SELECT ab_group,
           count(*) AS users,
           {_format_column_list(11, _STAGE_COUNTS)}
    FROM users
    LEFT JOIN (
        SELECT user_id,
               {_format_column_list(15, _STAGE_FLAGS)}
        FROM events
        WHERE event_name IN {STAGE_EVENTS}
        GROUP BY ALL
    ) USING (user_id)
    GROUP BY ALL
)
ORDER BY ab_group
"""

# Both reports as one script for analysts to edit.
REPORTS_SCRIPT = f"""\
-- Users per experiment group and funnel stage. Rates are rounded in whole-number arithmetic.
{FUNNEL_REPORT.strip()};

-- Users, buyers and revenue per channel and platform, best earners first.
{SEGMENT_REPORT.strip()};
"""
