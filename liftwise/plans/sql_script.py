"""Run an analyst's SQL script and publish the result of each statement."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from liftwise.operators.sql_reports import run_script
from liftwise.sources.versioned import Version, VersionedFolder


def publish_script(
    script: str, tables: Mapping[str, DataFrame], output: VersionedFolder
) -> Version:
    """Publish the result of statement n as the table `statement_<n>`; if any fails, publish none.

    Statements that return no columns, such as `CREATE TEMP VIEW`, run but produce no table.
    """

    def write_result(statement_number: int, result: DataFrame) -> None:
        if result.columns:
            draft.replace(f"statement_{statement_number}", result)

    with output.next_version() as draft:
        draft.tables.clear()
        run_script(output.spark, script, tables, write_result)
    return draft
