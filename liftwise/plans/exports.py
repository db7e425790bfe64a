"""Export the three input tables as CSV that `run_analysis`, or any other tool, can read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, col, lit, spark_partition_id

from liftwise.operators.shaping import union_all
from liftwise.plans.parallel import run_in_parallel
from liftwise.session import get_shuffle_partitions
from liftwise.sources.positions import with_file_positions
from liftwise.sources.schemas import ANALYSIS_INPUTS
from liftwise.sources.versioned import Version, VersionedFolder

# The time column of each fact table.
FACT_TIME_COLUMNS = {"events": "event_time", "payments": "payment_date"}

# Spark pads part file numbers to five digits, so more files would not sort correctly by name.
_MAX_SORT_PARTITIONS = 100_000


def sort_by_user_and_time(facts: DataFrame, time_column: str) -> DataFrame:
    """Sort facts globally by user and time, nulls last, into roughly equal range partitions.

    The fact ID and input partition ID break ties, so a skewed user or even a large number of
    duplicate rows can be split across partitions.
    """
    sort_keys = [
        asc_nulls_last("user_id"),
        asc_nulls_last(time_column),
        asc(facts.columns[0]),
    ]
    # Without an explicit partition count, Spark coalesces small ranges into fewer files.
    exceeds_limit = get_shuffle_partitions(facts.sparkSession) > _MAX_SORT_PARTITIONS
    partition_args = [_MAX_SORT_PARTITIONS] if exceeds_limit else []
    return (
        facts.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*partition_args, *sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
    )


def export_tables(
    tables: Mapping[str, DataFrame], output: VersionedFolder, sort_facts: bool = True
) -> Version:
    """Publish `users`, `events` and `payments`, or a subset, as folders of CSV with headers."""

    def prepare_table(name: str) -> DataFrame:
        df = tables[name].select(*ANALYSIS_INPUTS[name].names)
        if sort_facts and name in FACT_TIME_COLUMNS:
            return sort_by_user_and_time(df, FACT_TIME_COLUMNS[name])
        return df

    with output.next_version() as draft:
        run_in_parallel(
            output.spark,
            lambda name: draft.replace(name, prepare_table(name), "csv"),
            tables,
        )
    return draft


def read_exported_facts(export: Version) -> DataFrame:
    """Read all exported events and payments, with each row's `position` in read order."""

    def read_fact_table(name: str) -> DataFrame:
        id_column = ANALYSIS_INPUTS[name].names[0]
        time_column = FACT_TIME_COLUMNS[name]
        return with_file_positions(export.read(name)).select(
            lit(name).alias("fact"),
            "position",
            col(id_column).alias("fact_id"),
            "user_id",
            col(time_column).cast("timestamp_ntz").alias("happened_at"),
        )

    return union_all(run_in_parallel(export.spark, read_fact_table, FACT_TIME_COLUMNS))
