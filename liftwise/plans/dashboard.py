"""CSV exports of the five results, for tools that can only read from fixed paths.

A refresh writes all results to its own staging folder before renaming them into place, so a path
never contains a partially written table. Replaced results and staging folders from interrupted
refreshes are moved to `_archive` and retained:

    <folder>/funnel_by_group.csv/part-...
    <folder>/_archive/<refresh>/funnel_by_group.csv/part-...

The file system must support atomic folder renames, as HDFS and local disks do.
"""

import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from liftwise.operators.shaping import unpivot_measures, union_all
from liftwise.plans.analysis import RESULT_KEYS, compute_results, sort_for_report
from liftwise.plans.parallel import run_in_parallel
from liftwise.sources.csv_files import read_csv, read_header, write_csv
from liftwise.sources.files import Folder
from liftwise.sources.scratch import materialize, temporary_folder

# The fixed path of each result within the dashboard's folder.
FILE_NAMES = {
    "funnel": "funnel_by_group.csv",
    "ab_metrics": "ab_group_metrics.csv",
    "segments": "segment_metrics.csv",
    "ab_test": "ab_test_results.csv",
    "retention": "cohort_retention.csv",
}

ARCHIVE = "_archive"

# Marker file that identifies a result folder as written by a refresh.
_OWNER_MARKER = "_written_by_liftwise"
_STAGING_FOLDER_PATTERN = re.compile(r"_refresh-[0-9]{8}T[0-9]{6}-[0-9a-f]{32}")


class Dashboard:
    """A folder containing the latest results. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = Folder(spark, folder)

    def refresh(self, users: DataFrame, events: DataFrame, payments: DataFrame) -> None:
        """Compute and publish the results.

        Raises `FileExistsError` if an output path exists but was not written by a refresh. Empty
        labels are treated as null, since CSV does not distinguish the two.
        """
        for name in filter(self._files.contains, FILE_NAMES.values()):
            if not self._files.contains(f"{name}/{_OWNER_MARKER}"):
                raise FileExistsError(
                    f"{self.folder}/{name} was not written by a refresh"
                )
        refresh_id = f"refresh-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        staging_folder = f"_{refresh_id}"

        with temporary_folder(self.spark) as temp_folder:
            results = compute_results(
                users.replace("", None), events, payments, temp_folder
            )

            def stage_result(result_name: str) -> None:
                path = f"{self.folder}/{staging_folder}/{FILE_NAMES[result_name]}"
                write_csv(
                    sort_for_report(
                        result_name,
                        materialize(results[result_name], result_name, temp_folder),
                    ),
                    path,
                )
                Folder(self.spark, path).create_text(
                    _OWNER_MARKER, refresh_id, f"{_OWNER_MARKER}.draft"
                )

            run_in_parallel(self.spark, stage_result, results)

        for name in FILE_NAMES.values():
            if self._files.contains(name):
                self._files.move(name, f"{ARCHIVE}/{refresh_id}/{name}")
            self._files.move(f"{staging_folder}/{name}", name)
        self._files.remove(staging_folder)
        for stale_folder in filter(
            _STAGING_FOLDER_PATTERN.fullmatch, self._files.names()
        ):
            self._files.move(stale_folder, f"{ARCHIVE}/stopped{stale_folder}")

    def figures(self) -> DataFrame:
        """Return a materialized snapshot of all numeric values, read using only the fixed paths."""

        def read_measures(result_name: str) -> DataFrame:
            path = f"{self.folder}/{FILE_NAMES[result_name]}"
            keys = RESULT_KEYS[result_name]
            string_columns = {*keys, "statistical_test"}
            fields = [
                StructField(
                    name, StringType() if name in string_columns else DoubleType()
                )
                for name in read_header(self.spark, path)
            ]
            df = read_csv(self.spark, path, StructType(fields))
            return unpivot_measures(df, keys, file_name=FILE_NAMES[result_name])

        return materialize(
            union_all(run_in_parallel(self.spark, read_measures, FILE_NAMES)), "figures"
        )


def changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Align two `Dashboard.figures` snapshots by key, with null where either lacks a value."""
    return (
        union_all([previous.withColumnRenamed("value", "previous_value"), current])
        .groupBy("file_name", "key1", "key2", "measure")
        .agg(
            F.max("previous_value").alias("previous_value"),
            F.max("value").alias("value"),
        )
    )
