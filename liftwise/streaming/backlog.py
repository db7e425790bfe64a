"""Historical data staged in a job's folder for replay, one arrival period at a time."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from liftwise.sources.files import Folder

LANDING = "landing"
PERIOD = "period"

# Holds the name of the backlog folder. Written only once the backlog is complete.
_POINTER_FILE = "backlog.txt"


class Backlog:
    """Staged `<input>/period=<n>` partitions, moved to `landing` when they are due."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._files = Folder(spark, folder)
        self._own_parts: list[str] = []

    def exists(self) -> bool:
        return self._files.contains(_POINTER_FILE)

    def write(self, inputs: Mapping[str, DataFrame], period_count: int) -> None:
        """Write each input partitioned by `period`. The backlog is visible only once complete."""
        backlog_folder = f"backlog-{uuid.uuid4().hex}"
        for name, df in inputs.items():
            df.write.partitionBy(PERIOD).parquet(
                f"{self._folder}/{backlog_folder}/{name}"
            )
            for partition in (
                f"{name}/{PERIOD}={period}" for period in range(period_count)
            ):
                self._own_parts.append(partition)
                # An empty period still needs a file to trigger a micro-batch.
                if not self._files.contains(f"{backlog_folder}/{partition}"):
                    df.limit(0).write.parquet(
                        f"{self._folder}/{backlog_folder}/{partition}"
                    )
        self._files.create_text(
            _POINTER_FILE, backlog_folder, f"{backlog_folder}.draft"
        )

    def land(self, name: str, period: int) -> None:
        """Move an input's partition into its landing folder, if it is still staged."""
        partition = f"{name}/{PERIOD}={period}"
        staged_path = f"{self._files.read_text(_POINTER_FILE)}/{partition}"
        if self._files.contains(staged_path):
            self._files.move(staged_path, f"{LANDING}/{partition}")

    def remove_own_parts(self) -> None:
        """Delete the landed partitions this instance wrote, leaving those from earlier runs."""
        for partition in self._own_parts:
            self._files.remove(f"{LANDING}/{partition}")
