"""Scratch space for intermediate tables, on storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from liftwise.session import is_local, scoped_settings
from liftwise.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MERGE_SMALL_CACHED_PARTITIONS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@cache
def _get_local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a process-wide temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="liftwise-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return _get_local_temp_root().name
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def _unique_name(purpose: str) -> str:
    return f"{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared root."""
    return f"{get_shared_root(spark)}/{_unique_name(purpose)}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique folder path under the shared root and delete the folder on exit."""
    root = get_shared_root(spark)
    folder_name = _unique_name("temporary")
    try:
        yield f"{root}/{folder_name}"
    finally:
        Folder(spark, root).remove(folder_name)


def materialize(frame: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet under `within` (default: the shared root) and read it back.

    This truncates its lineage, lets several plans reuse one computation, and gives the planner
    accurate size statistics, so that it is broadcast only if it is small.
    """
    spark = frame.sparkSession
    path = f"{within or get_shared_root(spark)}/{_unique_name(purpose)}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lost blocks are recomputed from its lineage."""
    with scoped_settings(frame.sparkSession, _MERGE_SMALL_CACHED_PARTITIONS):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
