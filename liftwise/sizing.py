"""Partition sizing based on input size, so that more data means more tasks, not larger ones.

An event takes under 20 bytes in Parquet or in a shuffle file, but over 100 in a hash table.
Operations that hold about one entry per event therefore need far smaller partitions than Spark's
defaults.
"""

import math
import re

from pyspark.sql import SparkSession

from liftwise.session import get_shuffle_partitions

# Target compressed input size per task, roughly half a million events.
BYTES_PER_TASK = 12 * 2**20

# Beyond this many tasks per stage, task size grows instead, up to the session's configured limits.
MAX_TASKS = 20_000

_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
# Unlike `spark.sql.shuffle.partitions`, this does not pin the partition count of streaming state.
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BROADCAST_BY_ESTIMATE = "spark.sql.autoBroadcastJoinThreshold"
_BROADCAST_BY_MEASURE = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as `128m` or `64MB`, into a byte count."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp])?b?", size.strip().lower()).groups("b")
    return int(number) * 1024 ** "bkmgtp".index(unit)


def compute_task_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Compute settings that cap the data per task for an input of `input_bytes` on disk.

    Smaller partition sizes already set on the session are preserved. Broadcast joins use runtime
    statistics only, since file-size estimates make a table of millions of users look small enough
    to broadcast. Shuffle sizing requires adaptive query execution (AQE), which is on by default.
    """
    get_conf = spark.conf.get
    task_bytes = max(BYTES_PER_TASK, math.ceil(input_bytes / MAX_TASKS))
    num_partitions = int(get_conf(_PARTITIONS, None) or get_shuffle_partitions(spark))
    broadcast_threshold = get_conf(_BROADCAST_BY_MEASURE, None) or get_conf(
        _BROADCAST_BY_ESTIMATE
    )
    return {
        **{
            key: str(min(task_bytes, _parse_bytes(get_conf(key))))
            for key in _TASK_SIZES
        },
        _PARTITIONS: str(max(num_partitions, math.ceil(input_bytes / task_bytes))),
        _BROADCAST_BY_MEASURE: broadcast_threshold,
        _BROADCAST_BY_ESTIMATE: "-1",
    }
