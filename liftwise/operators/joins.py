"""Join strategies for skewed keys and for inputs of very different sizes."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType

from liftwise.operators.sketches import find_frequent_keys
from liftwise.session import get_shuffle_partitions

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 10_000

# Maximum number of keys to salt. Any remaining key accounts for less than 0.1% of the rows.
MAX_SALTED_KEYS = 1_000

# Maximum number of 64-bit keys to broadcast (tens of megabytes as a hash table).
MAX_BROADCAST_KEYS = 1_000_000

# Using more than a few salts per shuffle partition does not reduce skew any further.
_SALTS_PER_PARTITION = 8


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on `join_keys`, treating nulls as equal."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions).drop(
        *right_aliases.values()
    )


def _salt_count(rows_per_key: DataFrame) -> Column:
    """Build an expression for the number of salts a key needs, from per-key row counts."""
    key, count_column = rows_per_key.columns
    hot_keys = rows_per_key.filter(col(count_column) > ROWS_PER_SALT).orderBy(
        desc(count_column), key
    )
    hot_counts = dict(hot_keys.limit(MAX_SALTED_KEYS).collect())
    if not hot_counts:
        return lit(1)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(rows_per_key.sparkSession)
    keys = lit(list(hot_counts)).cast(ArrayType(rows_per_key.schema[key].dataType))
    salt_counts = lit(
        [
            min(math.ceil(count / ROWS_PER_SALT), max_salts)
            for count in hot_counts.values()
        ]
    )
    return when(
        col(key).isin(*hot_counts), map_from_arrays(keys, salt_counts)[col(key)]
    ).otherwise(1)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    counted_in: str | None = None,
    may_be_hot: Column | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their fact rows across tasks.

    Hot keys are detected with a frequency sketch of `facts`, unless `counted_in` names a lookup
    column that already holds each key's fact count. Only the lookup rows of hot keys are
    replicated. Fact rows with a null key never match, and are also spread across tasks. If most
    rows cannot have a hot key, pass a `may_be_hot` filter to sketch only the remaining rows.

    The salt is derived from the input partition ID. Unlike a random number or row position, it is
    stable across task retries, and unlike a hash, it can separate identical rows.
    """
    candidates = facts if may_be_hot is None else facts.filter(may_be_hot)
    key_counts = lookup if counted_in else find_frequent_keys(candidates, key)
    num_salts = _salt_count(key_counts.select(key, counted_in or "approx_rows"))
    partition_id = spark_partition_id()
    facts = facts.withColumn(
        "_salt", when(isnull(key), partition_id).otherwise(partition_id % num_salts)
    )
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return facts.join(lookup, [key, "_salt"], how).drop("_salt")


def _broadcast_keys(changes: DataFrame, key: str) -> DataFrame | None:
    return (
        broadcast(changes.select(key))
        if changes.count() <= MAX_BROADCAST_KEYS
        else None
    )


def prefilter_by_keys(
    changes: DataFrame, key: str, *tables: DataFrame
) -> list[DataFrame]:
    """Prefilter large tables for a join with a materialized or cached batch of changes.

    For a small batch, a broadcast semi join filters each table during the scan, so the subsequent
    join avoids shuffling the full table. For a large batch, the tables are returned unchanged.
    """
    changed_keys = _broadcast_keys(changes, key)
    return [
        table if changed_keys is None else table.join(changed_keys, key, "left_semi")
        for table in tables
    ]


def merge_by_key(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a batch of changes into `target`, using `combine` to reduce rows to one per key.

    For a small batch, unaffected rows pass through without a shuffle. The batch is read more
    than once, so it should be materialized or cached.
    """
    changed_keys = _broadcast_keys(changes, key)
    if changed_keys is None:
        return combine(target.unionByName(changes))
    upserted = combine(target.join(changed_keys, key, "left_semi").unionByName(changes))
    return target.join(changed_keys, key, "left_anti").unionByName(upserted)
