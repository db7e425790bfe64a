"""Grouping, joining and ranking for skewed data, where a hot key may hold a third of all rows.

Each key is salted into as many buckets as there are shuffle partitions. Per-key operations process
one row per bucket, and the results are joined back on key and salt. These functions scan their
input twice, so it should be materialised or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from liftwise.operators.joins import null_safe_join
from liftwise.operators.ordering import BAND, with_range_bands, with_running_aggregate
from liftwise.session import get_shuffle_partitions

SALT = "lane"

_HASH_BITS = 52


def with_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a salt column derived from `hash_cols`, so it is deterministic across task retries."""
    num_buckets = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(SALT, pmod(xxhash64(*hash_cols), lit(num_buckets)))


def with_group_leader(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the minimum `doc_id` (`leader`) and row count (`group_size`) of each `keys` group."""
    salted_df = with_salt(docs, "doc_id")
    window = Window.partitionBy(*keys)
    group_stats_df = (
        salted_df.groupBy(*keys, SALT)
        .agg(F.min("doc_id").alias("leader"), count("*").alias("group_size"))
        .withColumns(
            {
                "leader": F.min("leader").over(window),
                "group_size": F.sum("group_size").over(window),
            }
        )
    )
    return null_safe_join(salted_df, group_stats_df, [*keys, SALT]).drop(SALT)


def salted_lookup_join(docs: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join documents to a lookup table with one row per key. The join is null-safe."""
    salted_df = with_salt(docs, "doc_id")
    salted_lookup_df = null_safe_join(
        salted_df.select(key, SALT).distinct(), lookup, [key]
    )
    return null_safe_join(salted_df, salted_lookup_df, [key, SALT]).drop(SALT)


def with_shuffled_offset(
    docs: DataFrame, output_col: str, weight: Column, seed: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive cumulative sum of `weight`, in seeded random order per `by` group."""
    id_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS)
    band = floor(id_hash / 2.0**_HASH_BITS * get_shuffle_partitions(docs.sparkSession))
    totals = with_running_aggregate(
        docs,
        F.sum,
        {output_col: weight.cast("long")},
        by=by,
        band=band,
        order=[id_hash, "doc_id"],
    )
    return totals.withColumn(output_col, col(output_col) - weight).drop(
        f"{output_col}_overall"
    )


def with_sorted_offsets(
    df: DataFrame, order: Sequence[Column | str], **weights: Column
) -> DataFrame:
    """Range-sort the rows and add an exclusive cumulative sum for each named weight.

    `order` must uniquely identify each row.
    """
    values = {name: weight.cast("long") for name, weight in weights.items()}
    banded_df = with_range_bands(df, order)
    totals = with_running_aggregate(
        banded_df, F.sum, values, by=[], band=col(BAND), order=order
    )
    offsets = {name: col(name) - value for name, value in values.items()}
    return totals.withColumns(offsets).drop(
        BAND, *(f"{name}_overall" for name in values)
    )
