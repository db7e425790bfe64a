"""Shared helpers for corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from liftwise.session import scoped_settings
from liftwise.sources.scratch import materialize

_MATERIALISE_CONF = {
    # Upstream shuffle files are no longer needed once the table has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    Spark re-evaluates an expression referenced in an array lambda for every element, which would
    make processing quadratic in the length of the text.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the first row per key, ordered by `order_col`.

    If there are no duplicates, only the keys are shuffled.
    """
    keyed_df = df.filter(col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return keyed_df
    window = Window.partitionBy(key).orderBy(
        asc_nulls_last(f"row.{order_col}"), to_json("row")
    )
    return (
        keyed_df.select(key, struct("*").alias("row"))
        .withColumn("place", row_number().over(window))
        .filter(col("place") == 1)
        .select("row.*")
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join `results` to `docs` on `doc_id`, overwriting document columns with the same name."""
    result_cols = [name for name in results.columns if name != "doc_id"]
    return docs.drop(*result_cols).join(results, "doc_id", how)


def sample_training_rows(
    df: DataFrame, key: str, limit: int, seed: int = 0
) -> DataFrame:
    """Sample up to `limit` training rows, taking those with the smallest seeded key hashes."""
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    # Pre-filter by hash so that each task does not emit its own top `limit` rows.
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash, key).limit(limit)


def materialise(df: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """Write an intermediate table to shared storage and clean up its upstream shuffle files."""
    with scoped_settings(df.sparkSession, _MATERIALISE_CONF):
        return materialize(df, purpose, within)
