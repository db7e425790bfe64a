"""Helpers for reshaping aggregated DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import NumericType


def stack_records(
    df: DataFrame, id_columns: Sequence[str], records: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Explode each row into one row per record, retaining `id_columns`.

    Applied to a global aggregate, this gives a fixed set of rows even for an empty input.
    """
    structs = [
        struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return df.select(*id_columns, inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_measures(df: DataFrame, keys: Sequence[str], **labels: str) -> DataFrame:
    """Unpivot numeric non-key columns so tables with different schemas can be unioned and compared.

    The output columns are the constant `labels`, `key1` and `key2` (the row's keys as strings),
    `measure` and `value`.
    """
    first_key, second_key, *_ = *map(col, keys), lit(None), lit(None)
    records = (
        {
            **{name: lit(label) for name, label in labels.items()},
            "key1": first_key.cast("string"),
            "key2": second_key.cast("string"),
            "measure": lit(field.name),
            "value": col(field.name).cast("double"),
        }
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in keys
    )
    return stack_records(df, [], records)
