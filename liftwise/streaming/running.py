"""Running totals per key in Spark's state store, with per-batch deltas.

A streaming aggregation emits a key's new total but not its previous one. Unioning the batch's
input rows with the totals recovers the previous total by subtraction. This shows when a key first
appears or crosses a threshold, at a cost proportional to the batch rather than the full history.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftwise.operators.shaping import union_all


def track_totals(
    stream: DataFrame, key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Return a stream of running sums per key, unioned with the input rows that updated them."""
    deltas = stream.select(
        key, *(value.alias(name) for name, value in measures.items())
    )
    totals = deltas.groupBy(key).agg(
        *(F.sum(name).alias(f"{name}_after") for name in measures)
    )
    return union_all([totals, deltas])


def totals_before_and_after(
    batch_df: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Compute `<measure>_before` and `<measure>_after` for each key in a `track_totals` batch."""
    new_totals = {name: F.max(f"{name}_after") for name in measures}
    return batch_df.groupBy(key).agg(
        *(
            (total - F.sum(name)).alias(f"{name}_before")
            for name, total in new_totals.items()
        ),
        *(total.alias(f"{name}_after") for name, total in new_totals.items()),
    )
