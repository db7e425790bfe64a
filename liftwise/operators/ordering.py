"""Running totals, ranks and exact quantiles without sorting an entire group in one task.

Rows are range-partitioned into bands along the sort order. Each band is scanned independently,
and only one summary row per band is used in the step that requires a total ordering.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from liftwise.functions.numbers import as_column
from liftwise.sources.scratch import materialize

BAND = "band"

_BANDS_PER_E_FOLD = 2048


def value_band(value: Column | str) -> Column:
    """Return a log-scale band index that is monotonically non-decreasing in `value`.

    Each band spans 0.05% of its values' magnitude. All values between -1e20 and 1e20 fit into
    190,000 bands, regardless of row count.
    """
    value = as_column(value).cast("double")
    return floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_E_FOLD)


def with_range_bands(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a band column by range-partitioning on `order` into bands of roughly equal size.

    Range boundaries are sampled, so the result is materialized to keep bands stable across reads.
    """
    banded = df.repartitionByRange(*order).withColumn(BAND, spark_partition_id())
    return materialize(banded, "bands")


def with_running_aggregate(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
    *,
    by: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add a running `F.sum`, `F.min` or `F.max` of each value, ordered by `order` within `by`.

    Rows tied on `order` share a window frame. `band` must be non-decreasing along `order`. For
    each name in `values`, the column `<name>_overall` holds the aggregate of the whole group.
    """
    banded = df.withColumns({"_band": band, "_is_row": lit(True), **values})
    group_window = Window.partitionBy(*by).orderBy("_band")
    preceding_bands = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Prepend an offset row to each band, holding the aggregate of all preceding bands.
    band_offsets = (
        banded.groupBy(*by, "_band")
        .agg(*(aggregate(name).alias(name) for name in values))
        .select(
            *by,
            "_band",
            lit(False).alias("_is_row"),
            *(aggregate(name).over(preceding_bands).alias(name) for name in values),
            *(
                aggregate(name).over(all_bands).alias(f"{name}_overall")
                for name in values
            ),
        )
    )
    running_window = Window.partitionBy(*by, "_band").orderBy("_is_row", *order)
    output_columns = [*values, *(f"{name}_overall" for name in values)]
    return (
        banded.unionByName(band_offsets, allowMissingColumns=True)
        .withColumns(
            {name: aggregate(name).over(running_window) for name in output_columns}
        )
        .filter("_is_row")
        .drop("_band", "_is_row")
    )


def cumulative_value_counts(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return cumulative counts for each distinct non-null value of `column` per group.

    `ties` counts the rows equal to the value, `up_to` the rows less than or equal to it, and
    `up_to_overall` all non-null rows in the group.
    """
    counts = (
        df.groupBy(*by, column).agg(count(column).alias("ties")).filter(col("ties") > 0)
    )
    return with_running_aggregate(
        counts,
        F.sum,
        {"up_to": col("ties")},
        by=by,
        band=value_band(column),
        order=[column],
    )


def exact_quantiles(
    df: DataFrame, column: str, percentiles: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's value count (`rows`) and named percentiles by linear interpolation."""

    def interpolate_percentile(percentile: int) -> Column:
        scaled_rank = (col("up_to_overall") - 1) * percentile
        lower = F.min(when(col("up_to") * 100 > scaled_rank, col(column)))
        upper = F.min(when((col("up_to") - 1) * 100 >= scaled_rank, col(column)))
        return lower + (upper - lower) * (F.max(scaled_rank % 100) / 100)

    return (
        cumulative_value_counts(df, column, by)
        .groupBy(*by)
        .agg(
            F.sum("ties").alias("rows"),
            *(
                interpolate_percentile(percentile).alias(name)
                for name, percentile in percentiles.items()
            ),
        )
    )
