"""Match purchase events to payments received within a time window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from liftwise.functions.calendar import time_bucket
from liftwise.functions.numbers import sum_or_zero
from liftwise.operators.ordering import with_running_aggregate
from liftwise.operators.shaping import stack_records, union_all

MATCH_WINDOW = timedelta(hours=72)

# Short enough to split a burst of charges, long enough to limit the number of bands per day.
_BAND_SECONDS = 10


def match_payments(
    purchases: DataFrame, charges: DataFrame, window: timedelta = MATCH_WINDOW
) -> DataFrame:
    """Add the count (`payments`) and exact sum (`amount`) of the charges matching each purchase.

    A charge matches if it has the same user and date as the purchase and was received within
    `window` of it. A range join would compare every purchase and charge per user and day, which
    is costly for high-volume accounts. Instead, subtract the running total of charges at the
    window's start from the total at its end.
    """
    received_at = col("received_at")
    sign = col("sign")
    # Bounds are inclusive: on ties, a window's start sorts before the charges and its end after.
    window_bounds = stack_records(
        purchases.withColumn("payment_date", to_date("event_time")),
        [*purchases.columns, "payment_date"],
        [
            {"at": received_at - window, "sign": lit(-1)},
            {"at": received_at + window, "sign": lit(1)},
        ],
    )
    charge_rows = charges.select(
        "user_id",
        "payment_date",
        "amount",
        received_at.alias("at"),
        lit(0).alias("sign"),
    )
    running_totals = with_running_aggregate(
        union_all([window_bounds, charge_rows]),
        F.sum,
        {"payments": (sign == 0).cast("long"), "amount": col("amount")},
        by=["user_id", "payment_date"],
        band=time_bucket("at", _BAND_SECONDS),
        order=["at", "sign"],
    )
    window_sums = [
        sum_or_zero(col(name) * sign).alias(name) for name in ("payments", "amount")
    ]
    return (
        running_totals.filter(sign != 0).groupBy(*purchases.columns).agg(*window_sums)
    )
