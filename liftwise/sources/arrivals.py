"""Split historical data into batches by arrival time for backfills."""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from liftwise.functions.calendar import time_literal

# Backfills use one batch per this many rows (tens of gigabytes), with a minimum of three batches.
ROWS_PER_BATCH = 2_000_000_000
MIN_BATCHES = 3


def build_period_filters(
    cutoffs: Sequence[datetime], time_col: str = "received_at"
) -> list[Column]:
    """Build filters for rows before the first cutoff, between cutoffs, and at or after the last."""
    before_cutoff = [
        lit(False),
        *(col(time_col) < time_literal(ts) for ts in cutoffs),
        lit(True),
    ]
    return [
        ~before_start & before_end
        for before_start, before_end in pairwise(before_cutoff)
    ]


def build_equal_period_filters(
    tables: Sequence[DataFrame],
    num_periods: int | None = None,
    time_col: str = "received_at",
) -> list[Column]:
    """Build filters that split the tables' combined time range into equal-length periods.

    If `num_periods` is omitted, it is derived from the total row count.
    """
    timestamps = reduce(DataFrame.union, (table.select(time_col) for table in tables))
    start, end, row_count = timestamps.agg(
        F.min(time_col), F.max(time_col), count("*")
    ).first()
    num_periods = num_periods or max(math.ceil(row_count / ROWS_PER_BATCH), MIN_BATCHES)
    if start is None:
        return build_period_filters([], time_col)
    return build_period_filters(
        [start + (end - start) * i / num_periods for i in range(1, num_periods)],
        time_col,
    )
