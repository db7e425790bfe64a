"""Test statistics and p-values as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, reflect, sqrt, try_divide, when

from liftwise.functions.numbers import as_column

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.959964

# Smaller p-values are reported as 0 because doubles lose precision near underflow.
MIN_P_VALUE = 1e-300


def _erfc(x: Column) -> Column:
    """Compute the complementary error function using the Commons Math bundled with Spark."""
    erf_class = lit("org.apache.commons.math3.special.Erf")
    return when(x.isNotNull(), reflect(erf_class, lit("erfc"), x).cast("double"))


def two_sided_p_value(z: Column | str) -> Column:
    """Return twice the standard normal upper-tail probability at `z`, capped at 1."""
    z = as_column(z)
    p_value = _erfc(z / math.sqrt(2))
    return when(z <= 0, 1.0).when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def chi_square_p_value(statistic: Column | str) -> Column:
    """Return the upper-tail probability of a chi-square statistic with one degree of freedom."""
    return two_sided_p_value(sqrt(statistic))


def yates_chi_square(
    first_successes: Column | str,
    first_size: Column | str,
    second_successes: Column | str,
    second_size: Column | str,
) -> Column:
    """Compute the chi-square statistic for two proportions with Yates' continuity correction.

    Returns null if any marginal total of the 2x2 contingency table is 0. Counts are cast to double
    first because their products overflow 64-bit integers at a few hundred thousand users.
    """
    x1, n1, x2, n2 = (
        as_column(count).cast("double")
        for count in (first_successes, first_size, second_successes, second_size)
    )
    n, successes = n1 + n2, x1 + x2
    corrected_diff = greatest(F.abs(x1 * n2 - x2 * n1) - n / 2, lit(0.0))
    return try_divide(
        n * F.pow(corrected_diff, 2), n1 * n2 * successes * (n - successes)
    )
