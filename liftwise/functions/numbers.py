"""Ratios, rounding and number formatting. A null input or zero denominator produces null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, try_divide, try_mod, when


def as_column(value: Column | str) -> Column:
    """Accept a Column or a column name, as built-in Spark functions do, and return a Column."""
    return col(value) if isinstance(value, str) else value


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns as doubles."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Column | str, count: Column | str, places: int) -> Column:
    """Divide a count or monetary amount by a count, rounding half away from zero.

    Uses integer arithmetic because rounding a double, or a decimal quotient that Spark has already
    rounded, is inaccurate near ties. `places` must be at least 2 for monetary amounts.
    """
    scaled = (as_column(numerator).cast("decimal(30,2)") * 10**places).cast(
        "decimal(34,0)"
    )
    count = as_column(count)
    dividend = F.abs(scaled) * 2 + count
    quotient = try_divide(dividend - try_mod(dividend, count * 2), count * 2)
    return when(scaled < 0, -quotient).otherwise(quotient).cast("double") / 10**places


def relative_uplift(control: Column | str, test: Column | str) -> Column:
    """Return the uplift of test over control as a fraction of the control value."""
    return ratio(test, control) - 1


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def fixed_text(value: Column | str, places: int) -> Column:
    """Format a number to `places` decimals without separators, rounding half away from zero."""
    # Casting to ten decimals removes floating-point error that would turn 7.125 into 7.124999...
    return F.round(as_column(value).try_cast("decimal(38,10)"), places).cast("string")


def percent_text(fraction: Column | str, places: int = 2) -> Column:
    """Format a fraction as a percentage, e.g. `7.25%`."""
    return concat(fixed_text(as_column(fraction) * 100, places), lit("%"))
