"""Sums, percentages and means. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    nullifzero,
    try_divide,
    when,
    zeroifnull,
)

# Wide enough to hold 200 times any 64-bit sum.
_INTEGER_DECIMAL_TYPE = "decimal(24, 0)"


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the values, or 0 if there are none."""
    return zeroifnull(F.sum(value))


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return try_divide(part * 100.0, total)


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer, with ties away from zero.

    Uses integer arithmetic because floating-point error on large sums can round values near .5
    in the wrong direction.
    """
    dividend = dividend.cast(_INTEGER_DECIMAL_TYPE)
    divisor = divisor.cast(_INTEGER_DECIMAL_TYPE)
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return call_function("div", dividend * 2 + rounding_offset, nullifzero(divisor * 2))


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded like `rounded_ratio`."""
    return rounded_ratio(part.cast(_INTEGER_DECIMAL_TYPE) * 100, total)


def rounded_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean of integer values, rounded like `rounded_ratio`."""
    return rounded_ratio(F.sum(value), count(value))
