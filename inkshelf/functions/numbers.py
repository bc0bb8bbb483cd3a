"""Exact arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` for integers to one decimal place, rounding half away from zero.

    Returns null if ``total`` is zero. The exact quotient is rounded once to avoid double rounding.
    """
    numerator = F.abs(part.cast("decimal(20,0)"))
    denominator = F.abs(total.cast("decimal(20,0)"))
    scaled = numerator * 2000 + denominator
    magnitude = (scaled - scaled % (denominator * 2)) / (denominator * 20)
    return F.when(
        total != 0, F.when((part < 0) == (total < 0), magnitude).otherwise(-magnitude)
    )
