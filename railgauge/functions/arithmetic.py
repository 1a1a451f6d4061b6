"""Exact integer arithmetic.

Published metrics have one decimal place. They are represented as integer tenths and divided only
at the end, so aggregation order cannot change the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, lit, pmod, rint, try_divide


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def nearest_div(numerator: Column, denominator: Column) -> Column:
    """Divide integers, rounding half to even. Return null on division by zero."""
    quotient = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return bround(quotient).cast("long")


def to_tenths(value: Column) -> Column:
    """Convert a value with one decimal place to integer tenths."""
    return rint(value * 10).cast("long")


def percent(part: Column, total: Column) -> Column:
    """Return an unrounded percentage, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Compute a percentage from two counts to one decimal place, rounding half to even."""
    return nearest_div(part * 1000, total) / 10
