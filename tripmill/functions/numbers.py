"""Rounding and NaN/infinity handling for amounts, distances and passenger counts."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Uses a range check to allow Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def sum_finite_revenue() -> Column:
    """Sum the finite `total_amount` values, returning null if there are none."""
    return F.sum(finite_or_null(F.col("total_amount")))


def round_hundredths(value: Column) -> Column:
    """Round the value's shortest decimal representation to two places, with ties away from zero.

    Spark rounds a double by converting it to a string and then a BigDecimal. Nearly all amounts already
    have two decimal places, so they take a fast path that skips the conversion.
    """
    rounded = F.rint(value * 100) / 100 + 0.0
    return F.when(rounded == value, rounded).otherwise(F.round(value, 2))


def truncated_count(value: Column) -> Column:
    """Truncate toward zero, returning null if the result is not representable as a 32-bit integer."""
    return value.try_cast("int")


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform integer ceiling division, exact for any non-negative 64-bit dividend."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
