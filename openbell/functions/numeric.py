"""Arithmetic that is safe for null, NaN, infinite and zero inputs, with or without ANSI mode."""

import math
import operator
from collections.abc import Iterable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    format_string,
    isnan,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
)

MISSING_METRIC = -1.0
METRIC_DECIMALS = 6

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinities."""
    return when(~isnan(value), as_column(value))


def parse_decimal(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null if invalid or non-finite."""
    return finite_or_null(when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for any bigint."""
    return call_function("div", dividend, lit(divisor))


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Compute ceil(fraction * count) in integer arithmetic, so that 0.9 * 10 is exactly 9."""
    ratio = Fraction(fraction).limit_denominator(10_000)
    return integer_divide(
        count * ratio.numerator + (ratio.denominator - 1), ratio.denominator
    )


def log_ratio(value: Column, previous: Column) -> Column:
    """Return ln(value / previous) if both are positive, otherwise null."""
    return when((value > 0) & (previous > 0), log(try_divide(value, previous)))


def min_max_scale(value: Column, lo: Column, hi: Column) -> Column:
    """Scale values from [lo, hi] to [0, 1]. A constant series maps to 0."""
    return (value - lo) / _scale_range(lo, hi)


def inverse_min_max_scale(scaled: Column, lo: Column, hi: Column) -> Column:
    """Invert `min_max_scale`."""
    return lo + scaled * _scale_range(lo, hi)


def _scale_range(lo: Column, hi: Column) -> Column:
    return when(hi > lo, hi - lo).otherwise(1.0)


def root_mean_square(error: Column) -> Column:
    """Aggregate non-null errors into their root mean square."""
    return sqrt(avg(error * error))


def to_logged_metric(value: Column) -> Column:
    """Round a metric to six decimals for logging, replacing null and NaN with -1."""
    return coalesce(F.round(nan_to_null(value), METRIC_DECIMALS), lit(MISSING_METRIC))


def two_decimals(value: Column) -> Column:
    """Format a number like Python's '.2f', returning 'nan' for null and non-finite values.

    The JVM formats 2.675 as 2.68, although the double is just below the rounding midpoint. Using
    200 = 128 + 64 + 8 makes the comparison with the midpoint exact in floating point.
    """
    magnitude = F.abs(value)
    cents = magnitude * 100 - (magnitude * 100) % 1
    midpoint_diff = magnitude * 128 - (2 * cents + 1) + magnitude * 64 + magnitude * 8
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (cents % 2 == 1))
    rounded = signum(value) * (cents + round_up.cast("int")) / 100
    formatted = format_string("%.2f", when(magnitude < 1e12, rounded).otherwise(value))
    return when(is_finite(value), formatted).otherwise("nan")
