"""Arithmetic helpers with exact integer results for counts and safe handling of division by zero."""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_integer_ratio(fraction: float) -> tuple[int, int]:
    """Return the numerator and denominator of a float's decimal representation, so 0.05 is exactly 1/20."""
    return Fraction(str(fraction)).as_integer_ratio()


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_fraction(count: Column, fraction: float) -> Column:
    """Return ``count * fraction``, rounded up."""
    numerator, denominator = to_integer_ratio(fraction)
    return integer_divide(count * numerator + (denominator - 1), denominator)


def round_fraction(count: Column, fraction: float) -> Column:
    """Return ``count * fraction``, rounded half up to the nearest integer."""
    numerator, denominator = to_integer_ratio(fraction)
    return integer_divide(count * (2 * numerator) + denominator, 2 * denominator)


def divide_or_zero(dividend: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def sum_or_zero(values: Column | str) -> Column:
    """Return a sum aggregate that is 0 for a group with no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def array_sum(values: Column) -> Column:
    """Return the sum of an array's non-null elements as a double."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: acc + F.coalesce(value, F.lit(0))
    )


def array_stddev(values: Column, mean: Column) -> Column:
    """Return the sample standard deviation of an array given its mean, or 0 for fewer than two elements."""
    sum_of_squares = array_sum(
        F.transform(values, lambda value: F.pow(value - mean, 2))
    )
    return F.sqrt(
        divide_or_zero(sum_of_squares, F.greatest(F.size(values) - 1, F.lit(0)))
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array from a single string, because one literal per element makes long arrays slow to plan."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )
