"""Column expressions for scorecard metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

# Floating-point equality tolerance, so distributed summation order cannot affect tier assignment.
TOLERANCE = 1e-9


def round_half_even(value: Column, digits: int) -> Column:
    """Round a double to `digits` decimal places by scaling, rounding half to even and rescaling.

    `round` and `bround` operate on the double's decimal string representation instead, which gives
    a different last digit for ratios such as 17/800.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale


def mean_seconds(total_seconds: Column, timed_txns: Column) -> Column:
    """Return the mean duration, rounded to a whole second if it is within `TOLERANCE` of one."""
    mean = try_divide(total_seconds, timed_txns)
    return when(F.abs(mean - rint(mean)) <= TOLERANCE, rint(mean)).otherwise(mean)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null if `denominator` is 0."""
    return try_divide(numerator, denominator) * 100.0


def per_100(acquisitions: Column, txns: Column) -> Column:
    """Return sign-ups per 100 checkouts to three decimals, or null if there are no checkouts."""
    return round_half_even(percent(acquisitions, txns), 3)


def conversion(acquisitions: Column, txns: Column) -> Column:
    """Return sign-ups per checkout to four decimals, or 0 without checkouts. Not capped at 1."""
    return round_half_even(coalesce(try_divide(acquisitions, txns), lit(0.0)), 4)
