"""Numeric helpers. Ratios use exact arithmetic to avoid floating-point errors on rounding ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient of ``dividend / divisor``."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative values and round half up to the nearest integer."""
    return integer_divide(dividend * 2 + divisor, divisor * 2)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio rounded half up to ``places`` decimals, or 0 if ``denominator`` is 0."""
    scale = 10**places
    scaled = divide_half_up(numerator.cast("decimal(20,0)") * scale, denominator)
    return F.when(denominator > 0, scaled / scale).otherwise(0.0)


def meets_threshold(rate: Column, threshold: float) -> Column:
    """Return whether ``rate`` is at least ``threshold``; false if the rate is null."""
    return F.coalesce(rate >= threshold, F.lit(False))


def pair_count(count: Column) -> Column:
    """Return the number of unordered pairs among ``count`` items."""
    return integer_divide(
        count.cast("decimal(19,0)") * (count - 1).cast("decimal(18,0)"), 2
    )


def is_finite(value: Column) -> Column:
    """Return whether a number is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
