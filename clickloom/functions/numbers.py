"""Exact rounding and number formatting."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, rint, when

TEN_THOUSAND = 10_000


def floor_divide(numerator: Column, denominator: Column | int) -> Column:
    """Floor-divide non-negative integers without converting to floating point."""
    return call_function("div", numerator, lit(denominator))


def divide_half_even(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative integers, rounding the exact quotient half to even."""
    quotient = floor_divide(numerator, denominator)
    rounds_up = (numerator % denominator) * 2 + quotient % 2 > denominator
    return quotient + rounds_up.cast("bigint")


def rounded_share(total: Column, fraction: float) -> Column:
    """Return ``fraction * total`` rounded half to even, treating ``fraction`` as an exact decimal."""
    ratio = Fraction(fraction).limit_denominator(TEN_THOUSAND)
    return divide_half_even(total * ratio.numerator, ratio.denominator)


def rounded_rate(count: Column, total: Column) -> Column:
    """Round the exact ratio ``count / total`` half to even at four decimal places: 1/32 gives 0.0312."""
    return divide_half_even(count * TEN_THOUSAND, total) / TEN_THOUSAND


def clip_upper(value: Column, cap: int) -> Column:
    """Clip values to at most ``cap``. Unlike ``least``, this preserves nulls."""
    return when(value > cap, cap).otherwise(value)


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. Spark orders NaN above infinity."""
    return (F.abs(value) < float("inf")).eqNullSafe(True)


def four_decimals(value: Column) -> Column:
    """Format a float in fixed-point notation with exactly four decimal places, or return null if it is not finite.

    The stored binary value is rounded half to even, and a negative value keeps its sign even
    if it rounds to zero. ``format_string`` would instead round the shortest decimal representation half up.
    """
    magnitude = F.abs(value.cast("double"))
    scaled = rint(magnitude * TEN_THOUSAND).cast("bigint").cast("decimal(18,0)")
    digits = (
        when(magnitude < 2.0**46, (scaled * Decimal("0.0001")).cast("string"))
        .when(magnitude < 2.0**62, _format_multiple(magnitude, 1))
        .when(magnitude < 2.0**100, _format_multiple(magnitude, 2**38))
        .when(magnitude < 2.0**128, _format_multiple(magnitude, 2**66))
    )
    return concat(when(value < 0, "-").otherwise(""), digits)


def _format_multiple(magnitude: Column, unit: int) -> Column:
    """Format a multiple of ``unit`` exactly. The last digit is computed separately, as decimals hold only 38 digits."""
    count = (magnitude / float(unit)).cast("bigint").cast("decimal(19,0)")
    tens, ones = divmod(unit, 10)
    leading_digits = count * tens + floor_divide(count * ones, 10)
    return concat(
        leading_digits.cast("string"), (count * ones % 10).cast("string"), lit(".0000")
    )
