"""Integer arithmetic for metrics that must be rounded exactly once, from their exact value.

Doubles can round ties the wrong way (3,618 seconds is 1.005 hours, which a double cannot represent), and
decimal division already rounds before ``round`` is applied. Ratios are therefore rounded using only integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airside.functions.columns import ColumnOrName, as_column


def truncating_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide by a positive integer, rounding towards negative infinity."""
    return truncating_div(
        as_column(dividend) - F.pmod(dividend, F.lit(divisor)), divisor
    )


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast an integer to decimal to avoid 64-bit overflow in sums and products."""
    return as_column(value).cast("decimal(20,0)")


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers and round to 2 decimal places, half away from zero. Null if the denominator is not positive."""
    dividend = as_column(numerator).cast("decimal(32,0)")
    divisor = as_column(denominator).cast("decimal(32,0)")
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.when(
        divisor > 0, truncating_div(dividend * 200 + rounding_offset, divisor * 2) / 100
    )


def rounded_duration(micros: ColumnOrName, unit: int) -> Column:
    """Convert a duration to seconds, minutes or hours, rounding like ``rounded_ratio`` but without decimal casts."""
    duration = as_column(micros)
    hundredth = unit // 100
    rounding_offset = F.when(duration < 0, -hundredth // 2).otherwise(hundredth // 2)
    return truncating_div(duration + rounding_offset, hundredth) / 100
