"""Lenient numeric helpers. Unparseable or non-finite values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept forms such as "1d", "0x1p3" and "inf", so check for invalid characters before casting.
_NON_DECIMAL_PATTERN = "[^-+.0-9eE ]"
_NON_INTEGER_PATTERN = "[^-+0-9 ]"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Uses a range comparison to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_valid_price(value: Column) -> Column:
    """Check that a value is positive and finite."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Values that overflow become infinite."""
    return F.when(~text.rlike(_NON_DECIMAL_PATTERN), text).try_cast("double")


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing surrounding spaces."""
    return finite_or_null(parse_double(text))


def parse_integer(text: Column) -> Column:
    """Parse an integer string as a 64-bit integer, allowing surrounding spaces."""
    return F.when(~text.rlike(_NON_INTEGER_PATTERN), text).try_cast("bigint")


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def relative_change(new: Column, old: Column) -> Column:
    """Return ``(new - old) / old``, or null if ``old`` is zero."""
    return F.try_divide(new - old, old)


def traded_value() -> Column:
    """Return a product's ``volume_30d * price``, or zero if either is null."""
    return F.coalesce(F.col("volume_30d") * F.col("price"), F.lit(0.0))
