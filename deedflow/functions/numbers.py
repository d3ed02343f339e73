"""Ratios and percent changes, rounded to match the published figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when


def round_scaled(value: Column, digits: int) -> Column:
    """Scale a double by ``10 ** digits``, round half away from zero, and scale it back.

    This rounds the binary value, whereas ``round(value, digits)`` rounds its decimal string
    representation. For example, 2.01 / 2 is just below 1.005, so the result is 1.0, not 1.01.
    """
    scale = 10.0**digits
    return F.round(value * scale) / scale


def zero_to_null(value: Column) -> Column:
    """Replace 0 with null, for fields that use 0 as a missing-value sentinel."""
    return when(value != 0, value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """Return :func:`ratio` rounded to ``digits`` decimal places."""
    return round_scaled(ratio(numerator, denominator), digits)


def percent_change(current: Column, previous: Column, digits: int = 4) -> Column:
    """Return the rounded percent change from ``previous``. Decimals are subtracted exactly."""
    return round_scaled(ratio(current - previous, previous) * 100, digits)
