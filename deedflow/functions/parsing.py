"""Lenient parsers for manually entered text. Invalid values become null instead of raising.

Spark's built-in casts are too permissive for this data: they accept ``2026`` and the serial date
``46037`` as dates, and non-ASCII digits as numbers. Values are validated by regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

_MANTISSA_PATTERN = r"(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER_PATTERN = rf"\A\s*[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,3}})?\s*\z"
# Matches a zero mantissa with any exponent, or any mantissa with an exponent <= -1000. Casting
# would overflow on the former and take minutes on the latter.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A\s*[+-]?(?:(?=[0.]+[eE]){_MANTISSA_PATTERN}[eE][+-]?\d+|{_MANTISSA_PATTERN}[eE]-0*+\d{{4,}})\s*\z"
_DATE_PATTERN = r"\A\s*\d{4}([-/])\d\d?\1\d\d?(?:[ T]\d\d:\d\d:\d\d(?:\.\d+)?)?\s*\z"


def parse_decimal(text: Column, sql_type: str) -> Column:
    """Parse a number in decimal or scientific notation, rounding half away from zero."""
    return coalesce(
        when(text.rlike(_NUMBER_PATTERN), text.try_cast(sql_type)),
        when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), lit(0).cast(sql_type)),
    )


def parse_integer(text: Column) -> Column:
    """Parse a number and round it to an integer, e.g. ``1998.5`` becomes 1999."""
    return parse_decimal(text, "decimal(10,0)").try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse a year-first date separated by ``-`` or ``/``, ignoring any time component."""
    return when(
        text.rlike(_DATE_PATTERN), replace(text, lit("/"), lit("-")).try_cast("date")
    )


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse text as ``date``, ``int`` or a ``decimal(p,s)`` type."""
    if sql_type == "date":
        return parse_date(text)
    if sql_type == "int":
        return parse_integer(text)
    if sql_type.startswith("decimal"):
        return parse_decimal(text, sql_type)
    raise ValueError(f"No lenient reader for type {sql_type!r}")
