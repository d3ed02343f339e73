"""Date arithmetic for ``YYYY-MM`` month keys, sheet names and load timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import find_in_set, floor, lit, substring, unix_micros, when

# Portuguese month abbreviations used in sheet names, in calendar order.
SHEET_MONTHS = [
    "JAN",
    "FEV",
    "MAR",
    "ABR",
    "MAI",
    "JUN",
    "JUL",
    "AGO",
    "SET",
    "OUT",
    "NOV",
    "DEZ",
]


def month_key(date: Column) -> Column:
    """Format a date as a ``YYYY-MM`` key, which sorts chronologically."""
    return substring(date.cast("string"), 1, 7)


def year_of(month: Column) -> Column:
    """Extract the four-digit year from a month key as a string."""
    return substring(month, 1, 4)


def month_of_year(month: Column) -> Column:
    """Extract the month (1-12) from a month key."""
    return substring(month, 6, 2).try_cast("int")


def month_number(month: Column) -> Column:
    """Convert a month key to ``12 * year + month`` for computing calendar month differences."""
    return year_of(month).try_cast("int") * 12 + month_of_year(month)


def filing_month_number(sheet_name: Column) -> Column:
    """Parse a sheet name like ``FEV-2026`` into a :func:`month_number`, or null if invalid."""
    is_month_sheet = sheet_name.rlike(rf"\A(?:{'|'.join(SHEET_MONTHS)})-\d{{4}}\z")
    month = find_in_set(substring(sheet_name, 1, 3), lit(",".join(SHEET_MONTHS)))
    return when(
        is_month_sheet, substring(sheet_name, 5, 4).try_cast("int") * 12 + month
    )


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the elapsed seconds between two timestamps, rounded down."""
    micros = unix_micros(later) - unix_micros(earlier)
    return floor(micros.cast("decimal(20,0)") / 1_000_000).cast("bigint")
