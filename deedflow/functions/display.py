"""Display formatting for reports. Numbers are rounded half to even, based on their exact value."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    format_number,
    get,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    unix_micros,
    when,
)

from deedflow.functions.dates import month_of_year, year_of

NULL_PLACEHOLDER = "—"
UNKNOWN_GROUP = "UNKNOWN"
UNKNOWN_USE_LABEL = "Tipo não identificado"

# Portuguese month names used in reports, in calendar order.
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]
LABELLED_YEARS = (2026,)


def month_label(month: Column, years: Sequence[int] | None = LABELLED_YEARS) -> Column:
    """Format a month key as a label, e.g. ``2026-03`` as ``Março/2026``.

    Keys outside ``years`` are returned unchanged. Pass ``None`` to format all years.
    """
    month_name = get(lit(MONTH_NAMES), month_of_year(month) - 1)
    label = concat(month_name, lit("/"), year_of(month))
    if years is not None:
        label = when(year_of(month).isin([f"{year:04d}" for year in years]), label)
    return coalesce(label, month)


def use_label(property_use: Column) -> Column:
    """Return the display label for a property use."""
    return when(property_use == UNKNOWN_GROUP, UNKNOWN_USE_LABEL).otherwise(
        property_use
    )


def format_count(count: Column) -> Column:
    """Format a number with comma thousands separators and no decimal places."""
    return format_number(count, 0)


def format_amount(amount: Column, suffix: str = "") -> Column:
    """Format an amount as currency, e.g. ``R$ 1,234,568``, preserving nulls."""
    return concat(lit("R$ "), format_count(amount), lit(suffix))


def format_percent(change: Column, digits: int = 2) -> Column:
    """Format a percentage as ``+1.25%`` or ``-0.50%``, preserving nulls. Zero gets a plus sign."""
    magnitude = replace(format_number(F.abs(change), digits), lit(","))
    return concat(when(change < 0, "-").otherwise("+"), magnitude, lit("%"))


def null_to_dash(text: Column) -> Column:
    """Replace null with a dash."""
    return coalesce(text, lit(NULL_PLACEHOLDER))


def trend_class(change: Column) -> Column:
    """Classify a change as ``up`` (>= 0), ``down`` (< 0) or ``none`` (null)."""
    return when(change >= 0, "up").when(change < 0, "down").otherwise("none")


def format_utc_minute(timestamp: Column) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm`` in UTC, regardless of the session time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_string = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    return regexp_replace(utc_string, r"(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3/$2/$1 $4")
