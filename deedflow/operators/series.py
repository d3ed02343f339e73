"""Filters and period-over-period changes for monthly time series.

A series has one row per month, so every window partition is bounded by the number of months.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, last, lit, when

from deedflow.functions.dates import month_number
from deedflow.functions.numbers import percent_change, ratio


def filter_period(
    rows: DataFrame, month_col: str, start: str | None, end: str | None
) -> DataFrame:
    """Keep rows from month ``start`` to ``end``, inclusive. Pass None to omit a bound."""
    if start is not None:
        rows = rows.filter(col(month_col) >= start)
    if end is not None:
        rows = rows.filter(col(month_col) <= end)
    return rows


def filter_by_values(
    rows: DataFrame, column: str, values: Collection[str]
) -> DataFrame:
    """Keep rows where ``column`` is in ``values``. An empty collection keeps all rows."""
    return rows.filter(col(column).isin(list(values))) if values else rows


def previous_value(column: str, keys: Sequence[str], month_col: str) -> Column:
    """Return the column's value from the series' previous row, even across missing months."""
    return lag(column).over(Window.partitionBy(*keys).orderBy(month_col))


def months_since_previous(keys: Sequence[str], month_col: str) -> Column:
    """Return the calendar months since the series' previous row, or null for the first row."""
    return month_number(col(month_col)) - month_number(
        previous_value(month_col, keys, month_col)
    )


def with_period_change(
    rows: DataFrame,
    keys: Sequence[str],
    month_col: str,
    change_cols: Mapping[str, str],
    consecutive_only: bool = False,
) -> DataFrame:
    """Add rounded percent changes relative to each series' previous row.

    ``change_cols`` maps each output column to its source column. With ``consecutive_only``, a
    change that spans a missing month is null.
    """
    is_comparable = (
        months_since_previous(keys, month_col) == 1 if consecutive_only else lit(True)
    )
    return rows.withColumns(
        {
            name: when(
                is_comparable,
                percent_change(col(source), previous_value(source, keys, month_col)),
            )
            for name, source in change_cols.items()
        }
    )


def with_series_change(
    rows: DataFrame, month_col: str, change_cols: Mapping[str, str]
) -> DataFrame:
    """Add unrounded percent changes to a single series, forward-filling null source values."""
    window = Window.orderBy(month_col)
    forward_filled = rows.withColumns(
        {
            name: last(source, ignorenulls=True).over(window)
            for name, source in change_cols.items()
        }
    )
    return forward_filled.withColumns(
        {
            name: (ratio(col(name), lag(name).over(window)) - 1) * 100
            for name in change_cols
        }
    )
