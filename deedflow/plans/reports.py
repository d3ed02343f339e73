"""Dashboard reports computed from the gold tables.

Neighborhood price changes are reported as stored. They were computed before filtering, so a month
excluded by the filters may still be the baseline for an included month.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from deedflow.functions.display import (
    format_amount,
    format_count,
    format_percent,
    month_label,
    null_to_dash,
    trend_class,
    use_label,
)
from deedflow.operators.joins import keep_matching, lookup
from deedflow.operators.ordering import (
    filter_latest_period,
    filter_top_groups,
    number_rows,
    top_rows,
)
from deedflow.operators.series import (
    filter_by_values,
    filter_period,
    previous_value,
    with_series_change,
)
from deedflow.plans.gold import (
    CITY_MEAN_PER_M2,
    MEAN_PER_M2,
    MEDIAN_PER_M2,
    MEDIAN_PRICE,
    MONTH,
    PER_M2_CHANGE,
    NEIGHBORHOOD,
    PRICE_CHANGE,
    SALES_COUNT,
    TOTAL_VALUE,
    PROPERTY_USE,
)

MIN_SALES = 3
TOP_MOVERS_LIMIT = 20
TOP_NEIGHBORHOODS_LIMIT = 3
LOW_SUPPORT_MARK = "⚠ "

CITY_METRICS = (SALES_COUNT, TOTAL_VALUE, MEDIAN_PRICE, MEDIAN_PER_M2, CITY_MEAN_PER_M2)
RANKING_METRICS = (
    SALES_COUNT,
    MEDIAN_PRICE,
    MEDIAN_PER_M2,
    PRICE_CHANGE,
    PER_M2_CHANGE,
)
SEGMENT_METRICS = (SALES_COUNT, MEDIAN_PER_M2, MEAN_PER_M2)

_RANKING_QUERY = f"""
    SELECT {NEIGHBORHOOD}, {MONTH}, {", ".join(RANKING_METRICS)}
    FROM IDENTIFIER(:view)
    WHERE (:first_month IS NULL OR {MONTH} >= :first_month)
      AND (:last_month IS NULL OR {MONTH} <= :last_month)
      AND {SALES_COUNT} >= :min_sales
"""


@dataclass(frozen=True)
class ReportFilter:
    """User-selected report filters. Defaults to all months, excluding rows with too few sales.

    ``start`` and ``end`` are inclusive month keys. ``uses`` holds display labels. Empty lists
    select everything, except that a segment trend defaults to the top neighborhoods by sales count.
    """

    start: str | None = None
    end: str | None = None
    min_sales: int = MIN_SALES
    places: Sequence[str] = ()
    uses: Sequence[str] = ()

    def __post_init__(self):
        for month in (self.start, self.end):
            if month is not None and not re.fullmatch(
                r"[0-9]{4}-(0[1-9]|1[0-2])", month
            ):
                raise ValueError(f"A month is written YYYY-MM, not {month!r}")

    def in_period(self, df: DataFrame) -> DataFrame:
        """Filter rows to the selected month range."""
        return filter_period(df, MONTH, self.start, self.end)

    def shown(self, df: DataFrame) -> DataFrame:
        """Filter rows by the selected month range and minimum sales count."""
        return filter_min_sales(self.in_period(df), self.min_sales)


DEFAULT_FILTER = ReportFilter()


def filter_min_sales(df: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Return gold rows with at least ``min_sales`` sales."""
    return df.filter(col(SALES_COUNT) >= min_sales)


def city_trend(monthly: DataFrame, filters: ReportFilter = DEFAULT_FILTER) -> DataFrame:
    """Return the citywide monthly trend. Changes are computed within the selected period only."""
    change_columns = {"mom_price_pct": MEDIAN_PRICE, "mom_m2_pct": MEDIAN_PER_M2}
    return with_series_change(filters.in_period(monthly), MONTH, change_columns).select(
        row_number().over(Window.orderBy(MONTH)).alias("position"),
        month_label(col(MONTH)).alias("month_label"),
        MONTH,
        *CITY_METRICS,
        *change_columns,
    )


def headline_kpis(trend: DataFrame) -> DataFrame:
    """Return the latest month's KPIs and the total sales of a :func:`city_trend`, with display text."""
    per_m2_text = concat(null_to_dash(format_amount(col(MEDIAN_PER_M2))), lit("/m²"))
    return (
        trend.withColumn(
            "total_transactions", F.sum(SALES_COUNT).over(Window.partitionBy())
        )
        .orderBy(desc(MONTH))
        .limit(1)
        .select(
            MONTH,
            MEDIAN_PRICE,
            MEDIAN_PER_M2,
            "mom_price_pct",
            "mom_m2_pct",
            "total_transactions",
            null_to_dash(format_amount(col(MEDIAN_PRICE))).alias("price_text"),
            per_m2_text.alias("price_per_m2_text"),
            format_percent(col("mom_price_pct"), 1).alias("price_delta_text"),
            format_percent(col("mom_m2_pct"), 1).alias("m2_delta_text"),
            format_count(col("total_transactions")).alias("total_text"),
        )
    )


def latest_top_movers(
    df: DataFrame, limit: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top price changes in the latest month with a non-null change, overall or per group."""
    latest = filter_latest_period(df.dropna(subset=PRICE_CHANGE), MONTH, partition_by)
    return top_rows(latest, [desc(PRICE_CHANGE), NEIGHBORHOOD], limit, partition_by)


def top_movers(
    ranking: DataFrame,
    filters: ReportFilter = DEFAULT_FILTER,
    limit: int = TOP_MOVERS_LIMIT,
) -> DataFrame:
    """Return the neighborhoods with the highest median price growth in the latest selected month."""
    movers = latest_top_movers(filters.shown(ranking), limit)
    return movers.select(
        "position", NEIGHBORHOOD, MONTH, SALES_COUNT, MEDIAN_PRICE, PRICE_CHANGE
    )


def top_movers_by_month(
    ranking: DataFrame,
    filters: ReportFilter = DEFAULT_FILTER,
    change_column: str = PER_M2_CHANGE,
    limit: int = TOP_MOVERS_LIMIT,
) -> DataFrame:
    """Return the top rows by ``change_column`` for each month with a non-null price change."""
    filtered = filters.shown(ranking)
    months = filtered.dropna(subset=PRICE_CHANGE).select(MONTH).distinct()
    movers = top_rows(
        filtered.dropna(subset=change_column),
        [desc(change_column), NEIGHBORHOOD],
        limit,
        [MONTH],
    )
    return keep_matching(movers, months, [MONTH]).select(
        MONTH,
        "position",
        NEIGHBORHOOD,
        SALES_COUNT,
        MEDIAN_PRICE,
        MEDIAN_PER_M2,
        change_column,
    )


def ranking_table(
    ranking: DataFrame, filters: ReportFilter = DEFAULT_FILTER
) -> DataFrame:
    """Format the filtered ranking for display, numbering rows by neighborhood and month."""
    filtered = filter_by_values(filters.shown(ranking), NEIGHBORHOOD, filters.places)
    return number_rows(
        filtered.select(NEIGHBORHOOD, MONTH, *RANKING_METRICS), [NEIGHBORHOOD, MONTH]
    ).select(
        "position",
        NEIGHBORHOOD,
        MONTH,
        month_label(col(MONTH)).alias("month_label"),
        format_count(col(SALES_COUNT)).alias("count_text"),
        null_to_dash(format_amount(col(MEDIAN_PRICE))).alias("price_text"),
        null_to_dash(format_amount(col(MEDIAN_PER_M2), "/m²")).alias(
            "price_per_m2_text"
        ),
        null_to_dash(format_percent(col(PRICE_CHANGE))).alias("price_change_text"),
        null_to_dash(format_percent(col(PER_M2_CHANGE))).alias("m2_change_text"),
        trend_class(col(PRICE_CHANGE)).alias("price_trend"),
        trend_class(col(PER_M2_CHANGE)).alias("m2_trend"),
    )


def query_ranking_view(
    spark: SparkSession, view: str, filters: ReportFilter
) -> DataFrame:
    """Query a ranking view by name, binding all filter values as SQL parameters."""
    params = {
        "view": view,
        "first_month": filters.start,
        "last_month": filters.end,
        "min_sales": filters.min_sales,
    }
    # Use one parameter marker per name: Spark pushes IN down to the scan, but not an array lookup.
    place_params = {f"place_{i}": name for i, name in enumerate(filters.places)}
    in_clause = (
        f"AND {NEIGHBORHOOD} IN ({', '.join(f':{marker}' for marker in place_params)})"
        if place_params
        else ""
    )
    return spark.sql(_RANKING_QUERY + in_clause, args=params | place_params)


def segment_trend(
    segments: DataFrame, filters: ReportFilter = DEFAULT_FILTER
) -> DataFrame:
    """Return the monthly price per square meter for each neighborhood and property use.

    If no neighborhoods are selected, default to those with the most sales across all uses.
    """
    df = filters.shown(segments).withColumn("uso_display", use_label(col(PROPERTY_USE)))
    if filters.places:
        df = filter_by_values(df, NEIGHBORHOOD, filters.places)
    else:
        df = filter_top_groups(df, NEIGHBORHOOD, SALES_COUNT, TOP_NEIGHBORHOODS_LIMIT)
    point_no = row_number().over(
        Window.partitionBy(NEIGHBORHOOD, PROPERTY_USE).orderBy(MONTH)
    )
    return filter_by_values(df, "uso_display", filters.uses).select(
        NEIGHBORHOOD,
        PROPERTY_USE,
        "uso_display",
        MONTH,
        point_no.alias("point_no"),
        *SEGMENT_METRICS,
    )


def segment_snapshot(trend: DataFrame) -> DataFrame:
    """Filter a :func:`segment_trend` to the latest month across all segments."""
    return filter_latest_period(trend.drop("point_no"), MONTH)


def drill_down_neighborhood(
    segments: DataFrame, neighborhood: str, uses: Sequence[str] = ()
) -> DataFrame:
    """Return one neighborhood's segments by month and use. ``use_no`` numbers its distinct uses."""
    df = segments.filter(col(NEIGHBORHOOD) == neighborhood).select(
        MONTH, PROPERTY_USE, *SEGMENT_METRICS
    )
    use_numbers = number_rows(
        df.select(PROPERTY_USE).distinct(), [PROPERTY_USE], "use_no"
    )
    numbered = number_rows(
        filter_by_values(df, PROPERTY_USE, uses), [MONTH, PROPERTY_USE]
    )
    return lookup(numbered, use_numbers, [PROPERTY_USE]).select(
        col("position").cast("int"),
        MONTH,
        month_label(col(MONTH), years=None).alias("month_label"),
        PROPERTY_USE,
        col("use_no").cast("int"),
        *SEGMENT_METRICS,
    )


def rank_by_median_price(
    ranking: DataFrame, filters: ReportFilter = DEFAULT_FILTER
) -> DataFrame:
    """Rank neighborhoods in the latest selected month by each median price metric, descending."""
    latest = filters.shown(filter_latest_period(filters.in_period(ranking), MONTH))
    columns = [NEIGHBORHOOD, MONTH, *RANKING_METRICS]
    return (
        latest.select(*columns)
        .transform(
            number_rows,
            [desc_nulls_last(MEDIAN_PER_M2), NEIGHBORHOOD],
            "position_per_m2",
        )
        .transform(
            number_rows, [desc_nulls_last(MEDIAN_PRICE), NEIGHBORHOOD], "position_price"
        )
        .select("position_per_m2", "position_price", *columns)
    )


def flag_low_support(ranking: DataFrame, min_sales: int = MIN_SALES) -> DataFrame:
    """Flag ranking rows whose current or baseline month has fewer than ``min_sales`` sales."""
    is_low_support = col(SALES_COUNT) < min_sales
    warning_prefix = when(is_low_support, LOW_SUPPORT_MARK).otherwise("")
    return ranking.select(
        NEIGHBORHOOD,
        MONTH,
        concat(warning_prefix, NEIGHBORHOOD).alias("display_name"),
        SALES_COUNT,
        MEDIAN_PRICE,
        PRICE_CHANGE,
        is_low_support.alias("low_support"),
        (previous_value(SALES_COUNT, [NEIGHBORHOOD], MONTH) < min_sales).alias(
            "thin_base"
        ),
    )


def ranking_months(filtered_ranking: DataFrame) -> DataFrame:
    """Return the months with a non-null price change, marking the latest as the default.

    If no month has a price change yet, return all months with the earliest as the default.
    """
    months = filtered_ranking.groupBy(MONTH).agg(
        bool_or(isnotnull(PRICE_CHANGE)).alias("has_change")
    )
    global_window = Window.partitionBy()
    latest_change_month = F.max(when(col("has_change"), col(MONTH))).over(global_window)
    default_month = coalesce(latest_change_month, F.min(MONTH).over(global_window))
    return (
        months.withColumns(
            {"latest": latest_change_month, "is_default": col(MONTH) == default_month}
        )
        .filter(col("has_change") | isnull("latest"))
        .select(MONTH, "is_default")
    )


def filter_options(
    monthly: DataFrame,
    ranking: DataFrame,
    segments: DataFrame,
    filters: ReportFilter = DEFAULT_FILTER,
) -> DataFrame:
    """Return the sorted month, neighborhood and property use options for the dashboard filters."""
    ranking = filters.shown(ranking)
    segments = filters.shown(segments)
    no_default = lit(False)

    def build_options(
        list_name: str, df: DataFrame, value: Column, is_default: Column = no_default
    ) -> DataFrame:
        projected = df.select(lit(list_name), value, is_default)
        return projected.toDF("list_name", "option_value", "is_default")

    option_lists = [
        build_options("month", monthly, col(MONTH)),
        build_options("ranking_neighborhood", ranking, col(NEIGHBORHOOD)),
        build_options(
            "ranking_month", ranking_months(ranking), col(MONTH), col("is_default")
        ),
        build_options("segment_neighborhood", segments, col(NEIGHBORHOOD)),
        build_options("use", segments, use_label(col(PROPERTY_USE))),
    ]
    options = reduce(DataFrame.unionByName, option_lists).distinct()
    numbered = number_rows(options, ["option_value"], within=["list_name"])
    return numbered.select("list_name", "option_value", "position", "is_default")
