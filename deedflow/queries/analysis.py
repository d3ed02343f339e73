"""Queries for market analysis and approximate aggregations."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import analysis, estimates, gold, silver
from deedflow.plans.gold import NEIGHBORHOOD, PROPERTY_USE
from deedflow.queries.inputs import (
    build_gold_table,
    build_gold_tables,
    raw,
    get_as_of_time,
    load_sales,
)
from deedflow.sources.folders import stored


def top_movers_by_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighborhoods by median price growth for each property use."""
    return analysis.top_movers_by_use(
        load_sales(spark, data_dir, NEIGHBORHOOD, PROPERTY_USE)
    )


def price_per_m2_by_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate price per square meter by neighborhood, construction standard and month."""
    standard_column = silver.STANDARD_CODE_COLUMNS.description
    return analysis.price_per_m2_by(
        load_sales(spark, data_dir, NEIGHBORHOOD, standard_column), standard_column
    )


def consecutive_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighborhood price changes between consecutive calendar months, never across gaps."""
    return analysis.consecutive_month_change(
        build_gold_table(spark, data_dir, "ranking")
    )


def neighborhoods_versus_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighborhood's monthly price growth with citywide growth."""
    return analysis.compare_to_city(
        **build_gold_tables(spark, data_dir, "ranking", "monthly")
    )


def thin_market_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales in neighborhood-months with price growth over 15% and fewer than ten sales."""
    columns = [
        *gold.RANKING.keys,
        *gold.RANKING.measures,
        "transaction_id",
        "source_sheet",
    ]
    sales = stored(load_sales(spark, data_dir, NEIGHBORHOOD).select(*columns))
    return analysis.thin_market_outliers(
        sales, stored(gold.RANKING.build(sales, get_as_of_time()))
    )


def investment_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price per square meter by use and month for the top five movers with enough sales."""
    return analysis.investment_shortlist(
        **build_gold_tables(spark, data_dir, "ranking", "segments")
    )


def year_appreciation(
    spark: SparkSession, data_dir: str, year: int = 2026
) -> DataFrame:
    """Rank neighborhoods by median price growth over the given year."""
    return analysis.year_appreciation(
        build_gold_table(spark, data_dir, "ranking"), year
    )


def declared_versus_assessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare self-declared prices with assessed values in each neighborhood."""
    return analysis.declared_versus_assessed(load_sales(spark, data_dir, NEIGHBORHOOD))


def neighborhood_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a constant monthly growth rate to each neighborhood's price per square meter."""
    return analysis.fit_price_trend(build_gold_table(spark, data_dir, "ranking"))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for the mix of neighborhoods and property uses."""
    return analysis.mix_adjusted_index(
        load_sales(spark, data_dir, NEIGHBORHOOD, PROPERTY_USE)
    )


def approx_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly medians in a single pass."""
    return estimates.monthly_medians(load_sales(spark, data_dir))


def approx_median_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median price per square meter by neighborhood and year, with subtotals."""
    return estimates.median_rollup(load_sales(spark, data_dir, NEIGHBORHOOD))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of properties, postal codes and spellings, per sheet and overall."""
    return estimates.distinct_counts(raw(spark, data_dir))
