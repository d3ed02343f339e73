"""Dashboard report queries. Those that accept a filter default to an example filter."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import reports
from deedflow.plans.reports import ReportFilter
from deedflow.queries.inputs import build_gold_table, build_gold_tables
from deedflow.sources.tables import register_view

CITY_PERIOD_FILTER = ReportFilter("2025-11", "2026-06")
NEIGHBORHOOD_FILTER = ReportFilter(
    "2026-02",
    "2026-07",
    places=(
        "JARDIM TAVIMORA",
        "VILA BRENUCAL",
        "PARQUE QUELIDORA",
        "JARDIM ZORÚMBIA",
        "VILA D'ORVANEL",
    ),
)
PROPERTY_USE_FILTER = ReportFilter(
    "2026-01",
    "2026-06",
    min_sales=0,
    uses=("UNIDADE EM TORRE", "MORADIA TERREA", "Tipo não identificado"),
)


def top_movers_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighborhoods by median price growth in the latest month."""
    return reports.top_movers(build_gold_table(spark, data_dir, "ranking"))


def top_movers_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 neighborhoods by growth in median price per m²."""
    return reports.top_movers_by_month(build_gold_table(spark, data_dir, "ranking"))


def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citywide monthly prices and their changes."""
    return reports.city_trend(build_gold_table(spark, data_dir, "monthly"))


def city_trend_period(
    spark: SparkSession, data_dir: str, report_filter: ReportFilter = CITY_PERIOD_FILTER
) -> DataFrame:
    """Return citywide monthly prices for a period, computing changes only within that period."""
    return reports.city_trend(
        build_gold_table(spark, data_dir, "monthly"), report_filter
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: the latest medians, their changes and the total sale count."""
    return reports.headline_kpis(city_trend(spark, data_dir))


def ranking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighborhood ranking formatted for display."""
    return reports.ranking_table(build_gold_table(spark, data_dir, "ranking"))


def ranking_view_query(
    spark: SparkSession,
    data_dir: str,
    report_filter: ReportFilter = NEIGHBORHOOD_FILTER,
) -> DataFrame:
    """Register the ``neighborhood_ranking`` view and run a parameterized SQL query on it."""
    register_view(build_gold_table(spark, data_dir, "ranking"), "neighborhood_ranking")
    return reports.query_ranking_view(spark, "neighborhood_ranking", report_filter)


def rank_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest month's neighborhoods by median price, descending."""
    return reports.rank_by_median_price(build_gold_table(spark, data_dir, "ranking"))


def flag_low_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all neighborhood months, flagging too few sales in the month or its baseline."""
    return reports.flag_low_support(build_gold_table(spark, data_dir, "ranking"))


def segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price per m² trends by use for the top three neighborhoods by sale count."""
    return reports.segment_trend(build_gold_table(spark, data_dir, "segments"))


def segment_trend_selected(
    spark: SparkSession,
    data_dir: str,
    report_filter: ReportFilter = PROPERTY_USE_FILTER,
) -> DataFrame:
    """Return price per m² trends for the selected period and property uses."""
    segments_df = build_gold_table(spark, data_dir, "segments")
    return reports.segment_trend(segments_df, report_filter).drop("point_no")


def segment_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month's median and mean price per m² in top-selling neighborhoods."""
    return reports.segment_snapshot(segment_trend(spark, data_dir))


def neighborhood_drilldown(
    spark: SparkSession, data_dir: str, place: str = "JARDIM TAVIMORA"
) -> DataFrame:
    """Return one neighborhood's price per m² by month and property use."""
    return reports.drill_down_neighborhood(
        build_gold_table(spark, data_dir, "segments"), place
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months, neighborhoods and property uses available as filter values."""
    return reports.filter_options(**build_gold_tables(spark, data_dir))
