"""Market analyses that supplement the standard reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    expm1,
    log,
    max_by,
    min_by,
    regr_r2,
    regr_slope,
    when,
)

from deedflow.functions.dates import month_number, year_of
from deedflow.functions.display import UNKNOWN_GROUP
from deedflow.functions.numbers import percent_change, ratio
from deedflow.operators.distributions import REFINEMENTS_FOR_DOUBLES, summarize
from deedflow.operators.effects import estimate_period_effects
from deedflow.operators.joins import lookup
from deedflow.operators.ordering import number_rows
from deedflow.operators.series import months_since_previous, with_period_change
from deedflow.plans.gold import (
    CHANGE_COLUMNS,
    MEDIAN_PER_M2,
    MEDIAN_PRICE,
    MONTH,
    NEIGHBORHOOD,
    PRICE,
    PRICE_CHANGE,
    PRICE_PER_M2,
    SALES_COUNT,
    PROPERTY_USE,
    count_prices,
    aggregate_price_metrics,
)
from deedflow.plans.reports import (
    MIN_SALES,
    RANKING_METRICS,
    SEGMENT_METRICS,
    TOP_MOVERS_LIMIT,
    latest_top_movers,
    filter_min_sales,
)

# Below this many sales in a month, a single sale can significantly shift a neighborhood's median.
LIQUID_MARKET_MIN_SALES = 10


def top_movers_by_use(
    sales: DataFrame, limit: int = TOP_MOVERS_LIMIT, min_sales: int = MIN_SALES
) -> DataFrame:
    """Return the neighborhoods with the highest median price growth for each property use."""
    keys = [PROPERTY_USE, NEIGHBORHOOD, MONTH]
    metrics = aggregate_price_metrics(count_prices(sales, keys, [PRICE]), keys)
    ranking = with_period_change(
        metrics, [PROPERTY_USE, NEIGHBORHOOD], MONTH, {PRICE_CHANGE: MEDIAN_PRICE}
    )
    top_movers = latest_top_movers(
        filter_min_sales(ranking, min_sales), limit, [PROPERTY_USE]
    )
    return top_movers.select(
        PROPERTY_USE,
        "position",
        NEIGHBORHOOD,
        MONTH,
        SALES_COUNT,
        MEDIAN_PRICE,
        PRICE_CHANGE,
    )


def price_per_m2_by(sales: DataFrame, dimension_col: str) -> DataFrame:
    """Compute median and mean price per square meter by neighborhood, month and a dimension."""
    keys = [NEIGHBORHOOD, dimension_col, MONTH]
    metrics = aggregate_price_metrics(count_prices(sales, keys, [PRICE_PER_M2]), keys)
    return metrics.select(*keys, *SEGMENT_METRICS)


def consecutive_month_change(ranking: DataFrame) -> DataFrame:
    """Recompute the ranking's percent changes between consecutive calendar months only."""
    month_gap = months_since_previous([NEIGHBORHOOD], MONTH).alias(
        "months_since_previous"
    )
    changes = with_period_change(
        ranking, [NEIGHBORHOOD], MONTH, CHANGE_COLUMNS, consecutive_only=True
    )
    return changes.select(NEIGHBORHOOD, MONTH, *RANKING_METRICS, month_gap)


def compare_to_city(
    ranking: DataFrame, monthly: DataFrame, min_sales: int = MIN_SALES
) -> DataFrame:
    """Compare each neighborhood's month-over-month price change with the citywide change."""
    city = with_period_change(monthly, [], MONTH, {"city_change_pct": MEDIAN_PRICE})
    comparable = consecutive_month_change(ranking).filter(
        col("months_since_previous") == 1
    )
    local_change = col(PRICE_CHANGE)
    city_change = col("city_change_pct")
    comparison = (
        when(local_change > city_change, "ahead")
        .when(local_change < city_change, "behind")
        .otherwise("level")
    )
    joined = lookup(
        filter_min_sales(comparable, min_sales),
        city.select(MONTH, city_change),
        [MONTH],
    )
    return joined.select(
        NEIGHBORHOOD,
        MONTH,
        SALES_COUNT,
        local_change,
        city_change,
        comparison.alias("verdict"),
    )


def thin_market_outliers(
    sales: DataFrame,
    ranking: DataFrame,
    change_threshold_pct: float = 15,
    sales_threshold: int = LIQUID_MARKET_MIN_SALES,
) -> DataFrame:
    """Return the sales in neighborhood-months with low volume and a spike in median price."""
    summary_cols = [NEIGHBORHOOD, MONTH, SALES_COUNT, MEDIAN_PRICE, PRICE_CHANGE]
    outliers = ranking.filter(
        (col(PRICE_CHANGE) > change_threshold_pct)
        & (col(SALES_COUNT) < sales_threshold)
    )
    return lookup(
        sales, outliers.select(*summary_cols), [NEIGHBORHOOD, MONTH], "inner"
    ).select(*summary_cols, "transaction_id", PRICE, PRICE_PER_M2, "source_sheet")


def investment_shortlist(
    ranking: DataFrame,
    segments: DataFrame,
    limit: int = 5,
    min_sales: int = LIQUID_MARKET_MIN_SALES,
) -> DataFrame:
    """Return price per square meter by use and month for the latest liquid-market top movers."""
    shortlist = latest_top_movers(filter_min_sales(ranking, min_sales), limit).select(
        "position", NEIGHBORHOOD, col(MONTH).alias("ranking_month"), PRICE_CHANGE
    )
    history = lookup(filter_min_sales(segments), shortlist, [NEIGHBORHOOD], "inner")
    return history.select(
        *shortlist.columns, PROPERTY_USE, MONTH, SALES_COUNT, MEDIAN_PER_M2
    )


def year_appreciation(
    ranking: DataFrame, year: int, min_sales: int = MIN_SALES
) -> DataFrame:
    """Rank neighborhoods by median price change between their first and last months of a year."""
    year_summary = (
        filter_min_sales(ranking, min_sales)
        .filter(year_of(col(MONTH)) == f"{year:04d}")
        .groupBy(NEIGHBORHOOD)
        .agg(
            count("*").alias("month_count"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            min_by(MEDIAN_PRICE, MONTH).alias("first_median"),
            max_by(MEDIAN_PRICE, MONTH).alias("last_median"),
        )
        .filter(col("month_count") >= 2)
        .withColumn(
            "change_pct", percent_change(col("last_median"), col("first_median"))
        )
    )
    return number_rows(year_summary, [desc("change_pct"), NEIGHBORHOOD]).select(
        "position", *year_summary.columns
    )


def declared_versus_assessed(sales: DataFrame) -> DataFrame:
    """Compare declared prices with the assessed value of the share sold, per neighborhood."""
    price = col(PRICE)
    assessed_value = col("valor_venal_proporcional")
    comparisons = sales.select(
        NEIGHBORHOOD,
        when(assessed_value > 0, ratio(price, assessed_value)).alias("ratio"),
        when(price < assessed_value, 1).otherwise(0).alias("below"),
    )
    sum_exprs = {"below_assessed_count": col("below")}
    return summarize(
        comparisons,
        [NEIGHBORHOOD],
        ["ratio", "below"],
        sum_exprs,
        REFINEMENTS_FOR_DOUBLES,
    ).select(
        NEIGHBORHOOD,
        col("below_count").alias("sale_count"),
        col("ratio_count").alias("assessed_count"),
        "below_assessed_count",
        col("ratio_median").alias("median_ratio"),
    )


def fit_price_trend(
    ranking: DataFrame, min_months: int = 6, min_sales: int = MIN_SALES
) -> DataFrame:
    """Fit a log-linear monthly trend to each neighborhood's median price per square meter."""
    log_price = log(MEDIAN_PER_M2)
    month_index = month_number(col(MONTH))
    has_variance = F.min(MEDIAN_PER_M2) < F.max(MEDIAN_PER_M2)
    growth_pct = 100 * expm1(regr_slope(log_price, month_index))
    return (
        filter_min_sales(ranking, min_sales)
        .filter(col(MEDIAN_PER_M2) > 0)
        .groupBy(NEIGHBORHOOD)
        .agg(
            count("*").alias("month_count"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
            when(has_variance, growth_pct).otherwise(0.0).alias("monthly_growth_pct"),
            when(has_variance, regr_r2(log_price, month_index)).alias("r_squared"),
        )
        .filter(col("month_count") >= min_months)
    )


def mix_adjusted_index(sales: DataFrame) -> DataFrame:
    """Compute a monthly index of price per square meter, adjusted for the location and use mix.

    Months are compared only within a neighborhood and property use. The month with the most sales
    is the base (100). The index is null for months not connected to it through shared groups.
    """
    priced_sales = sales.filter(col(PRICE_PER_M2) > 0).fillna(
        UNKNOWN_GROUP, PROPERTY_USE
    )
    effects = estimate_period_effects(
        priced_sales, [NEIGHBORHOOD, PROPERTY_USE], MONTH, log(PRICE_PER_M2)
    )
    return effects.select(
        MONTH,
        col("base").alias("base_month"),
        col("row_count").alias("sale_count"),
        (100 * exp("effect")).alias("price_index"),
    )
