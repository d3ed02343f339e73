"""Approximate previews using mergeable sketches: a single pass with bounded state per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from deedflow.functions.dates import year_of
from deedflow.plans.gold import MONTH, NEIGHBORHOOD, PRICE, PRICE_PER_M2, SALES_COUNT

# The rank error of an approximate median is at most 1/500 of the group size.
_MEDIAN_ACCURACY = 500
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Rollup grain labels, indexed by Spark's grouping ID.
_GRAINS = ["neighborhood_year", "neighborhood", "year", "city"]

_DISTINCT_COUNTS = {
    "approx_properties": "sql_cadastro",
    "approx_postal_codes": "cep",
    "approx_names": "bairro",
}


def monthly_medians(sales: DataFrame) -> DataFrame:
    """Compute exact counts and approximate medians of price and price per square meter by month."""
    return sales.groupBy(MONTH).agg(
        count("*").alias(SALES_COUNT),
        count(PRICE_PER_M2).alias("built_area_count"),
        _approx_median(PRICE).alias("approx_median_price"),
        _approx_median(PRICE_PER_M2).alias("approx_median_price_per_m2"),
    )


def median_rollup(sales: DataFrame) -> DataFrame:
    """Estimate the median price per square meter by neighborhood and year, with all subtotals."""
    keys = [NEIGHBORHOOD, "sale_year"]
    return (
        sales.dropna(subset=PRICE_PER_M2)
        .withColumn("sale_year", year_of(col(MONTH)))
        .cube(*keys)
        .agg(
            get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
            count("*").alias(SALES_COUNT),
            _approx_median(PRICE_PER_M2).alias("approx_median_price_per_m2"),
        )
        .fillna("", keys)
        .select("grain", *keys, SALES_COUNT, "approx_median_price_per_m2")
    )


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct properties, postal codes and raw neighborhoods, per sheet and overall."""

    def build_sketch(field: str) -> Column:
        # Hash the values first, because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(when(isnotnull(field), xxhash64(field)), _HLL_LG_CONFIG_K)

    def estimate_distinct(name: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(name)).alias(name)

    scopes = array(
        struct(lit("sheet").alias("scope"), col("sheet").alias("source_sheet")),
        struct(lit("all").alias("scope"), lit("").alias("source_sheet")),
    )
    return (
        raw.groupBy(col("source_sheet").alias("sheet"))
        .agg(
            count("*").alias("row_count"),
            *[
                build_sketch(field).alias(name)
                for name, field in _DISTINCT_COUNTS.items()
            ],
        )
        .select("*", inline(scopes))
        .groupBy("scope", "source_sheet")
        .agg(
            F.sum("row_count").alias("row_count"),
            *map(estimate_distinct, _DISTINCT_COUNTS),
        )
    )


def _approx_median(column: str) -> Column:
    return percentile_approx(col(column).cast("double"), 0.5, _MEDIAN_ACCURACY)
