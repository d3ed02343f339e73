"""Reconcile models against their inputs, each other and previous versions."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from deedflow.plans.gold import (
    MEDIAN_PER_M2,
    MEDIAN_PRICE,
    MONTH,
    NEIGHBORHOOD,
    PRICE_CHANGE,
    SALES_COUNT,
    PROPERTY_USE,
)
from deedflow.plans.reports import CITY_METRICS
from deedflow.plans.silver import silver_transactions
from deedflow.sources.warehouse import Bronze

PER_M2_TOLERANCE = 0.001


def compare_silver(bronze: Bronze, silver: DataFrame) -> DataFrame:
    """Reconcile silver against bronze, returning row counts and a status for each sheet.

    A sheet is ``stale`` if its stored sales differ in any value from those recomputed from the
    current raw rows and lookups. Only a count and a checksum per sheet are shuffled.
    """

    def summarize_by_sheet(
        sales: DataFrame, count_col: str, checksum_col: str
    ) -> DataFrame:
        value_cols = sales.drop("created_at").columns
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*value_cols, *map(isnull, value_cols)).cast("decimal(20,0)")
        by_sheet = sales.groupBy("source_sheet")
        return by_sheet.agg(
            count("*").alias(count_col), F.sum(row_hash).alias(checksum_col)
        )

    recomputed = summarize_by_sheet(
        silver_transactions(bronze, datetime.now(UTC)), "raw_sales", "fresh_digest"
    )
    raw_counts = bronze.raw.groupBy("source_sheet").agg(count("*").alias("raw_rows"))
    expected = raw_counts.join(recomputed, "source_sheet", "left")
    actual = summarize_by_sheet(silver, "silver_rows", "stored_digest")
    count_cols = ["raw_rows", "raw_sales", "silver_rows"]
    is_match = _null_safe_equal("raw_sales", "silver_rows") & _null_safe_equal(
        "fresh_digest", "stored_digest"
    )
    status = when(is_match, "current").otherwise("stale").alias("status")
    joined = expected.join(actual, "source_sheet", "full").fillna(0, count_cols)
    return joined.select("source_sheet", *count_cols, status)


def union_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Union the models, prepending ``table_name`` and renaming each ID column to ``row_id``."""
    labeled_dfs = [
        df.select(lit(name), "*").toDF("table_name", "row_id", *df.columns[1:])
        for name, df in models.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labeled_dfs)


def compare_gold(
    stored: Mapping[str, DataFrame], recomputed: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare stored and recomputed metrics for every group in the three gold tables, by grain."""
    join_keys = ["grain", MONTH, NEIGHBORHOOD, PROPERTY_USE]
    metrics = {
        "count": SALES_COUNT,
        "median_price": MEDIAN_PRICE,
        "median_per_m2": MEDIAN_PER_M2,
    }

    def union_grains(tables: Mapping[str, DataFrame]) -> DataFrame:
        grain_dfs = [
            table.withColumn("grain", lit(grain)) for grain, table in tables.items()
        ]
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), grain_dfs
        )
        return combined.fillna("", [NEIGHBORHOOD, PROPERTY_USE])

    per_m2_diff = F.abs(col("stored_median_per_m2") - col("fresh_median_per_m2"))
    is_match = (
        _null_safe_equal("stored_count", "fresh_count")
        & _null_safe_equal("stored_median_price", "fresh_median_price")
        & (
            _null_safe_equal("stored_median_per_m2", "fresh_median_per_m2")
            | (per_m2_diff < PER_M2_TOLERANCE)
        )
    )
    status = (
        when(isnull("stored_count"), "missing")
        .when(isnull("fresh_count"), "orphan")
        .when(is_match, "match")
        .otherwise("differs")
    )
    versions = {"stored": union_grains(stored), "fresh": union_grains(recomputed)}
    return _join_versions(versions, join_keys, metrics).withColumn("status", status)


def compare_grains(
    monthly: DataFrame, ranking: DataFrame, segments: DataFrame
) -> DataFrame:
    """Check that each month's sales counts are consistent across grains.

    Neighborhood counts must sum to the city count, and the sum of a neighborhood's segment counts
    must not exceed its own count.
    """
    counts = (
        ranking.select(MONTH, NEIGHBORHOOD, col(SALES_COUNT).alias("neighborhood"))
        .unionByName(
            segments.select(MONTH, NEIGHBORHOOD, col(SALES_COUNT).alias("segment")),
            True,
        )
        .unionByName(monthly.select(MONTH, col(SALES_COUNT).alias("city")), True)
    )
    totals = {
        "city_count": F.sum("city"),
        "neighborhood_rows": count("neighborhood"),
        "neighborhood_sum": F.sum("neighborhood"),
        "segment_rows": count("segment"),
        "segment_sum": F.sum("segment"),
    }
    exceeds_neighborhood = col("segment_sum") > col("neighborhood_sum")
    exceeded_count = count_if(exceeds_neighborhood).alias("neighborhoods_exceeded")
    matches_city_count = col("neighborhood_sum") == col("city_count")
    return (
        counts.groupBy(MONTH, NEIGHBORHOOD)
        .agg(*[coalesce(total, lit(0)).alias(name) for name, total in totals.items()])
        .groupBy(MONTH)
        .agg(*[F.sum(name).alias(name) for name in totals], exceeded_count)
        .withColumn(
            "consistent", matches_city_count & (col("neighborhoods_exceeded") == 0)
        )
    )


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the restated monthly summary with each month's pre-restatement count and median price."""
    previous_metrics = before.select(
        MONTH,
        col(SALES_COUNT).alias("previous_count"),
        col(MEDIAN_PRICE).alias("previous_median_price"),
    )
    return after.select(MONTH, *CITY_METRICS).join(previous_metrics, MONTH, "left")


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two versions of the ranking.

    A row is ``rebased`` if only its month-over-month change differs, because the previous month
    was restated.
    """
    join_keys = [NEIGHBORHOOD, MONTH]
    metrics = {
        "count": SALES_COUNT,
        "median_price": MEDIAN_PRICE,
        "change_pct": PRICE_CHANGE,
    }
    base_metrics_match = _null_safe_equal("old_count", "new_count") & _null_safe_equal(
        "old_median_price", "new_median_price"
    )
    change_kind = (
        when(isnull("old_count"), "added")
        .when(isnull("new_count"), "removed")
        .when(~base_metrics_match, "restated")
        .when(~_null_safe_equal("old_change_pct", "new_change_pct"), "rebased")
    )
    joined = _join_versions({"old": before, "new": after}, join_keys, metrics)
    classified = joined.select(
        *join_keys, change_kind.alias("change_kind"), *joined.columns[len(join_keys) :]
    )
    return classified.dropna(subset="change_kind")


def _join_versions(
    versions: Mapping[str, DataFrame], join_keys: list[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Full outer join two versions, returning the keys and ``<version>_<metric>`` columns."""
    left, right = [
        df.select(
            *join_keys,
            *[
                col(source).alias(f"{version}_{metric}")
                for metric, source in metrics.items()
            ],
        )
        for version, df in versions.items()
    ]
    metric_cols = [f"{version}_{metric}" for metric in metrics for version in versions]
    return left.join(right, join_keys, "full").select(*join_keys, *metric_cols)


def _null_safe_equal(left: str, right: str) -> Column:
    return col(left).eqNullSafe(col(right))
