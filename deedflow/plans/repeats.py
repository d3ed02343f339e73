"""Analyze duplicate declarations. The models retain them because some are distinct sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
)

from deedflow.operators.distributions import FREQUENCY, MEASURE
from deedflow.operators.ordering import deduplicate_by_key
from deedflow.plans.gold import (
    MEDIAN_PRICE,
    MONTH,
    PRICE,
    SALES_COUNT,
    TOTAL_VALUE,
    aggregate_price_metrics,
)
from deedflow.plans.silver import NATURAL_KEY


def duplicate_natural_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate natural keys by raw text. A ``variant_count`` of 1 means exact duplicates."""
    # Shuffle a hash of the non-key columns, which is a fifth of their size.
    non_key_cols = raw.drop(*NATURAL_KEY, "ingested_at").columns
    variant_hash = unhex(sha2(to_json(array(*non_key_cols)), 256))
    return (
        raw.dropna(subset=list(NATURAL_KEY))
        .groupBy(*NATURAL_KEY, variant_hash)
        .count()
        .groupBy(*NATURAL_KEY)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter(col("row_count") > 1)
    )


def dedupe_transactions(sales: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate sales by ``transaction_id``, keeping ``columns`` and adding ``copy_count``."""
    return deduplicate_by_key(
        sales.select("transaction_id", *columns), ["transaction_id"], "copy_count"
    )


def duplicate_impact(sales: DataFrame) -> DataFrame:
    """Compare the monthly count, total value and median price before and after deduplication."""
    counts = (
        sales.groupBy(MONTH, PRICE)
        .agg(
            count("*").alias("published"),
            count_distinct("transaction_id").alias("unique"),
        )
        .unpivot([MONTH, PRICE], ["published", "unique"], "basis", FREQUENCY)
        .withColumn(MEASURE, lit(0))
    )
    metrics = {
        "count": SALES_COUNT,
        "total_value": TOTAL_VALUE,
        "median_price": MEDIAN_PRICE,
    }
    return (
        aggregate_price_metrics(counts, [MONTH, "basis"])
        .groupBy(MONTH)
        .pivot("basis", ["published", "unique"])
        .agg(*[F.max(column).alias(name) for name, column in metrics.items()])
    )


def cross_sheet_duplicates(sales: DataFrame) -> DataFrame:
    """Find sales declared in multiple sheets.

    Key-based duplicate checks miss these because the natural key includes the sheet.
    """
    return (
        sales.dropna(subset="sql_cadastro")
        .groupBy("sql_cadastro", "data_transacao", "valor_transacao")
        .agg(
            count("*").alias("sale_count"),
            # collect_set is safe here: distinct sheet names are bounded by the partition count.
            sort_array(collect_set("source_sheet")).alias("sheets"),
        )
        .filter(size("sheets") > 1)
    )
