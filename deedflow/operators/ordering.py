"""Top-k, latest-period and row-numbering operators that avoid unbounded single-task sorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from deedflow.operators.joins import keep_matching, lookup
from deedflow.sources.folders import stored

Order = Sequence[Column | str]


def top_rows(
    rows: DataFrame, order: Order, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, with a 1-based ``position``.

    Each task applies the limit locally before the shuffle.
    """
    if not within:
        rows = rows.orderBy(*order).limit(limit)
    position = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= limit)


def get_top_groups(rows: DataFrame, key: str, weight_col: str, limit: int) -> DataFrame:
    """Return the ``limit`` keys with the largest total weight, breaking ties by ascending key."""
    totals = rows.groupBy(key).agg(F.sum(weight_col).alias(weight_col))
    return totals.orderBy(desc(weight_col), key).limit(limit)


def filter_top_groups(
    rows: DataFrame, key: str, weight_col: str, limit: int
) -> DataFrame:
    """Keep all rows in the groups selected by :func:`get_top_groups`."""
    return keep_matching(rows, get_top_groups(rows, key, weight_col, limit), [key])


def filter_latest_period(
    rows: DataFrame, period_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows in the latest period, overall or per group."""
    latest = rows.groupBy(*within).agg(F.max(period_col).alias(period_col))
    return keep_matching(rows, latest, [*within, period_col])


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Keep one complete row per key and add the key's original row count as ``count_col``.

    The row that sorts first by its non-key columns is kept, regardless of input order. Using an
    aggregate instead of a window lets Spark combine duplicates before the shuffle.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(F.min(struct(*non_key_cols)).alias("_first"), count("*").alias(count_col))
        .select(*keys, "_first.*", count_col)
    )


def number_rows(
    rows: DataFrame, order: Order, name: str = "position", within: Sequence[str] = ()
) -> DataFrame:
    """Assign 1-based row numbers in the given order, overall or per group.

    ``row_number`` would move each group to one task. Instead, rows are range-partitioned, numbered
    within each partition, and offset by the sizes of the preceding partitions. The sorted rows are
    materialized first, so a task retry cannot change partition boundaries after they are counted.
    """
    sorted_rows = stored(
        rows.orderBy(*within, *order).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    )
    offsets = (
        sorted_rows.groupBy(*within, "_range")
        .agg(count("*").alias("_size"), F.max("_serial").alias("_last"))
        .select(*within, "_range", (cumulative_count - col("_last")).alias("_shift"))
    )
    return lookup(sorted_rows, offsets, [*within, "_range"]).select(
        *rows.columns, (col("_serial") + col("_shift")).alias(name)
    )
