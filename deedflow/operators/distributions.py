"""Exact medians and cumulative counts for groups too large for a single task.

Spark's ``median`` collects all values of a group in one task's memory. This module first
aggregates rows to a count per distinct value, then assigns the values to narrow ordered buckets.
Each bucket's rank offset follows from the bucket sizes alone, so a task only needs a group's list
of buckets or the distinct values in its median buckets. For amounts in cents, there are few such
values. For unrounded numbers, the median buckets are refined into smaller sub-buckets.

Value counts are additive across batches, so they also serve as the state for streaming medians.

For inputs that are cheap to rescan, see the fast path in :func:`summarize_materialized`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DecimalType

from deedflow.operators.joins import lookup
from deedflow.sources.folders import Materializer, stored

MEASURE = "measure"
FREQUENCY = "frequency"

# Each bucket is 0.1% wide, so all 64-bit integers fit in 90,000 buckets, and the bucket for a
# price of one million holds at most 100,000 distinct amounts in cents.
_BUCKETS_PER_LOG_UNIT = 1000

# Each refinement splits a bucket into this many sub-buckets. After three refinements, the bucket
# width is close to the precision of a double.
_SUB_BUCKETS_PER_REFINEMENT = 2**16
REFINEMENTS_FOR_DOUBLES = 3

# Groups are hashed into slots, and a slot's row count is an upper bound on the size of its groups.
# A group is fully sorted only if its slot has at most MAX_SORTED_ROWS rows.
_SLOTS = 2**13
MAX_SORTED_ROWS = 100_000


def count_values(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each non-null value per group and measure.

    Each output row covers one measure: ``measure`` is its index in ``measures``, its own column
    holds the value, and the other measure columns are null.
    """
    values = unpivot_values(rows, keys, measures)
    return values.groupBy(*keys, MEASURE, *measures).agg(F.count("*").alias(FREQUENCY))


def unpivot_values(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to the :func:`count_values` schema without a shuffle. Each row has frequency 1."""
    measure_structs = [
        struct(
            lit(index).alias(MEASURE),
            *[
                (col(name) if name == measure else lit(None)).alias(name)
                for name in measures
            ],
        )
        for index, measure in enumerate(measures)
    ]
    return (
        rows.select(*keys, inline(array(*measure_structs)))
        .dropna(how="all", subset=list(measures))
        .withColumn(FREQUENCY, lit(1).cast("bigint"))
    )


def merge_counts(counts: DataFrame) -> DataFrame:
    """Re-aggregate a union of :func:`count_values` results to one row per value."""
    return counts.groupBy(*counts.drop(FREQUENCY).columns).agg(
        F.sum(FREQUENCY).alias(FREQUENCY)
    )


def summarize_counts(
    counts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    sum_exprs: Mapping[str, Column] | None = None,
    refinements: int = 0,
) -> DataFrame:
    """Compute ``<measure>_count`` and the exact ``<measure>_median`` per group.

    Two middle values are averaged, and a decimal median is truncated to its measure's scale.
    ``sum_exprs`` maps extra output columns to single-measure expressions to sum per group.
    ``counts`` comes from :func:`count_values` and may be a union of several batches. For measures
    not rounded to cents, set ``refinements`` to :data:`REFINEMENTS_FOR_DOUBLES`.
    """
    sum_exprs = sum_exprs or {}
    values = filter_to_median_buckets(counts, keys, measures, sum_exprs, refinements)
    return _aggregate_ranked_values(
        _rank_within_buckets(values, keys, measures), keys, measures, sum_exprs
    )


def summarize_materialized(
    counts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    sum_exprs: Mapping[str, Column],
    materialize: Materializer,
) -> DataFrame:
    """Compute the :func:`summarize_counts` result for amounts in cents that are cheap to rescan.

    ``counts`` may also come from :func:`unpivot_values`. Small groups gain nothing from bucketing,
    so their values are shuffled once and sorted. Large groups are scanned twice, and only their
    bucket sizes and the distinct values in their median buckets are shuffled.
    """
    group_hash = xxhash64(*keys)
    slot = pmod(group_hash, lit(_SLOTS))
    slot_sizes = counts.groupBy(slot.alias("slot")).count()
    large_slots = [
        row.slot for row in slot_sizes.filter(col("count") > MAX_SORTED_ROWS).collect()
    ]

    # Leading with the hash lets the sort compare numbers and rarely the keys themselves.
    series_window = Window.partitionBy("_group", *keys, MEASURE).orderBy(*measures)
    weighted_exprs = {name: expr * col(FREQUENCY) for name, expr in sum_exprs.items()}
    small_groups = (
        counts.filter(~slot.isin(large_slots))
        .withColumn("_group", group_hash)
        .repartition("_group")
    )
    ranked = small_groups.withColumns(weighted_exprs).withColumns(
        _build_rank_columns(FREQUENCY, sum_exprs, series_window)
    )
    summary = _aggregate_ranked_values(
        ranked, ["_group", *keys], measures, sum_exprs
    ).drop("_group")
    if not large_slots:
        return summary

    series_keys = [*keys, MEASURE]
    large_groups = counts.filter(slot.isin(large_slots)).withColumn(
        "_bucket", _bucket(_coalesce_measures(measures))
    )
    median_buckets = materialize(
        _find_median_buckets(large_groups, series_keys, sum_exprs)
    )
    values = merge_counts(
        lookup(large_groups, median_buckets, [*series_keys, "_bucket"], "inner")
    )
    return summary.union(
        _aggregate_ranked_values(
            _rank_within_buckets(values, keys, measures), keys, measures, sum_exprs
        )
    )


def filter_to_median_buckets(
    counts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    sum_exprs: Mapping[str, Column],
    refinements: int,
) -> DataFrame:
    """Keep the value counts in buckets containing a median rank. Only these need sorting."""
    series_keys = [*keys, MEASURE]
    value = _coalesce_measures(measures)
    values = counts.withColumn("_bucket", _bucket(value))

    series_window = Window.partitionBy(*series_keys).orderBy("_bucket")
    median_buckets = _find_median_buckets(values, series_keys, sum_exprs)

    values = lookup(values, median_buckets, [*series_keys, "_bucket"], "inner")
    for level in range(1, refinements + 1):
        sub_bucket = rint(
            _log_bucket_position(value) * _SUB_BUCKETS_PER_REFINEMENT**level
        )
        values = stored(values.withColumn("_bucket", sub_bucket))
        median_buckets = (
            values.groupBy(*series_keys, "_bucket", "_total")
            .agg(F.sum(FREQUENCY).alias("_size"), F.min("_start").alias("_start"))
            .withColumn(
                "_start",
                F.min("_start").over(series_window)
                + _sum_preceding("_size", series_window),
            )
            .filter(_contains_median_rank("_size"))
        )
        rank_cols = ("_start", "_size", "_total")
        values = lookup(
            values.drop(*rank_cols), median_buckets, [*series_keys, "_bucket"], "inner"
        )
    return values


def summarize(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    sum_exprs: Mapping[str, Column] | None = None,
    refinements: int = 0,
) -> DataFrame:
    """Count values and apply :func:`summarize_counts`. Groups with only nulls are omitted."""
    return summarize_counts(
        count_values(rows, keys, measures), keys, measures, sum_exprs, refinements
    )


def running_totals(
    rows: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]
) -> DataFrame:
    """Add the cumulative sum ``<weight>_so_far`` and the group total ``<weight>_total``.

    Sums run in ascending order of ``value``, which must be numeric, non-null and unique per group.
    """
    values = rows.withColumn("_bucket", _bucket(col(value).cast("double")))
    group_window = Window.partitionBy(*keys).orderBy("_bucket")
    bucket_offsets = (
        values.groupBy(*keys, "_bucket")
        .agg(*[F.sum(name).alias(name) for name in weights])
        .select(
            *keys,
            "_bucket",
            *[_sum_preceding(name, group_window).alias(f"_{name}") for name in weights],
            *[
                _sum_over_partition(name, group_window).alias(f"{name}_total")
                for name in weights
            ],
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value)
    return lookup(values, bucket_offsets, [*keys, "_bucket"], "inner").select(
        *rows.columns,
        *[
            (col(f"_{w}") + F.sum(w).over(bucket_window)).alias(f"{w}_so_far")
            for w in weights
        ],
        *[f"{name}_total" for name in weights],
    )


def _find_median_buckets(
    values: DataFrame, series_keys: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    return (
        values.groupBy(*series_keys, "_bucket")
        .agg(
            F.sum(FREQUENCY).alias("_size"),
            *[
                F.sum(expr * col(FREQUENCY)).alias(name)
                for name, expr in sum_exprs.items()
            ],
        )
        .withColumns(
            _build_rank_columns(
                "_size", sum_exprs, Window.partitionBy(*series_keys).orderBy("_bucket")
            )
        )
        .filter(_contains_median_rank("_size"))
    )


def _build_rank_columns(
    size: str, sum_exprs: Mapping[str, Column], window: WindowSpec
) -> dict[str, Column]:
    """Build columns for each row's rank offset and its partition's total count and sums."""
    return {
        "_start": _sum_preceding(size, window),
        "_total": _sum_over_partition(size, window),
        **{name: _sum_over_partition(name, window) for name in sum_exprs},
    }


def _rank_within_buckets(
    values: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, MEASURE, "_bucket").orderBy(*measures)
    rank_offset = col("_start") + _sum_preceding(FREQUENCY, bucket_window)
    return values.repartition(*keys).withColumn("_start", rank_offset)


def _aggregate_ranked_values(
    ranked: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    agg_exprs = [F.max(name).alias(name) for name in sum_exprs]
    for index, name in enumerate(measures):
        count = F.max(when(col(MEASURE) == index, col("_total")).otherwise(0))
        median = _midpoint(F.min(name), F.max(name), ranked.schema[name].dataType)
        agg_exprs += [count.alias(f"{name}_count"), median.alias(f"{name}_median")]
    return (
        ranked.filter(_contains_median_rank(FREQUENCY)).groupBy(*keys).agg(*agg_exprs)
    )


def _coalesce_measures(measures: Sequence[str]) -> Column:
    return coalesce(*[col(name).cast("double") for name in measures])


def _bucket(value: Column) -> Column:
    """Return an integer bucket ID that is monotonically non-decreasing in ``value``."""
    return floor(_log_bucket_position(value))


def _log_bucket_position(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT


def _sum_preceding(weight_col: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight_col).over(running_window) - col(weight_col)


def _sum_over_partition(weight_col: str, window: WindowSpec) -> Column:
    # Keeping the window ordering lets Spark compute this in the same pass as the running sums.
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(weight_col).over(unbounded_window)


def _contains_median_rank(size: str) -> Column:
    """Check whether the ``size`` ranks after ``_start`` include a median rank of ``_total``."""
    rank_offset = col("_start")
    return col("_total").between(2 * rank_offset, 2 * (rank_offset + col(size)))


def _midpoint(low: Column, high: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, DecimalType):
        return (low + high) / 2
    total = low + high
    remainder = total % lit(f"2e-{data_type.scale}").cast(data_type)
    return ((total - remainder) / 2).cast(data_type)
