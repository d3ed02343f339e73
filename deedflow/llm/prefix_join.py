"""Sort-merge range join that matches each key to all of its prefixes.

In byte order, the keys with a given prefix lie between the prefix itself and the prefix followed by
byte 0xFF, which never occurs in UTF-8. Any two such intervals are either nested or disjoint, so a
sweep-line pass over the sorted keys and interval endpoints can track open intervals on a stack. At
each key, the stack holds exactly the matching prefixes.

The sweep uses two window expressions: a running sum gives the stack depth, and slot ``d`` holds the
last value pushed at depth ``d``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    desc,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    substring,
    try_element_at,
    when,
    xxhash64,
)

_OPENS, _PASSES, _CLOSES = 1, 0, -1
_SAMPLES_PER_RANGE = 20
_MAX_RANGES = 2**14
_SPLIT_BYTES = 256


def join_matching_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join ``(key, item)`` rows to matching ``(prefix, value)`` rows. Prefixes must be unique.

    Returns each ``item`` with ``stack``: the values of its matching prefixes, shortest prefix
    first. Keys, prefixes and values must not be null. Both inputs are scanned several times. The
    stack is sized to the maximum prefix nesting depth, found by an initial pass over the intervals.

    The key space is range-partitioned to balance event counts, with one task per partition. An
    interval's open event is replicated to every partition it overlaps, so tasks are independent
    and a hot prefix, such as one matching a third of all keys, does not cause skew.
    """
    keys = keys.select(col("key").cast("binary"), "item")
    intervals = prefixes.select(col("prefix").cast("binary").alias("key"), "value")
    range_bounds = _sample_range_bounds(
        keys.select("key").union(intervals.select("key"))
    )

    interval_end = concat("key", lit(b"\xff"))
    overlapping_ranges = sequence(
        _find_range_index(col("key"), range_bounds),
        _find_range_index(interval_end, range_bounds),
    )
    open_events = intervals.withColumns(
        {"range": explode(overlapping_ranges), "step": lit(_OPENS)}
    )
    close_events = intervals.withColumns(
        {
            "key": interval_end,
            "range": _find_range_index(interval_end, range_bounds),
            "step": lit(_CLOSES),
        }
    )
    key_events = keys.withColumns(
        {"range": _find_range_index(col("key"), range_bounds), "step": lit(_PASSES)}
    )
    interval_events = open_events.unionByName(close_events)

    sweep_window = Window.partitionBy("range").orderBy("key", desc("step"))
    sweep_window = sweep_window.rowsBetween(Window.unboundedPreceding, 0)

    def with_depth(events: DataFrame) -> DataFrame:
        partitioned_events = events.repartitionById(len(range_bounds) + 1, "range")
        return partitioned_events.withColumn(
            "depth", F.sum("step").over(sweep_window).cast("int")
        )

    def get_stack_value(depth: int) -> Column:
        is_push = (col("step") == _OPENS) & (col("depth") == depth)
        return last(when(is_push, col("value")), ignorenulls=True).over(sweep_window)

    max_depth = with_depth(interval_events).agg(F.max("depth")).first()[0] or 1
    stack_values = array(*(get_stack_value(depth) for depth in range(1, max_depth + 1)))
    return (
        with_depth(interval_events.unionByName(key_events, allowMissingColumns=True))
        .withColumn("stack", F.slice(stack_values, 1, col("depth")))
        .filter(col("step") == _PASSES)
        .select("item", "stack")
    )


def _sample_range_bounds(keys: DataFrame) -> list[bytes]:
    """Return quantiles of a bounded key sample. They affect partitioning, not join results."""
    num_ranges = min(
        int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_RANGES
    )
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sampled_keys = keys.filter(
        pmod(xxhash64("key"), lit(keys.count() + 1)) < sample_size
    ).distinct()
    rows = sampled_keys.select(substring("key", 1, _SPLIT_BYTES)).collect()
    sample = sorted(bytes(key) for (key,) in rows)
    return sorted(set(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]))


def _find_range_index(key: Column, range_bounds: list[bytes]) -> Column:
    """Return the number of range bounds less than or equal to ``key``, using binary search."""
    if not range_bounds:
        return lit(0)
    bounds_array = expr(
        "array({})".format(", ".join(f"X'{bound.hex()}'" for bound in range_bounds))
    )
    strides = lit(
        [2**power for power in reversed(range(len(range_bounds).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            try_element_at(bounds_array, next_index) <= key, next_index
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
