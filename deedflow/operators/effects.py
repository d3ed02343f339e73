"""Least squares of a value on one effect per group plus one effect per period.

There may be any number of groups, so their effects are eliminated on the cluster and never held
anywhere. What remains is a sparse system with one equation per period and one weight per pair of
periods that share a group. The cluster sums those weights once, and conjugate gradients solve it.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
)

from deedflow.sources.folders import Materializer, scratch

# The solver stops once no effect is estimated to be off by more than this.
_TOLERANCE = 1e-12

# What the solver may hold: enough for five centuries of months that all share a group.
MAX_PERIOD_PAIRS = 20_000_000

Vector = np.ndarray


def estimate_period_effects(
    rows: DataFrame, groups: Sequence[str], period: str, value: Column
) -> DataFrame:
    """Per period: its ``row_count``, the ``base`` period and its ``effect`` relative to that.

    The base is the period with the most rows, the earliest on ties. The effect is null for a
    period that no chain of shared groups connects to the base. Periods must be calendar units or
    otherwise few, because each group's periods are held in one row.
    """
    with scratch(rows.sparkSession) as store:
        panels = store(_build_panels(rows, groups, period, value))
        totals = _compute_period_totals(panels).toArrow().sort_by("period")
        periods = totals["period"].combine_chunks()
        pull = _build_period_matvec(panels, periods, store)

    base = int(totals["row_count"].to_numpy().argmax()) if len(periods) else 0
    is_base = np.arange(len(periods)) == base
    connected = _find_reachable_periods(pull, is_base)
    total_weights = pull(np.ones(len(periods)))
    effects = _conjugate_gradients(
        lambda vector: total_weights * vector - pull(vector),
        target=np.where(connected, totals["surplus"].to_numpy(), 0.0),
        diagonal=total_weights,
        free=connected & ~is_base,
    )
    result = {
        period: periods,
        "base": periods.take(np.full(len(periods), base)),
        "row_count": totals["row_count"],
        "effect": pa.array(effects, mask=~connected),
    }
    return rows.sparkSession.createDataFrame(pa.table(result))


def _build_panels(
    rows: DataFrame, groups: Sequence[str], period: str, value: Column
) -> DataFrame:
    """One row per group: its size, its mean, and the count and sum of each of its periods."""
    return (
        rows.groupBy(*groups, col(period).alias("period"))
        .agg(F.count("*").alias("count"), F.sum(value).alias("sum"))
        .groupBy(*groups)
        .agg(
            sort_array(collect_list(struct("period", "count", "sum"))).alias("cells"),
            F.sum("count").alias("size"),
            (F.sum("sum") / F.sum("count")).alias("mean"),
        )
        .drop(*groups)
    )


def _compute_period_totals(panels: DataFrame) -> DataFrame:
    """Per period: its rows, and by how much they exceed the means of their groups in all."""
    count = col("count")
    surplus = when(count < col("size"), col("sum") - count * col("mean")).otherwise(0)
    return (
        panels.select("size", "mean", inline("cells"))
        .groupBy("period")
        .agg(F.sum(count).alias("row_count"), F.sum(surplus).alias("surplus"))
    )


def _build_period_matvec(
    panels: DataFrame, periods: pa.Array, store: Materializer
) -> Callable[[Vector], Vector]:
    """A function that gives each period the weighted sum of a vector over the other periods."""
    later_cells = F.slice("cells", col("place") + 2, F.size("cells"))
    weight = col("cell.count") / col("size") * col("later.count")
    pairs = store(
        panels.select("size", "cells", posexplode("cells").alias("place", "cell"))
        .select("size", "cell", explode(later_cells).alias("later"))
        .groupBy(col("cell.period").alias("first"), col("later.period").alias("second"))
        .agg(F.sum(weight).alias("weight"))
    )
    if pairs.count() > MAX_PERIOD_PAIRS:
        raise ValueError(
            f"{len(periods)} periods are too many. Look for mistyped dates."
        )
    table = pairs.toArrow()
    first, second = (
        pc.index_in(table[end], periods).to_numpy() for end in ("first", "second")
    )
    weights = table["weight"].to_numpy()
    size = len(periods)
    return lambda vector: (
        np.bincount(first, weights * vector[second], size)
        + np.bincount(second, weights * vector[first], size)
    )


def _find_reachable_periods(
    pull: Callable[[Vector], Vector], reached: Vector
) -> Vector:
    while not reached.all():
        wider = reached | (pull(reached.astype(float)) > 0)
        if (wider == reached).all():
            break
        reached = wider
    return reached


def _conjugate_gradients(
    multiply: Callable[[Vector], Vector], target: Vector, diagonal: Vector, free: Vector
) -> Vector:
    """Solve ``multiply(x) = target`` for the free entries of ``x``, holding the others at 0."""
    scale = np.divide(1.0, diagonal, out=np.zeros(len(target)), where=free)
    solution, residual = np.zeros(len(target)), target
    direction = scale * residual
    for _ in range(10 * int(free.sum()) + 1):
        if np.abs(scale * residual).max(initial=0) < _TOLERANCE:
            return solution
        image = multiply(direction)
        error = residual @ (scale * residual)
        step = error / (direction @ image)
        solution = solution + step * direction
        residual = residual - step * image
        direction = scale * residual + residual @ (scale * residual) / error * direction
    raise ArithmeticError("The period effects did not converge")
