"""Mix sources to target weights using balanced sampling.

To upsample a source by a factor of 2.3, each document gets two copies, plus a third with
probability 0.3. With independent draws, a few long documents could push the total off target. The
:mod:`~deedflow.llm.cube` method balances the sample so that each source meets both its expected
token count and document count, up to a rounding error of two documents.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from deedflow.llm import cube
from deedflow.llm.frames import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    join_decisions,
    unique_column_name,
)
from deedflow.operators.joins import lookup
from deedflow.operators.ordering import number_rows
from deedflow.sources.folders import stored

Weights = Mapping[str | None, float] | Sequence[float]

# Each flight phase leaves up to this many units undecided, to be balanced at the next level.
_MAX_UNDECIDED_UNITS = 128


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    flight_size: int = 4096,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``size`` is the document size and defaults to :func:`word_count`; null or negative values count
    as 0. A total of ``budget`` times the corpus size is allocated to the sources by ``weights``,
    either a mapping (missing sources get weight 0) or a sequence cycled over the sources in code
    point order. Null is treated as a separate source and sorts last. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight.

    Rows with the same id, text and source form one sampling unit. For each unit the result has
    ``doc_id``, ``text_hash``, ``source``, ``size``, its number of ``rows``, the ``copies`` per row,
    and its source's ``source_size`` and ``target``. It is deterministic for a given input and
    ``seed``, regardless of row order or partitioning. Each task holds about ``flight_size`` units
    at a time. A source of size 0 gets no copies, and empty input produces an empty plan.
    """
    if flight_size < 2 * _MAX_UNDECIDED_UNITS:
        raise ValueError(f"flight_size must be at least {2 * _MAX_UNDECIDED_UNITS}")
    size = greatest(word_count("text") if size is None else size, lit(0)).cast("long")
    units = stored(
        select_keyed_text(docs, "source", size.alias("size"))
        .groupBy(*DOC_KEY_COLUMNS, "source")
        .agg(F.max("size").alias("size"), count("*").alias("rows"))
    )
    source_totals = units.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size"),
        ceil(count("*") / flight_size).alias("flights"),
    )
    sources = _with_targets(
        stored(_with_weights(source_totals, weights)), budget, max_repeats
    )

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    undecided = lookup(units, sources.drop("weight"), ["source"]).withColumns(
        {
            "copies": floor(expected_copies),
            "chance": expected_copies % 1,
            "flight": pmod(xxhash64(*DOC_KEY_COLUMNS, lit(seed)), "flights"),
        }
    )
    max_flights = sources.agg(F.max("flights")).first()[0] or 1
    sampled = _draw_balanced_sample(
        undecided, max_flights, flight_size // _MAX_UNDECIDED_UNITS, seed
    )
    copies = (col("copies") + col("chance")).cast("int").alias("copies")
    return sampled.select(
        *DOC_KEY_COLUMNS, "source", "size", "rows", copies, "source_size", "target"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its copy count from :func:`plan_mix`, preserving all columns."""
    copies_col = unique_column_name(docs, "copies")
    copy_index_col = unique_column_name(docs, "copy")
    selected = plan.filter(col("copies") > 0).select(
        *DOC_KEY_COLUMNS, "source", col("copies").alias(copies_col)
    )
    return (
        join_decisions(docs, selected, "inner", also_on=["source"])
        .withColumn(copy_index_col, explode(sequence(lit(1), copies_col)))
        .drop(copies_col, copy_index_col)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or infinite"
        )
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup(sources, source_weights, ["source"]).fillna(0.0, "weight")
    weight_cycle = lit([float(value) for value in values])
    numbered = number_rows(sources, [asc_nulls_last("source")])
    weight = weight_cycle[((col("position") - 1) % len(values)).cast("int")]
    return numbered.withColumn("weight", weight).drop("position")


def _with_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add a capped ``target`` size to each source using water-filling.

    Increases the tokens per unit of weight until the budget is met or no source can grow. Every
    iteration except the last caps at least one more source.
    """
    cap = col("source_size") * float(max_repeats)
    rate = 0.0
    while True:
        is_capped = col("weight") * rate >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            # Decimal sums are order-independent, which keeps the targets identical across reruns.
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        next_rate = (
            (budget * total_size - capped_size) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", least(col("weight") * rate, cap))
        rate = next_rate


def _draw_balanced_sample(
    units: DataFrame, max_flights: int, fan_in: int, seed: int
) -> DataFrame:
    """Resolve every inclusion probability (``chance``) to 0 or 1 using the cube method.

    Each source is split by size into groups (flights) that run the flight phase independently.
    Undecided units from ``fan_in`` groups are merged into one group at the next level, and a
    source's final group also runs the landing phase.
    """
    decided_by_level = []
    while True:
        group_seed = xxhash64("source", "flight", lit(len(decided_by_level)), lit(seed))
        units = units.withColumn("seed", group_seed)
        flight_results = stored(
            units.groupBy("source", "flight").applyInArrow(
                _apply_flight_phase, units.schema.toNullable()
            )
        )
        is_decided = col("chance").isin(0.0, 1.0)
        decided_by_level.append(flight_results.filter(is_decided))
        if max_flights == 1:
            return reduce(DataFrame.union, decided_by_level)
        max_flights = -(-max_flights // fan_in)
        n_flights = ceil(col("flights") / fan_in)
        units = flight_results.filter(~is_decided).withColumns(
            {"flights": n_flights, "flight": col("flight") % n_flights}
        )


def _apply_flight_phase(units: pa.Table) -> pa.Table:
    units = units.sort_by(
        [(name, "descending") for name in ("size", "rows", *DOC_KEY_COLUMNS)]
    )
    row_counts = units["rows"].to_numpy().astype(float)
    balancing_vars = np.column_stack(
        [units["size"].to_numpy() * row_counts, row_counts]
    )
    rng = np.random.default_rng(units["seed"][0].as_py() % 2**64)
    probabilities = cube.run_flight_phase(
        units["chance"].to_numpy(), balancing_vars, rng, _MAX_UNDECIDED_UNITS
    )
    if units["flights"][0].as_py() == 1:
        probabilities = cube.run_landing_phase(probabilities, balancing_vars, rng)
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probabilities)
    )
