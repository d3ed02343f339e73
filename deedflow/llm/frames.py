"""DataFrame helpers shared by the operators.

Operators compute per-document decisions on narrow rows that exclude the text. Decisions are keyed
by :data:`DOC_KEY_COLUMNS`, the id and a hash of the text, so they join back to the correct rows
even when ids are null or duplicated.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

DOC_KEY_COLUMNS = ("doc_id", "text_hash")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each running task holds several copies of its batch off-heap, which at Spark's default batch
    size exceeds the spare memory of a small executor.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 4_000_000)


def text_or_empty(column: Column | str) -> Column:
    """Make text safe to decode: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_keyed_text(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select :data:`DOC_KEY_COLUMNS`, the text via :func:`text_or_empty`, and ``extra_columns``."""
    return docs_df.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        text_or_empty("text").alias("text"),
        *extra_columns,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, how: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Join documents to decisions on :data:`DOC_KEY_COLUMNS`, keeping non-key decision columns.

    Decisions grow with the corpus, so they are never broadcast, and a small test corpus gets the
    same query plan as a large one. A shuffle hash join avoids sorting the texts.
    """
    join_keys = {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}
    join_keys |= {name: col(name) for name in also_on}
    aliases = {
        name: unique_column_name(docs_df, f"decided_{name}") for name in join_keys
    }
    conditions = [key.eqNullSafe(col(aliases[name])) for name, key in join_keys.items()]
    aliased_df = decisions_df.withColumnsRenamed(aliases).hint("shuffle_hash")
    return docs_df.join(aliased_df, conditions, how).drop(*aliases.values())


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn`` returns per batch, collecting only the total."""

    def sum_partition(batches):
        total = sum((batch_fn(batch) for batch in batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums_df = df.mapInArrow(sum_partition, "cell long, value double")
    total = np.zeros(shape)
    for index, value in partial_sums_df.groupBy("cell").sum("value").collect():
        total.flat[index] = value
    return total
