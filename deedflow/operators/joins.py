"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``rows``.

    No broadcast hint is set. Spark broadcasts ``other`` if its size is below
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise adaptive query execution (AQE) splits
    skewed partitions. AQE does so only if the join does not share a shuffle with an upstream or
    downstream aggregate or window. A null-safe join hashes its keys differently from those
    operators, so it always gets its own shuffles.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def keep_matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other`` (left semi join)."""
    return lookup(rows, other.select(*keys), keys, "left_semi")


def drop_matching(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``other`` (left anti join)."""
    return lookup(rows, other.select(*keys), keys, "left_anti")


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``updates``, replacing all matching target rows. Keys may repeat on both sides."""
    return drop_matching(target, updates.select(*keys).distinct(), keys).unionByName(
        updates
    )
