"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from deedflow.operators.joins import lookup
from deedflow.sources.folders import scratch, stored


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the minimum node in its component.

    Roots themselves and isolated nodes are omitted. Each iteration is materialized, so losing an
    executor requires recomputing at most that iteration.
    """
    directed_edges = edges.select(
        greatest(src_col, dst_col), least(src_col, dst_col)
    ).toDF("node", "root")
    with scratch(edges.sparkSession) as materialize:
        current_edges = materialize(
            directed_edges.filter(col("node") != col("root")).distinct()
        )
        while not _is_star_forest(current_edges):
            current_edges = materialize(_small_star(_large_star(current_edges)))
        return stored(current_edges)


def _min_root_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each edge to the minimum node its root points to."""
    with_min_root = lookup(edges, _min_root_per_node(edges, "root"), ["root"])
    return with_min_root.select(
        "node", coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its roots to the minimum of those roots."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    with_min_root = lookup(edges, _min_root_per_node(edges, "node"), ["node"])
    return with_min_root.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in no other edge."""
    return (
        edges.select(posexplode(array("root", "node")).alias("points", "member"))
        .groupBy("member")
        .agg(((F.max("points") == 1) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
