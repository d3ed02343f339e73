"""Exact top-k inner product search over sharded ball trees.

Each query searches the shards in waves of increasing size. After each wave, its kth best result
becomes the pruning threshold for later shards, which return only better candidates. This keeps the
results per query small regardless of the shard count. Neither vectors nor queries are collected to
the driver.
"""

import dataclasses
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from deedflow.llm import arrays, ball_tree
from deedflow.operators.ordering import top_rows
from deedflow.sources.folders import stored

# Approximate number of values per shard and per query block. A task holds one of each.
SHARD_CELLS = 2**21
BLOCK_CELLS = 2**19

_WAVE_GROWTH_FACTOR = 16
_MAX_BLOCK_ROWS = 2**13
_RESULT_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: float) -> Column:
    """Map each component to ``floor(scale * x)``, or null if non-finite or out of long range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


@dataclasses.dataclass(frozen=True)
class BallForest:
    """A vector index with one ball tree per shard, materialized in ``nodes``.

    Vectors and queries have an integer ``vec_id`` and an integer array ``vector``. Shorter vectors
    are zero-padded. A row is skipped if its id, its vector or any component is null, or if its
    squared norm overflows a long.
    """

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, leaf_size: int = 128, shard_cells: int = SHARD_CELLS
    ) -> "BallForest":
        """Index all vectors, sharding by a hash of a unique row id so duplicates cause no skew."""
        valid_vectors, n_vectors, dimension = _prepare_vectors(vectors)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        n_shards = max(parallelism, math.ceil(n_vectors * dimension / shard_cells))
        sharded = valid_vectors.withColumn(
            "shard", pmod(xxhash64("serial"), lit(n_shards))
        )
        nodes = sharded.groupBy("shard").applyInArrow(
            lambda shard: _build_node_table(shard, leaf_size),
            "shard long, node long, centre array<double>, radius double, "
            "ids array<long>, vectors array<long>",
        )
        return cls(stored(nodes), n_shards)

    def search(
        self, queries: DataFrame, k: int, block_cells: int = BLOCK_CELLS
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        Vectors with the same id as the query are excluded, and ties go to the smaller id. Rows are
        not deduplicated: a duplicate vector can occupy several ranks, and each duplicate query gets
        its own results. Other columns are ignored. Empty queries or vectors give an empty result.
        """
        if k < 1:
            raise ValueError("k must be positive")
        valid_queries, n_queries, dimension = _prepare_vectors(queries)
        valid_queries = valid_queries.withColumnsRenamed(
            {"serial": "query", "vec_id": "query_id"}
        )
        block_rows = min(_MAX_BLOCK_ROWS, math.ceil(block_cells / (dimension + k)))
        top_k = queries.sparkSession.createDataFrame(
            [], f"{_RESULT_SCHEMA}, position int"
        ).limit(0)
        n_searched = 0
        while n_searched < self.shards:
            shard_offsets = range(
                n_searched, min(max(1, n_searched * _WAVE_GROWTH_FACTOR), self.shards)
            )
            n_blocks = max(
                1, math.ceil(n_queries * len(shard_offsets) / self.shards / block_rows)
            )
            wave_results = self._wave(
                _with_score_thresholds(valid_queries, top_k, k),
                shard_offsets,
                n_blocks,
                k,
            )
            candidates = top_k.drop("position").union(wave_results)
            top_k = stored(
                top_rows(candidates, [desc("score"), "vec_id"], k, within=["query"])
            )
            n_searched = shard_offsets.stop
        return top_k.select(
            "query_id", col("position").alias("rank"), "vec_id", "score"
        )

    def _wave(
        self, queries: DataFrame, shard_offsets: range, n_blocks: int, k: int
    ) -> DataFrame:
        """Search the shards at the given offsets from each query's starting shard."""
        shard_offset = explode(sequence(lit(shard_offsets[0]), lit(shard_offsets[-1])))
        first_shard = pmod(xxhash64("query"), lit(self.shards))
        routed_queries = queries.withColumn("step", shard_offset).withColumns(
            {
                "shard": (first_shard + col("step")) % self.shards,
                "block": pmod(F.hash("query"), lit(n_blocks)),
            }
        )
        trees = self.nodes.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        return (
            trees.groupBy("shard", "block")
            .cogroup(routed_queries.groupBy("shard", "block"))
            .applyInArrow(
                lambda nodes, block: _search_shard(nodes, block, k), _RESULT_SCHEMA
            )
        )


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows with a unique ``serial``, their count and their maximum dimension."""
    vector = col("vector")
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = stored(
        vectors.select(col("vec_id").cast("long"), vector.cast("array<long>"))
        .filter(col("vec_id").isNotNull() & (squared_norm < 2.0**63 * (1 - 1e-9)))
        .withColumn("serial", monotonically_increasing_id())
    )
    n_vectors, dimension = valid_vectors.agg(count("*"), F.max(size(vector))).first()
    return valid_vectors, n_vectors, dimension or 1


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    kth_results = top_k.filter(col("position") == k).select("query", "score", "vec_id")
    return queries.join(kth_results, "query", "left").select(
        *queries.columns,
        coalesce("score", lit(ball_tree.NO_SCORE)).alias("floor_score"),
        coalesce("vec_id", lit(ball_tree.NO_ID)).alias("floor_id"),
    )


def _build_node_table(shard: pa.Table, leaf_size: int) -> pa.Table:
    vectors = arrays.to_padded_matrix(shard["vector"])
    tree = dict(ball_tree.build(shard["vec_id"].to_numpy(), vectors, leaf_size))
    nodes = tree.values()
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(tree)),
            "node": list(tree),
            "centre": [node.centre for node in nodes],
            "radius": [node.radius for node in nodes],
            "ids": [node.ids for node in nodes],
            "vectors": [node.vectors.ravel() for node in nodes],
        }
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    query_indices = ids = scores = np.zeros(0, np.int64)
    if len(nodes) and len(queries):
        tree = _deserialize_tree(nodes)
        dimension = len(tree[ball_tree.ROOT].centre)
        search = ball_tree.TopKSearch(
            queries["query_id"].to_numpy(),
            arrays.to_padded_matrix(queries["vector"], dimension)[:, :dimension],
            queries["floor_score"].to_numpy(),
            queries["floor_id"].to_numpy(),
            k,
        )
        search.walk(tree)
        query_indices, ids, scores = search.improvements()
    columns = {
        name: queries[name].take(query_indices) for name in ("query", "query_id")
    }
    return pa.table(columns | {"vec_id": ids, "score": scores})


def _deserialize_tree(nodes: pa.Table) -> dict[int, ball_tree.Node]:
    tree = {}
    for row, node_id in enumerate(nodes["node"].to_pylist()):
        centre, ids, flat_vectors = (
            nodes[c][row].values.to_numpy() for c in ("centre", "ids", "vectors")
        )
        vectors = flat_vectors.reshape(len(ids), len(centre))
        tree[node_id] = ball_tree.Node(
            centre, nodes["radius"][row].as_py(), ids, vectors
        )
    return tree
