"""Test top-k search against a brute-force reference."""

import random

import numpy as np
import pytest

from deedflow.llm import ball_tree, queries, statements
from deedflow.llm.neighbors import BallForest, quantize
from tests.compare import assert_results_equal
from tests.llm.support import run_sql, table

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(
    vectors: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = [
            (-sum(map(int.__mul__, query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -s)
            for rank, (s, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return sorted(results)


def test_sharded_search_is_exact_with_ties_and_edge_cases(spark):
    rng = random.Random(7)
    rows = [(n, [rng.randint(-4, 4) for _ in range(3)]) for n in range(300)]
    rows += [(n, [4, 4, 4]) for n in range(300, 450)]
    rows += [
        (450, []),
        (451, [1, 1, 1, 9]),
        (452, [-(2**30) - 1]),
        (453, [-(2**30) - 3]),
        rows[0],
    ]
    invalid_rows = [(None, [9, 9, 9]), (500, None), (501, [9, None, 9]), (502, [2**40])]
    query_rows = rows[::10] + rows[-5:]

    forest = BallForest.build(
        table(spark, rows + invalid_rows, VECTORS_SCHEMA), leaf_size=3, shard_cells=90
    )
    actual = forest.search(
        table(spark, query_rows + invalid_rows, VECTORS_SCHEMA), k=4, block_cells=160
    )

    assert forest.shards > 16
    assert sorted(actual.collect()) == brute_force_search(rows, query_rows, 4)


@pytest.mark.parametrize("rows", [[], [(1, [1]), (2, [-1])]])
def test_search_returns_all_neighbors_when_fewer_than_k(spark, rows):
    vectors = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS shard", "0 AS serial", "0 AS score"
    )
    actual = BallForest.build(vectors).search(vectors, k=5)
    assert sorted(actual.collect()) == brute_force_search(rows, rows, 5)


def test_bounds_prune_clustered_vectors_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(0)
    centers = rng.integers(-999, 999, (64, 16))
    vectors = centers.repeat(64, axis=0) + rng.integers(-9, 9, (4096, 16))
    tree = dict(ball_tree.build(np.arange(4096), vectors, leaf_size=16))

    def run_search(min_score: int) -> ball_tree.TopKSearch:
        thresholds = np.full(64, min_score), np.full(64, ball_tree.NO_ID)
        search = ball_tree.TopKSearch(np.full(64, -1), vectors[::64], *thresholds, k=3)
        search.walk(tree)
        return search

    baseline = run_search(ball_tree.NO_SCORE)
    thresholded = run_search(10**9)
    top_scores = -np.sort(-vectors[::64] @ vectors.T)[:, :3]
    assert (baseline.improvements()[2] == top_scores.ravel()).all()
    assert (
        thresholded.products_computed
        == 64 * 16
        < baseline.products_computed
        < 64 * 4096 / 2
    )
    assert not len(thresholded.improvements()[0])


def test_quantize_rounds_down_and_nulls_invalid_values(spark):
    values = [0.5, -0.001, float("nan"), float("-inf"), None, 1e30]
    df = table(spark, [(values,)], "v array<float>")
    assert df.select(quantize("v", 256)).first()[0] == [128, -1, None, None, None, None]


def test_query_matches_reference_sql(spark, given_dir):
    expected = run_sql(statements.NEAREST_NEIGHBORS_SQL, given_dir, "embeddings")
    assert_results_equal(queries.find_nearest_neighbors(spark, given_dir), expected)
