"""Branch-and-bound maximum inner product search within one shard.

For a ball with centre ``c`` and radius ``r``, ``q.c + |q| r`` is an upper bound on the inner
product of ``q`` with any vector in the ball. See Ram and Gray, "Maximum Inner-Product Search Using
Cone Trees" (2012). Queries traverse the tree as a batch, so leaves are scored by matrix products.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

ROOT = 1
NO_SCORE, NO_ID = -(2**63) + 1, 2**63 - 1

# Well above the relative rounding error, so an upper bound is never underestimated.
_BOUND_TOLERANCE = 1e-9


class Node(NamedTuple):
    """A ball tree node. Leaves hold vectors; inner node ``n`` has children ``2n``, ``2n + 1``."""

    centre: np.ndarray
    radius: float
    ids: np.ndarray
    vectors: np.ndarray


def build(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int, node_id: int = ROOT
) -> Iterator[tuple[int, Node]]:
    """Yield ``(node_id, node)`` pairs, halving each ball along the axis of two distant points."""
    centre, radius, order = _compute_ball_and_split_order(vectors.astype(float))
    if len(ids) <= leaf_size:
        yield node_id, Node(centre, radius, ids, vectors)
        return
    yield node_id, Node(centre, radius, ids[:0].copy(), vectors[:0].copy())
    for child_id, indices in enumerate(np.array_split(order, 2), 2 * node_id):
        yield from build(ids[indices], vectors[indices], leaf_size, child_id)


def _compute_ball_and_split_order(
    points: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    centre = points.mean(axis=0)
    distances = np.linalg.norm(points - centre, axis=1)
    left_pivot = points[distances.argmax()]
    right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
    radius = distances.max() + _BOUND_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    return centre, radius, np.argsort(points @ (right_pivot - left_pivot))


class TopKSearch:
    """Track the top ``k`` results per query, ordered by descending score and then ascending id.

    Results are initialized to each query's *floor*, the kth best result from other shards, so
    candidates that do not outrank it are pruned. A query never matches its own id.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ):
        self._own_ids = ids
        self._vectors = vectors
        self._points = vectors.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        self._floor = floor_scores[:, None], floor_ids[:, None]
        self._scores, self._ids = (np.repeat(floor, k, axis=1) for floor in self._floor)
        self.products_computed = 0

    def walk(self, tree: dict[int, Node]) -> None:
        """Score one greedily chosen leaf per query, then search best-first by upper bound."""
        all_queries = np.arange(len(self._own_ids))
        first_leaf = np.zeros(len(all_queries), np.int64)
        for node_id, queries in self._dive(tree, ROOT, all_queries):
            first_leaf[queries] = node_id
            self._score(tree[node_id], queries)

        heap = [(0.0, ROOT, all_queries, self._bounds(tree[ROOT], all_queries))]
        while heap:
            _, node_id, queries, bounds = heapq.heappop(heap)
            queries = queries[bounds >= self._scores[queries, -1]]
            if len(tree[node_id].ids):
                self._score(tree[node_id], queries[first_leaf[queries] != node_id])
            elif len(queries):
                for child_id in (2 * node_id, 2 * node_id + 1):
                    bounds = self._bounds(tree[child_id], queries)
                    heapq.heappush(heap, (-bounds.max(), child_id, queries, bounds))

    def improvements(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each result that outranks its query's floor."""
        above_floor = _ranks_higher(self._scores, self._ids, *self._floor)
        return (
            above_floor.nonzero()[0],
            self._ids[above_floor],
            self._scores[above_floor],
        )

    def _dive(
        self, tree: dict[int, Node], node_id: int, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        if len(tree[node_id].ids):
            yield node_id, queries
        elif len(queries):
            left, right = 2 * node_id, 2 * node_id + 1
            go_left = self._bounds(tree[left], queries) >= self._bounds(
                tree[right], queries
            )
            yield from self._dive(tree, left, queries[go_left])
            yield from self._dive(tree, right, queries[~go_left])

    def _bounds(self, node: Node, queries: np.ndarray) -> np.ndarray:
        return self._points[queries] @ node.centre + self._norms[queries] * node.radius

    def _score(self, leaf: Node, queries: np.ndarray) -> None:
        bound = self._norms[queries].max(initial=0) * (
            np.linalg.norm(leaf.centre) + leaf.radius
        )
        # float64 multiplication is much faster, and exact while every partial sum is below 2 ** 53.
        if bound < 2**52:
            scores = (self._points[queries] @ leaf.vectors.T.astype(float)).astype(
                np.int64
            )
        else:
            scores = self._vectors[queries] @ leaf.vectors.T
        self.products_computed += scores.size

        is_candidate = _ranks_higher(
            scores, leaf.ids, self._scores[queries, -1:], self._ids[queries, -1:]
        )
        is_candidate &= leaf.ids != self._own_ids[queries, None]
        changed = is_candidate.any(axis=1)
        queries = queries[changed]
        scores = scores[changed]
        is_candidate = is_candidate[changed]
        scores = np.hstack(
            [self._scores[queries], np.where(is_candidate, scores, NO_SCORE)]
        )
        ids = np.hstack([self._ids[queries], np.where(is_candidate, leaf.ids, NO_ID)])
        top_k = np.lexsort((ids, -scores))[:, : self._ids.shape[1]]
        self._scores[queries] = np.take_along_axis(scores, top_k, axis=1)
        self._ids[queries] = np.take_along_axis(ids, top_k, axis=1)


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, ref_scores: np.ndarray, ref_ids: np.ndarray
) -> np.ndarray:
    return (scores > ref_scores) | ((scores == ref_scores) & (ids < ref_ids))
