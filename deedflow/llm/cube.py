"""Balanced sampling with the cube method, applied to the units within one task.

Inclusion probabilities form a point in the unit cube. The *flight phase* is a random walk that
preserves their expectation and two balancing totals, until nearly every coordinate is 0 or 1. The
*landing phase* rounds the last two. See Deville and Tillé, "Efficient Balanced Sampling: The
Cube Method" (2004), and Chauvet and Tillé, "A Fast Algorithm for Balanced Sampling" (2006).

``sizes`` holds the balancing variables, with one row per unit, largest first: its token count and
its document count, which is positive.
"""

from itertools import product

import numpy as np

_TOLERANCE = 1e-9
_MAX_APPROACH_ATTEMPTS = 12


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, leave: int
) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most ``leave`` units (must be 2 or more) are undecided.

    Any three units have a direction that preserves both totals, so all triples of units adjacent
    in size are updated at once, and each pass resolves a third of the undecided units.
    """
    probs = probs.copy()
    while len(undecided := _find_undecided_indices(probs)) > leave:
        triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
        token_counts = sizes[triples, 0]
        doc_counts = sizes[triples, 1]
        directions = np.cross(token_counts, doc_counts)
        # If all three have the same tokens per document, preserving one total preserves the other.
        is_collinear = ~directions.any(axis=1)
        directions[is_collinear] = np.cross([0, 0, 1], doc_counts[is_collinear])
        probs[triples] = _take_random_step(probs[triples], directions, rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the few units that :func:`run_flight_phase` left undecided.

    The largest undecided unit is balanced against all the others, so the units left for rounding
    tend to be small. Rounding minimizes the error in the token total, then in the document total.

    A unit that is larger than all the others can still remain. If the token error exceeds the
    median unit size, the landing is retried at the cost of exact inclusion probabilities. If that
    does not help, it is retried without the document count constraint.
    """
    token_counts, samples_by_error = sizes[:, 0], {}
    for constraints in [sizes] * _MAX_APPROACH_ATTEMPTS + [
        sizes[:, :1]
    ] * _MAX_APPROACH_ATTEMPTS:
        sample = _reduce_undecided_units(probs, constraints, rng)
        samples_by_error[abs((sample - probs) @ token_counts)] = sample
        if min(samples_by_error) <= np.median(token_counts):
            break
    return samples_by_error[min(samples_by_error)]


def _reduce_undecided_units(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    probs = probs.copy()
    while len(undecided := _find_undecided_indices(probs)):
        std_devs = np.sqrt(probs[undecided] * (1 - probs[undecided]))
        scaled = (
            std_devs[:, None]
            * sizes[undecided]
            / np.maximum(sizes[undecided].max(0), 1)
        )
        null_space = np.eye(len(undecided)) - scaled @ np.linalg.pinv(
            scaled, _TOLERANCE
        )
        free_indices = np.flatnonzero(np.diag(null_space) > _TOLERANCE)
        if len(free_indices):
            direction = std_devs * null_space[free_indices[0]]
            probs[undecided] = _take_random_step(
                probs[None, undecided], direction[None], rng
            )[0]
        else:
            probs[undecided] = _round_to_best_vertex(probs[undecided], sizes[undecided])
    return probs


def _round_to_best_vertex(probs: np.ndarray, sizes: np.ndarray) -> tuple[float, ...]:
    vertices = product((0.0, 1.0), repeat=len(probs))
    return min(vertices, key=lambda vertex: tuple(np.abs((vertex - probs) @ sizes)))


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row randomly forward or backward along its direction to a face of the cube."""

    def get_max_step(vectors: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return (np.where(vectors > 0, 1 - probs, probs) / np.abs(vectors)).min(
                axis=1
            )

    forward = get_max_step(directions)
    backward = get_max_step(-directions)
    step = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, np.abs(updated.round()), updated
    )


def _find_undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))
