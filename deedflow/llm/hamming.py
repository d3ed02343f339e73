"""Hamming distance join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any two fingerprints within the distance then differ by at
most the threshold in some partition. Thresholds are chosen per fingerprint to minimise the
estimated cost. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).

Cost estimates only affect performance. The result is always exact.
"""

import dataclasses
import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, lit, when

from deedflow.llm import arrays
from deedflow.llm.frames import sum_over_batches
from deedflow.operators.joins import drop_matching, keep_matching, lookup
from deedflow.sources.folders import Materializer, stored

BITS = 64
MAX_DISTANCE = 6

# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 16
# Candidate counts are estimated from exact histograms over slices of at most this many bits.
_SLICE_BITS = 11
_BATCH_ROWS = 2**18
_BUCKET_COLUMNS = ["mask", "key"]


@dataclasses.dataclass(frozen=True)
class BitPartition:
    """A group of bit positions, with per-slice value distributions over ``size`` fingerprints.

    ``shares[s][d, v]`` is the fraction of fingerprints whose slice ``s`` is at Hamming distance
    ``d`` from the value ``v``.
    """

    slices: list[list[int]]
    shares: list[np.ndarray]
    size: int

    @property
    def bits(self) -> list[int]:
        """All bit positions in the partition."""
        return [bit for bits in self.slices for bit in bits]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the probe cost per threshold (rows, from -1) and fingerprint (columns)."""
        n_distances = len(self.shares[0])
        candidate_counts = np.zeros((n_distances, len(fingerprints)))
        candidate_counts[0] = self.size
        for bits, shares in zip(self.slices, self.shares, strict=True):
            slice_shares = shares[:, _extract_bits(fingerprints, bits)]
            candidate_counts = np.stack(
                [
                    (candidate_counts[: d + 1] * slice_shares[d::-1]).sum(axis=0)
                    for d in range(n_distances)
                ]
            )
        probe_counts = np.array(
            [[math.comb(len(self.bits), d)] for d in range(n_distances)]
        )
        return np.insert(
            np.cumsum(candidate_counts + _PROBE_COST * probe_counts, axis=0),
            0,
            0,
            axis=0,
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    materialize: Materializer = stored,
    crowd: int = 512,
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) between fingerprints within ``distance``.

    The edges give the same connected components as the full set of such pairs. ``fingerprints``
    must contain distinct longs and is scanned several times. Each probe is verified against every
    member of its bucket, unless the bucket has more than ``crowd`` members. Fingerprints that
    belong to or probe these hot buckets go through :func:`_find_edges_via_midpoints`, whose cost is
    linear in their number, so large clusters of near-duplicates are never compared pairwise.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE}")
    partitions = plan_partitions(fingerprints, distance)
    masks = array(
        *(lit(_build_bitmask(partition.bits)).cast("long") for partition in partitions)
    )
    members = fingerprints.select("fingerprint", explode(masks)).toDF("other", "mask")
    members = members.withColumn("key", col("other").bitwiseAND(col("mask")))
    hot_buckets = materialize(
        members.groupBy(*_BUCKET_COLUMNS)
        .count()
        .filter(col("count") > crowd)
        .drop("count")
    )
    # Each hot bucket is replaced by a single placeholder row with a null member.
    index = drop_matching(members, hot_buckets, _BUCKET_COLUMNS).unionByName(
        hot_buckets, allowMissingColumns=True
    )

    probes = fingerprints.mapInArrow(
        lambda batches: _generate_probes(batches, partitions, distance),
        "fingerprint long, key long, mask long",
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    is_match = (col("other") < col("fingerprint")) & (hamming_distance <= distance)
    matches = materialize(
        lookup(probes, index, _BUCKET_COLUMNS, "inner")
        .filter(is_match | col("other").isNull())
        .select("fingerprint", "other")
    )
    hot_probes = matches.filter(col("other").isNull()).select("fingerprint")
    hot_fingerprints = hot_probes.union(
        keep_matching(members, hot_buckets, _BUCKET_COLUMNS).select("other")
    ).distinct()
    return matches.dropna().union(_find_edges_via_midpoints(hot_fingerprints, distance))


def plan_partitions(fingerprints: DataFrame, distance: int) -> list[BitPartition]:
    """Partition the bits by correlation across all fingerprints and build per-slice histograms."""
    moments = sum_over_batches(fingerprints, _bit_moments, (BITS + 1, BITS + 1))
    n_fingerprints = int(moments[BITS, BITS])
    groups = group_correlated_bits(
        _correlations(moments), _choose_partition_count(n_fingerprints, distance)
    )
    slices_by_partition = [
        [
            part.tolist()
            for part in np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))
        ]
        for bits in groups
    ]
    all_slices = [bits for partition in slices_by_partition for bits in partition]

    def count_values(batch: pa.RecordBatch) -> np.ndarray:
        values = (
            _extract_bits(batch["fingerprint"].to_numpy(), bits) for bits in all_slices
        )
        return np.stack(
            [np.bincount(value, minlength=2**_SLICE_BITS) for value in values]
        )

    counts = sum_over_batches(
        fingerprints, count_values, (len(all_slices), 2**_SLICE_BITS)
    )
    shares = (
        _shares_by_distance(row / max(n_fingerprints, 1), distance) for row in counts
    )
    return [
        BitPartition(slices, [next(shares) for _ in slices], n_fingerprints)
        for slices in slices_by_partition
    ]


def group_correlated_bits(correlations: np.ndarray, n_groups: int) -> list[list[int]]:
    """Split the bits into ``n_groups`` groups of near-equal size, keeping correlated bits together.

    This concentrates the skew in a few partitions, which fingerprints with a common value there
    can skip, and keeps the other partitions selective.
    """
    affinity = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for remaining in range(n_groups, 0, -1):
        width = len(unassigned) // remaining
        group = [
            unassigned.pop(
                int(affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: Sequence[np.ndarray], distance: int) -> np.ndarray:
    """Return the minimum-cost valid thresholds per partition (rows) and fingerprint (columns).

    ``costs`` come from :meth:`BitPartition.costs`. Uses dynamic programming: a threshold of ``t``
    consumes ``t + 1`` of the ``distance + 1`` units, and ``min_cost[u]`` is the lowest cost of
    allocating ``u`` units to the partitions processed so far.
    """
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_cost[units::-1] for units in range(distance + 2)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_cost = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(min_cost.shape[1], distance + 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(len(remaining))])
        remaining = remaining - allocated[-1]
    return np.stack([remaining, *reversed(allocated)]) - 1


def _generate_probes(
    batches: Iterator[pa.RecordBatch], partitions: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        allocation = allocate_thresholds(
            [p.costs(fingerprints) for p in partitions], distance
        )
        for partition, thresholds in zip(partitions, allocation, strict=True):
            mask = _build_bitmask(partition.bits)
            for n_flips in range(thresholds.max(initial=-1) + 1):
                eligible = fingerprints[thresholds >= n_flips]
                for originals, variants in _generate_bit_flips(
                    eligible, partition.bits, n_flips
                ):
                    columns = {"fingerprint": originals, "key": variants & mask}
                    yield pa.record_batch(
                        columns | {"mask": np.full(len(originals), mask)}
                    )


def _find_edges_via_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Find edges between fingerprints that share a midpoint in Hamming space.

    Two fingerprints are within ``distance`` if and only if some value is within
    ``floor(distance / 2)`` of one and ``ceil(distance / 2)`` of the other. Every fingerprint that
    generates a value is therefore linked to the smallest fingerprint within the inner radius of
    that value. Only a value's neighbors generate it, so group size is bounded regardless of skew.
    """
    inner_radius = distance // 2

    def generate_midpoints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_flips in range(distance - inner_radius + 1):
                for originals, midpoints in _generate_bit_flips(
                    batch[0].to_numpy(), range(BITS), n_flips
                ):
                    is_close = np.full(len(originals), n_flips <= inner_radius)
                    yield pa.record_batch(
                        {
                            "fingerprint": originals,
                            "value": midpoints,
                            "close": is_close,
                        }
                    )

    representative = F.min(when(col("close"), col("fingerprint"))).over(
        Window.partitionBy("value")
    )
    return (
        fingerprints.mapInArrow(
            generate_midpoints, "fingerprint long, value long, close boolean"
        )
        .select("fingerprint", representative.alias("other"))
        .filter(col("fingerprint") != col("other"))
    )


def _generate_bit_flips(
    fingerprints: np.ndarray, bits: Sequence[int], n_flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each fingerprint with every variant that differs in exactly ``n_flips`` of ``bits``."""
    masks = np.array(
        [_build_bitmask(flipped_bits) for flipped_bits in combinations(bits, n_flips)],
        np.int64,
    )
    for chunk in arrays.chunk_by_weight(
        np.full(len(fingerprints), len(masks)), _BATCH_ROWS
    ):
        yield np.repeat(fingerprints[chunk], len(masks)), (
            fingerprints[chunk, None] ^ masks
        ).ravel()


def _choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints.

    Fewer, wider partitions need more probes, but keep buckets small on a large corpus.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        n_probes = sum(
            math.comb(width, unit // n_partitions) for unit in range(distance + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def _bit_moments(batch: pa.RecordBatch) -> np.ndarray:
    bits = np.ones((len(batch), BITS + 1))
    bits[:, :BITS] = batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
    return bits.T @ bits


def _correlations(moments: np.ndarray) -> np.ndarray:
    means = moments / max(moments[BITS, BITS], 1)
    covariance = means[:BITS, :BITS] - np.outer(means[BITS, :BITS], means[BITS, :BITS])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _shares_by_distance(shares: np.ndarray, distance: int) -> np.ndarray:
    values = np.arange(len(shares))
    by_distance = np.zeros((distance + 1, len(shares)))
    for flip_mask in range(len(shares)):
        if flip_mask.bit_count() <= distance:
            by_distance[flip_mask.bit_count()] += shares[values ^ flip_mask]
    return by_distance


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
