"""Test SimHash fingerprints and near-duplicate clusters against an all-pairs reference."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from deedflow.llm import hamming, queries, simhash
from tests.compare import assert_results_equal
from tests.llm.support import (
    reference_hamming_pairs,
    documents,
    reference_components,
    plain_simhash,
    table,
)


def test_fingerprints_match_reference_simhash(spark):
    texts = [None, "", " \t", "One", "a\x0bB", "a b c", "a b c d", "É\xa0é x\x1cy z w"]
    texts.append("w x " * 50_000)
    df = documents(spark, enumerate(texts)).select(
        "doc_id", simhash.fingerprint("text")
    )
    assert [value % 2**64 for _, value in sorted(df.collect())] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(("distance", "crowd"), [(2, 512), (2, 12), (3, 12)])
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, crowd):
    rng, values = random.Random(9), set()
    for cluster_size in [150, 30, *[4] * 60]:
        center = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
            )
            values.add((center ^ flip_mask) - 2**63)
    fingerprints = table(spark, [(value,) for value in values], "fingerprint long")

    edges = hamming.find_spanning_edges(fingerprints, distance, crowd=crowd).collect()

    pairs = reference_hamming_pairs({value: value for value in values}, distance)
    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs)
    assert reference_components(values, edges) == reference_components(values, pairs)


def test_allocated_thresholds_minimize_cost_without_losing_recall():
    costs = np.random.default_rng(0).random((3, 5, 200)).cumsum(axis=1)
    costs -= costs[:, :1]
    thresholds = hamming.allocate_thresholds(costs, distance=3)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    for column, actual in enumerate(thresholds.T):
        optimal = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, column].sum(),
        )
        assert tuple(actual + 1) == optimal


def test_correlated_bits_share_a_partition_that_is_skipped_due_to_skew(spark):
    rng = random.Random(10)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    values = [
        rng.getrandbits(63) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(8000)
    ]
    partitions = hamming.plan_partitions(
        table(spark, zip(values), "fingerprint long"), distance=2
    )
    assert sorted(partitions[0].bits) == list(range(0, 63, 3))
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )
    thresholds = hamming.allocate_thresholds(
        [p.costs(np.array(values)) for p in partitions], 2
    )
    assert set(thresholds[0]) == {-1} and set(thresholds.sum(axis=0)) == {0}


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    unique_rows = [
        (1, "the same words"),
        (1, "other words here"),
        (4, None),
        (None, "has no id"),
    ]
    duplicate_rows = [
        unique_rows[0],
        (2, "The  SAME words"),
        (None, "the same words"),
        (5, " "),
        unique_rows[3],
    ]
    docs = documents(spark, duplicate_rows + unique_rows)
    assert_results_equal(
        simhash.drop_near_duplicates(docs), documents(spark, unique_rows)
    )
    actual = (
        simhash.cluster_near_duplicates(docs).select("doc_id", "component_id").collect()
    )
    expected_assignments = [(1, 1), (1, 1), (1, 1), (2, 1), (None, 1), (4, 4), (5, 4)]
    assert Counter(actual) == Counter(expected_assignments + [(None, None)] * 2)


def test_chained_edits_are_clustered_transitively(spark):
    rng = random.Random(13)
    words = [f"w{n}" for n in range(600)]
    texts = {}
    for doc_id in rng.sample(range(60), 60):
        words[rng.randrange(600)] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    roots = reference_components(fingerprints, reference_hamming_pairs(fingerprints, 2))
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in roots.items()
    )
    actual = simhash.cluster_near_duplicates(documents(spark, texts.items()))
    assert dict(actual.select("doc_id", "component_id").collect()) == roots


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_connected_components(
    spark, given_dir, given_documents
):
    fingerprints = {
        doc["doc_id"]: plain_simhash(doc["text"]) for doc in given_documents
    }
    roots = reference_components(fingerprints, reference_hamming_pairs(fingerprints, 2))
    assert len(set(roots.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(queries.near_duplicates(spark, given_dir).collect()) == sorted(
        expected
    )
