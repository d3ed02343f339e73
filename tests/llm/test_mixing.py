"""Test that balanced sampling preserves totals and inclusion probabilities, and that mixes meet their targets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from deedflow.llm import cube, queries
from deedflow.llm.mixing import apply_mix, plan_mix
from tests.compare import assert_results_equal
from tests.llm.support import documents, whitespace_tokens


def make_amounts(sizes) -> np.ndarray:
    return np.column_stack([np.sort(sizes)[::-1], np.ones(len(sizes))])


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * rate > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * rate for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.mark.parametrize(
    "sizes", [np.arange(3000) ** 2 % 9973, np.full(500, 7), np.zeros(50)]
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(sizes):
    rng = np.random.default_rng(0)
    amounts = make_amounts(sizes)
    probs = rng.random(len(sizes))
    flight_probs = cube.run_flight_phase(probs, amounts, rng, leave=2)
    assert (
        (flight_probs % 1 > 0).sum() <= 2
        and flight_probs.min() >= 0
        and flight_probs.max() <= 1
    )
    assert flight_probs @ amounts == pytest.approx(probs @ amounts)

    sample = cube.run_landing_phase(
        cube.run_flight_phase(probs, amounts, rng, leave=128), amounts, rng
    )
    assert set(sample) == {0, 1}
    assert (np.abs((sample - probs) @ amounts) <= [sizes.max() / 2 + 1e-6, 2]).all()


def test_sampling_frequencies_match_inclusion_probabilities():
    rng = np.random.default_rng(1)
    amounts = make_amounts(rng.integers(1, 100, 60))
    probs = rng.random(60)
    samples = [
        cube.run_landing_phase(
            cube.run_flight_phase(probs, amounts, rng, 6), amounts, rng
        )
        for _ in range(1000)
    ]
    assert np.mean(samples, axis=0) == pytest.approx(probs, abs=0.06)


@pytest.mark.parametrize("seed", range(5))
def test_landing_phase_meets_target_with_oversized_document(seed):
    amounts = make_amounts([20_000, *range(100, 700, 12)])
    probs = np.full(51, 0.2)
    sample = cube.run_landing_phase(probs, amounts, np.random.default_rng(seed))
    assert sample @ amounts[:, 0] == pytest.approx(probs @ amounts[:, 0], rel=0.1)


def test_skewed_source_is_balanced_across_levels_regardless_of_partitioning(spark):
    rng = random.Random(6)
    rows = [
        (n, "", "hot" if n % 6 else "cold", rng.randint(1, 99)) for n in range(1200)
    ]
    docs = documents(spark, rows, "source string, tokens long")

    def build_plan(docs):
        return plan_mix(
            docs, {"hot": 3, "cold": 2}, size=col("tokens"), flight_size=256
        )

    plan = build_plan(docs)
    assert_results_equal(plan, build_plan(docs.repartition(3)))
    for source, share in (("hot", 0.6), ("cold", 0.4)):
        source_rows = plan.filter(col("source") == source).collect()
        assert source_rows[0].target == pytest.approx(
            share * sum(row[3] for row in rows)
        )
        assert sum(r.size * r.copies for r in source_rows) == pytest.approx(
            source_rows[0].target, abs=50
        )
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert sum(r.copies for r in source_rows) == pytest.approx(
            sampling_rate * len(source_rows), abs=2
        )
        assert {r.copies for r in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }


def test_mix_handles_edge_cases_and_redistributes_excess_over_cap(spark):
    rows = [(n, "w " * 10, "b") for n in range(100)] + [(100, "w\n" * 100_000, "é")]
    rows += [
        (None, "x", "B"),
        (None, "x", "B"),
        (None, None, "B"),
        (1, "y z", None),
        (2, "", "c"),
    ]
    docs = documents(spark, rows, "source string")
    plan = plan_mix(docs, [5, 2, 1])
    units = plan.collect()

    sizes = {"B": 2, "b": 1000, "c": 0, "é": 100_000, None: 2}
    targets = reference_targets(sizes, dict(zip(sizes, [5, 2, 1, 5, 2], strict=True)))
    assert {unit.source: unit.target for unit in units} == pytest.approx(targets)
    copies = {"B": 3, "b": 3, "c": 0, "é": 1, None: 3}
    expected = [row for row in rows for _ in range(copies[row[2]])]
    assert_results_equal(
        apply_mix(docs, plan), documents(spark, expected, "source string")
    )


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], "source string")
    assert apply_mix(docs, plan_mix(docs, [1])).collect() == []


def test_query_meets_source_targets_within_tolerance(spark, given_dir, given_documents):
    rows = {
        row.doc_id: row
        for row in queries.compute_source_mix(spark, given_dir).collect()
    }
    sizes, by_source = Counter(), defaultdict(list)
    for doc in given_documents:
        row = rows[doc["doc_id"]]
        assert (
            row.size == len(whitespace_tokens(doc["text"]))
            and row.taken <= 3 * row.size
        )
        sizes[doc["source"]] += row.size
        by_source[doc["source"]].append(row)
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    for source, target in reference_targets(sizes, weights).items():
        (reported,) = {(row.source_size, row.target) for row in by_source[source]}
        assert reported == pytest.approx((sizes[source], target))
        abs_error = abs(sum(row.taken for row in by_source[source]) - target)
        assert abs_error <= max(row.size for row in by_source[source]) / 2
