"""Tests for generic DataFrame operators against brute-force results on synthetic data."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_DOWN, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from deedflow.operators import distributions, joins, ordering, series
from deedflow.operators.components import connected_components
from deedflow.operators.edits import find_one_edit_pairs
from deedflow.operators.effects import estimate_period_effects
from deedflow.sources.folders import stored


@pytest.fixture
def fine_grained(spark):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def test_medians_are_exact(fine_grained):
    rng = random.Random(1)
    rows = [
        (
            group,
            Decimal(rng.randint(-spread, 3 * spread)) / 100,
            rng.choice([None, 1, -1]),
        )
        for group, (size, spread) in enumerate(
            itertools.product(range(1, 30), [1, 10**4, 10**17])
        )
        for _ in range(size)
    ]
    rows += [(None, Decimal("450000.00") + index % 7, 1) for index in range(3000)]
    rows = [
        (group, money, sign and sign * rng.random() ** 9) for group, money, sign in rows
    ]
    df = fine_grained.createDataFrame(rows, "g int, money decimal(18,2), ratio double")

    result_df = distributions.summarize(
        df, ["g"], ["money", "ratio"], {"total": col("money")}
    )

    groups = defaultdict(list)
    for group, money, ratio in rows:
        groups[group].append((money, ratio))
    expected = {}
    for group, group_rows in groups.items():
        money = [row[0] for row in group_rows]
        ratios = [row[1] for row in group_rows if row[1] is not None]
        expected[group] = (
            sum(money),
            len(money),
            statistics.median(money).quantize(Decimal("0.01"), ROUND_DOWN),
            len(ratios),
            statistics.median(ratios) if ratios else None,
        )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


@pytest.mark.parametrize("sorted_whole", [0, 30, 10**6])
def test_materialized_medians_are_exact_for_any_group_size(
    fine_grained, monkeypatch, sorted_whole
):
    monkeypatch.setattr(distributions, "MAX_SORTED_ROWS", sorted_whole)
    rng = random.Random(2)
    groups = {
        group
        or None: [Decimal(rng.randint(-spread, 3 * spread)) / 100 for _ in range(size)]
        for group, (size, spread) in enumerate(
            itertools.product([500, 1, 2, 9, 41], [1, 10**8])
        )
    }
    rows = [
        (group, money)
        for group, amounts in groups.items()
        for money in [*amounts, None]
    ]
    df = fine_grained.createDataFrame(rows, "g int, money decimal(18,2)")
    values_df = distributions.unpivot_values(stored(df), ["g"], ["money"])

    sums = {"total": col("money")}
    result_df = distributions.summarize_materialized(
        values_df, ["g"], ["money"], sums, stored
    )

    assert Counter(result_df.collect()) == Counter(
        (
            g,
            sum(money),
            len(money),
            statistics.median(money).quantize(Decimal("0.01"), ROUND_DOWN),
        )
        for g, money in groups.items()
    )


def test_value_counts_merge_across_batches(spark):
    batches = [
        distributions.count_values(
            spark.range(*bounds).withColumn("g", lit(0)), ["g"], ["id"]
        )
        for bounds in [(0, 10), (5, 7), (6, 8)]
    ]
    merged_df = batches[0].union(batches[1]).union(batches[2])
    assert distributions.summarize_counts(merged_df, ["g"], ["id"]).collect() == [
        (0, 14, 5.5)
    ]


def test_running_totals_accumulate_across_buckets(fine_grained):
    values = sorted(
        {round(random.Random(n).gauss(0, 1) ** 5, 3) + 0.0 for n in range(400)}
    )
    rows = [
        (group, value, index % 5)
        for group in "ab"
        for index, value in enumerate(values)
    ]
    df = fine_grained.createDataFrame(rows, "g string, v double, w int")
    actual = (
        distributions.running_totals(df, ["g"], "v", ["w"]).orderBy("g", "v").collect()
    )
    cumulative_sums = list(
        itertools.accumulate(index % 5 for index in range(len(values)))
    )
    assert [row.w_so_far for row in actual] == cumulative_sums * 2
    assert {row.w_total for row in actual} == {cumulative_sums[-1]}


def test_row_numbers_are_consecutive_across_range_partitions(fine_grained):
    df = fine_grained.range(500).withColumn("g", when(col("id") % 10 > 0, "big"))
    global_rows = ordering.number_rows(df, [desc("id")]).collect()
    assert {row.id: row.position for row in global_rows} == {
        n: 500 - n for n in range(500)
    }
    grouped_rows = ordering.number_rows(df, ["id"], within=["g"]).collect()
    expected = {n: n - n // 10 if n % 10 else n // 10 + 1 for n in range(500)}
    assert {row.id: row.position for row in grouped_rows} == expected


def test_top_groups_break_ties_by_name(spark):
    weights = [("c", 4), ("b", 1), ("b", 3), ("a", 2), ("d", 9)]
    top_df = ordering.filter_top_groups(
        spark.createDataFrame(weights, "k string, w int"), "k", "w", 2
    )
    assert sorted(top_df.collect()) == [("b", 1), ("b", 3), ("d", 9)]


def test_deduplicate_by_key_keeps_one_intact_row_regardless_of_input_order(spark):
    rows = [(1, "b", 1), (1, "a", 9), (1, "a", 9), (None, None, 3)]
    for input_rows in (rows, rows[::-1]):
        df = spark.createDataFrame(input_rows, "k int, x string, y int")
        actual = ordering.deduplicate_by_key(df, ["k"], "n").collect()
        assert set(actual) == {(1, "a", 9, 3), (None, None, 3, 1)}


def test_upsert_preserves_duplicates_in_source_and_unmatched_target(spark):
    target_df = spark.createDataFrame(
        [(1, "old")] * 3 + [(2, "old")] * 2, "k int, v string"
    )
    updates_df = spark.createDataFrame(
        [(1, "new")] * 2 + [(3, "new")], "k int, v string"
    )
    row_counts = Counter(joins.upsert(target_df, updates_df, ["k"]).collect())
    assert row_counts == {(1, "new"): 2, (2, "old"): 2, (3, "new"): 1}


def test_period_change_spans_gaps_unless_consecutive_only(spark):
    monthly_values = [
        ("2025-12", 0.0),
        ("2026-01", 100.0),
        ("2026-03", 110.0),
        ("2026-04", 99.0),
    ]
    df = spark.createDataFrame(monthly_values, "m string, v double")

    def collect_changes(**options):
        changes_df = series.with_period_change(
            df, [], "m", {"c": "v"}, **options
        ).orderBy("m")
        return [row.c for row in changes_df.collect()]

    assert collect_changes() == [None, None, 10.0, -10.0]
    assert collect_changes(consecutive_only=True) == [None, None, None, -10.0]


def test_series_change_uses_forward_filled_values(spark):
    df = spark.createDataFrame(
        list(enumerate([None, 100.0, None, 110.0])), "m int, v double"
    )
    rows = series.with_series_change(df, "m", {"c": "v"}).orderBy("m").collect()
    assert [(row.v, row.c) for row in rows] == [
        (None, None),
        (100, None),
        (None, 0),
        (110, pytest.approx(10)),
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*itertools.pairwise(chain), *[(1999, leaf) for leaf in range(1000, 1999)]]
    edges += [(501, 502), (502, 503), (503, 501), (502, 501), (900, 900)]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    ).collect()
    expected = [(n, 0) for n in range(1, 200)] + [(502, 501), (503, 501)]
    assert sorted(actual) == expected + [(n, 1000) for n in range(1001, 2000)]


def test_one_edit_pairs_match_brute_force(spark):
    words = {
        "".join(w) for size in range(5) for w in itertools.product("aÇ😀", repeat=size)
    }
    words |= {"x" * 400 + suffix for suffix in ["", "y", "yz", "zy"]}

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        shorter, longer = sorted([a, b], key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    actual = find_one_edit_pairs(
        spark.createDataFrame([(w,) for w in words], "w string"), "w"
    ).collect()
    expected = [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if is_one_edit_apart(*pair)
    ]
    assert sorted((row.a.w, row.b.w) for row in actual) == expected


def test_period_effects_match_dense_least_squares(spark):
    rng = random.Random(5)
    cells = [(rng.randrange(12), rng.randrange(5)) for _ in range(150)] + [(0, 2)] * 60
    cells += [(20 + step, 4 + step + offset) for step in range(4) for offset in (0, 1)]
    disconnected_cells = [(50, 20), (50, 21), (51, 22)]
    rows = [
        (group, period, rng.gauss(group, 1))
        for group, period in cells + disconnected_cells
    ]
    df = spark.createDataFrame(rows, "g int, p int, y double")

    actual = {
        row.p: row
        for row in estimate_period_effects(df, ["g"], "p", col("y")).collect()
    }

    design = np.zeros((len(cells), 9 + 24))
    for index, (group, period) in enumerate(cells):
        design[index, [period, 9 + group]] = 1
    coefs = np.linalg.lstsq(design, [row[2] for row in rows[: len(cells)]])[0]
    assert [actual[p].effect for p in range(9)] == pytest.approx(
        coefs[:9] - coefs[2], abs=1e-9
    )
    assert [actual[p].effect for p in (20, 21, 22)] == [None] * 3
    assert {p: row.row_count for p, row in actual.items()} == Counter(
        row[1] for row in rows
    )
    assert {row.base for row in actual.values()} == {2}


def test_period_effects_job_count_does_not_scale_with_periods(spark):
    def fit_and_count_jobs(num_periods: int) -> tuple[list[tuple], list[float], int]:
        rng = random.Random(num_periods)
        cells = [
            (p // 4 + offset, p) for p in range(num_periods) for offset in (0, 1)
        ] + [(0, 0)]
        rows = [(group, period, rng.gauss(0, 1)) for group, period in cells]
        df = spark.createDataFrame(rows, "g int, p int, y double")
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"effects-{num_periods}"
        )
        effects_df = estimate_period_effects(df, ["g"], "p", col("y"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup(
            f"effects-{num_periods}"
        )
        return rows, [row.effect for row in sorted(effects_df.collect())], len(job_ids)

    rows, actual, job_count = fit_and_count_jobs(1100)
    design = np.zeros((len(rows), 1100 + 276))
    for index, (group, period, _) in enumerate(rows):
        design[index, [period, 1100 + group]] = 1
    design = design[:, 1:]
    values = [row[2] for row in rows]
    coefs = np.linalg.solve(design.T @ design, design.T @ values)
    assert actual == pytest.approx([0, *coefs[:1099]], abs=1e-7)
    assert 0 < job_count <= fit_and_count_jobs(8)[2] + 1


def test_period_effects_with_disconnected_periods_or_empty_input(spark):
    df = spark.createDataFrame(
        [(1, "b", 2.0), (2, "a", 3.0)], "g int, p string, y double"
    )
    actual = estimate_period_effects(df, ["g"], "p", col("y")).collect()
    assert actual == [("a", "a", 1, 0.0), ("b", "a", 1, None)]
    assert estimate_period_effects(df.limit(0), ["g"], "p", col("y")).collect() == []
