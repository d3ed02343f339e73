"""Tests for approximate aggregates and fitted models against exact results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from deedflow.plans import estimates
from deedflow.queries import analysis
from deedflow.queries.statements import statement
from tests.compare import run_sql


@pytest.fixture(scope="module", params=["given_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(data_dir) -> list[dict]:
    return run_sql(statement("silver_transactions"), data_dir).to_pylist()


def assert_approx_median(estimate: float | None, count: int, values: list) -> None:
    """Assert that the count is exact and the median estimate has at most 1% rank error."""
    sorted_values = sorted(float(value) for value in values if value is not None)
    assert count == len(sorted_values)
    if not sorted_values:
        assert estimate is None
        return
    min_rank = max(1, math.floor(0.49 * count))
    max_rank = min(count, math.ceil(0.51 * count) + 1)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_monthly_medians(spark, data_dir, sales):
    rows = analysis.approx_monthly_medians(spark, data_dir).collect()
    assert sorted(row.month_year for row in rows) == sorted(
        {s["month_year"] for s in sales}
    )
    for month, price_count, per_m2_count, price, per_m2 in rows:
        month_sales = [sale for sale in sales if sale["month_year"] == month]
        assert_approx_median(
            price, price_count, [sale["valor_transacao"] for sale in month_sales]
        )
        assert_approx_median(
            per_m2, per_m2_count, [sale["price_per_m2"] for sale in month_sales]
        )


def test_approx_median_rollup(spark, data_dir, sales):
    groups = defaultdict(list)
    for sale in sales:
        place = sale["bairro_normalized"]
        year = sale["month_year"][:4]
        value = sale["price_per_m2"]
        if value is not None:
            groups["neighborhood_year", place, year].append(value)
            groups["neighborhood", place, ""].append(value)
            groups["year", "", year].append(value)
            groups["city", "", ""].append(value)
    rows = analysis.approx_median_rollup(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for *group_key, count, estimate in rows:
        assert_approx_median(estimate, count, groups[tuple(group_key)])


def test_approx_distinct_counts(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(r.source_sheet), 'all', 'sheet') AS scope, ifnull(r.source_sheet, ''),
            count(*), count(DISTINCT sql_cadastro), count(DISTINCT cep), count(DISTINCT bairro)
        FROM raw_transactions AS r GROUP BY ROLLUP (r.source_sheet) HAVING count(*) > 0
    """
    expected = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    )
    actual = sorted(analysis.approx_distinct_counts(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_distinct_counts_on_high_cardinality_constant_and_null_columns(spark):
    raw_df = spark.range(900_000).select(
        (col("id") % 3).cast("string").alias("source_sheet"),
        (col("id") % 400_000).cast("string").alias("sql_cadastro"),
        lit("").alias("cep"),
        lit(None).cast("string").alias("bairro"),
    )
    total_row = estimates.distinct_counts(raw_df).filter("scope = 'all'").first()
    assert total_row[2:] == (900_000, pytest.approx(400_000, rel=0.05), 1, 0)


def test_price_index_matches_dense_least_squares(spark, data_dir, sales):
    priced_sales = [sale for sale in sales if (sale["price_per_m2"] or 0) > 0]
    counts = Counter(sale["month_year"] for sale in priced_sales)
    actual = sorted(analysis.mix_adjusted_price_index(spark, data_dir).collect())
    months = sorted(counts)
    base_month = max(months, key=counts.get, default=None)
    assert [row[:3] for row in actual] == [
        (month, base_month, counts[month]) for month in months
    ]
    if not priced_sales:
        return

    segments = defaultdict(list)
    for sale in priced_sales:
        dummies = [month == sale["month_year"] for month in months]
        use = "UNKNOWN" if sale["uso_desc"] is None else sale["uso_desc"]
        segments[sale["bairro_normalized"], use].append(
            [*dummies, math.log(sale["price_per_m2"])]
        )
    demeaned = np.vstack(
        [np.array(rows) - np.mean(rows, axis=0) for rows in segments.values()]
    )
    effects = np.linalg.lstsq(demeaned[:, :-1], demeaned[:, -1])[0]

    incidence = np.array([np.any(rows, axis=0)[:-1] for rows in segments.values()])
    connected = np.array(months) == base_month
    for _ in months:
        connected = incidence.T @ (incidence @ connected)
    price_index = 100 * np.exp(effects - effects[months.index(base_month)])
    expected = [
        pytest.approx(v, rel=1e-9) if is_connected else None
        for v, is_connected in zip(price_index, connected)
    ]
    assert [row.price_index for row in actual] == expected
