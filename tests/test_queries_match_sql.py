"""Check that each query with a reference DuckDB SQL statement returns the same results as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from deedflow.queries import (
    analysis,
    loading,
    models,
    quality,
    refreshes,
    reports,
    spellings,
    statements,
    streams,
)
from tests.compare import assert_results_equal, run_sql

QUERIES = {
    name: function
    for module in (
        analysis,
        loading,
        models,
        quality,
        refreshes,
        reports,
        spellings,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name in statements.names()
}


@pytest.fixture(scope="module", params=["given_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    """Run the selected queries in a thread pool, since a single query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if _is_sql_parity_test(item)
    ]

    def run_query(name: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


def _is_sql_parity_test(item: pytest.Item) -> bool:
    return getattr(item, "function", None) is test_query_matches_its_statement


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_statement(answers, data_dir, name):
    assert_results_equal(
        answers[name].result(), run_sql(statements.statement(name), data_dir)
    )
