"""Test URL rule matching against a brute-force reference. All hosts and rules are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from deedflow.llm import queries, statements
from deedflow.llm.url_rules import apply_url_rules
from tests.compare import assert_results_equal
from tests.llm.support import ascii_lower, run_sql, table

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            ascii_lower(domain) + prefix,
            verdict,
        )
        for domain, prefix, verdict in (
            (d, p or "", v) for d, p, v in rules if d is not None
        )
        if f".{host}".endswith(f".{ascii_lower(domain)}")
        and path.startswith(prefix)
        and verdict in ("allow", "block")
    ]
    return host, path, *max(matching_rules, default=(None, "block"))[-2:]


def test_nested_rule_precedence_matches_brute_force(spark):
    rng = random.Random(5)

    def random_host() -> str:
        return ".".join(
            rng.choices(["a", "A", "ab", "a-b", "É", ""], k=rng.randint(1, 4))
        )

    def random_path() -> str:
        return "/" + "".join(
            rng.choices(["a", "/", "A", "😀", "\n"], k=rng.randrange(5))
        )

    verdicts = rng.choices(["allow", "block"], k=150)
    rules = [
        (random_host(), random_path()[: rng.randrange(5)], verdict)
        for verdict in verdicts
    ]
    rules += [
        (None, "/", "block"),
        ("b", None, "allow"),
        ("c", "/", None),
        ("a", "/#a", "allow"),
    ]
    rules += [("d", "/", "allow"), ("d", "/", "block"), ("d", "/", "allow")]
    urls = [
        f"x://{random_host()}{random_path()}{rng.choice(['', '?q=/a', '#a'])}"
        for _ in range(900)
    ]
    urls += [None, "", "a/a", "://", "x://b", "x://c/", "x://b:80/", "x://b?u=y://d/"]
    urls += ["x://d/" + "a" * 100_000, *["x://d/"] * 400]

    extra_columns = {name: lit(0) for name in ("host", "Rule", "key", "stack", "a.b")}
    pages = table(spark, enumerate(urls), PAGES).withColumns(extra_columns)
    result_df = apply_url_rules(pages, table(spark, rules, RULES), default="block")

    assert (
        result_df.columns == "page_id url key stack a.b host path rule verdict".split()
    )
    actual = [
        row[-4:] for row in sorted(result_df.collect(), key=lambda row: row.page_id)
    ]
    assert actual == [reference_verdict(url, rules) for url in urls]


@pytest.mark.parametrize(
    ("pages", "rules"),
    [([], [("a", "/", "block")]), ([(None, "x://a/"), (None, "x://a/")], [])],
)
def test_empty_tables_fall_back_to_default_verdict(spark, pages, rules):
    result_df = apply_url_rules(table(spark, pages, PAGES), table(spark, rules, RULES))
    assert [row[-2:] for row in result_df.collect()] == [(None, "allow")] * len(pages)


def test_query_matches_reference_sql(spark, given_dir):
    expected = run_sql(statements.URL_VERDICTS_SQL, given_dir, "pages")
    assert_results_equal(queries.classify_page_urls(spark, given_dir), expected)
