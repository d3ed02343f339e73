"""Test that each data quality check type can pass and fail, and that every configured check can fail."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit

from deedflow import schemas
from deedflow.jobs.build import check_raw
from deedflow.operators.checks import (
    WARN,
    SchemaCheck,
    RowCountCheck,
    UniqueCheck,
    Verdict,
    in_range,
    foreign_key,
    not_null,
    find_failing_rows,
    run_checks,
    unique,
)
from deedflow.plans import reconcile
from deedflow.queries import inputs, quality
from deedflow.queries.statements import expand_sql_references
from tests.compare import assert_results_equal, run_sql
from tests.samples import LOADED_AT, make_declaration, make_df


def collect_check_results(report) -> dict:
    return {row.check_name: (row.observed, row.status) for row in report.collect()}


def test_checks_report_expected_counts_and_statuses(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (None, "b"), (None, "b"), (-2, None)]
    tables = {
        "rows": spark.createDataFrame(rows, "n int, code string"),
        "codes": spark.createDataFrame([("b",), ("b",), (None,)], "code string"),
    }
    checks = [
        not_null("n"),
        in_range("n", "> 0", WARN),
        in_range("code", "< 'z'"),
        UniqueCheck("repeated_keys", ["n", "code"]),
        foreign_key("code", "codes"),
        RowCountCheck("enough", 5),
        RowCountCheck("enough_with_code", 5, "code IS NOT NULL"),
        SchemaCheck(
            "layout",
            required={"n": "bigint", "code": "string", "x": "int"},
            forbidden=["N"],
        ),
    ]
    assert collect_check_results(run_checks(tables, {"rows": checks})) == {
        "n_not_null": (2, "fail"),
        "n_range": (1, "warn"),
        "code_range": (0, "pass"),
        "repeated_keys": (1, "fail"),
        "code_known": (3, "fail"),
        "enough": (6, "pass"),
        "enough_with_code": (5, "fail"),
        "layout": (3, "fail"),
    }
    verdicts = [
        Verdict.of(run_checks(tables, {"rows": checks[start:3]})) for start in range(3)
    ]
    assert [(verdict.status, verdict.blocked) for verdict in verdicts] == [
        ("fail", True),
        ("warn", False),
        ("pass", False),
    ]


def test_privacy_check_detects_private_column_in_single_file(spark, warehouse):
    raw_df = make_df(
        spark, schemas.RAW, [make_declaration(sql_cadastro=str(n)) for n in range(101)]
    )
    warehouse.raw.replace(raw_df)
    assert check_raw(warehouse.raw, LOADED_AT).status == "pass"

    leaked_df = raw_df.withColumns(
        {"source_sheet": lit("Z"), "matricula_do_imovel": lit("x")}
    )
    leaked_df.write.partitionBy("source_sheet").mode("append").parquet(
        warehouse.raw.path
    )
    verdict = check_raw(warehouse.raw, LOADED_AT)
    assert verdict.blocked
    assert collect_check_results(verdict.report)["privacy_columns_absent"] == (
        1,
        "fail",
    )


def test_reconciliation_detects_count_mismatches_across_grains(spark):
    def make_counts_df(*rows):
        schema = "month_year string, bairro_normalized string, transaction_count bigint"
        return spark.createDataFrame(rows, schema)

    report = reconcile.compare_grains(
        make_counts_df(("01", None, 5), ("02", None, 5), ("03", None, 2)),
        make_counts_df(("01", "A", 5), ("02", "A", 4), ("03", "A", 2)),
        make_counts_df(("01", "A", 3), ("01", "A", 3), ("03", "A", 2), ("04", "B", 1)),
    )
    assert sorted(report.collect()) == [
        ("01", 5, 1, 5, 2, 6, 1, False),
        ("02", 5, 1, 4, 0, 0, 0, False),
        ("03", 2, 1, 2, 1, 2, 0, True),
        ("04", 0, 0, 0, 1, 1, 1, False),
    ]


def test_failing_row_counts_match_observed_counts(spark, given_dir):
    expected_sql = expand_sql_references("""
        SELECT table_name, check_name, status, observed AS count
        FROM (FROM ${raw_quality_gate} UNION ALL FROM ${model_test_suite})
        WHERE check_name SIMILAR TO '.*_(not_null|range|known|unique)' AND observed > 0
    """)
    failing_df = quality.failed_check_rows(spark, given_dir)
    counts_df = failing_df.groupBy("table_name", "check_name", "status").count()
    assert_results_equal(counts_df, run_sql(expected_sql, given_dir))


def test_failing_rows_include_key_and_invalid_value(spark):
    rows = [("a", "x", -1.5), ("a", "y", None), ("b", None, 2.0)]
    tables = {
        "t": spark.createDataFrame(rows, "id string, code string, size double"),
        "codes": spark.createDataFrame([("x",)], "code string"),
    }
    checks = [
        not_null("size"),
        in_range("size", "> 0", WARN),
        unique("id"),
        foreign_key("code", "codes"),
    ]
    failing_df = find_failing_rows(
        tables, {"t": checks}, {"t": col("id")}, ["code", "absent"]
    )
    assert sorted(failing_df.collect()) == [
        ("t", "code_known", "fail", "a", "y", None, None, "y", 1),
        ("t", "id_unique", "fail", "a", None, None, None, None, 2),
        ("t", "size_not_null", "fail", "a", "y", None, None, None, 1),
        ("t", "size_range", "warn", "a", "x", None, -1.5, None, 1),
    ]


def test_as_of_time_defaults_to_now_unless_overridden(monkeypatch):
    assert inputs.get_as_of_time() == datetime(2026, 11, 15, tzinfo=UTC)
    monkeypatch.delenv(inputs.AS_OF_VARIABLE)
    assert datetime.now(UTC) <= inputs.get_as_of_time() <= datetime.now(UTC)
