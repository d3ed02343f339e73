"""Raw table validation, model builds and tests, and the full refresh that runs them after a load."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from deedflow.jobs import load
from deedflow.operators.checks import FAIL, RowCountCheck, Verdict, run_checks
from deedflow.plans import audits, gold, silver, suites
from deedflow.session import run_concurrently
from deedflow.sources.folders import scratch
from deedflow.sources.tables import Table, get_partition_fingerprints, register_view
from deedflow.sources.warehouse import Bronze, Warehouse

log = logging.getLogger(__name__)


class InputPaths(NamedTuple):
    """Input paths for a monthly run."""

    workbooks: str
    postal_directory: str
    use_codes: str
    standard_codes: str


def check_raw(raw_table: Table, as_of: datetime) -> Verdict:
    """Run data quality checks on the raw table. The privacy check covers every stored column."""
    return Verdict.of(
        run_checks({"raw": raw_table.read_as_stored()}, suites.raw_suite(as_of))
    )


@contextmanager
def building(warehouse: Warehouse) -> Iterator[dict[tuple[str, str], int]]:
    """Wrap a model build, yielding the input partition fingerprints and recording lineage.

    On success, the input and model fingerprints are written to ``built_from``. Input fingerprints
    are captured before any data is read, so the next update detects a concurrent load. The latest
    load timestamp is also saved so reports can display it without a table scan.
    """
    input_fingerprints = get_partition_fingerprints(warehouse.input_tables())
    yield input_fingerprints
    warehouse.last_load.overwrite(audits.last_loaded(warehouse.raw.read()))
    fingerprints = input_fingerprints | get_partition_fingerprints(
        warehouse.model_tables()
    )
    lineage = {
        "table_name": pa.array([name for name, _ in fingerprints], pa.string()),
        "part": pa.array([partition for _, partition in fingerprints], pa.string()),
        "edition": pa.array(fingerprints.values(), pa.int64()),
    }
    warehouse.built_from.overwrite(
        warehouse.spark.createDataFrame(pa.table(lineage)).coalesce(1)
    )


def rebuild(warehouse: Warehouse, built_at: datetime) -> None:
    """Rebuild all models from the warehouse's inputs as the baseline for incremental updates."""
    with building(warehouse):
        rebuild_models(warehouse.bronze(), warehouse, built_at)


def rebuild_models(bronze: Bronze, target: Warehouse, built_at: datetime) -> None:
    """Rebuild silver, then the gold tables, which read only the silver columns they need."""
    views = bronze._replace(
        raw=register_view(bronze.raw, "bronze_transactions"),
        postal=register_view(bronze.postal, "bronze_postal_lookup"),
    )
    sales_df = target.silver.replace(silver.silver_transactions(views, built_at))
    rebuild_gold(sales_df, target.gold, built_at)


def rebuild_gold(
    sales_df: DataFrame, tables: Mapping[str, Table], built_at: datetime
) -> dict[str, DataFrame]:
    """Rebuild the given gold tables concurrently from materialized sales and return them."""

    def rebuild_table(name: str) -> DataFrame:
        with scratch(sales_df.sparkSession) as materialize:
            return tables[name].replace(
                gold.MODELS[name].from_stored(sales_df, built_at, materialize)
            )

    dfs = run_concurrently(
        sales_df.sparkSession, *[partial(rebuild_table, name) for name in tables]
    )
    return dict(zip(tables, dfs, strict=True))


def check_models(models: Mapping[str, DataFrame], bronze: Bronze) -> Verdict:
    """Run the release checks on the built models and the code lists they depend on."""
    return Verdict.of(
        run_checks(get_tables_to_check(models, bronze), suites.RELEASE_SUITE)
    )


def get_tables_to_check(
    models: Mapping[str, DataFrame], bronze: Bronze
) -> dict[str, DataFrame]:
    """Return the models and their inputs, keyed by the table names used in the check suites."""
    code_lists = {"use_codes": bronze.uses, "standard_codes": bronze.standards}
    return {"raw": bronze.raw, **models, **code_lists}


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize each model's row count, sales count and month range."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        sales_count = (
            col(gold.SALES_COUNT) if gold.SALES_COUNT in df.columns else lit(1)
        )
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(sales_count), lit(0)).alias("sales_covered"),
            F.min(gold.MONTH).alias("first_month"),
            F.max(gold.MONTH).alias("last_month"),
        )

    return reduce(
        DataFrame.unionByName, [summarize(*model) for model in models.items()]
    )


def validate_and_rebuild(warehouse: Warehouse, as_of: datetime) -> Verdict:
    """Rebuild the models unless the raw table fails validation. Return the validation result."""
    raw_verdict = check_raw(warehouse.raw, as_of)
    if not raw_verdict.blocked:
        rebuild(warehouse, as_of)
    return raw_verdict


def full_refresh(
    spark: SparkSession, inputs: InputPaths, root: str, as_of: datetime
) -> Verdict:
    """Run the monthly refresh: load, validate, build and test the warehouse at ``root``.

    If raw validation fails, the run stops before modifying any model. If model tests fail, the
    models are left in place for inspection. The report is saved to ``run_report`` in both cases.

    A workbook that cannot be loaded is recorded in the ``rejected_files`` table. The run continues
    but is marked as failed.
    """
    warehouse = Warehouse(spark, root)
    ingestion_result, _ = run_concurrently(
        spark,
        lambda: load.ingest_workbooks(
            inputs.workbooks, warehouse.raw, warehouse.rejected_files
        ),
        lambda: load.load_postal_directory(inputs.postal_directory, warehouse.postal),
    )
    raw_verdict = check_raw(warehouse.raw, as_of)
    reports = [raw_verdict.report]
    if raw_verdict.blocked:
        log.error("The raw table failed its checks. The models were left as they were.")
    else:
        load.load_code_list(inputs.use_codes, warehouse.uses)
        load.load_code_list(inputs.standard_codes, warehouse.standards)
        rebuild(warehouse, as_of)
        models = warehouse.models()
        reports.append(count_rows(models, "rows_written"))
        reports.append(check_models(models, warehouse.bronze()).report)
    verdict = Verdict.of(reduce(DataFrame.unionByName, reports))
    warehouse.run_report.replace(verdict.report.coalesce(1))
    return Verdict(verdict.report, FAIL) if ingestion_result.rejected_files else verdict


def count_rows(tables: Mapping[str, DataFrame], check_name: str) -> DataFrame:
    """Return each table's row count as a check result that always passes."""
    return run_checks(
        tables, dict.fromkeys(tables, [RowCountCheck(check_name, above=-1)])
    )
