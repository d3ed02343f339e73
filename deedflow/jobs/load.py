"""Ingestion jobs for workbook sheets, the postal directory and the code lists."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from deedflow.plans import audits, bronze
from deedflow.plans.bronze import Delivery
from deedflow.schemas import REJECTED_FILES
from deedflow.sources import directories, workbooks
from deedflow.sources.folders import scratch
from deedflow.sources.tables import Table

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 20


class SheetLoadResult(NamedTuple):
    """Deleted and inserted row counts for one sheet of the raw table."""

    sheet_name: str
    rows_deleted: int
    rows_inserted: int


class IngestionResult(NamedTuple):
    """Per-sheet load results and the rejected file count for a workbook ingestion."""

    sheets: list[SheetLoadResult]
    rejected_files: int


def ingest_workbooks(
    path: str, raw_table: Table, rejected_table: Table | None = None
) -> IngestionResult:
    """Load the monthly sheets from the XLSX files at ``path`` into the raw table.

    Files that are unreadable or have no monthly sheet are reported and skipped.
    """
    files_df = workbooks.read_workbook_files(raw_table.spark, path)
    with decoded_workbooks(files_df) as (delivery, rejected_df):
        rejected_counts = report_rejected_files(rejected_df, rejected_table)
        return IngestionResult(
            replace_sheets(raw_table, delivery), sum(rejected_counts.values())
        )


@contextmanager
def decoded_workbooks(files_df: DataFrame) -> Iterator[tuple[Delivery, DataFrame]]:
    """Parse XLSX files and yield the delivery and its :func:`rejected_files`.

    Files are parsed once and materialized in a temporary table containing only the raw fields.
    """
    with scratch(files_df.sparkSession) as materialize:
        parsed_df = materialize(
            bronze.flatten_workbook_scan(workbooks.scan_workbooks(files_df))
        )
        yield bronze.build_workbook_delivery(parsed_df, materialize), rejected_files(
            bronze.workbook_sheets(parsed_df)
        )


def replace_sheets(raw_table: Table, delivery: Delivery) -> list[SheetLoadResult]:
    """Overwrite each delivered sheet's raw partition with its latest delivery, even if empty.

    Each sheet is one partition, so other sheets are neither read nor written. The new content
    depends only on the delivery, so the load is idempotent and can be rerun if interrupted.
    """
    raw_table.create_if_absent()
    report_missing_fields(delivery.sheets)
    latest_df = materialize_latest_deliveries(delivery.sheets)
    names = get_sheet_names(latest_df)
    rows_df = bronze.filter_latest_delivery_rows(delivery.rows, latest_df)
    deleted = _count_rows_per_sheet(raw_table.read_partitions(names))
    raw_table.replace_exactly(names, rows_df)
    inserted = _count_rows_per_sheet(raw_table.read_partitions(names))

    results = [
        SheetLoadResult(name, deleted.get(name, 0), inserted.get(name, 0))
        for name in names
    ]
    for result in results:
        log.info("Sheet %s: %d rows deleted, %d inserted", *result)
    log.info(
        "Total: %d rows deleted, %d inserted",
        sum(deleted.values()),
        sum(inserted.values()),
    )
    return results


def load_postal_directory(path: str, postal_table: Table) -> DataFrame:
    """Overwrite the postal table with the records at ``path`` and return the loaded data."""
    records_df = directories.read_postal_records(postal_table.spark, path)
    counts = audits.postal_cardinality(records_df).first()
    loaded_df = postal_table.replace(bronze.clean_postal_records(records_df))
    log.info(
        "Postal directory: read %d rows with %d codes, loaded %d rows with %d codes",
        *counts
    )
    return loaded_df


def load_code_list(path: str, table: Table) -> DataFrame:
    """Overwrite a lookup table with the code list at ``path`` and return the loaded data."""
    return table.replace(directories.read_code_list(table.spark, path, table.layout))


def materialize_latest_deliveries(sheets_df: DataFrame) -> DataFrame:
    """Materialize ``bronze.latest_deliveries`` on the driver so it is evaluated only once.

    The result has one row per partition to write. Once Spark knows its size, it can broadcast it
    in the join and avoid shuffling the delivered rows.
    """
    return sheets_df.sparkSession.createDataFrame(
        bronze.latest_deliveries(sheets_df).toArrow()
    )


def get_sheet_names(df: DataFrame) -> list[str]:
    """Return the sorted, distinct ``source_sheet`` partition values."""
    return sorted(
        row.source_sheet for row in df.select("source_sheet").distinct().collect()
    )


def rejected_files(sheets_df: DataFrame) -> DataFrame:
    """Return one row for each file that cannot be loaded."""
    rejected_df = sheets_df.filter(
        (col("file_status") != workbooks.LOADABLE) & (col("tab_no") <= 1)
    )
    return rejected_df.select(*REJECTED_FILES).fillna("no month sheet", "problem")


def report_rejected_files(
    rejected_df: DataFrame, table: Table | None = None
) -> dict[str, int]:
    """Log the first few rejected files and return counts by status.

    If ``table`` is given, overwrite it with the full list of rejected files.
    """
    if table:
        table.overwrite(rejected_df)
    counts = dict.fromkeys((workbooks.UNREADABLE, workbooks.NO_MONTH_SHEET), 0)
    counts |= dict(rejected_df.groupBy("file_status").count().collect())
    if any(counts.values()):
        for file in rejected_df.sort("file_name").take(_MAX_LOGGED_FILES):
            log.error("File %s was not loaded: %s", file.file_name, file.problem)
        log.info("%d files were rejected in all", sum(counts.values()))
    return counts


def report_missing_fields(sheets_df: DataFrame) -> None:
    """Log a warning for each distinct pair of sheet name and missing column."""
    missing_header = explode(audits.missing_headers(col("headers"))).alias("header")
    for row in sheets_df.select("sheet_name", missing_header).distinct().collect():
        log.warning("Sheet %s came without the column %r, which loads as null", *row)


def _count_rows_per_sheet(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("source_sheet").count().collect())
