"""Queries for reading deliveries, ingesting them and auditing the loads."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.jobs import load
from deedflow.plans import audits, bronze
from deedflow.queries import inputs
from deedflow.sources.directories import read_postal_records
from deedflow.sources.warehouse import Warehouse
from deedflow.sources.workbooks import scan_workbooks


def discover_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sheets in each delivered workbook and any files that cannot be loaded."""
    files = Warehouse(spark, data_dir).workbook_files.read()
    return bronze.list_sheets(scan_workbooks(files, with_rows=False))


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text of every non-empty cell in the monthly sheets of the delivered workbooks."""
    return bronze.list_cells(
        scan_workbooks(Warehouse(spark, data_dir).workbook_files.read())
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered workbooks into a copy of the raw table, overwriting matching sheets."""
    target = inputs.create_scratch_warehouse(spark, data_dir)
    load.ingest_workbooks(Warehouse(spark, data_dir).workbook_files.path, target.raw)
    return target.raw.read()


def bind_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows from sheets with different layouts and map them to the raw schema."""
    source = Warehouse(spark, data_dir)
    return bronze.map_sheet_rows_to_raw(
        source.delivered_sheets.read(), source.sheet_rows.read()
    )


def replace_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the raw table after corrected, new and emptied sheets overwrite their rows."""
    target = inputs.create_scratch_warehouse(spark, data_dir)
    load.replace_sheets(target.raw, inputs.read_delivery(spark, data_dir))
    return target.raw.read()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each delivery deletes and inserts, per sheet and in total."""
    source = Warehouse(spark, data_dir)
    return audits.load_audit(
        source.raw.read(), source.delivered_sheets.read(), source.sheet_rows.read()
    )


def sheet_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate, private and unknown columns in each delivered sheet."""
    source = Warehouse(spark, data_dir)
    return audits.header_issues(
        source.delivered_sheets.read(), source.sheet_rows.read()
    )


def check_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each sheet and the first sheet of its delivery."""
    return audits.header_drift(Warehouse(spark, data_dir).delivered_sheets.read())


def check_workbook_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the monthly sheets across each delivery's XLSX files."""
    blocks = scan_workbooks(
        Warehouse(spark, data_dir).workbook_files.read(), with_rows=False
    )
    return audits.workbook_header_drift(blocks)


def load_postal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the postal lookup table from the new version of the postal directory."""
    path = Warehouse(spark, data_dir).postal_file_lines.path
    return load.load_postal_directory(path, Warehouse.empty(spark).postal)


def postal_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and loadable records and postal codes in the new postal directory."""
    path = Warehouse(spark, data_dir).postal_file_lines.path
    return audits.postal_cardinality(read_postal_records(spark, path))


def last_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest load timestamp for a report's data freshness notice."""
    return audits.last_loaded(inputs.raw(spark, data_dir))


def check_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all loads, flagging those that follow a missed monthly load."""
    return audits.load_gaps(inputs.raw(spark, data_dir))


def check_sheet_row_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored sheets, flagging those whose low row count suggests truncation."""
    return audits.check_sheet_min_rows(inputs.raw(spark, data_dir))
