"""Audit reports on source deliveries, loads and data quality issues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lit,
    min_by,
    nullif,
    nvl2,
    size,
    sort_array,
    struct,
    when,
)

from deedflow.functions.dates import seconds_between
from deedflow.functions.display import format_utc_minute
from deedflow.functions.text import trim_spaces
from deedflow.operators.checks import FAIL, PASS, WARN
from deedflow.operators.joins import lookup
from deedflow.operators.ordering import number_rows
from deedflow.plans.bronze import drop_blank_rows, month_sheets
from deedflow.plans.suites import MAX_LOAD_AGE, MIN_SHEET_ROWS, REQUIRED_FIELDS
from deedflow.schemas import FIELD_HEADERS, PRIVATE_HEADERS
from deedflow.sources.folders import stored

NO_HEADER_ROW = "(no header row)"


def load_audit(raw: DataFrame, sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the rows deleted and inserted per sheet when deliveries are loaded chronologically.

    The result also includes a ``TOTAL`` row for each delivery.
    """
    existing_counts = raw.groupBy(col("source_sheet").alias("sheet_name")).agg(
        count("*").alias("held")
    )
    loads = (
        _with_row_count(sheets, rows, "rows")
        .groupBy("delivered_at", "sheet_name")
        .agg(F.sum("rows").alias("inserted"))
    )
    previous_inserted = lag("inserted").over(
        Window.partitionBy("sheet_name").orderBy("delivered_at")
    )
    return (
        lookup(loads, existing_counts, ["sheet_name"])
        .withColumn("deleted", coalesce(previous_inserted, "held", lit(0)))
        .withColumn("sheet_name", explode(array("sheet_name", lit("TOTAL"))))
        .groupBy("delivered_at", "sheet_name")
        .agg(
            F.sum("deleted").alias("rows_deleted"),
            F.sum("inserted").alias("rows_inserted"),
        )
    )


def missing_headers(headers: Column) -> Column:
    """Return the expected raw field headers that are missing from a sheet."""
    return array_except(lit(list(FIELD_HEADERS.values())), headers)


def header_issues(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Report missing, duplicate, private and unknown headers for each monthly sheet."""
    expected = list(FIELD_HEADERS.values())
    header = col("header")
    occurrences = size(F.filter("headers", lambda text: text == header))
    issue_type = (
        when(header.isin(list(PRIVATE_HEADERS.values())), "private")
        .when(~header.isin(expected), "unknown")
        .when(occurrences == 0, "missing")
        .when(occurrences > 1, "repeated")
    )
    return (
        _with_row_count(sheets, rows, "rows_affected")
        .withColumn(
            "header", explode(array_union(lit(expected), array_compact("headers")))
        )
        .select(
            "sheet_id",
            "sheet_name",
            "header",
            issue_type.alias("finding"),
            "rows_affected",
        )
        .dropna(subset="finding")
    )


def header_drift(sheets: DataFrame) -> DataFrame:
    """Compare each monthly sheet's header set with that of the first one in its delivery."""
    monthly_sheets = month_sheets(sheets).withColumn(
        "headers", array_compact("headers")
    )
    reference_sheets = monthly_sheets.groupBy("delivered_at").agg(
        F.min("sheet_id").alias("reference_sheet_id"),
        min_by("headers", "sheet_id").alias("first_headers"),
    )
    differences = lookup(monthly_sheets, reference_sheets, ["delivered_at"]).select(
        "sheet_id",
        "sheet_name",
        "reference_sheet_id",
        sort_array(array_except("headers", "first_headers")).alias("added"),
        sort_array(array_except("first_headers", "headers")).alias("missing"),
    )
    has_drift = size("added") + size("missing") > 0
    return differences.withColumn("status", when(has_drift, FAIL).otherwise(PASS))


def workbook_header_drift(blocks: DataFrame) -> DataFrame:
    """Run :func:`header_drift` on a workbook scan, ordering sheets by file name and tab number.

    A first row with no known header is treated as data, which may be private. Its values are
    redacted before anything is written and reported as :data:`NO_HEADER_ROW`.
    """
    headers = array_compact("headers")
    known_headers = lit([*FIELD_HEADERS.values(), *PRIVATE_HEADERS.values()])
    is_data_row = (size(headers) > 0) & ~arrays_overlap(headers, known_headers)
    sheets = blocks.filter(isnull("rows")).withColumns(
        {
            "sheet_id": struct("file_name", "tab_no"),
            "headers": when(is_data_row, lit([NO_HEADER_ROW])).otherwise(headers),
        }
    )
    # This is read twice, so materialize it to decode the files only once.
    sheet_metadata = stored(
        sheets.select("sheet_id", "delivered_at", "sheet_name", "headers")
    )
    return header_drift(sheet_metadata).select(
        "sheet_id.*",
        "sheet_name",
        col("reference_sheet_id.file_name").alias("compared_with"),
        "added",
        "missing",
        "status",
    )


def postal_cardinality(records: DataFrame) -> DataFrame:
    """Return one row counting the postal directory's records and distinct codes read and loaded."""
    cleaned_code = nullif(trim_spaces(col("cep")), lit(""))
    code_counts = records.groupBy("cep").count().withColumn("kept_code", cleaned_code)
    return code_counts.agg(
        coalesce(F.sum("count"), lit(0)).alias("rows_read"),
        count("cep").alias("codes_read"),
        coalesce(F.sum(nvl2("kept_code", "count", lit(0))), lit(0)).alias(
            "rows_loaded"
        ),
        count_distinct("kept_code").alias("codes_loaded"),
    )


def last_loaded(raw: DataFrame) -> DataFrame:
    """Return one row with the latest ingestion timestamp and its display label."""
    latest = raw.agg(F.max("ingested_at").alias("last_ingested"))
    return latest.withColumn("label", format_utc_minute(col("last_ingested")))


def load_gaps(raw: DataFrame) -> DataFrame:
    """Report each load's sheet and row counts and the time elapsed since the previous load."""
    loads = raw.groupBy("ingested_at").agg(
        count_distinct("source_sheet").alias("sheet_count"),
        count("*").alias("row_count"),
    )
    # Streamed rows may each have their own timestamp, so self-join to avoid a global window.
    numbered_loads = number_rows(loads, ["ingested_at"])
    previous_loads = numbered_loads.select(
        (col("position") + 1).alias("position"), col("ingested_at").alias("earlier")
    )
    exceeds_max_age = col("gap_seconds") > MAX_LOAD_AGE.total_seconds()
    return (
        lookup(numbered_loads, previous_loads, ["position"])
        .withColumn("gap_seconds", seconds_between(col("earlier"), col("ingested_at")))
        .withColumn("status", when(exceeds_max_age, WARN).otherwise(PASS))
        .drop("position", "earlier")
    )


def sheet_inventory(raw: DataFrame) -> DataFrame:
    """Report each loaded sheet's row count, distinct property count and latest ingestion time."""
    return raw.groupBy("source_sheet").agg(
        count("*").alias("row_count"),
        count_distinct("sql_cadastro").alias("distinct_properties"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def check_sheet_min_rows(raw: DataFrame, min_rows: int = MIN_SHEET_ROWS) -> DataFrame:
    """Count the rows in each loaded sheet and warn if there are fewer than ``min_rows``."""
    row_counts = raw.groupBy("source_sheet").agg(count("*").alias("row_count"))
    return row_counts.withColumn(
        "status", when(col("row_count") < min_rows, WARN).otherwise(PASS)
    )


def sheet_health(raw: DataFrame) -> DataFrame:
    """Report row count, null counts and latest ingestion time per sheet of a batch or stream."""
    is_missing_required = greatest(*[isnull(field) for field in REQUIRED_FIELDS])
    metrics = raw.groupBy("source_sheet").agg(
        count("*").alias("row_count"),
        count_if(is_missing_required).alias("missing_required"),
        count_if(isnull("bairro")).alias("missing_bairro"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    should_warn = (col("missing_bairro") > 0) | (col("row_count") < MIN_SHEET_ROWS)
    status = (
        when(col("missing_required") > 0, FAIL).when(should_warn, WARN).otherwise(PASS)
    )
    return metrics.withColumn("status", status)


def _with_row_count(sheets: DataFrame, rows: DataFrame, count_col: str) -> DataFrame:
    counts = drop_blank_rows(rows).groupBy("sheet_id").agg(count("*").alias(count_col))
    return lookup(month_sheets(sheets), counts, ["sheet_id"]).fillna(0, count_col)
