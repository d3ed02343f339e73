"""Bronze layer: transform delivered sheets and postal directory records into raw table rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    get,
    inline_outer,
    isnull,
    lit,
    posexplode_outer,
    reverse,
    size,
    struct,
    transform,
    when,
)

from deedflow.functions.text import clean_cell, trim_spaces
from deedflow.operators.joins import drop_matching, keep_matching, lookup
from deedflow.schemas import FIELD_HEADERS, MONTH_SHEET_PATTERN, POSTAL, RAW
from deedflow.sources.folders import Materializer, stored
from deedflow.sources.workbooks import UNREADABLE

# Limits the broadcast size: sheet layouts take about 250 bytes each and go to every executor.
MAX_SHEETS_AT_ONCE = 400_000


class Delivery(NamedTuple):
    """Delivered monthly sheets and their rows, including superseded versions.

    ``sheets`` has ``sheet_name``, ``delivered_at`` and ``headers``, and includes empty sheets.
    ``rows`` follows the raw table schema.
    """

    sheets: DataFrame
    rows: DataFrame

    def only(self, sheet_names: list[str]) -> "Delivery":
        """Filter the delivery to the given sheets."""
        return Delivery(
            self.sheets.filter(col("sheet_name").isin(sheet_names)),
            self.rows.filter(col("source_sheet").isin(sheet_names)),
        )


def is_month_sheet(sheet_name: Column) -> Column:
    """Return whether the name identifies a monthly declaration sheet."""
    return coalesce(sheet_name.rlike(rf"\A{MONTH_SHEET_PATTERN}\z"), lit(False))


def month_sheets(sheets: DataFrame) -> DataFrame:
    """Return only the monthly declaration sheets."""
    return sheets.filter(is_month_sheet(col("sheet_name")))


def drop_blank_rows(rows: DataFrame) -> DataFrame:
    """Drop rows with no non-null cells. All columns are checked, before trimming."""
    return rows.filter(array_max("cells").isNotNull())


def map_sheet_rows_to_raw(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Map monthly sheet rows to the raw schema, with ``sheet_id`` and ``row_no`` prepended.

    Headers are resolved once per sheet, so a single scan handles sheets with reordered or missing
    columns. Header positions are always broadcast, because any other join strategy would write
    private cell values to shuffle files. Raises ``ValueError`` if there are more than
    :data:`MAX_SHEETS_AT_ONCE` monthly sheets.
    """
    if month_sheets(sheets).count() > MAX_SHEETS_AT_ONCE:
        raise ValueError(
            f"Load at most {MAX_SHEETS_AT_ONCE} sheets at once, delivery by delivery"
        )
    position_cols = [f"{field}_at" for field in FIELD_HEADERS]
    layouts = _with_header_positions(month_sheets(sheets))
    layouts = layouts.select("sheet_id", "sheet_name", "delivered_at", *position_cols)
    joined = lookup(drop_blank_rows(rows), broadcast(layouts), ["sheet_id"], "inner")
    return joined.select("sheet_id", "row_no", *_raw_columns())


def build_text_delivery(sheets: DataFrame, rows: DataFrame) -> Delivery:
    """Build a delivery from sheets supplied as cell text."""
    return Delivery(
        month_sheets(sheets), map_sheet_rows_to_raw(sheets, rows).select(*RAW)
    )


def flatten_workbook_scan(blocks: DataFrame) -> DataFrame:
    """Flatten a workbook scan to one record per row or sheet, so both come from a single read.

    Row records populate only ``file_id`` and the raw columns. Sheet records hold their metadata
    in the ``sheet`` struct.
    """
    # Keep only known headers: if the header row is missing, the rest could be private values.
    known_headers = array_intersect("headers", lit(list(FIELD_HEADERS.values()))).alias(
        "headers"
    )
    sheet_metadata = struct(*blocks.drop("headers", "rows").columns, known_headers)
    sheet = when(isnull("rows"), sheet_metadata).alias("sheet")
    return (
        _with_header_positions(blocks.select(sheet, "*"))
        .select("*", inline_outer("rows"))
        .select("sheet", "file_id", *_raw_columns())
    )


def workbook_sheets(flattened_scan: DataFrame) -> DataFrame:
    """Extract sheet and unreadable-file records from :func:`flatten_workbook_scan` output."""
    return flattened_scan.filter(col("sheet").isNotNull()).select("sheet.*")


def build_workbook_delivery(
    flattened_scan: DataFrame, materialize: Materializer
) -> Delivery:
    """Build a delivery from the materialized output of :func:`flatten_workbook_scan`."""
    sheets = workbook_sheets(flattened_scan)
    rows = flattened_scan.filter(col("sheet.tab_no").isNull())
    readable_rows = exclude_unreadable_files(rows, sheets, materialize)
    return Delivery(month_sheets(sheets), readable_rows.select(*RAW))


def exclude_unreadable_files(
    rows: DataFrame, sheets: DataFrame, materialize: Materializer
) -> DataFrame:
    """Drop rows from files that could not be fully decoded."""
    # Materialize the file IDs so Spark knows this side is small and avoids shuffling the rows.
    unreadable_files = materialize(
        sheets.filter(col("file_status") == UNREADABLE).select("file_id")
    )
    return drop_matching(rows, unreadable_files, ["file_id"])


def list_sheets(blocks: DataFrame) -> DataFrame:
    """Return one row per sheet and one per unreadable file in a workbook scan."""
    is_month = is_month_sheet(col("sheet_name")).alias("is_month_sheet")
    sheets = blocks.filter(col("rows").isNull())
    return sheets.select("file_id", "tab_no", "sheet_name", is_month, "file_status")


def list_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell in a workbook scan, excluding private columns."""
    sheet_cols = ["file_id", "file_status", "sheet_name"]
    indexed_cells = posexplode_outer("cells").alias("index", "cell_text")
    # Materialize the cells together with the unreadable-file records so each file is decoded once.
    cells = stored(
        blocks.select(*sheet_cols, "headers", inline_outer("rows"))
        .select(*sheet_cols, "headers", "row_no", indexed_cells)
        .filter((col("cell_text") != "") | (col("file_status") == UNREADABLE))
        .withColumns({"col_no": col("index") + 1, "header": get("headers", "index")})
        .select(*sheet_cols, "row_no", "col_no", "header", "cell_text")
    )
    return exclude_unreadable_files(cells, cells, stored).drop("file_status")


def latest_deliveries(sheets: DataFrame) -> DataFrame:
    """Return the latest delivery timestamp for each ``source_sheet`` as ``ingested_at``."""
    by_name = sheets.groupBy(col("sheet_name").alias("source_sheet"))
    return by_name.agg(F.max("delivered_at").alias("ingested_at"))


def filter_latest_delivery_rows(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Keep the rows from each sheet's latest delivery, as given by :func:`latest_deliveries`."""
    return keep_matching(rows, latest, ["source_sheet", "ingested_at"])


def preview_raw_after_delivery(raw: DataFrame, delivery: Delivery) -> DataFrame:
    """Return the raw table with a delivery applied, without writing anything."""
    latest = latest_deliveries(delivery.sheets)
    unchanged_rows = drop_matching(raw, latest, ["source_sheet"])
    return unchanged_rows.unionByName(
        filter_latest_delivery_rows(delivery.rows, latest)
    )


def clean_postal_records(records: DataFrame) -> DataFrame:
    """Trim every field and drop the records without a postal code."""
    trimmed = records.withColumns({name: trim_spaces(col(name)) for name in POSTAL})
    return trimmed.filter(col("cep") != "")


def _with_header_positions(sheets: DataFrame) -> DataFrame:
    """Add each field's index in ``headers``: the last occurrence if duplicated, null if missing."""

    def last_index_of(header: Column) -> Column:
        position_from_end = array_position(reverse("headers"), header).cast("int")
        return when(position_from_end > 0, size("headers") - position_from_end)

    positions = transform(lit(list(FIELD_HEADERS.values())), last_index_of)
    return sheets.withColumn("positions", positions).selectExpr(
        "*",
        *[
            f"positions[{index}] AS {field}_at"
            for index, field in enumerate(FIELD_HEADERS)
        ],
    )


def _raw_columns() -> list[Column]:
    fields = [
        clean_cell(get("cells", f"{field}_at")).alias(field) for field in FIELD_HEADERS
    ]
    return [
        *fields,
        col("sheet_name").alias("source_sheet"),
        col("delivered_at").alias("ingested_at"),
    ]
