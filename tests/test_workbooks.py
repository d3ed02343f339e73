"""Tests for XLSX decoding. All workbooks built here, including corrupt ones, are synthetic."""

import io
import os
import re
import zipfile
from datetime import UTC, datetime, timedelta
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from deedflow import schemas
from deedflow.plans import audits, bronze
from deedflow.queries import loading, refreshes, streams
from deedflow.queries.statements import expand_sql_references, statement
from deedflow.sources.folders import stored
from deedflow.sources.workbooks import read_workbook_files, scan_workbooks
from tests import samples
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.samples import (
    LOADED_AT,
    PRIVATE_SENTINEL,
    make_arrow_table,
    make_df,
    land_workbook,
    make_sheet,
)
from tests.xlsx_writer import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    ESCAPED_UNIT,
    QUOTED_UNIT,
    RawXmlCell,
    build_numeric_cell,
    build_workbook,
)

CELL_CASES = [
    (" padded & <kept> ", " padded & <kept> "),
    (" ", " "),
    ("", None),
    (RawXmlCell('s="1"'), None),
    (RawXmlCell('t="inlineStr"', "<is><t>inline</t></is>"), "inline"),
    (
        RawXmlCell(
            't="inlineStr"',
            "<is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></is>",
        ),
        "rich",
    ),
    (RawXmlCell('t="str"', "<f>A1</f><v>saved</v>"), "saved"),
    (RawXmlCell("", "<f>1+1</f><v>2</v>"), "2"),
    (RawXmlCell("", "<f>1+1</f>"), None),
    (RawXmlCell('t="b"', "<v>1</v>"), "True"),
    (RawXmlCell('t="b"', "<v>0</v>"), "False"),
    (RawXmlCell('t="e"', "<v>#N/A</v>"), "#N/A"),
    (RawXmlCell('t="d"', "<v>2026-01-15T10:00:00Z</v>"), "2026-01-15 10:00:00"),
    (build_numeric_cell("0"), "0"),
    (build_numeric_cell("-12345678901234567890"), "-12345678901234567890"),
    (build_numeric_cell("20.0"), "20.0"),
    (build_numeric_cell("2E3"), "2000.0"),
    (build_numeric_cell("31.100000000000001"), "31.1"),
    (build_numeric_cell("58", QUOTED_UNIT), "58"),
    (build_numeric_cell("58", ESCAPED_UNIT), "58"),
    (build_numeric_cell("46037", BUILT_IN_DATE), "2026-01-15 00:00:00"),
    (build_numeric_cell("46037.604166666664", CUSTOM_DATE), "2026-01-15 14:30:00"),
    (build_numeric_cell("59", BUILT_IN_DATE), "1900-02-28 00:00:00"),
    (build_numeric_cell("61", BUILT_IN_DATE), "1900-03-01 00:00:00"),
    (build_numeric_cell("99999999999", BUILT_IN_DATE), "99999999999"),
]


def scan_contents(spark, *contents: bytes):
    files = [
        (index, f"{index}.xlsx", LOADED_AT, data) for index, data in enumerate(contents)
    ]
    return scan_workbooks(make_df(spark, schemas.WORKBOOK_FILES, files))


def test_stored_cell_values_are_decoded_as_text(spark):
    content = build_workbook(
        {"JAN-2026": [["Header"], *[[cell] for cell, _ in CELL_CASES]]}
    )
    text_by_row = {
        row.row_no: row.cell_text
        for row in bronze.list_cells(scan_contents(spark, content)).collect()
    }
    assert [text_by_row.get(index + 2) for index in range(len(CELL_CASES))] == [
        text for _, text in CELL_CASES
    ]


def test_list_cells_handles_positions_headers_epochs_and_private_columns(spark):
    headers = ["A", None, "Matrícula do Imóvel"]
    rows = [
        headers,
        [],
        [
            build_numeric_cell("1", BUILT_IN_DATE),
            "b",
            PRIVATE_SENTINEL,
            *[None] * 24,
            "far",
        ],
    ]
    unnumbered_xml = "<row/><row><c/><c><v>7</v></c></row>"
    sheets = {"JAN-2026": rows, "FEV-2026": unnumbered_xml, "NOTES": [["x"], ["y"]]}
    assert sorted(
        bronze.list_cells(
            scan_contents(spark, build_workbook(sheets, date1904=True))
        ).collect()
    ) == [
        (0, "FEV-2026", 2, 2, None, "7"),
        (0, "JAN-2026", 3, 1, "A", "1904-01-02 00:00:00"),
        (0, "JAN-2026", 3, 2, None, "b"),
        (0, "JAN-2026", 3, 28, None, "far"),
    ]


def test_large_sheets_keep_all_rows_and_exclude_private_cells(spark):
    blocks_df = scan_contents(
        spark, build_workbook({"JAN-2026": make_sheet(*range(2500))})
    )
    rows = bronze.build_workbook_delivery(
        bronze.flatten_workbook_scan(blocks_df), stored
    ).rows.collect()
    assert sorted(int(row.valor_transacao) for row in rows) == list(range(2500))
    assert PRIVATE_SENTINEL not in repr(blocks_df.collect())


def test_corrupt_files_yield_one_status_row_without_affecting_other_files(spark):
    valid = build_workbook({"Notes": [], "JAN-2026": make_sheet(1), "XYZ-0000": []})
    misnamed = build_workbook({"jan-2026": make_sheet(1), "JAN-2026 ": make_sheet(1)})
    malformed_last_sheet = build_workbook(
        {"JAN-2026": make_sheet(*range(1500)), "FEV-2026": "<row><c></row>"}
    )
    bad_string_index = build_workbook(
        {"JAN-2026": [["a"], [RawXmlCell('t="s"', "<v>99</v>")]]}
    )
    blocks_df = scan_contents(
        spark, valid, misnamed, valid[:-50], b"", malformed_last_sheet, bad_string_index
    )
    assert sorted(bronze.list_sheets(blocks_df).collect()) == [
        (0, 1, "Notes", False, "ok"),
        (0, 2, "JAN-2026", True, "ok"),
        (0, 3, "XYZ-0000", True, "ok"),
        (1, 1, "jan-2026", False, "no_month_sheet"),
        (1, 2, "JAN-2026 ", False, "no_month_sheet"),
        *[(file_id, 0, None, False, "unreadable") for file_id in range(2, 6)],
    ]
    assert {row.file_id for row in bronze.list_cells(blocks_df).collect()} == {0}


def test_header_drift_is_detected_within_delivery(spark):
    first = build_workbook({"Notes": [["x"]], "JAN-2026": [["CEP", None, "b"]]})
    second = build_workbook(
        {"JAN-2026": [["b", "CEP", "CEP"]], "FEV-2026": [["d", "c", "CEP"]]}
    )
    assert sorted(
        audits.workbook_header_drift(scan_contents(spark, first, second, b"")).collect()
    ) == [
        ("0.xlsx", 2, "JAN-2026", "0.xlsx", [], [], "pass"),
        ("1.xlsx", 1, "JAN-2026", "0.xlsx", [], [], "pass"),
        ("1.xlsx", 2, "FEV-2026", "0.xlsx", ["c", "d"], ["b"], "fail"),
    ]


def test_delivery_time_uses_directory_name_and_falls_back_to_mtime(spark, tmp_path):
    land_workbook(tmp_path, 5, "a", {"JAN-2026": []})
    land_workbook(tmp_path, 5, "b (2)", {"JAN-2026": []})
    (tmp_path / "notes.txt").write_text("not a workbook")
    standalone_file = tmp_path / "loose.XLSX"
    standalone_file.write_bytes(build_workbook({"JAN-2026": []}))
    os.utime(standalone_file, (0, LOADED_AT.timestamp()))

    delivery_times_df = read_workbook_files(spark, str(tmp_path)).select("delivered_at")
    assert sorted_rows(delivery_times_df) == [
        (LOADED_AT,),
        *[(datetime(2026, 11, 5, tzinfo=UTC),)] * 2,
    ]
    assert read_workbook_files(spark, str(standalone_file)).count() == 1
    with pytest.raises(FileNotFoundError):
        read_workbook_files(spark, str(tmp_path / "absent"))


def read_with_reference_reader(content: bytes) -> dict[str, dict[tuple[int, int], str]]:
    """Read each sheet's cells with an independent parser that supports only the provided files."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag_name: str) -> list:
        exists = part in archive.namelist()
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag_name)
            if exists
            else []
        )

    def get_text(node, tag_name: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag_name)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    uses_1904_epoch = b'date1904="1"' in archive.read("xl/workbook.xml")
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def parse_value(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if not raw_value:
            return get_text(cell, "t")
        if cell_type in ("s", "b"):
            return (shared_strings if cell_type == "s" else ["False", "True"])[
                int(raw_value)
            ]
        if not cell_type and cell.getAttribute("s") in ("1", "2"):
            return f"{epoch + timedelta(float(raw_value), 0.5):%Y-%m-%d %H:%M:%S}"
        return (
            raw_value
            if cell_type or not re.search("[.eE]", raw_value)
            else str(float(raw_value))
        )

    def parse_position(cell) -> tuple[int, int]:
        letters, digits = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        return int(digits), sum(
            (int(c, 36) - 9) * 26**i for i, c in enumerate(letters[::-1])
        )

    part_paths = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target").removeprefix("/xl/")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    return {
        sheet.getAttribute("name"): {
            parse_position(c): parse_value(c)
            for c in find_elements(part_paths[sheet.getAttribute("r:id")], "c")
            if parse_value(c)
        }
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }


@pytest.fixture(scope="module")
def given_sheets(given_dir) -> list[tuple[dict, str, dict]]:
    """Return (file, sheet name, cells) for every month sheet in the provided workbooks."""
    return [
        (file, name, cells)
        for file in pq.read_table(f"{given_dir}/workbook_files.parquet").to_pylist()
        if zipfile.is_zipfile(io.BytesIO(file["content"]))
        for name, cells in read_with_reference_reader(file["content"]).items()
        if re.fullmatch(r"[A-Z]{3}-\d{4}", name)
    ]


@pytest.fixture(scope="module")
def delivered_rows(given_sheets) -> list[tuple]:
    rows = []
    for file, name, cells in given_sheets:
        delivered_at = file["delivered_at"]
        if delivered_at == max(
            other_file["delivered_at"]
            for other_file, other_name, _ in given_sheets
            if other_name == name
        ):
            column_by_header = {
                text: column
                for (row, column), text in sorted(cells.items())
                if row == 1
            }
            field_columns = [
                column_by_header.get(header)
                for header in schemas.FIELD_HEADERS.values()
            ]
            for row in {row for row, _ in cells} - {1}:
                texts = [cells.get((row, column), "") for column in field_columns]
                rows.append(
                    (*[text.strip() or None for text in texts], name, delivered_at)
                )
    return rows


@pytest.fixture(scope="module")
def raw_after_ingestion(given_dir, given_sheets, delivered_rows):
    replaced_sheets = {name for _, name, _ in given_sheets}
    existing_rows = pq.read_table(f"{given_dir}/raw_transactions.parquet").to_pylist()
    unchanged_rows = [
        row for row in existing_rows if row["source_sheet"] not in replaced_sheets
    ]
    return make_arrow_table(schemas.RAW, unchanged_rows + delivered_rows)


def test_workbook_cells_match_reference_reader(spark, given_dir, given_sheets):
    expected = [
        (file["file_id"], name, row, column, cells.get((1, column)), text)
        for file, name, cells in given_sheets
        for (row, column), text in cells.items()
        if row > 1 and cells.get((1, column)) not in schemas.PRIVATE_HEADERS.values()
    ]
    assert sorted(loading.read_workbook_cells(spark, given_dir).collect()) == sorted(
        expected
    )

    month_sheets = (
        loading.discover_sheets(spark, given_dir).filter("is_month_sheet").collect()
    )
    expected = [(file["file_id"], name) for file, name, _ in given_sheets]
    assert sorted((row.file_id, row.sheet_name) for row in month_sheets) == sorted(
        expected
    )


def test_ingestion_overwrites_delivered_sheets(spark, given_dir, raw_after_ingestion):
    assert_results_equal(
        loading.ingest_workbooks(spark, given_dir), raw_after_ingestion
    )


def test_streaming_ingestion_loads_latest_delivery_per_sheet(
    spark, given_dir, delivered_rows
):
    expected = make_arrow_table(schemas.RAW, delivered_rows)
    assert_results_equal(streams.stream_ingest_workbooks(spark, given_dir), expected)


def test_full_refresh_reports_on_loaded_tables(spark, given_dir, raw_after_ingestion):
    report_sql = """
        FROM ${raw_quality_gate} UNION ALL FROM ${model_test_suite}
        UNION ALL SELECT table_name, 'rows_written', row_count, 'pass' FROM ${rebuild_models}
    """
    loaded_tables = {
        "raw_transactions": raw_after_ingestion,
        "postal_lookup": run_sql(statement("load_postal_lookup"), given_dir),
    }
    expected = run_sql(expand_sql_references(report_sql), given_dir, **loaded_tables)
    assert_results_equal(refreshes.full_refresh(spark, given_dir), expected)


def test_corrected_workbooks_unblock_the_build(spark, given_dir, raw_after_ingestion):
    summary_sql = expand_sql_references("""
        SELECT (SELECT count(*) FROM raw_transactions),
            count(*) FILTER (status = 'fail'), count(*) FILTER (status = 'warn')
        FROM ${raw_quality_gate}
    """)
    before = sorted_rows(run_sql(summary_sql, given_dir))[0]
    after = sorted_rows(
        run_sql(summary_sql, given_dir, raw_transactions=raw_after_ingestion)
    )[0]
    build_report = run_sql(
        statement("rebuild_models"), given_dir, raw_transactions=raw_after_ingestion
    )
    row_counts = {name: row_count for name, row_count, *_ in sorted_rows(build_report)}
    assert sorted(refreshes.refresh_after_correction(spark, given_dir).collect()) == [
        (1, *before, "fail", None, None, None, None),
        (
            2,
            *after,
            "warn",
            *map(row_counts.get, ["silver", "monthly", "ranking", "segments"]),
        ),
    ]


def test_monthly_updates_stop_at_failed_quality_gates_and_recover_after_correction(
    spark, tmp_path
):
    def get_delivery_time(day_offset: int) -> datetime:
        return samples.LOADED_AT + timedelta(days=day_offset)

    null_key_row = samples.make_cells(samples.make_declaration(sql_cadastro=None))
    deliveries = [
        (1, build_workbook({"FEV-2026": samples.make_sheet(1)})),
        (1, b"made up, and no workbook"),
        (
            2,
            build_workbook(
                {
                    "MAR-2026": samples.make_sheet(2, 3),
                    "ABR-2026": [samples.HEADERS, null_key_row],
                }
            ),
        ),
        (3, build_workbook({"ABR-2026": samples.make_sheet(4, 5, 6)})),
    ]
    data_dir = samples.write_tables(
        tmp_path,
        raw_transactions=[samples.make_declaration()] * 101,
        workbook_files=[
            (n, f"{n}.xlsx", get_delivery_time(day), content)
            for n, (day, content) in enumerate(deliveries)
        ],
    )
    report = refreshes.gated_monthly_updates(spark, data_dir).toArrow().to_pylist()

    def summarize_delivery(day_offset: int) -> tuple:
        rows = [
            row
            for row in report
            if row["delivered_at"] == get_delivery_time(day_offset)
        ]
        row_counts = {
            row["table_name"]: row["observed"]
            for row in rows
            if row["check_name"] == "rows_stored"
        }
        failed_checks = [row["check_name"] for row in rows if row["status"] == "fail"]
        return len(rows), row_counts["raw"], row_counts["silver"], failed_checks

    assert list(report[0]) == ["delivered_at", *schemas.CHECK_REPORT]
    assert summarize_delivery(1) == (2 + 5, 101, 101, ["unreadable"])
    assert summarize_delivery(2) == (2 + 12 + 5, 104, 101, ["sql_cadastro_not_null"])
    assert summarize_delivery(3) == (2 + 12 + 46 + 5, 106, 106, [])
