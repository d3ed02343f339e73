"""Tests for loading worksheets, the postal directory and code lists into their tables."""

import io
import logging
import zipfile
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, size, when

from deedflow import schemas
from deedflow.jobs import load
from deedflow.plans import audits, bronze
from deedflow.sources import folders
from deedflow.sources.tables import Table
from deedflow.sources.workbooks import read_workbook_files, scan_workbooks
from tests.samples import (
    HEADERS,
    PRIVATE_SENTINEL,
    make_cells,
    make_declaration,
    make_df,
    land_workbook,
    make_sheet,
)
from tests.xlsx_writer import build_workbook


def prices_by_sheet(raw_table: Table) -> dict[str, list]:
    prices = defaultdict(list)
    for row in raw_table.read().orderBy("valor_transacao").collect():
        prices[row.source_sheet].append(row.valor_transacao)
    return prices


def parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_ingest_adds_overwrites_and_truncates_sheet_partitions(
    warehouse, tmp_path, caplog
):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    land_workbook(
        first_dir,
        1,
        "a",
        {
            "JAN-2026": make_sheet(1, 2),
            "FEV-2026": make_sheet(3),
            "MAR-2026": make_sheet(4),
        },
    )
    land_workbook(
        second_dir,
        2,
        "superseded",
        {"JAN-2026": make_sheet(5), "FEV-2026": make_sheet(5)},
    )
    land_workbook(
        second_dir,
        3,
        "a",
        {
            "JAN-2026": make_sheet(6, 6),
            "FEV-2026": make_sheet(),
            "LEGENDA": make_sheet(0),
        },
    )
    land_workbook(
        second_dir,
        3,
        "b",
        {"JAN-2026": make_sheet(7), "ABR-2026": [row[1:] for row in make_sheet(8)]},
    )
    land_workbook(second_dir, 3, "notes", {"Notes": [], "More notes": []})
    (second_dir / "cut.xlsx").write_bytes(b"PK made-up damage")

    load.ingest_workbooks(str(first_dir), warehouse.raw)
    mtimes_before = parquet_mtimes(f"{warehouse.raw.path}/source_sheet=MAR-2026")
    with caplog.at_level(logging.INFO, "deedflow"):
        result = load.ingest_workbooks(str(second_dir), warehouse.raw)

    expected = {"JAN-2026": ["6", "6", "7"], "MAR-2026": ["4"], "ABR-2026": ["8"]}
    assert prices_by_sheet(warehouse.raw) == expected
    assert mtimes_before and mtimes_before == parquet_mtimes(
        f"{warehouse.raw.path}/source_sheet=MAR-2026"
    )
    assert result == ([("ABR-2026", 0, 1), ("FEV-2026", 1, 0), ("JAN-2026", 2, 3)], 2)
    log_levels = [
        record.levelname for record in caplog.records if record.name == load.__name__
    ]
    assert (log_levels.count("ERROR"), log_levels.count("WARNING")) == (2, 1)
    assert "Total: 3 rows deleted, 4 inserted" in caplog.text

    load.ingest_workbooks(str(second_dir), warehouse.raw)
    assert prices_by_sheet(warehouse.raw) == expected


def test_columns_map_by_exact_header_using_rightmost_duplicate(warehouse, tmp_path):
    headers = ["CEP", "Bairro", " Número", "Matrícula do Imóvel", "Bairro"]
    rows = [
        [" 1 ", "left", "9", None, "right"],
        [""],
        [" "],
        [None, None, None, PRIVATE_SENTINEL],
    ]
    land_workbook(tmp_path, 1, "a", {"JAN-2026": [headers, *rows]})
    load.ingest_workbooks(str(tmp_path), warehouse.raw)
    actual = (
        warehouse.raw.read().select("cep", "bairro", "numero").orderBy("cep").collect()
    )
    assert actual == [(None, None, None), (None, None, None), ("1", "right", None)]


def test_private_values_are_not_staged_or_stored(spark, warehouse, tmp_path):
    # A value cannot be identified as private if its header is mistyped or the header row is missing.
    rows = [
        [*HEADERS, "Matrícula do Imóvel "],
        [*make_cells(make_declaration()), PRIVATE_SENTINEL],
    ]
    land_workbook(tmp_path, 1, "a", {"JAN-2026": rows, "FEV-2026": rows[1:]})
    with load.decoded_workbooks(read_workbook_files(spark, str(tmp_path))) as (
        delivery,
        _,
    ):
        load.replace_sheets(warehouse.raw, delivery)
        staged_files = delivery.rows.inputFiles()
        written_tables = [
            pq.read_table(file)
            for file in staged_files + warehouse.raw.read().inputFiles()
        ]
    assert staged_files and not any(
        folders.exists(spark, file) for file in staged_files
    )
    assert PRIVATE_SENTINEL not in repr([table.to_pylist() for table in written_tables])


def test_header_drift_does_not_leak_values_from_headerless_sheet(spark, tmp_path):
    land_workbook(
        tmp_path, 1, "a", {"JAN-2026": make_sheet(1), "FEV-2026": make_sheet(1)[1:]}
    )
    files_df = read_workbook_files(spark, str(tmp_path))
    drift_df = audits.workbook_header_drift(scan_workbooks(files_df, with_rows=False))
    actual = drift_df.orderBy("tab_no").collect()
    assert [(row.status, *row.added) for row in actual] == [
        ("pass",),
        ("fail", "(no header row)"),
    ]
    written_rows = [pq.read_table(file).to_pylist() for file in drift_df.inputFiles()]
    assert written_rows and PRIVATE_SENTINEL not in repr([actual, written_rows])


def test_corrupt_workbook_streams_partial_rows_but_loads_none(
    spark, warehouse, tmp_path
):
    land_workbook(tmp_path, 1, "sound", {"JAN-2026": make_sheet(1)})
    valid_zip = zipfile.ZipFile(
        io.BytesIO(build_workbook({"JAN-2026": make_sheet(*range(1500))}))
    )
    with zipfile.ZipFile(
        tmp_path / "20261101T000000" / "damaged.xlsx", "w"
    ) as corrupt_zip:
        for name in valid_zip.namelist():
            # Corrupt the workbook by truncating the worksheet XML near its end.
            content = valid_zip.read(name)
            corrupt_zip.writestr(
                name, content[:-30] if b"sheetData" in content else content
            )

    files_df = read_workbook_files(spark, str(tmp_path))
    batch_sizes_df = (
        scan_workbooks(files_df).filter("rows IS NOT NULL").select(size("rows"))
    )
    assert sorted(batch_sizes_df.collect()) == [(1,), (1000,)]
    status_df = scan_workbooks(files_df, with_rows=False).select("file_status", "rows")
    assert sorted(status_df.collect()) == [("ok", None), ("unreadable", None)]
    assert (
        bronze.list_cells(scan_workbooks(files_df)).select("row_no").distinct().count()
        == 1
    )
    assert load.ingest_workbooks(str(tmp_path), warehouse.raw).rejected_files == 1
    assert prices_by_sheet(warehouse.raw) == {"JAN-2026": ["1"]}


def test_failed_write_leaves_all_partitions_unchanged(spark, warehouse):
    df = make_df(
        spark, schemas.RAW, [make_declaration(source_sheet=name) for name in ("A", "B")]
    )
    warehouse.raw.replace(df)
    failing_expr = when(col("source_sheet") == "B", raise_error("lost")).otherwise("1")
    corrected_df = df.repartition(2).withColumn("valor_transacao", failing_expr)
    with pytest.raises(Exception, match="lost"):
        warehouse.raw.replace_partitions(corrected_df)
    assert prices_by_sheet(warehouse.raw) == {"A": ["300000"], "B": ["300000"]}


def test_ingest_interrupted_between_sheets_completes_on_retry(
    warehouse, tmp_path, monkeypatch
):
    land_workbook(
        tmp_path, 1, "a", {"JAN-2026": make_sheet(1), "FEV-2026": make_sheet(2)}
    )
    load.ingest_workbooks(str(tmp_path), warehouse.raw)
    land_workbook(
        tmp_path, 2, "a", {"JAN-2026": make_sheet(3), "FEV-2026": make_sheet()}
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "empty_partition", lambda *_: 1 / 0)
        load.ingest_workbooks(str(tmp_path), warehouse.raw)
    assert prices_by_sheet(warehouse.raw) == {"JAN-2026": ["3"], "FEV-2026": ["2"]}

    load.ingest_workbooks(str(tmp_path), warehouse.raw)
    assert prices_by_sheet(warehouse.raw) == {"JAN-2026": ["3"]}


def test_append_ignores_uncommitted_files_from_aborted_write(spark, warehouse):
    df = make_df(spark, schemas.RAW, [make_declaration()])
    uncommitted_path = f"{warehouse.raw.path}/_temporary/0/task_1_0001_m_000000"
    df.write.partitionBy("source_sheet").parquet(uncommitted_path)
    warehouse.raw.append(df)
    assert warehouse.raw.read().count() == 1


def test_table_does_not_overwrite_externally_written_files(spark, warehouse, tmp_path):
    df = make_df(spark, schemas.RAW, [make_declaration()])
    df.write.parquet(warehouse.raw.path)
    with pytest.raises(ValueError, match="only read"):
        warehouse.raw.replace_partitions(df)

    (tmp_path / "notes.txt").write_text("keep")
    for location in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="only read"):
            Table(spark, str(location), schemas.RAW).replace(df)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_postal_load_replaces_previous_version(warehouse, tmp_path, caplog):
    path = tmp_path / "postal.csv"
    with pytest.raises(FileNotFoundError):
        load.load_postal_directory(str(path), warehouse.postal)
    path.write_text("cep,a,b,c,d_e\n09999999,old\n")
    load.load_postal_directory(str(path), warehouse.postal)

    lines = [
        "cep,a,b,c,d_e",
        ' 01 ,"x, ""y""",NA, NA, ,07,more',
        "01,\tz\\",
        "",
        "NULL,a",
        " ,b",
    ]
    path.write_text("\r\n".join(lines))
    with caplog.at_level(logging.INFO, "deedflow"):
        postal_df = load.load_postal_directory(str(path), warehouse.postal)
    assert sorted(postal_df.collect()) == [
        ("01", "\tz\\", None, None, None, None),
        ("01", 'x, "y"', None, "NA", "", "07"),
    ]
    assert "read 4 rows with 3 codes, loaded 2 rows with 1 codes" in caplog.text


def test_code_list_load_preserves_strings_and_validates_header(warehouse, tmp_path):
    path = tmp_path / "uses.csv"
    path.write_text(
        ",".join(schemas.USE_CODES) + '\n07," Loja, ""á""\nb ",""\n7,NA,x\n', "utf-8"
    )
    expected = [("07", ' Loja, "á"\nb ', None), ("7", "NA", "x")]
    for _ in range(2):
        assert (
            sorted(load.load_code_list(str(path), warehouse.uses).collect()) == expected
        )

    path.write_text(",".join(schemas.STANDARD_CODES) + "\n1,a,b\n")
    with pytest.raises(Exception, match="(?i)header"):
        load.load_code_list(str(path), warehouse.uses)
    assert sorted(warehouse.uses.read().collect()) == expected
