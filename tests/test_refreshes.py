"""Tests for the monthly pipeline run and for incremental updates against full rebuilds."""

from datetime import timedelta

import pytest

from deedflow import schemas
from deedflow.cli import REPORTS, main
from deedflow.jobs import build, load, restate
from deedflow.plans import gold, reconcile, silver
from deedflow.plans.bronze import Delivery
from deedflow.sources.folders import stored
from deedflow.sources.tables import Table
from deedflow.sources.warehouse import Warehouse
from deedflow.streaming.runs import StreamConfig, read_workbook_stream
from deedflow.streaming.workbooks import ingest_workbook_stream
from tests import samples
from tests.compare import assert_results_equal, sorted_rows
from tests.samples import (
    HEADERS,
    LOADED_AT,
    make_cells,
    make_declaration,
    make_df,
    land_workbook,
    make_sheet,
)

LATER = LOADED_AT + timedelta(days=1)


def make_sale(sheet_name: str, month: str, price: int, **overrides) -> dict:
    return make_declaration(
        source_sheet=sheet_name,
        data_transacao=f"{month}-01",
        valor_transacao=str(price),
        **overrides,
    )


def make_delivery(spark, sheet_names: list[str], rows: list[dict]) -> Delivery:
    sheets = [(0, "a.xlsx", LATER, name, HEADERS) for name in sheet_names]
    return Delivery(
        make_df(spark, schemas.DELIVERED_SHEETS, sheets),
        make_df(spark, schemas.RAW, [row | {"ingested_at": LATER} for row in rows]),
    )


@pytest.fixture
def built(spark, warehouse) -> Warehouse:
    rows = [
        make_sale("JAN-2026", "2026-01", 100, bairro=None),
        make_sale("MAR-2026", "2026-03", 300),
        make_sale("MAR-2026", "2026-03", 50, bairro="Outro"),
        make_sale("ABR-2026", "2026-04", 400),
        make_sale("RET-2026", "1995-01", 10, bairro="Outro"),
    ]
    for table, seed_rows in [
        (warehouse.raw, rows),
        (warehouse.postal, samples.POSTAL),
        (warehouse.uses, samples.USES),
        (warehouse.standards, samples.STANDARDS),
    ]:
        table.replace(make_df(spark, table.layout, seed_rows))
    build.rebuild(warehouse, LOADED_AT)
    return warehouse


@pytest.fixture
def correction(spark) -> Delivery:
    """Return a delivery that backfills February, corrects April and clears the sheet with 1995 data."""
    rows = [
        make_sale("MAI-2026", "2026-02", 200),
        make_sale("ABR-2026", "2026-04", 450),
    ]
    return make_delivery(spark, ["MAI-2026", "ABR-2026", "RET-2026"], rows)


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    rebuilt = Warehouse.empty(warehouse.spark)
    build.rebuild_models(warehouse.bronze(), rebuilt, LOADED_AT)
    for name, df in warehouse.models().items():
        assert_results_equal(df, rebuilt.models()[name])


def test_delivery_restates_historical_months_and_subsequent_changes(built, correction):
    before_df = stored(built.gold["ranking"].read())
    restate.apply_delivery(built, correction, LOADED_AT)

    assert_matches_full_rebuild(built)
    changed_rows = reconcile.ranking_changes(
        before_df, built.gold["ranking"].read()
    ).collect()
    assert sorted((*row[:3], row.new_change_pct) for row in changed_rows) == [
        ("OUTRO", "1995-01", "removed", None),
        ("OUTRO", "2026-03", "rebased", None),
        ("VILA ALFA", "2026-02", "added", 100),
        ("VILA ALFA", "2026-03", "rebased", 50),
        ("VILA ALFA", "2026-04", "restated", 50),
    ]


def stale_sheets(warehouse: Warehouse) -> set[str]:
    sheets = reconcile.compare_silver(
        warehouse.bronze(), warehouse.silver.read()
    ).collect()
    return {row.source_sheet[:3] for row in sheets if row.status == "stale"}


def test_next_update_applies_changes_from_blocked_update(spark, built, correction):
    before_df = stored(built.gold["monthly"].read())
    load.replace_sheets(built.raw, correction)
    assert restate.validate_and_update_models(built, LOADED_AT).blocked
    assert_results_equal(built.gold["monthly"].read(), before_df)
    assert stale_sheets(built) == {"ABR", "MAI", "RET"}

    unrelated_delivery = make_delivery(
        spark, ["JUN-2026"], [make_sale("JUN-2026", "2026-06", 600)] * 100
    )
    load.replace_sheets(built.raw, unrelated_delivery)
    result = restate.validate_and_update_models(built, LOADED_AT)
    assert (result.blocked, result.report.count()) == (False, 12 + 46)
    assert_matches_full_rebuild(built)
    assert stale_sheets(built) == set()


def test_update_detects_sheets_replaced_by_batch_and_streaming_ingest(
    spark, built, tmp_path
):
    land_workbook(tmp_path / "ingested", 2, "empties 1995", {"RET-2026": make_sheet()})
    load.ingest_workbooks(str(tmp_path / "ingested"), built.raw)
    land_workbook(
        tmp_path / "watched", 3, "moves April to January", {"ABR-2026": make_sheet(7)}
    )
    files_df = read_workbook_stream(spark, str(tmp_path / "watched"))
    ingest_workbook_stream(
        files_df, built.raw, StreamConfig(str(tmp_path / "state"))
    ).awaitTermination()

    restate.apply_delivery(built, make_delivery(spark, ["RET-2026"], []), LOADED_AT)

    assert_matches_full_rebuild(built)
    assert sorted_rows(built.gold["monthly"].read().select(gold.MONTH)) == [
        ("2026-01",),
        ("2026-03",),
    ]


@pytest.mark.parametrize("command", ["load-postal", "load-codes", "blocked refresh"])
def test_update_does_not_mix_lookup_table_versions(
    spark, built, correction, tmp_path, command
):
    postal_path = tmp_path / "postal.csv"
    uses_path = tmp_path / "uses.csv"
    postal_path.write_text("header\n01000001,Rua A,,Vila Nova,1,1\n")
    uses_path.write_text(",".join(schemas.USE_CODES) + "\n07,TERRENO,SOLO\n")
    if command == "load-postal":
        load.load_postal_directory(str(postal_path), built.postal)
    elif command == "load-codes":
        load.load_code_list(str(uses_path), built.uses)
    else:
        land_workbook(
            tmp_path / "landing", 2, "too few rows", {"MAR-2026": make_sheet(1)}
        )
        inputs = build.InputPaths(
            str(tmp_path / "landing"), str(postal_path), str(uses_path), str(uses_path)
        )
        assert build.full_refresh(spark, inputs, built.root, LOADED_AT).blocked
    assert stale_sheets(built) == {"JAN", "MAR", "ABR", "RET"}

    restate.apply_delivery(built, correction, LOADED_AT)
    assert_matches_full_rebuild(built)


@pytest.mark.parametrize(
    "edition", ["01000001,Rua A,,Jd Novo,1,1", "09999999,Rua B,,Longe,1,1"]
)
def test_postal_update_does_not_reparse_raw_rows(built, tmp_path, monkeypatch, edition):
    (tmp_path / "postal.csv").write_text(f"header\n{edition}\n")
    load.load_postal_directory(str(tmp_path / "postal.csv"), built.postal)
    with monkeypatch.context() as patch:
        patch.setattr(
            silver, "valid_sales", lambda raw: pytest.fail("Raw rows were typed again")
        )
        restate.update_models(built, LOADED_AT)
    assert_matches_full_rebuild(built)


def test_recomputes_only_groups_with_changed_sales(spark, built, monkeypatch):
    recomputed_counts = {}
    original_restate_table = restate.restate_table

    def spy_restate_table(table, model, stale, counts, built_at):
        recomputed_counts[len(model.keys)] = counts.filter("measure = 0").count()
        original_restate_table(table, model, stale, counts, built_at)

    monkeypatch.setattr(restate, "restate_table", spy_restate_table)
    rows = [
        make_sale("MAR-2026", "2026-03", 300),
        make_sale("MAR-2026", "2026-03", 55, bairro="Outro"),
    ]
    restate.apply_delivery(built, make_delivery(spark, ["MAR-2026"], rows), LATER)

    assert recomputed_counts == {1: 2, 2: 1, 3: 1}
    assert built.silver.read().filter(f"created_at > '{LOADED_AT}'").count() == 2
    files_before = built.gold["monthly"].read().inputFiles()
    restate.update_models(built, LATER)
    assert built.gold["monthly"].read().inputFiles() == files_before


def test_failed_rebuild_leaves_silver_readable(built):
    failing_df = built.raw.read().filter(
        "assert_true(valor_transacao != '400', 'lost') IS NULL"
    )
    with pytest.raises(Exception, match="lost"):
        build.rebuild_models(built.bronze()._replace(raw=failing_df), built, LATER)
    assert built.silver.read().count() == 5
    assert (
        built.silver.replace(stored(built.silver.read_partitions(["MAR-2026"]))).count()
        == 2
    )


def test_tables_are_rebuilt_after_interrupted_write(spark, built, correction):
    for table in (built.silver, built.gold["monthly"]):
        with pytest.raises(Exception, match="lost"):
            failing_df = spark.range(1).filter("assert_true(id < 0, 'lost') IS NULL")
            failing_df.write.mode("overwrite").parquet(table.path)
    restate.apply_delivery(built, correction, LOADED_AT)
    assert_matches_full_rebuild(built)


def test_merge_is_idempotent_and_preserves_unmatched_rows(spark, built):
    updated_sale = make_sale("MAR-2026", "2026-03", 300, numero="new")
    raw_df = make_delivery(
        spark, [], [updated_sale, updated_sale, make_sale("MAI-2026", "2026-03", 300)]
    ).rows
    updates_df = silver.silver_transactions(built.bronze()._replace(raw=raw_df), LATER)
    for _ in range(2):
        merged_df = restate.merge_sales(built.silver, updates_df).filter(
            "month_year = '2026-03'"
        )
        assert sorted(
            merged_df.select("source_sheet", "valor_transacao", "numero").collect()
        ) == [
            ("MAI-2026", 300, None),
            ("MAR-2026", 50, None),
            ("MAR-2026", 300, "new"),
            ("MAR-2026", 300, "new"),
        ]
    assert built.silver.read().count() == 7


def test_merge_interrupted_during_partition_overwrite_loses_no_rows(
    spark, built, monkeypatch
):
    raw_df = make_delivery(spark, [], [make_sale("MAR-2026", "2026-03", 7)]).rows
    updates_df = silver.silver_transactions(built.bronze()._replace(raw=raw_df), LATER)

    def truncate_partition_then_fail(table: Table, merged_df) -> None:
        table.empty_partition("MAR-2026")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", truncate_partition_then_fail)
        restate.merge_sales(built.silver, updates_df)
    merged_df = restate.merge_sales(built.silver, updates_df).filter(
        "source_sheet = 'MAR-2026'"
    )
    assert sorted(row.valor_transacao for row in merged_df.collect()) == [7, 50, 300]


def test_failed_quality_gate_leaves_models_unchanged(built):
    assert build.validate_and_rebuild(built, LATER).blocked
    assert {
        row[0] for row in sorted_rows(built.silver.read().select("created_at"))
    } == {LOADED_AT}


def test_cli_runs_monthly_pipeline_end_to_end(spark, warehouse, tmp_path, capsys):
    lookup_files = {
        "postal": "header\n01000001,Rua A,,Vila Alfa,1,1\n",
        "uses": ",".join(schemas.USE_CODES) + "\n07,LOTE,SOLO\n",
        "standards": ",".join(schemas.STANDARD_CODES) + "\n600,CASA,CASA\n",
    }
    for name, content in lookup_files.items():
        (tmp_path / f"{name}.csv").write_text(content)
    postal_arg, *code_args = [
        f"--{name}={tmp_path / name}.csv" for name in lookup_files
    ]
    landing_dir = tmp_path / "landing"
    workbooks_arg = f"--workbooks={landing_dir}"

    def run_cli(*args: str) -> int:
        return main(["--warehouse", warehouse.root, "--as-of", "2026-11-15", *args])

    land_workbook(landing_dir, 1, "too few rows", {"JAN-2026": make_sheet(1)})
    assert run_cli("refresh", workbooks_arg, postal_arg, *code_args) == 1
    assert (warehouse.run_report.read().count(), warehouse.silver.exists()) == (
        12,
        False,
    )
    assert run_cli("gate") == 1

    invalid_year_row = make_cells(make_declaration(acc_iptu="3000"))
    land_workbook(
        landing_dir,
        2,
        "fails a model test",
        {"JAN-2026": [*make_sheet(*range(1, 102)), invalid_year_row]},
    )
    assert run_cli("refresh", workbooks_arg, postal_arg, *code_args) == 1
    assert (warehouse.run_report.read().count(), warehouse.silver.read().count()) == (
        62,
        102,
    )

    february_rows = [
        make_cells(make_declaration(data_transacao="2026-02-01", valor_transacao="102"))
    ] * 3
    land_workbook(
        landing_dir,
        3,
        "sound",
        {"JAN-2026": make_sheet(*range(1, 102)), "FEV-2026": [HEADERS, *february_rows]},
    )
    assert [
        run_cli("inspect", workbooks_arg),
        run_cli("update", workbooks_arg),
        run_cli("gate"),
        run_cli("test"),
    ] == [0] * 4
    steps = [
        ("ingest", workbooks_arg),
        ("watch", workbooks_arg),
        ("load-postal", postal_arg),
        ("load-codes", *code_args),
    ]
    assert [run_cli(*step) for step in [*steps, ("build",), ("status",)]] == [0] * 6

    capsys.readouterr()
    assert [run_cli("report", name) for name in REPORTS] == [0] * len(REPORTS)
    stdout = capsys.readouterr().out
    assert (
        "03/11/2026 00:00" in stdout
        and "Fevereiro/2026" in stdout
        and "+100.00%" in stdout
    )

    query = "SELECT count(*) AS sales FROM silver WHERE month_year = :month"
    assert (
        run_cli("sql", query, "--bind", "month=2026-02", f"--csv={tmp_path / 'out'}")
        == 0
    )
    assert spark.read.csv(str(tmp_path / "out"), header=True).collect() == [("3",)]

    capsys.readouterr()
    assert [
        run_cli("update"),
        run_cli("findings", "--check", "transaction_id_unique"),
    ] == [0, 0]
    assert "|silver    |transaction_id_unique|warn  |" in capsys.readouterr().out

    land_workbook(landing_dir, 4, "more", {"MAR-2026": make_sheet(1)})
    land_workbook(landing_dir, 4, "only notes", {"Notes": []})
    assert (run_cli("update", workbooks_arg), warehouse.raw.read().count()) == (1, 104)
    assert (
        run_cli("refresh", workbooks_arg, postal_arg, *code_args),
        warehouse.silver.read().count(),
    ) == (1, 105)
    assert warehouse.run_report.read().filter("status = 'fail'").isEmpty()
    assert warehouse.rejected_files.read().select("file_status").collect() == [
        ("no_month_sheet",)
    ]

    assert run_cli("report", "ranking", "--start", "2026-1") == 2
    assert run_cli("ingest", f"--workbooks={tmp_path / 'absent'}") == 2
