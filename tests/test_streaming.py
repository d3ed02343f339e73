"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import itertools
import os
import shutil
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from deedflow import schemas
from deedflow.operators.distributions import merge_counts
from deedflow.plans import audits, gold, silver
from deedflow.sources.warehouse import Warehouse
from deedflow.streaming import sales
from deedflow.streaming.runs import (
    StreamConfig,
    read_table_stream,
    read_workbook_stream,
)
from deedflow.streaming.workbooks import ingest_workbook_stream
from tests.compare import assert_results_equal
from tests.samples import (
    LOADED_AT,
    make_arrow_table,
    edge_case_declarations,
    make_declaration,
    land_workbook,
    make_sheet,
)


def copy_state_before_last_commit(config: StreamConfig) -> StreamConfig:
    """Copy a job's state, simulating a crash between writing the last batch and committing it."""
    last_batch_id = max(
        int(path.name)
        for path in Path(config.state, "checkpoint", "commits").glob("[0-9]*")
    )

    def ignore_last_commit(directory: str, names: list[str]) -> list[str]:
        return (
            [f"{last_batch_id}", f".{last_batch_id}.crc"]
            if Path(directory).name == "commits"
            else []
        )

    return StreamConfig(
        shutil.copytree(
            config.state, f"{config.state}-again", ignore=ignore_last_commit
        )
    )


@pytest.fixture
def source(spark, awkward_dir, warehouse) -> Warehouse:
    """Return a warehouse with edge-case lookup tables and an empty raw table for incoming files."""
    source = Warehouse(spark, awkward_dir)
    source.raw = warehouse.raw
    Path(source.raw.path).mkdir(parents=True)
    return source


@pytest.fixture
def feed(source, tmp_path) -> Callable:
    """Return a runner that streams two files, replays the second and adds a third with late sales."""
    rows = edge_case_declarations(200, seed=2)
    late_rows = [
        make_declaration(data_transacao="2026-06-01"),
        make_declaration(data_transacao="1994-11-01"),
    ]
    file_counter = itertools.count()

    def write_batch(batch: list[dict]) -> None:
        # Give each file a much older modification time than the previous one.
        file_index = next(file_counter)
        path = f"{source.raw.path}/{file_index}.parquet"
        pq.write_table(make_arrow_table(schemas.RAW, batch), path)
        os.utime(path, (0, LOADED_AT.replace(year=2026 - file_index).timestamp()))

    def run_batches(start_query: Callable[..., StreamingQuery]) -> None:
        config = StreamConfig(str(tmp_path / "state"))
        write_batch([make_declaration(valor_transacao="no sale")])
        start_query(read_table_stream(source.raw), config).awaitTermination()
        write_batch(rows)
        start_query(read_table_stream(source.raw), config).awaitTermination()
        write_batch(rows[:10] + late_rows)
        start_query(
            read_table_stream(source.raw), copy_state_before_last_commit(config)
        ).awaitTermination()

    return run_batches


def test_silver_stream_writes_each_sale_exactly_once(source, warehouse, feed):
    inputs = source.bronze()
    feed(
        lambda raw_df, config: sales.append_silver(
            inputs._replace(raw=raw_df), warehouse.silver, config
        )
    )
    expected_df = silver.silver_transactions(source.bronze(), LOADED_AT)
    assert_results_equal(
        warehouse.silver.read().drop("created_at"), expected_df.drop("created_at")
    )


@pytest.mark.parametrize("name", gold.MODELS)
def test_gold_stream_matches_batch_build(source, warehouse, feed, name):
    model = gold.MODELS[name]
    table = warehouse.gold[name]

    def build_silver(raw_df):
        return silver.silver_transactions(
            source.bronze()._replace(raw=raw_df), LOADED_AT
        )

    feed(
        lambda raw_df, config: sales.maintain_gold(
            build_silver(raw_df), model, table, config
        )
    )
    expected_df = model.build(build_silver(source.raw.read()), LOADED_AT)
    assert_results_equal(
        table.read().drop("created_at"), expected_df.drop("created_at")
    )


def test_ledger_compacts_batches_and_is_idempotent_on_replay(spark, tmp_path):
    def make_counts(batch_id: int):
        return spark.range(1).selectExpr(
            "'price' AS value", f"{2**batch_id}L AS frequency"
        )

    ledger = StreamConfig(str(tmp_path)).ledger("counts", make_counts(0), merge_counts)
    for batch_id in sorted([*range(13), 0, 3, 7, 8]):
        recorded_rows = ledger.record(make_counts(batch_id), batch_id).collect()
        assert sum(row.frequency for row in recorded_rows) == 2 ** (batch_id + 1) - 1
    assert sorted(row.batches for row in ledger.table.read().collect()) == [8, 12, 13]


def test_sale_keys_are_deduplicated_across_batches(source, warehouse, feed):
    feed(
        lambda raw_df, config: sales.append_new_keys(
            raw_df, warehouse.sale_keys, config
        )
    )
    expected_df = (
        silver.valid_sales(source.raw.read()).select(*schemas.SALE_KEYS).distinct()
    )
    assert_results_equal(warehouse.sale_keys.read(), expected_df)


def test_sheet_health_counts_each_row_exactly_once(source, warehouse, feed):
    feed(
        lambda raw_df, config: sales.monitor_sheet_health(
            raw_df, warehouse.sheet_health, config
        )
    )
    assert_results_equal(
        warehouse.sheet_health.read(), audits.sheet_health(source.raw.read())
    )


def test_table_partitioned_by_sheet_can_be_streamed(
    spark, given_dir, warehouse, tmp_path
):
    raw_df = warehouse.raw.replace(Warehouse(spark, given_dir).raw.read())
    stream_df = read_table_stream(warehouse.raw, files_per_batch=10)
    sales.monitor_sheet_health(
        stream_df, warehouse.sheet_health, StreamConfig(str(tmp_path))
    ).awaitTermination()
    assert_results_equal(warehouse.sheet_health.read(), audits.sheet_health(raw_df))


def test_workbook_stream_handles_out_of_order_deliveries(spark, warehouse, tmp_path):
    landing_dir, config = tmp_path / "landing", StreamConfig(str(tmp_path / "state"))

    def run_ingestion(config: StreamConfig) -> list[str]:
        files_df = read_workbook_stream(spark, str(landing_dir))
        ingest_workbook_stream(files_df, warehouse.raw, config).awaitTermination()
        rows = warehouse.raw.read().collect()
        return sorted(f"{row.source_sheet[:3]} {row.valor_transacao}" for row in rows)

    land_workbook(landing_dir, 9, "no month sheet", {"Notes": []})
    assert run_ingestion(config) == []

    land_workbook(
        landing_dir,
        5,
        "first",
        {
            "JAN-2026": make_sheet(1),
            "FEV-2026": make_sheet(2),
            "MAR-2026": make_sheet(3),
        },
    )
    assert run_ingestion(config) == ["FEV 2", "JAN 1", "MAR 3"]

    land_workbook(landing_dir, 5, "same delivery", {"JAN-2026": make_sheet(1, 4)})
    land_workbook(
        landing_dir, 7, "newer", {"FEV-2026": make_sheet(5), "MAR-2026": make_sheet()}
    )
    land_workbook(landing_dir, 2, "older", {"JAN-2026": make_sheet(6)})
    expected = ["FEV 5", "JAN 1", "JAN 1", "JAN 4"]
    assert run_ingestion(config) == expected

    config = copy_state_before_last_commit(config)
    assert run_ingestion(config) == expected

    land_workbook(
        landing_dir,
        6,
        "between",
        {
            "FEV-2026": make_sheet(7),
            "MAR-2026": make_sheet(8),
            "ABR-2026": make_sheet(9),
        },
    )
    assert run_ingestion(config) == ["ABR 9", *expected]


def test_single_file_batches_ingest_all_files_and_keep_only_metadata_in_state(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    state_dir = tmp_path / "state"
    for price in (1, 2, 3):
        land_workbook(landing_dir, 5, f"part {price}", {"JAN-2026": make_sheet(price)})
        mtime = LOADED_AT.replace(year=2000 + price).timestamp()
        os.utime(next(landing_dir.glob(f"*/part {price}.xlsx")), (0, mtime))
    files_df = read_workbook_stream(spark, str(landing_dir), files_per_batch=1)
    query = ingest_workbook_stream(
        files_df, warehouse.raw, StreamConfig(str(state_dir))
    )
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 2
    assert sorted(row.valor_transacao for row in warehouse.raw.read().collect()) == [
        "1",
        "2",
        "3",
    ]
    state_columns = {
        name
        for file in state_dir.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert state_columns == {"source_sheet", "ingested_at", "file"}
