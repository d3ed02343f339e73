"""Tests for table write efficiency: dictionary encoding and per-task sort size."""

from pathlib import Path

import pyarrow.parquet as pq

from deedflow import schemas
from deedflow.sources import tables
from deedflow.sources.folders import stored
from tests.samples import make_declaration, make_df


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, warehouse):
    warehouse.raw.replace(
        make_df(spark, schemas.RAW, [make_declaration()] * 200).coalesce(1)
    )
    (file,) = Path(warehouse.raw.path).rglob("part-*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    encoded_columns = {
        column.path_in_schema for column in columns if column.has_dictionary_page
    }
    assert {"bairro", "natureza_transacao"} <= encoded_columns
    assert not {"sql_cadastro", "cep", "valor_transacao"} & encoded_columns


def test_rows_sorted_per_task_do_not_grow_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SORTED_SPLIT_BYTES", 100_000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    for num_files in (2, 8):
        df = stored(
            session.range(0, num_files * 1000, 1, num_files).selectExpr(
                "id", "'A' AS sheet"
            )
        )
        table_dir = tmp_path / str(num_files)
        schema = {"id": "bigint", "sheet": "string"}
        tables.Table(session, str(table_dir), schema, "sheet", ("id",)).replace(df)
        row_counts = [
            pq.read_metadata(file).num_rows
            for file in table_dir.rglob("part-*.parquet")
        ]
        assert row_counts == [1000] * num_files
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
