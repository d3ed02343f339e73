"""Tests for how workbook decoding is distributed across Spark tasks."""

from pyspark.sql.functions import isnotnull, spark_partition_id

from deedflow import schemas
from deedflow.sources.workbooks import scan_workbooks
from tests.samples import LOADED_AT, make_df, make_sheet
from tests.xlsx_writer import build_workbook


def test_workbooks_in_single_row_group_are_decoded_in_parallel(
    spark, warehouse, capsys
):
    files = [
        (n, f"{n}.xlsx", LOADED_AT, build_workbook({"JAN-2026": make_sheet(1)}))
        for n in range(40)
    ]
    single_partition_df = make_df(spark, schemas.WORKBOOK_FILES, files).coalesce(1)
    blocks_df = scan_workbooks(
        warehouse.workbook_files.replace(single_partition_df)
    ).filter(isnotnull("rows"))

    decoded_rows = blocks_df.select(
        "file_id", spark_partition_id().alias("task")
    ).collect()

    assert sorted(row.file_id for row in decoded_rows) == list(range(40))
    assert len({row.task for row in decoded_rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )
    blocks_df.explain()
    assert "Exchange" not in capsys.readouterr().out
