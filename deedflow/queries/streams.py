"""Queries that run each streaming job until all of its source data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import gold, silver
from deedflow.sources.warehouse import Warehouse
from deedflow.streaming import sales, workbooks
from deedflow.streaming.runs import (
    StreamConfig,
    read_table_stream,
    read_workbook_stream,
)


def stream_ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incoming workbooks into a raw table and return it."""
    source, target, config = _create_stream_run(spark, data_dir)
    workbook_stream = read_workbook_stream(spark, source.workbook_files.path)
    workbooks.ingest_workbook_stream(
        workbook_stream, target.raw, config
    ).awaitTermination()
    return target.raw.read()


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and enrich the raw stream into a silver table and return it."""
    source, target, config = _create_stream_run(spark, data_dir)
    bronze = source.bronze()._replace(raw=read_table_stream(source.raw))
    sales.append_silver(bronze, target.silver, config).awaitTermination()
    return target.silver.read().drop("created_at")


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact monthly summary from the raw stream, including all late data."""
    return _run_gold_stream(spark, data_dir, "monthly").drop("monthly_summary_id")


def stream_neighborhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact neighborhood ranking from the raw stream, including all late data."""
    return _run_gold_stream(spark, data_dir, "ranking").drop("neighborhood_month_id")


def stream_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact prices per m² by neighborhood and use, including all late data."""
    return _run_gold_stream(spark, data_dir, "segments").drop("price_m2_id")


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, emitting each transaction key on its first occurrence."""
    source, target, config = _create_stream_run(spark, data_dir)
    sales.append_new_keys(
        read_table_stream(source.raw), target.sale_keys, config
    ).awaitTermination()
    return target.sale_keys.read()


def stream_sheet_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each sheet's row count, missing values and last ingestion time as raw rows arrive."""
    source, target, config = _create_stream_run(spark, data_dir)
    sales.monitor_sheet_health(
        read_table_stream(source.raw), target.sheet_health, config
    ).awaitTermination()
    return target.sheet_health.read()


def _run_gold_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    source, target, config = _create_stream_run(spark, data_dir)
    model = gold.MODELS[name]
    table = target.gold[name]
    sales_stream = silver.build_enriched_sales(
        read_table_stream(source.raw), source, model.keys
    )
    sales.maintain_gold(sales_stream, model, table, config).awaitTermination()
    return table.read().drop("created_at")


def _create_stream_run(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, Warehouse, StreamConfig]:
    target = Warehouse.empty(spark)
    return (
        Warehouse(spark, data_dir),
        target,
        StreamConfig(f"{target.root}/stream_state"),
    )
