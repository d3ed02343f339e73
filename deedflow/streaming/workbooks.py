"""Streaming ingestion of workbooks into the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from deedflow.jobs import load
from deedflow.operators.joins import keep_matching
from deedflow.plans import bronze
from deedflow.sources.tables import Table
from deedflow.streaming.runs import StreamConfig


def ingest_workbook_stream(
    files_df: DataFrame,
    raw_table: Table,
    config: StreamConfig,
    rejected_table: Table | None = None,
) -> StreamingQuery:
    """Sync each sheet in the raw table with its latest delivery, regardless of arrival order.

    A newer delivery overwrites its sheet, additional files from the current delivery are appended,
    and older deliveries are ignored. The state holds each sheet's latest delivery timestamp, not
    decoded rows. Unloadable files are appended to ``rejected_table``; a replay appends them again.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with load.decoded_workbooks(batch_df) as (delivery, rejected_df):
            if any(load.report_rejected_files(rejected_df).values()) and rejected_table:
                rejected_table.append(rejected_df)
            latest_df = load.materialize_latest_deliveries(delivery.sheets)
            ledger = config.ledger("deliveries", latest_df, _latest_ingested_at)
            loaded_df = _latest_ingested_at(ledger.before(batch_id)).withColumnRenamed(
                "ingested_at", "loaded_at"
            )
            joined_df = latest_df.join(loaded_df, "source_sheet", "left")
            incoming_ts = col("ingested_at")
            loaded_ts = col("loaded_at")
            if sheets_to_replace := load.get_sheet_names(
                joined_df.filter(loaded_ts.isNull() | (incoming_ts > loaded_ts))
            ):
                load.replace_sheets(raw_table, delivery.only(sheets_to_replace))
            if sheets_to_append := load.get_sheet_names(
                joined_df.filter(incoming_ts == loaded_ts)
            ):
                increment = delivery.only(sheets_to_append)
                load.report_missing_fields(increment.sheets)
                _append_idempotently(
                    raw_table,
                    sheets_to_append,
                    bronze.filter_latest_delivery_rows(increment.rows, latest_df),
                    config,
                    batch_id,
                )
            ledger.record(latest_df, batch_id)

    raw_table.create_if_absent()
    return config.each_batch(files_df, ingest_batch)


def _latest_ingested_at(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy("source_sheet").agg(
        F.max("ingested_at").alias("ingested_at")
    )


def _append_idempotently(
    raw_table: Table,
    sheets: list[str],
    new_df: DataFrame,
    config: StreamConfig,
    batch_id: int,
) -> None:
    """Append rows to sheet partitions without creating duplicates on replay.

    The existing file names are first saved to a manifest. A replay keeps only rows from those
    files, which excludes anything the interrupted attempt appended, and overwrites the partitions
    with those rows plus the new ones.
    """
    existing_df = raw_table.read_partitions(sheets).withColumn(
        "file", col("_metadata.file_name")
    )
    manifest = config.memo("files", existing_df.select("file"), batch_id)
    if not manifest.is_complete():
        manifest.overwrite(existing_df.select("file").distinct())
        raw_table.append(new_df)
        return
    staging_table = config.memo("sheets", new_df, batch_id)
    if not staging_table.is_complete():
        staging_table.overwrite(
            keep_matching(existing_df, manifest.read(), ["file"])
            .drop("file")
            .unionByName(new_df)
        )
    raw_table.replace_partitions(staging_table.read())
