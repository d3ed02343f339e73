"""Streaming jobs over raw rows. Each produces the same table as its batch counterpart."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from deedflow.jobs.load import get_sheet_names
from deedflow.jobs.restate import filter_by_groups, restate_table
from deedflow.operators.distributions import merge_counts
from deedflow.operators.joins import drop_matching
from deedflow.plans import audits, silver
from deedflow.plans.gold import MONTH, GoldModel
from deedflow.sources.folders import scratch
from deedflow.sources.tables import Table
from deedflow.sources.warehouse import Bronze
from deedflow.streaming.runs import StreamConfig


def append_silver(
    bronze: Bronze, target: Table, config: StreamConfig
) -> StreamingQuery:
    """Cast the ``bronze.raw`` stream, enrich it with static lookups and append the sales.

    Spark's file sink logs the files of each batch, so replays are idempotent.
    """
    sales_df = silver.silver_transactions(bronze, datetime.now(UTC))
    writer = sales_df.withColumn("created_at", current_timestamp()).writeStream.format(
        "parquet"
    )
    return config.start(
        writer.partitionBy(target.partition_by).option("path", target.path)
    )


def maintain_gold(
    sales_df: DataFrame, model: GoldModel, target: Table, config: StreamConfig
) -> StreamingQuery:
    """Incrementally maintain a gold table's exact aggregates from a stream of sales.

    An exact median needs every price, so each batch is aggregated to counts per group and price
    and merged into a ledger. Only the groups affected by the batch are recomputed from the ledger.
    """

    def update_aggregates(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(target.spark) as materialize:
            batch_counts_df = materialize(model.count_prices(batch_df))
            counts_df = config.ledger(
                "price_counts", batch_counts_df, merge_counts, [MONTH]
            ).record(batch_counts_df, batch_id)
            now = datetime.now(UTC)
            if target.is_complete():
                affected_keys_df = materialize(
                    batch_counts_df.select(*model.keys).distinct()
                )
                restate_table(
                    target,
                    model,
                    affected_keys_df,
                    filter_by_groups(counts_df, affected_keys_df),
                    now,
                )
            else:
                # The table does not exist yet, or its last write was interrupted.
                target.replace(model.from_counts(counts_df, now))

    return config.each_batch(
        sales_df.select(*model.keys, *model.measures), update_aggregates
    )


def append_new_keys(
    raw_df: DataFrame, target: Table, config: StreamConfig
) -> StreamingQuery:
    """Append a raw stream's transaction keys, deduplicated across all batches.

    The target serves as the deduplication state: each batch appends only keys not already in it,
    which also makes replays idempotent. The key includes the sheet, so only the partitions for
    the batch's sheets are scanned.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(target.spark) as materialize:
            keys_df = materialize(batch_df.distinct())
            existing_df = target.read_partitions(get_sheet_names(keys_df))
            target.append(drop_matching(keys_df, existing_df, ["transaction_id"]))

    target.create_if_absent()
    return config.each_batch(
        silver.valid_sales(raw_df).select(*target.layout), append_batch
    )


def monitor_sheet_health(
    raw_df: DataFrame, target: Table, config: StreamConfig
) -> StreamingQuery:
    """Keep ``audits.sheet_health`` up to date. Spark's state store holds one row per sheet."""

    def write_health(health_df: DataFrame, batch_id: int) -> None:
        target.replace(health_df)

    target.create_if_absent()
    writer = audits.sheet_health(raw_df).writeStream.outputMode("complete")
    return config.start(writer.foreachBatch(write_health))
