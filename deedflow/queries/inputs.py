"""Shared query inputs: sales, gold tables and deliveries from a data directory."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from deedflow.jobs.build import rebuild_gold
from deedflow.plans import bronze, gold, silver
from deedflow.sources.folders import scratch
from deedflow.sources.warehouse import Warehouse

AS_OF_VARIABLE = "DEEDFLOW_AS_OF"


def get_as_of_time() -> datetime:
    """Return the reference time for freshness checks and build timestamps.

    Defaults to the current time. Set the ``DEEDFLOW_AS_OF`` environment variable to an ISO
    timestamp to make a run reproducible.
    """
    override = os.environ.get(AS_OF_VARIABLE)
    return parse_moment(override) if override else datetime.now(UTC)


def parse_moment(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw declarations table."""
    return Warehouse(spark, data_dir).raw.read()


def read_delivery(spark: SparkSession, data_dir: str) -> bronze.Delivery:
    """Read the sheets delivered as cell text since the last load."""
    source = Warehouse(spark, data_dir)
    return bronze.build_text_delivery(
        source.delivered_sheets.read(), source.sheet_rows.read()
    )


def load_sales(spark: SparkSession, data_dir: str, *lookup_columns: str) -> DataFrame:
    """Load typed sales, enriched with the requested lookup columns."""
    source = Warehouse(spark, data_dir)
    return silver.build_enriched_sales(source.raw.read(), source, lookup_columns)


def build_gold_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Build and write the named gold tables, or all of them if no names are given."""
    source = Warehouse(spark, data_dir)
    return build_gold_tables_from_raw(source.raw.read(), source, *table_names)


def build_gold_tables_from_raw(
    raw_df: DataFrame, lookups: Warehouse, *table_names: str
) -> dict[str, DataFrame]:
    """Like :func:`build_gold_tables`, but from any raw DataFrame, parsed once for all tables."""
    all_tables = Warehouse.empty(lookups.spark).gold
    targets = {name: all_tables[name] for name in table_names} or all_tables
    models = [gold.MODELS[name] for name in targets]
    required_columns = sorted(
        {column for model in models for column in model.keys + model.measures}
    )
    sales = silver.build_enriched_sales(raw_df, lookups, required_columns).select(
        *required_columns
    )
    with scratch(lookups.spark) as materialize:
        return rebuild_gold(materialize(sales), targets, get_as_of_time())


def build_gold_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Build and write one gold table."""
    return build_gold_tables(spark, data_dir, table_name)[table_name]


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with a copy of the raw table that a load can safely modify.

    Lookup tables are not copied and are read from their original location.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.empty(spark)
    target.postal, target.uses, target.standards = (
        source.postal,
        source.uses,
        source.standards,
    )
    target.raw.replace(source.raw.read())
    return target
