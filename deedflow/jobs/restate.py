"""Incrementally update the stored models after one or more loads.

Loads do not track what they change. An update compares the partition fingerprints of all tables
with those recorded by the last build, so it detects replaced sheets and lookups from any writer.
"""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedflow.functions.display import UNKNOWN_GROUP
from deedflow.jobs import build, load
from deedflow.operators.checks import FAIL, PASS, Verdict
from deedflow.operators.joins import keep_matching, upsert
from deedflow.plans import gold, silver
from deedflow.plans.bronze import Delivery
from deedflow.plans.gold import (
    MONTH,
    NEIGHBORHOOD,
    PRICE,
    PRICE_PER_M2,
    PROPERTY_USE,
    GoldModel,
)
from deedflow.schemas import CHECK_REPORT, to_ddl
from deedflow.session import run_concurrently
from deedflow.sources.folders import Materializer, scratch
from deedflow.sources.tables import Table, get_partition_fingerprints
from deedflow.sources.warehouse import Warehouse

# The only sales columns that the gold tables depend on.
_FACT_COLUMNS = (NEIGHBORHOOD, PROPERTY_USE, MONTH, PRICE, PRICE_PER_M2)


def run_monthly_update(
    warehouse: Warehouse, files_df: DataFrame, as_of: datetime
) -> Verdict:
    """Load a delivery of XLSX files, validate the raw table, then update and test the models.

    If any file cannot be loaded, the whole delivery is skipped and that file is listed in the
    ``rejected_files`` table. The report contains the check results of every stage that ran and the
    row count of each table, and is also written to ``run_report``.
    """
    with load.decoded_workbooks(files_df) as (delivery, rejected_files):
        rejected_counts = load.report_rejected_files(
            rejected_files, warehouse.rejected_files
        )
        report_rows = [
            ("delivery", reason, n, FAIL if n else PASS)
            for reason, n in rejected_counts.items()
        ]
        reports = [warehouse.spark.createDataFrame(report_rows, to_ddl(CHECK_REPORT))]
        if not any(rejected_counts.values()):
            load.replace_sheets(warehouse.raw, delivery)
            reports.append(validate_and_update_models(warehouse, as_of).report)
    tables = {"raw": warehouse.raw, **warehouse.model_tables()}
    if existing_dfs := {
        name: table.read() for name, table in tables.items() if table.exists()
    }:
        reports.append(build.count_rows(existing_dfs, "rows_stored"))
    verdict = Verdict.of(reduce(DataFrame.unionByName, reports))
    warehouse.run_report.overwrite(verdict.report.coalesce(1))
    return verdict


def validate_and_update_models(warehouse: Warehouse, as_of: datetime) -> Verdict:
    """Run the raw checks, :func:`update_models` and the model tests, and return the results.

    If the raw checks block the update, the models stay unchanged until a later run passes them. If
    the model tests fail, the updated models are left in place for inspection.
    """
    raw_verdict = build.check_raw(warehouse.raw, as_of)
    if raw_verdict.blocked:
        return raw_verdict
    update_models(warehouse, as_of)
    model_verdict = build.check_models(warehouse.models(), warehouse.bronze())
    return Verdict.of(raw_verdict.report.unionByName(model_verdict.report))


def apply_delivery(
    warehouse: Warehouse, delivery: Delivery, built_at: datetime
) -> None:
    """Load a delivery and run :func:`update_models`, without any checks."""
    load.replace_sheets(warehouse.raw, delivery)
    update_models(warehouse, built_at)


def update_models(warehouse: Warehouse, built_at: datetime) -> None:
    """Update silver and gold to match a full rebuild, covering all loads since the last build.

    If only raw sheets were replaced, recompute just those silver partitions and the gold groups
    with inserted, deleted or updated sales. A new postal directory is applied to the stored sales
    without parsing them again. A new code list triggers a full rebuild, as do models modified by
    an interrupted run or another writer.
    """
    lineage_rows = (
        warehouse.built_from.read().collect()
        if warehouse.built_from.is_complete()
        else []
    )
    previous = {
        (name, partition): fingerprint for name, partition, fingerprint in lineage_rows
    }
    with build.building(warehouse) as input_fingerprints:
        current = input_fingerprints | get_partition_fingerprints(
            warehouse.model_tables()
        )
        changed = {key for key, _ in current.items() ^ previous.items()}
        sheets = sorted(
            partition for name, partition in changed if name == "raw" and partition
        )
        changed_tables = {
            name for name, partition in changed if name != "raw" or not partition
        }
        if not previous or changed_tables - {"postal"}:
            build.rebuild_models(warehouse.bronze(), warehouse, built_at)
        elif changed_tables:
            _apply_postal_update(warehouse, sheets, built_at)
        elif sheets:
            _restate_sheets(warehouse, sheets, built_at)


def restate_table(
    table: Table,
    model: GoldModel,
    stale: DataFrame,
    counts: DataFrame,
    built_at: datetime,
) -> None:
    """Recompute the ``stale`` groups of a gold table from their price ``counts``."""
    with scratch(table.spark) as materialize:
        table.replace(
            model.restate(
                table.read(), stale, materialize(counts), built_at, materialize
            )
        )


def filter_by_groups(rows: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the sales or price counts that belong to the given gold groups."""
    # There are few distinct months, so collecting them is safe. As literals they are pushed down
    # to the scan, which skips most of a file that is sorted by month.
    months = [row[MONTH] for row in groups_df.select(MONTH).distinct().collect()]
    filtered_df = rows.filter(col(MONTH).isin(months))
    dimensions = [key for key in groups_df.columns if key != MONTH]
    if not dimensions:
        return filtered_df
    return keep_matching(
        filtered_df.fillna(UNKNOWN_GROUP, dimensions), groups_df, groups_df.columns
    )


def find_changed_groups(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the (neighborhood, use, month) groups whose prices differ between two snapshots."""
    old_df = before_df.select(*_FACT_COLUMNS, lit(-1).alias("sign"))
    new_df = after_df.select(*_FACT_COLUMNS, lit(1).alias("sign"))
    return (
        old_df.union(new_df)
        .groupBy(*_FACT_COLUMNS)
        .agg(F.sum("sign").alias("net"))
        .filter(col("net") != 0)
        .select(NEIGHBORHOOD, PROPERTY_USE, MONTH)
        .fillna(UNKNOWN_GROUP)
        .distinct()
    )


def merge_sales(table: Table, updates_df: DataFrame) -> DataFrame:
    """Upsert sales into a silver table by ``transaction_id``, and return the table.

    The key includes the sheet, so only the affected partitions are read and rewritten. Their new
    content depends on the old, so it is first staged in a journal that is hidden from readers of
    the table. A complete journal left by an interrupted merge is published before this one starts.
    """
    journal = Table(table.spark, f"{table.path}/_merging", table.layout)

    def publish_journal() -> None:
        table.replace_partitions(journal.read())
        journal.empty()

    table.create_if_absent()
    if journal.is_complete():
        publish_journal()
    with scratch(table.spark) as materialize:
        updates_df = materialize(updates_df)
        affected_df = table.read_partitions(load.get_sheet_names(updates_df))
        journal.overwrite(upsert(affected_df, updates_df, ["transaction_id"]))
    publish_journal()
    return table.read()


def _apply_postal_update(
    warehouse: Warehouse, sheets: list[str], built_at: datetime
) -> None:
    bronze = warehouse.bronze()._replace(raw=warehouse.raw.read_partitions(sheets))
    retained_df = warehouse.silver.read().filter(~col("source_sheet").isin(sheets))
    with scratch(warehouse.spark) as materialize:
        # Materialize the name changes so Spark knows they are small and avoids shuffling the sales.
        name_changes_df = materialize(
            silver.find_postal_name_changes(retained_df, bronze.postal)
        )
        sales_df = silver.apply_postal_name_changes(
            retained_df, name_changes_df, built_at
        )
        if sheets:
            sales_df = silver.silver_transactions(bronze, built_at).unionByName(
                sales_df
            )
        silver_df = warehouse.silver.replace(sales_df)
    build.rebuild_gold(silver_df, warehouse.gold, built_at)


def _restate_sheets(
    warehouse: Warehouse, sheets: list[str], built_at: datetime
) -> None:
    bronze = warehouse.bronze()._replace(raw=warehouse.raw.read_partitions(sheets))
    with scratch(warehouse.spark) as materialize:
        before_df = materialize(
            warehouse.silver.read_partitions(sheets).select(*_FACT_COLUMNS)
        )
        warehouse.silver.replace_exactly(
            sheets, silver.silver_transactions(bronze, built_at)
        )
        changed_df = materialize(
            find_changed_groups(before_df, warehouse.silver.read_partitions(sheets))
        )
        restate = partial(_restate_gold, warehouse, changed_df, materialize, built_at)
        run_concurrently(
            warehouse.spark, *[partial(restate, name) for name in warehouse.gold]
        )


def _restate_gold(
    warehouse: Warehouse,
    changed_df: DataFrame,
    materialize: Materializer,
    built_at: datetime,
    name: str,
) -> None:
    model = gold.MODELS[name]
    stale_df = materialize(changed_df.select(*model.keys).distinct())
    counts_df = model.list_prices(filter_by_groups(warehouse.silver.read(), stale_df))
    restate_table(warehouse.gold[name], model, stale_df, counts_df, built_at)
