"""End-to-end refreshes, and the impact of deliveries and postal updates on the stored models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from deedflow.jobs import build, load, restate
from deedflow.operators.checks import FAIL, WARN, Verdict
from deedflow.plans import bronze, profiles, reconcile, silver
from deedflow.queries import inputs
from deedflow.queries.inputs import get_as_of_time
from deedflow.schemas import CHECK_REPORT, to_ddl
from deedflow.session import run_concurrently
from deedflow.sources.directories import read_postal_records
from deedflow.sources.folders import stored
from deedflow.sources.warehouse import Warehouse

_MODEL_COUNT_COLUMNS = {
    "silver": "silver_rows",
    "monthly": "monthly_rows",
    "ranking": "ranking_rows",
    "segments": "segment_rows",
}
# The key columns of each model, plus every metric that a load can change.
_MODEL_ROW_COLUMNS = """
    table_name row_id month_year bairro_normalized uso_desc source_sheet ingested_at sql_cadastro
    bairro_from_cep padrao_desc data_transacao valor_transacao area_construida_m2 price_per_m2
    transaction_count total_value_brl kpi_median_price kpi_median_price_per_m2 avg_price_per_m2
    kpi_avg_price_per_m2 kpi_mom_price_change_pct kpi_mom_price_per_m2_change_pct
""".split()


def rebuild_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver and gold from the stored raw tables and summarize the output."""
    target = Warehouse.empty(spark)
    build.rebuild_models(Warehouse(spark, data_dir).bronze(), target, get_as_of_time())
    return build.describe_models(target.models())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monthly pipeline (load, validate, build and test) and return its report."""
    source = Warehouse(spark, data_dir)
    input_paths = build.InputPaths(
        workbooks=source.workbook_files.path,
        postal_directory=source.postal_file_lines.path,
        use_codes=source.uses.path,
        standard_codes=source.standards.path,
    )
    root = inputs.create_scratch_warehouse(spark, data_dir).root
    return build.full_refresh(spark, input_paths, root, get_as_of_time()).report


def refresh_after_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gated builds of one warehouse before and after loading corrected workbooks."""
    target = inputs.create_scratch_warehouse(spark, data_dir)
    before_df = _run_summary(
        1, build.validate_and_rebuild(target, get_as_of_time()), target
    )
    load.ingest_workbooks(Warehouse(spark, data_dir).workbook_files.path, target.raw)
    after_df = _run_summary(
        2, build.validate_and_rebuild(target, get_as_of_time()), target
    )
    return before_df.unionByName(after_df)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivered sheets to a built warehouse and summarize its models."""
    target = inputs.create_scratch_warehouse(spark, data_dir)
    build.rebuild(target, get_as_of_time())
    restate.apply_delivery(
        target, inputs.read_delivery(spark, data_dir), get_as_of_time()
    )
    return build.describe_models(target.models())


def catch_up_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the models from separately loaded sheets and postal codes, and return all rows."""
    target = inputs.create_scratch_warehouse(spark, data_dir)
    source_postal_table, target.postal = (
        target.postal,
        Warehouse(spark, target.root).postal,
    )
    target.postal.replace(source_postal_table.read())
    build.rebuild(target, get_as_of_time())
    load.replace_sheets(target.raw, inputs.read_delivery(spark, data_dir))
    load.load_postal_directory(
        Warehouse(spark, data_dir).postal_file_lines.path, target.postal
    )
    restate.update_models(target, get_as_of_time())
    return reconcile.union_models(target.models()).select(*_MODEL_ROW_COLUMNS)


def gated_monthly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply workbook deliveries to a built warehouse in order and return the run reports."""
    target = inputs.create_scratch_warehouse(spark, data_dir)
    build.rebuild(target, get_as_of_time())
    files_df = Warehouse(spark, data_dir).workbook_files.read()
    delivery_times = (
        files_df.select("delivered_at").dropna().distinct().toArrow()["delivered_at"]
    )
    reports = [
        spark.createDataFrame([], to_ddl({"delivered_at": "timestamp", **CHECK_REPORT}))
    ]
    for timestamp in sorted(delivery_times.to_pylist()):
        run = restate.run_monthly_update(
            target, files_df.filter(col("delivered_at") == timestamp), timestamp
        )
        reports.append(run.report.withColumn("delivered_at", lit(timestamp)))
    return reduce(DataFrame.unionByName, reports)


def restate_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary restated for the delivered sheets, with its previous values."""
    return reconcile.restated_months(
        *_gold_before_and_after(spark, data_dir, "monthly")
    )


def restate_neighborhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranking rows changed directly or indirectly by the delivered sheets."""
    return reconcile.ranking_changes(
        *_gold_before_and_after(spark, data_dir, "ranking")
    )


def reconcile_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sheets in silver become stale once the delivered sheets are loaded."""
    bronze_tables = Warehouse(spark, data_dir).bronze()
    silver_df = Warehouse.empty(spark).silver.replace(
        silver.silver_transactions(bronze_tables, get_as_of_time())
    )
    updated_raw_df = bronze.preview_raw_after_delivery(
        bronze_tables.raw, inputs.read_delivery(spark, data_dir)
    )
    return reconcile.compare_silver(
        bronze_tables._replace(raw=updated_raw_df), silver_df
    )


def reconcile_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which groups in gold become stale once the delivered sheets are loaded."""
    source = Warehouse(spark, data_dir)
    updated_raw_df = bronze.preview_raw_after_delivery(
        source.raw.read(), inputs.read_delivery(spark, data_dir)
    )
    current_gold, rebuilt_gold = run_concurrently(
        spark,
        lambda: inputs.build_gold_tables(spark, data_dir),
        lambda: inputs.build_gold_tables_from_raw(updated_raw_df, source),
    )
    return reconcile.compare_gold(current_gold, rebuilt_gold)


def merge_silver_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered sales into silver by transaction key and return the merged table."""
    bronze_tables = Warehouse(spark, data_dir).bronze()
    silver_table = Warehouse.empty(spark).silver
    sheets_df, rows_df = inputs.read_delivery(spark, data_dir)
    _, delivered_df = run_concurrently(
        spark,
        lambda: silver_table.replace(
            silver.silver_transactions(bronze_tables, get_as_of_time())
        ),
        lambda: stored(
            bronze.filter_latest_delivery_rows(
                rows_df, load.materialize_latest_deliveries(sheets_df)
            )
        ),
    )
    increment_df = silver.silver_transactions(
        bronze_tables._replace(raw=delivered_df), get_as_of_time()
    )
    merged_df = restate.merge_sales(silver_table, increment_df)
    return merged_df.drop("created_at")


def postal_refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales whose neighborhood changes with the new postal directory version."""
    source = Warehouse(spark, data_dir)
    new_postal_df = bronze.clean_postal_records(
        read_postal_records(spark, source.postal_file_lines.path)
    )
    sales_df = inputs.load_sales(spark, data_dir)
    return profiles.postal_refresh_impact(sales_df, source.postal.read(), new_postal_df)


def _gold_before_and_after(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Build a gold table from stored raw data and return it before and after the deliveries."""
    target = inputs.create_scratch_warehouse(spark, data_dir)
    target.gold = {name: target.gold[name]}
    build.rebuild(target, get_as_of_time())
    before_df = stored(target.gold[name].read())
    restate.apply_delivery(
        target, inputs.read_delivery(spark, data_dir), get_as_of_time()
    )
    return before_df, target.gold[name].read()


def _run_summary(run_no: int, gate_result: Verdict, warehouse: Warehouse) -> DataFrame:
    models = {} if gate_result.blocked else warehouse.models()
    counts = {name: df.count() for name, df in models.items()}
    raw_row_count = F.max(when(col("check_name") == "non_empty_table", col("observed")))
    return gate_result.report.agg(
        lit(run_no).alias("run_no"),
        raw_row_count.alias("raw_rows"),
        count_if(col("status") == FAIL).alias("failed_checks"),
        count_if(col("status") == WARN).alias("warned_checks"),
        lit(gate_result.status).alias("gate_status"),
        *[
            lit(counts.get(name)).cast("bigint").alias(column)
            for name, column in _MODEL_COUNT_COLUMNS.items()
        ],
    )
