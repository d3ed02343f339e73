"""Data quality queries: check suites, failing rows and data profiles."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.jobs import build
from deedflow.operators.checks import get_checked_columns, run_checks
from deedflow.plans import profiles, reconcile, repeats, silver, suites
from deedflow.plans.gold import NEIGHBORHOOD, PROPERTY_USE
from deedflow.queries.inputs import build_gold_tables, raw, get_as_of_time, load_sales
from deedflow.sources.folders import stored
from deedflow.sources.warehouse import Warehouse


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the privacy and raw data checks that gate the model build."""
    return build.check_raw(Warehouse(spark, data_dir).raw, get_as_of_time()).report


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null, uniqueness, range and relationship checks on the silver table."""
    bronze = Warehouse(spark, data_dir).bronze()
    checked_columns = get_checked_columns(suites.SILVER_SUITE["silver"])
    # Materialize so the raw text is parsed only once, even if several checks need their own scan.
    silver_df = stored(
        silver.silver_transactions(bronze, get_as_of_time()).select(*checked_columns)
    )
    return run_checks(
        build.get_tables_to_check({"silver": silver_df}, bronze), suites.SILVER_SUITE
    )


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null, uniqueness, range and relationship checks on the gold tables."""
    return run_checks(build_gold_tables(spark, data_dir), suites.GOLD_SUITE)


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks required for a release on the written models and code lists."""
    bronze = Warehouse(spark, data_dir).bronze()
    target = Warehouse.empty(spark)
    build.rebuild_models(bronze, target, get_as_of_time())
    return build.check_models(target.models(), bronze).report


def failed_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cause a raw or model check to warn or fail."""
    bronze = Warehouse(spark, data_dir).bronze()
    target = Warehouse.empty(spark)
    build.rebuild_models(bronze, target, get_as_of_time())
    return suites.failed_check_rows(
        build.get_tables_to_check(target.models(), bronze), get_as_of_time()
    )


def check_data_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the written tables against the data contract's schema and rules."""
    bronze = Warehouse(spark, data_dir).bronze()
    target = Warehouse.empty(spark)
    silver_df = target.silver.replace(
        silver.silver_transactions(bronze, get_as_of_time())
    )
    gold_tables = build.rebuild_gold(
        silver_df, {"ranking": target.gold["ranking"]}, get_as_of_time()
    )
    return suites.contract_report(
        {"silver": target.silver.read_as_stored(), **gold_tables}
    )


def reconcile_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sale counts across the three gold tables."""
    return reconcile.compare_grains(**build_gold_tables(spark, data_dir))


def check_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncoded transaction types, unknown property uses and malformed neighborhood names."""
    use_codes_df = Warehouse(spark, data_dir).uses.read()
    sales_df = silver.with_transaction_type(
        load_sales(spark, data_dir, NEIGHBORHOOD, PROPERTY_USE)
    )
    return profiles.malformed_values(sales_df, use_codes_df)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows excluded from silver, with their rejection reasons."""
    return profiles.rejected_rows(raw(spark, data_dir))


def silver_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that fail range checks, with one row per violated rule."""
    return profiles.rule_violations(load_sales(spark, data_dir))


def unresolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find use and standard codes that appear in sales but not in the code lists."""
    source = Warehouse(spark, data_dir)
    return profiles.unresolved_codes(
        load_sales(spark, data_dir), source.uses.read(), source.standards.read()
    )


def duplicate_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate raw natural keys, distinguishing exact duplicates from split lots."""
    return repeats.duplicate_natural_keys(raw(spark, data_dir))


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction key, for users who treat duplicates as reissued declarations."""
    base_columns = ["data_transacao", "valor_transacao", "source_sheet"]
    detail_columns = [
        "sql_cadastro",
        "complemento",
        "area_construida_m2",
        "price_per_m2",
    ]
    deduped_df = repeats.dedupe_transactions(
        load_sales(spark, data_dir), base_columns + detail_columns
    )
    return deduped_df.select(
        "transaction_id", *base_columns, "copy_count", *detail_columns
    )


def repeat_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate transaction keys affect each month's count, total and median price."""
    return repeats.duplicate_impact(load_sales(spark, data_dir))


def reissued_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales duplicated across sheets, which the reports count more than once."""
    return repeats.cross_sheet_duplicates(load_sales(spark, data_dir))


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct, built-property and land-only sales per month."""
    return profiles.monthly_coverage(load_sales(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cast failures per sheet and column."""
    return profiles.column_profile(raw(spark, data_dir))


def postal_fill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing neighborhoods the postal lookup fills, with current and stricter cleaning."""
    postal_df = Warehouse(spark, data_dir).postal.read()
    return profiles.postal_fill_coverage(
        load_sales(spark, data_dir, NEIGHBORHOOD), postal_df
    )


def filing_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the filing lag of each sheet's sales, in months."""
    return profiles.filing_lag(load_sales(spark, data_dir))


def price_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price drift between consecutive sheets to detect a bad delivery."""
    return profiles.price_drift(load_sales(spark, data_dir))
