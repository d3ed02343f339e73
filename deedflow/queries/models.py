"""Queries for the silver and gold tables and their intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import profiles, silver
from deedflow.queries import inputs
from deedflow.schemas import TYPED_FIELDS
from deedflow.sources.warehouse import Warehouse

_LINEAGE_COLUMNS = ("sql_cadastro", "source_sheet")


def type_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw amount, area, date and year columns. Invalid values become null."""
    raw = Warehouse(spark, data_dir).raw.read()
    return silver.cast_raw_columns(raw).select(*_LINEAGE_COLUMNS, *TYPED_FIELDS)


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid sales with their surrogate key, month and price per square meter."""
    return inputs.load_sales(spark, data_dir).select(
        "transaction_id",
        "sql_cadastro",
        "data_transacao",
        "month_year",
        "valor_transacao",
        "area_construida_m2",
        "price_per_m2",
        "source_sheet",
    )


def split_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each transaction type into its code and label."""
    return profiles.transaction_type_counts(inputs.raw(spark, data_dir))


def postal_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each postal code to one neighborhood and report conflicting directory entries."""
    return profiles.postal_conflicts(Warehouse(spark, data_dir).postal.read())


def enrich_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw row with the neighborhood looked up by postal code."""
    source = Warehouse(spark, data_dir)
    enriched = silver.with_postal_neighborhood(source.raw.read(), source.postal.read())
    return enriched.select(
        *_LINEAGE_COLUMNS, "cep", "cep_key", "bairro_raw", "bairro_from_cep"
    )


def normalize_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw or looked-up neighborhood name to the normalized name that reports group by."""
    source = Warehouse(spark, data_dir)
    return profiles.name_mapping(source.raw.read(), source.postal.read())


def normalize_neighborhoods_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare default and full normalization (all accents and abbreviations) for each name."""
    source = Warehouse(spark, data_dir)
    return profiles.name_mapping(
        source.raw.read(), source.postal.read(), with_complete=True
    )


def resolve_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each raw row with the description and category of its use and construction standard."""
    source = Warehouse(spark, data_dir)
    return (
        source.raw.read()
        .transform(silver.with_code, source.uses.read(), silver.USE_CODE_COLUMNS)
        .transform(
            silver.with_code, source.standards.read(), silver.STANDARD_CODE_COLUMNS
        )
        .select(
            *_LINEAGE_COLUMNS,
            "uso_codigo",
            "uso_desc",
            "uso_categoria",
            "padrao_codigo",
            "padrao_desc",
            "padrao_categoria",
        )
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed, enriched and normalized silver sales table."""
    sales = silver.silver_transactions(
        Warehouse(spark, data_dir).bronze(), inputs.get_as_of_time()
    )
    return Warehouse.empty(spark).silver.replace(sales)


def gold_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return citywide sales volume, total value and median prices per month."""
    return inputs.build_gold_table(spark, data_dir, "monthly")


def gold_neighborhood_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return median prices and price changes by neighborhood and month."""
    return inputs.build_gold_table(spark, data_dir, "ranking")


def gold_price_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price per square meter by neighborhood, property use and month."""
    return inputs.build_gold_table(spark, data_dir, "segments")
