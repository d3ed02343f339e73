"""Transform raw declarations into the typed, enriched silver sales table.

Each step adds columns and passes the rest through, so callers can chain only the steps they need.
All steps support both batch and streaming DataFrames.
"""

from collections.abc import Collection
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from deedflow import schemas
from deedflow.functions.dates import month_key
from deedflow.functions.numbers import safe_ratio, zero_to_null
from deedflow.functions.parsing import parse_as
from deedflow.functions.places import UNKNOWN_PLACE, normalize_place, postal_key
from deedflow.functions.text import split_code_label, surrogate_key, trim_spaces
from deedflow.operators.joins import lookup
from deedflow.sources.warehouse import Bronze, Warehouse

# Natural key of a declaration. Not unique, because of split lots and duplicate filings.
NATURAL_KEY = ("sql_cadastro", "data_transacao", "valor_transacao", "source_sheet")

# In these fields 0 means that the property has no assessment.
ASSESSED_VALUES = ("valor_venal_referencia", "valor_venal_proporcional")


class CodeColumns(NamedTuple):
    """Column names for one code type in the raw, lookup and silver tables."""

    raw_code: str
    printed: str
    code: str
    canonical: str
    description: str


USE_CODE_COLUMNS = CodeColumns(
    "uso_iptu_codigo",
    "uso_iptu_descricao",
    "uso_codigo",
    "uso_descricao_canonical",
    "uso_desc",
)
STANDARD_CODE_COLUMNS = CodeColumns(
    "padrao_iptu_codigo",
    "padrao_iptu_descricao",
    "padrao_codigo",
    "padrao_descricao_canonical",
    "padrao_desc",
)


@cache
def typed_field(field: str) -> Column:
    """Parse a raw string field as its silver type, returning null for invalid values."""
    return parse_as(col(field), schemas.TYPED_FIELDS[field])


def cast_raw_columns(raw: DataFrame) -> DataFrame:
    """Cast the amount, area, date and year columns from strings to their silver types."""
    typed = raw.withColumns(
        {field: typed_field(field) for field in schemas.TYPED_FIELDS}
    )
    return typed.withColumns(
        {field: zero_to_null(col(field)) for field in ASSESSED_VALUES}
    )


def is_valid_sale() -> Column:
    """Return a predicate matching typed rows with a positive price and a non-null date."""
    return (col("valor_transacao") > 0) & isnotnull("data_transacao")


def valid_sales(raw: DataFrame) -> DataFrame:
    """Cast raw rows, keep valid sales and add the surrogate key, month and price per square meter."""
    typed = cast_raw_columns(raw)
    other_columns = [
        f"`{name}`" for name in typed.drop("valor_transacao", "data_transacao").columns
    ]
    return (
        # Exploding a single-element array stops Spark from re-parsing both columns in the filter.
        typed.selectExpr(
            *other_columns, "inline(array(struct(valor_transacao, data_transacao)))"
        )
        .filter(is_valid_sale())
        .withColumns(
            {
                "transaction_id": surrogate_key(*NATURAL_KEY),
                "month_year": month_key(col("data_transacao")),
                "price_per_m2": safe_ratio(
                    col("valor_transacao"), col("area_construida_m2")
                ),
            }
        )
    )


def with_transaction_type(rows: DataFrame) -> DataFrame:
    """Add the numeric code and label of the transaction type."""
    code, label = split_code_label(col("natureza_transacao"))
    return rows.withColumns(
        {"natureza_transacao_codigo": code, "natureza_transacao_descricao": label}
    )


def filter_named_postal_records(postal: DataFrame) -> DataFrame:
    """Return postal directory records with a non-blank neighborhood name."""
    return postal.filter(trim_spaces(col("bairro")) != "")


def build_postal_lookup(postal: DataFrame, complete: bool = False) -> DataFrame:
    """Map each ``cep_key`` to one ``bairro_from_cep`` and its normalized form, ``listed_place``.

    If a code has several names, take the minimum so the result is independent of row order.
    """
    return (
        filter_named_postal_records(postal)
        .groupBy(col("cep").alias("cep_key"))
        .agg(F.min("bairro").alias("bairro_from_cep"))
        .withColumn("listed_place", normalize_place(col("bairro_from_cep"), complete))
    )


def with_postal_neighborhood(
    rows: DataFrame, postal: DataFrame, complete: bool = False
) -> DataFrame:
    """Add the columns of :func:`build_postal_lookup` and rename ``bairro`` to ``bairro_raw``."""
    keyed = rows.withColumn("cep_key", postal_key(col("cep")))
    enriched = lookup(keyed, build_postal_lookup(postal, complete), ["cep_key"])
    return enriched.withColumnRenamed("bairro", "bairro_raw")


def with_neighborhood(
    rows: DataFrame, postal: DataFrame, complete: bool = False
) -> DataFrame:
    """Add ``bairro_normalized`` from the raw name, falling back to the postal directory name."""
    raw_name = col("bairro_raw")
    normalized_name = when(raw_name.isNotNull(), normalize_place(raw_name, complete))
    neighborhood = coalesce(normalized_name, "listed_place", lit(UNKNOWN_PLACE))
    return with_postal_neighborhood(rows, postal, complete).withColumn(
        "bairro_normalized", neighborhood
    )


def find_postal_name_changes(sales: DataFrame, postal: DataFrame) -> DataFrame:
    """Find raw postal codes whose ``bairro_from_cep`` in silver differs from the given directory.

    Return each ``cep`` with its ``new_name`` and ``listed_place``, both null if the name was removed.
    """
    current_names = sales.select("cep", "bairro_from_cep").distinct()
    new_names = build_postal_lookup(postal).withColumnRenamed(
        "bairro_from_cep", "new_name"
    )
    return (
        lookup(
            current_names.withColumn("cep_key", postal_key(col("cep"))),
            new_names,
            ["cep_key"],
        )
        .filter(~col("new_name").eqNullSafe(col("bairro_from_cep")))
        .select("cep", "new_name", "listed_place")
        .distinct()
    )


def apply_postal_name_changes(
    sales: DataFrame, name_changes: DataFrame, built_at: datetime
) -> DataFrame:
    """Update silver rows from :func:`find_postal_name_changes`, as if rebuilt with the new directory."""
    is_renamed = isnotnull("_renamed")
    postal_name = when(is_renamed, col("new_name")).otherwise(col("bairro_from_cep"))
    fallback_name = coalesce("listed_place", lit(UNKNOWN_PLACE))
    neighborhood = coalesce(
        when(is_renamed & isnull("bairro_raw"), fallback_name), "bairro_normalized"
    )
    updates = {
        "bairro_from_cep": postal_name,
        "bairro_normalized": neighborhood,
        "created_at": lit(built_at),
    }
    flagged = lookup(sales, name_changes.withColumn("_renamed", lit(True)), ["cep"])
    return flagged.withColumns(updates).select(*schemas.SILVER)


def with_code(
    rows: DataFrame, code_lookup: DataFrame, columns: CodeColumns
) -> DataFrame:
    """Add a code's description and category. Unmatched codes keep their raw description."""
    keyed = rows.withColumnRenamed(columns.raw_code, columns.code)
    return (
        lookup(keyed, code_lookup.dropna(subset=columns.code), [columns.code])
        .withColumn(columns.description, coalesce(columns.canonical, columns.printed))
        .drop(columns.canonical, columns.printed)
    )


def build_enriched_sales(
    raw: DataFrame, lookups: Warehouse, columns: Collection[str] = ()
) -> DataFrame:
    """Return valid sales, joining only the lookup tables required for ``columns``."""
    sales = valid_sales(raw)
    if "bairro_normalized" in columns:
        sales = with_neighborhood(sales, lookups.postal.read())
    if USE_CODE_COLUMNS.description in columns:
        sales = with_code(sales, lookups.uses.read(), USE_CODE_COLUMNS)
    if STANDARD_CODE_COLUMNS.description in columns:
        sales = with_code(sales, lookups.standards.read(), STANDARD_CODE_COLUMNS)
    return sales


def silver_transactions(
    bronze: Bronze, built_at: datetime, full_normalization: bool = False
) -> DataFrame:
    """Build one row per sale with the columns of ``schemas.SILVER``, without deduplicating."""
    return (
        valid_sales(bronze.raw)
        .transform(with_transaction_type)
        .transform(with_neighborhood, bronze.postal, full_normalization)
        .transform(with_code, bronze.uses, USE_CODE_COLUMNS)
        .transform(with_code, bronze.standards, STANDARD_CODE_COLUMNS)
        .withColumn("created_at", lit(built_at))
        .select(*schemas.SILVER)
    )
