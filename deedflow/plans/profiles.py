"""Data profiles and detail reports for data quality check failures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    struct,
    try_divide,
    when,
)

from deedflow import schemas
from deedflow.functions.dates import filing_month_number, month_number
from deedflow.functions.places import UNKNOWN_PLACE, normalize_place, postal_key
from deedflow.operators.checks import find_rule_violations
from deedflow.operators.distributions import running_totals
from deedflow.operators.joins import drop_matching, lookup
from deedflow.plans import silver
from deedflow.plans.gold import (
    MONTH,
    NEIGHBORHOOD,
    PRICE,
    PRICE_PER_M2,
    TOTAL_VALUE,
    PROPERTY_USE,
)
from deedflow.plans.suites import SALE_RANGES, VALUE_FORMS
from deedflow.sources.folders import stored


def transaction_type_counts(raw: DataFrame) -> DataFrame:
    """Return each distinct transaction type with its code, label and row count."""
    type_counts = raw.groupBy("natureza_transacao").count()
    return (
        silver.with_transaction_type(type_counts)
        .withColumn("row_count", col("count"))
        .drop("count")
    )


def name_mapping(
    raw: DataFrame, postal: DataFrame, with_complete: bool = False
) -> DataFrame:
    """Return each raw or looked-up neighborhood name with its normalized form and row count."""
    pair_counts = raw.groupBy(
        "bairro", when(isnull("bairro"), col("cep")).alias("cep")
    ).count()
    source_name = col("source_name")
    normalized_cols = [normalize_place(source_name).alias(NEIGHBORHOOD)]
    if with_complete:
        normalized_cols.append(
            normalize_place(source_name, complete=True).alias("bairro_complete")
        )
    return (
        silver.with_postal_neighborhood(pair_counts, postal)
        .groupBy(coalesce("bairro_raw", "bairro_from_cep").alias("source_name"))
        .agg(F.sum("count").alias("row_count"))
        .select(source_name, *normalized_cols, "row_count")
    )


def postal_conflicts(postal: DataFrame) -> DataFrame:
    """Return the selected neighborhood and the number of candidates for each postal code."""
    return (
        silver.filter_named_postal_records(postal)
        .groupBy("cep", "bairro")
        .count()
        .groupBy("cep")
        .agg(
            F.min("bairro").alias("bairro_from_cep"),
            F.sum("count").alias("row_count"),
            F.count("*").alias("name_count"),
        )
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return raw rows that are not valid sales, each with the first matching rejection reason."""
    price = silver.typed_field(PRICE)
    reason = (
        when(isnull(PRICE), "value_missing")
        .when(price.isNull(), "value_unreadable")
        .when(price <= 0, "value_not_positive")
        .when(isnull("data_transacao"), "date_missing")
        .when(silver.typed_field("data_transacao").isNull(), "date_unreadable")
    )
    output_cols = ["sql_cadastro", "source_sheet", PRICE, "data_transacao"]
    return raw.select(*output_cols, reason.alias("reason")).dropna(subset="reason")


def rule_violations(sales: DataFrame) -> DataFrame:
    """Return one row per sale and violated range rule."""
    return find_rule_violations(sales, SALE_RANGES, "double").select(
        "rule_name", "transaction_id", "sql_cadastro", "source_sheet", "bad_value"
    )


def malformed_values(sales: DataFrame, uses: DataFrame) -> DataFrame:
    """Count sales for each invalid transaction type, property use or neighborhood name."""
    known_uses = uses.select(
        col(silver.USE_CODE_COLUMNS.canonical).alias(PROPERTY_USE),
        lit(True).alias("use_is_listed"),
    )
    violations = find_rule_violations(
        lookup(sales, known_uses.distinct(), [PROPERTY_USE]), VALUE_FORMS
    )
    return violations.groupBy("rule_name", "bad_value").agg(
        F.count("*").alias("sale_count")
    )


def unresolved_codes(
    sales: DataFrame, uses: DataFrame, standards: DataFrame
) -> DataFrame:
    """Return codes missing from the lookup tables, with their most frequent source description."""
    code_keys = ["code_kind", "code"]
    known_codes = (
        uses.select(lit("use"), silver.USE_CODE_COLUMNS.code)
        .union(standards.select(lit("standard"), silver.STANDARD_CODE_COLUMNS.code))
        .toDF(*code_keys)
    )
    code_structs = [
        struct(
            lit(kind).alias("code_kind"),
            col(columns.raw_code).alias("code"),
            col(columns.printed).alias("printed"),
        )
        for kind, columns in {
            "use": silver.USE_CODE_COLUMNS,
            "standard": silver.STANDARD_CODE_COLUMNS,
        }.items()
    ]
    frequency_sort_key = when(isnotnull("printed"), struct(-col("sales"), "printed"))
    return (
        sales.select(MONTH, inline(array(*code_structs)))
        .dropna(subset="code")
        .transform(drop_matching, known_codes, code_keys)
        .groupBy(*code_keys, "printed")
        .agg(
            F.count("*").alias("sales"),
            F.min(MONTH).alias("since"),
            F.max(MONTH).alias("until"),
        )
        .groupBy(*code_keys)
        .agg(
            F.sum("sales").alias("sale_count"),
            F.min("since").alias("first_month"),
            F.max("until").alias("last_month"),
            F.min(frequency_sort_key)["printed"].alias("printed_description"),
        )
    )


def monthly_coverage(sales: DataFrame) -> DataFrame:
    """Count sales, distinct transaction IDs, and built-area and land-only sales per month."""
    return sales.groupBy(MONTH).agg(
        F.count("*").alias("total_rows"),
        count_distinct("transaction_id").alias("distinct_transactions"),
        F.count(PRICE_PER_M2).alias("built_area_rows"),
        count_if(isnull(PRICE_PER_M2)).alias("land_only_rows"),
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute the null count, unparseable count and maximum length per sheet and raw field."""

    def profile_field(field: str) -> Column:
        unreadable_count = lit(None).cast("bigint")
        if field in schemas.TYPED_FIELDS:
            unreadable_count = F.count(field) - F.count(silver.typed_field(field))
        return struct(
            lit(field).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field)).alias("null_count"),
            unreadable_count.alias("unreadable_count"),
            F.max(length(field)).alias("max_length"),
        )

    field_profiles = array(*map(profile_field, schemas.FIELD_HEADERS)).alias("fields")
    return (
        raw.groupBy("source_sheet")
        .agg(field_profiles)
        .select("source_sheet", inline("fields"))
    )


def postal_fill_coverage(sales: DataFrame, postal: DataFrame) -> DataFrame:
    """Count missing neighborhoods filled by the postal lookup, per month and overall (``ALL``).

    Also count how many would be filled if all non-digits were stripped from the postal codes.
    """
    known_codes = silver.build_postal_lookup(postal).select(
        "cep_key", lit(True).alias("digits_are_listed")
    )
    keyed_sales = sales.withColumn("cep_key", postal_key(col("cep"), all_matches=True))
    is_name_missing = isnull("bairro_raw")
    count_conditions = {
        "sale_count": lit(True),
        "missing_name": is_name_missing,
        "filled_by_postal_code": is_name_missing & isnotnull("bairro_from_cep"),
        "filled_if_digits_only": is_name_missing & col("digits_are_listed"),
        "unknown_count": col(NEIGHBORHOOD) == UNKNOWN_PLACE,
    }
    return (
        lookup(keyed_sales, known_codes, ["cep_key"])
        .groupBy(MONTH, NEIGHBORHOOD)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn(MONTH, explode(array(MONTH, lit("ALL"))))
        .groupBy(MONTH)
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            count_distinct(NEIGHBORHOOD).alias("neighborhood_count"),
        )
    )


def postal_refresh_impact(
    sales: DataFrame, old_postal: DataFrame, new_postal: DataFrame
) -> DataFrame:
    """Summarize the sales whose neighborhood would change with a new postal directory version."""
    # Only sales with no raw neighborhood are affected. Pre-aggregate them by postal code, since
    # sales that share a code are reassigned together.
    reassignments = (
        sales.filter(isnull("bairro"))
        .groupBy(postal_key(col("cep")).alias("cep_key"), MONTH)
        .agg(F.count("*").alias("sales"), F.sum(PRICE).alias(PRICE))
    )
    for name, postal in {
        "old_neighborhood": old_postal,
        "new_neighborhood": new_postal,
    }.items():
        postal_lookup = silver.build_postal_lookup(postal).select(
            "cep_key", col("listed_place").alias(name)
        )
        reassignments = reassignments.join(postal_lookup, "cep_key", "left").fillna(
            UNKNOWN_PLACE, name
        )
    return (
        reassignments.filter(col("old_neighborhood") != col("new_neighborhood"))
        .groupBy("old_neighborhood", "new_neighborhood")
        .agg(
            F.sum("sales").alias("sale_count"),
            _total_value(),
            count_distinct(MONTH).alias("month_count"),
        )
    )


def filing_lag(sales: DataFrame) -> DataFrame:
    """Aggregate each sheet's sales by the number of calendar months between sale and filing."""
    lag_months = filing_month_number(col("source_sheet")) - month_number(col(MONTH))
    sheet_sale_count = F.sum("sale_count").over(Window.partitionBy("source_sheet"))
    return (
        sales.groupBy("source_sheet", MONTH)
        .agg(F.count("*").alias("sales"), F.sum(PRICE).alias(PRICE))
        .groupBy("source_sheet", lag_months.alias("lag_months"))
        .agg(F.sum("sales").alias("sale_count"), _total_value())
        .withColumn("share_of_sheet", col("sale_count") / sheet_sale_count)
    )


def price_drift(sales: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between prices in consecutive monthly sheets."""
    price_counts = stored(
        sales.filter(filing_month_number(col("source_sheet")).isNotNull())
        .groupBy("source_sheet", PRICE)
        .count()
    )
    month_window = Window.orderBy(filing_month_number(col("source_sheet")))
    sheets = (
        price_counts.groupBy("source_sheet")
        .agg(F.sum("count").alias("sale_count"))
        .withColumn("previous_sheet", lag("source_sheet").over(month_window))
        .withColumn("next_sheet", lead("source_sheet").over(month_window))
    )

    # Emit each price twice: as its own sheet's sample and as the next sheet's baseline.
    def build_sample(
        sheet_col: str, current_count: Column, baseline_count: Column
    ) -> Column:
        return struct(
            col(sheet_col).alias("sheet"),
            current_count.alias("own"),
            baseline_count.alias("earlier"),
        )

    count = col("count")
    zero = lit(0).cast("bigint")
    samples = array(
        build_sample("source_sheet", count, zero),
        build_sample("next_sheet", zero, count),
    )
    cdf_diff = col("own_so_far") / col("own_total") - try_divide(
        "earlier_so_far", "earlier_total"
    )
    distances = (
        # Safe to broadcast: there is at most one sheet per calendar month.
        lookup(price_counts, broadcast(sheets), ["source_sheet"])
        .select(PRICE, inline(samples))
        .dropna(subset="sheet")
        .groupBy(col("sheet").alias("source_sheet"), PRICE)
        .agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier"))
        .transform(running_totals, ["source_sheet"], PRICE, ["own", "earlier"])
        .groupBy("source_sheet")
        .agg(F.max(F.abs(cdf_diff)).alias("distance"))
    )
    return sheets.join(distances, "source_sheet").select(
        "source_sheet", "previous_sheet", "sale_count", "distance"
    )


def _total_value() -> Column:
    return F.sum(PRICE).cast(schemas.MONTHLY[TOTAL_VALUE]).alias(TOTAL_VALUE)
