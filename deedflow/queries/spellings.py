"""Queries that resolve spelling variants the reports treat as separate neighborhoods."""

from pyspark.sql import DataFrame, SparkSession

from deedflow.plans import spellings
from deedflow.plans.gold import NEIGHBORHOOD, RANKING
from deedflow.queries.inputs import get_as_of_time, load_sales
from deedflow.sources.folders import stored


def neighborhood_spelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of normalized names at edit distance 1, with their shared postal codes."""
    return spellings.spelling_pairs(load_sales(spark, data_dir, NEIGHBORHOOD))


def neighborhood_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling to its canonical name by following typo matches transitively."""
    return spellings.alias_groups(load_sales(spark, data_dir, NEIGHBORHOOD))


def ranking_by_canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neighborhood ranking with misspellings grouped under their canonical names."""
    sales_df = stored(
        load_sales(spark, data_dir, NEIGHBORHOOD).select(
            *RANKING.keys, *RANKING.measures, "cep_key"
        )
    )
    canonical_df = spellings.with_canonical_names(
        sales_df, stored(spellings.alias_groups(sales_df))
    )
    return RANKING.build(canonical_df, get_as_of_time())


def match_distant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names by postal code, street and text where rules and edit distance fail."""
    return spellings.suggest_fuzzy_matches(load_sales(spark, data_dir, NEIGHBORHOOD))
