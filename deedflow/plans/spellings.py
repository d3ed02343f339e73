"""Detect neighborhood spelling variants that remain after normalization."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    desc,
    greatest,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    when,
)

from deedflow.functions.places import NO_POSTAL_CODE, UNKNOWN_PLACE, normalize_place
from deedflow.operators.components import connected_components
from deedflow.operators.edits import find_one_edit_pairs
from deedflow.operators.joins import keep_matching, lookup
from deedflow.operators.ordering import top_rows
from deedflow.plans.gold import NEIGHBORHOOD
from deedflow.sources.folders import stored

MATCH_FEATURES = ("postal_share", "street_share", "core_overlap", "edit_similarity")

# Assumes a false positive (merging distinct neighborhoods) costs three times as much as a missed match.
MIN_PROBABILITY = 0.75

# One positive and one negative seed example, so the model can be fit even if the data yields none.
_PRIOR_EXAMPLES = "VALUES (1.0, 1.0, 1.0, 1.0, 1.0), (0.5, 0.5, 0.0, 0.0, 0.0)"


def spelling_pairs(sales: DataFrame) -> DataFrame:
    """Return name pairs at edit distance 1, with counts of sales and shared postal codes."""
    return _single_edit_pairs(*_name_usage_stats(sales, count("*")))


def alias_groups(sales: DataFrame) -> DataFrame:
    """Map each name to the most frequent name in its alias group.

    Groups are connected components, with edges between names one edit apart that share a postal code.
    """
    names, postal_codes = _name_usage_stats(sales, count("*"))
    edges = _single_edit_pairs(names, postal_codes).filter(
        col("shared_postal_codes") > 0
    )
    members = _with_component_root(names, edges)
    groups = members.groupBy("root").agg(
        F.min(struct(-col("sale_count"), NEIGHBORHOOD))[NEIGHBORHOOD].alias(
            "canonical_name"
        ),
        count("*").alias("group_size"),
        F.sum("sale_count").alias("group_sales"),
    )
    return lookup(members, groups, ["root"]).select(
        NEIGHBORHOOD, "canonical_name", "sale_count", "group_size", "group_sales"
    )


def with_canonical_names(sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonicalize neighborhood names using the :func:`alias_groups` mapping or an edited copy."""
    joined = lookup(
        sales, aliases.select(NEIGHBORHOOD, "canonical_name"), [NEIGHBORHOOD]
    )
    return joined.withColumn(
        NEIGHBORHOOD, coalesce("canonical_name", NEIGHBORHOOD)
    ).drop("canonical_name")


def suggest_fuzzy_matches(
    sales: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Suggest matches to more frequent names that normalization and single-edit chains miss.

    Each sale with a raw neighborhood name votes for the directory neighborhoods of its postal code
    and its street. Logistic regression scores candidates on vote shares and string similarity. No
    manual labels are needed: it trains on names that rules and edits already link to the directory,
    treating candidates in the same group as positive examples and all others as negative.
    """
    by_address = sales.groupBy(
        NEIGHBORHOOD, "cep_key", "bairro_from_cep", "nome_logradouro"
    )
    address_counts = stored(
        by_address.agg(count("*").alias("sales"), count("bairro_raw").alias("typed"))
    )
    candidates = stored(
        _with_match_features(
            _neighborhood_vote_shares(address_counts),
            _rule_based_groups(address_counts),
        )
    )

    same_group = col("root") == col("matched_root")
    training_data = (
        keep_matching(candidates, candidates.filter(same_group), [NEIGHBORHOOD])
        .filter(col(NEIGHBORHOOD) != col("matched_name"))
        .select(*MATCH_FEATURES, same_group.cast("double").alias("label"))
        .union(sales.sparkSession.sql(_PRIOR_EXAMPLES))
    )
    features = array_to_vector(array(*MATCH_FEATURES))
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    model = estimator.fit(training_data.withColumn("features", features))

    unresolved = candidates.filter(
        ~same_group & (col("sale_count") < col("matched_sale_count"))
    )
    likely_matches = (
        model.transform(unresolved.withColumn("features", features))
        .withColumn("probability", F.round(vector_to_array(col("probability"))[1], 4))
        .filter(col("probability") >= min_probability)
    )
    return top_rows(
        likely_matches, [desc("probability"), "matched_name"], 1, [NEIGHBORHOOD]
    ).select(
        NEIGHBORHOOD,
        "matched_name",
        "sale_count",
        "matched_sale_count",
        *MATCH_FEATURES,
        "probability"
    )


def _name_usage_stats(
    df: DataFrame, sales_count_expr: Column
) -> tuple[DataFrame, DataFrame]:
    """Return sales and postal code counts per name, and the distinct (name, postal code) pairs."""
    usage = stored(
        df.groupBy(NEIGHBORHOOD, "cep_key").agg(sales_count_expr.alias("sales"))
    )
    names = usage.groupBy(NEIGHBORHOOD).agg(
        F.sum("sales").alias("sale_count"), count("*").alias("codes")
    )
    return names, usage.filter(col("cep_key") != NO_POSTAL_CODE).drop("sales")


def _single_edit_pairs(names: DataFrame, postal_codes: DataFrame) -> DataFrame:
    pair_columns = {
        "name_a": col("a")[NEIGHBORHOOD],
        "name_b": col("b")[NEIGHBORHOOD],
        "sales_a": col("a.sale_count"),
        "sales_b": col("b.sale_count"),
    }
    # Join on the name with fewer postal codes first, so a large neighborhood doesn't fan out per typo.
    a_is_smaller = col("a.codes") <= col("b.codes")
    join_keys = {
        "narrow": when(a_is_smaller, pair_columns["name_a"]).otherwise(
            pair_columns["name_b"]
        ),
        "wide": when(a_is_smaller, pair_columns["name_b"]).otherwise(
            pair_columns["name_a"]
        ),
    }
    pairs = stored(
        find_one_edit_pairs(names, NEIGHBORHOOD)
        .withColumns(pair_columns | join_keys)
        .drop("a", "b")
    )
    shared_counts = (
        lookup(
            pairs.select(*join_keys),
            postal_codes.toDF("narrow", "cep_key"),
            ["narrow"],
            "inner",
        )
        .transform(
            keep_matching, postal_codes.toDF("wide", "cep_key"), ["wide", "cep_key"]
        )
        .groupBy(*join_keys)
        .agg(count("*").alias("shared_postal_codes"))
    )
    return (
        lookup(pairs, shared_counts, list(join_keys))
        .fillna(0, "shared_postal_codes")
        .drop(*join_keys)
    )


def _with_component_root(names: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges, "name_a", "name_b").withColumnRenamed(
        "node", NEIGHBORHOOD
    )
    return lookup(names, roots, [NEIGHBORHOOD]).withColumn(
        "root", coalesce("root", NEIGHBORHOOD)
    )


def _rule_based_groups(address_counts: DataFrame) -> DataFrame:
    """Group names by full normalization and single edits, adding normalized ``text`` and group ``root``."""
    names, postal_codes = _name_usage_stats(address_counts, F.sum("sales"))
    names = stored(
        names.withColumn("text", normalize_place(col(NEIGHBORHOOD), complete=True))
    )
    edges = (
        _single_edit_pairs(names, postal_codes)
        .filter(col("shared_postal_codes") > 0)
        .select("name_a", "name_b")
    )
    grouped = _with_component_root(
        names, edges.union(names.select(NEIGHBORHOOD, "text"))
    )
    return grouped.select(NEIGHBORHOOD, "sale_count", "text", "root")


def _neighborhood_vote_shares(address_counts: DataFrame) -> DataFrame:
    """Compute postal code and street vote shares per declared name and directory neighborhood."""
    postal_name = when(col("cep_key") != NO_POSTAL_CODE, col("bairro_from_cep"))
    address_counts = stored(
        address_counts.withColumn("by_code", normalize_place(postal_name))
        .replace(UNKNOWN_PLACE, None, "by_code")
        .groupBy(NEIGHBORHOOD, col("nome_logradouro").alias("street"), "by_code")
        .agg(F.sum("sales").alias("sales"), F.sum("typed").alias("typed"))
    )
    street_lookup = (
        address_counts.dropna(subset=["street", "by_code"])
        .groupBy("street", col("by_code").alias("by_street"))
        .agg(F.sum("sales").alias("sales"))
        .transform(top_rows, [desc("sales"), "by_street"], 1, ["street"])
        .select("street", "by_street")
    )
    declared_counts = address_counts.filter(col("typed") > 0)
    # Smooth by adding one to the denominator, so a single observation cannot yield a share of 1.
    vote_totals = declared_counts.groupBy(NEIGHBORHOOD).agg(
        (F.sum("typed") + 1).alias("voters")
    )

    def compute_share(channel: int) -> Column:
        votes = F.sum(when(col("channel") == channel, col("typed")).otherwise(0))
        return votes / F.max("voters")

    return (
        declared_counts.transform(lookup, street_lookup, ["street"])
        .transform(lookup, vote_totals, [NEIGHBORHOOD])
        .select(
            "*",
            posexplode(array("by_code", "by_street")).alias("channel", "matched_name"),
        )
        .dropna(subset="matched_name")
        .groupBy(NEIGHBORHOOD, "matched_name")
        .agg(
            compute_share(0).alias("postal_share"),
            compute_share(1).alias("street_share"),
        )
    )


def _with_match_features(vote_shares: DataFrame, names: DataFrame) -> DataFrame:
    matched_names = names.toDF(
        "matched_name", "matched_sale_count", "matched_text", "matched_root"
    )
    text = col("text")
    matched_text = col("matched_text")
    # Strip the directory name's first word, a generic prefix such as VILA that is often omitted.
    core_bigrams = _char_bigrams(regexp_replace(matched_text, r"\A\S+ ", ""))
    max_length = greatest(length(text), length(matched_text))
    similarity_features = {
        "core_overlap": size(array_intersect(core_bigrams, _char_bigrams(text)))
        / size(core_bigrams),
        "edit_similarity": 1 - levenshtein(text, matched_text) / max_length,
    }
    # The inner join drops votes for directory names with no sales, since there is nothing to merge.
    pairs = lookup(
        lookup(vote_shares, names, [NEIGHBORHOOD]),
        matched_names,
        ["matched_name"],
        "inner",
    )
    return pairs.withColumns(similarity_features)


def _char_bigrams(text: Column) -> Column:
    padded = concat(lit(" "), text, lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(..))"), 1))
