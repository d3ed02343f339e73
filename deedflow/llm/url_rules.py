"""Allow and block lists for URLs, of any length, with built-in expressions only.

With its labels reversed, a host is a prefix of all its subdomains, just as a path is of the paths
below it. So the rules that fit a URL are found by two sweeps of
:func:`~deedflow.llm.prefix_join.enclosing_prefixes`: one for the listed hosts above it, and one
for the longest listed path under each of those. No rule is broadcast.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
    when,
)

from deedflow.llm.frames import text_or_empty
from deedflow.llm.prefix_join import join_matching_prefixes
from deedflow.operators.joins import lookup
from deedflow.sources.folders import stored

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, by its ``url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case, and the
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    Columns that have one of the four names are replaced. Every row stays, repeated or not.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where
    the path starts with its own. The longest ``rule``, which is host and path together, wins; then
    the longer host; then a block. Without one, ``rule`` is null and the verdict is ``default``. A
    null path fits every path, and a rule without a host or a known verdict is ignored.
    """
    url = text_or_empty("url")
    parsed = pages.drop(*_ADDED_COLUMNS).withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    winners = _find_best_matching_rules(
        stored(parsed.select("host", "path").distinct()), _normalize_rules(rules)
    )
    return lookup(parsed, winners, ["host", "path"]).withColumn(
        "verdict", coalesce("verdict", lit(default))
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """One verdict per host and path. Rules that hold a delimiter of URLs can fit none, and go."""
    path = text_or_empty("path").alias("path")
    return stored(
        rules.select(
            _ascii_lower(make_valid_utf8("host")).alias("host"), path, "verdict"
        )
        .filter(~col("host").rlike("[/?#]") & ~col("path").rlike("[?#]"))
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host", "path")
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
    )


def _find_best_matching_rules(targets: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``rule`` and ``verdict`` of each distinct ``host`` and ``path`` that any rule fits.

    Each key ends in the part of the URL that its sweep does not match on. That makes the keys
    distinct, so that one host's pages, or all home pages, can be spread over many ranges.
    """
    zone = _reverse_host(col("host"))
    listed_zones = join_matching_prefixes(
        targets.select(
            concat(zone, lit("?"), "path").alias("key"),
            struct("host", "path").alias("item"),
        ),
        rules.select(zone.alias("prefix"), zone.alias("value")).distinct(),
    )
    in_zones = stored(listed_zones.select("item", explode("stack").alias("zone")))

    rule = concat("host", "path")
    ranked = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
    fitting = join_matching_prefixes(
        in_zones.select(
            concat("zone", lit("?"), "item.path", lit("#"), "item.host").alias("key"),
            "item",
        ),
        rules.select(
            concat(zone, lit("?"), "path").alias("prefix"), ranked.alias("value")
        ),
    )
    return (
        fitting.filter(size("stack") > 0)
        .groupBy("item.host", "item.path")
        .agg(F.max(element_at("stack", -1)).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _reverse_host(host: Column) -> Column:
    """``www.example.com`` as ``com/example/www/``. The slash ends a label, as no host has one."""
    return concat(array_join(reverse(split(host, r"\.")), "/"), lit("/"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
