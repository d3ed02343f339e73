"""Normalization of postal codes and neighborhood names.

By default, each rule replaces only its first match and some accents are left in place. Published
tables use these values as grouping keys, so changing the defaults would rename groups in every
stored report. Full normalization is therefore opt-in.
"""

import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    length,
    lit,
    lpad,
    octet_length,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    str_to_map,
    transform,
    translate,
    trim,
    upper,
    when,
)

from deedflow.functions.text import trim_spaces

UNKNOWN_PLACE = "DESCONHECIDO"
POSTAL_CODE_WIDTH = 8
NO_POSTAL_CODE = "0" * POSTAL_CODE_WIDTH

# Accented letters handled by the default normalization, and their ASCII replacements.
ACCENTED_LETTERS = "ãâàáäêéèëíìïõôóòöúùüçÃÂÁÀÊÉÍÕÔÓ"
PLAIN_LETTERS = "aaaaaeeeeiiiooooouuucAAAAEEIOOO"

# Neighborhood type abbreviations and their expansions.
ABBREVIATIONS = {
    "CJTO": "CONJUNTO",
    "CONJ": "CONJUNTO",
    "NCL": "NUCLEO",
    "ST": "SETOR",
    "LT": "LOTEAMENTO",
    "CHAC": "CHACARA",
    "CH": "CHACARA",
    "PQE": "PARQUE",
    "PQ": "PARQUE",
    "JARD": "JARDIM",
    "JD": "JARDIM",
    "VL": "VILA",
    "V": "VILA",
}


def postal_key(code: Column, all_matches: bool = False) -> Column:
    """Normalize a raw postal code into an eight-character join key.

    Remove the first non-digit character, or all of them if ``all_matches`` is set. The result is
    left-padded with zeros or truncated, so a missing code becomes ``00000000``.
    """
    pattern, replacement = (r"\D", "") if all_matches else (r"\A(\d*+)\D", "$1")
    digits = regexp_replace(coalesce(code, lit("")), pattern, replacement)
    return lpad(digits, POSTAL_CODE_WIDTH, "0")


def fold_accents(name: Column) -> Column:
    """Strip accents from the letters in :data:`ACCENTED_LETTERS`, then convert to uppercase."""
    is_ascii = octet_length(name) == length(name)
    folded = when(is_ascii, name).otherwise(
        translate(name, ACCENTED_LETTERS, PLAIN_LETTERS)
    )
    return upper(folded)


def fold_all_accents(name: Column) -> Column:
    """Strip all accents, precomposed or combining, then convert to uppercase.

    Spark has no Unicode decomposition, so this uses a pandas UDF that processes each distinct
    name once per batch.
    """

    def strip_accents(text: str) -> str:
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    @pandas_udf("string")
    def strip_accents_udf(names: pd.Series) -> pd.Series:
        return names.map(cache(strip_accents), na_action="ignore")

    return upper(strip_accents_udf(name))


def collapse_white_space(name: Column, all_matches: bool = False) -> Column:
    """Collapse the first run of ASCII whitespace to a single space, then trim.

    If ``all_matches`` is set, collapse every run of Unicode whitespace.
    """
    if all_matches:
        return trim(regexp_replace(name, r"\p{IsWhite_Space}+", " "))
    return trim_spaces(regexp_replace(name, r"\A([^ \t\n\f\r]*+)[ \t\n\f\r]+", "$1 "))


def expand_abbreviations(name: Column, all_matches: bool = False) -> Column:
    """Expand the first whole-word match of each abbreviation, or all if ``all_matches`` is set.

    Only ASCII letters, digits and underscores count as word characters.
    """
    expansions = str_to_map(lit(",".join(map(":".join, ABBREVIATIONS.items()))))

    def expand_tokens(tokens: Column) -> Column:
        def expand_token(token: Column, index: Column) -> Column:
            should_expand = token.isin(list(ABBREVIATIONS))
            if not all_matches:
                should_expand &= array_position(tokens, token) == index + 1
            return when(should_expand, expansions[token]).otherwise(token)

        return array_join(transform(tokens, expand_token), "")

    def expand_text(text: Column) -> Column:
        # A token is a word short enough to be an abbreviation, or the text between such words.
        long_word_min_len = max(map(len, ABBREVIATIONS)) + 1
        tokens = regexp_extract_all(
            text, lit(rf"(?:\W|\w{{{long_word_min_len},}})++|\w+"), 0
        )
        has_abbrev = text.rlike(rf"(?:\A|\W)(?:{'|'.join(ABBREVIATIONS)})(?!\w)")
        return when(has_abbrev, transform(array(tokens), expand_tokens)[0]).otherwise(
            text
        )

    # Wrap the expression in a one-element array so it is evaluated once, not once per reference.
    return transform(array(name), expand_text)[0]


def normalize_place(name: Column, complete: bool = False) -> Column:
    """Normalize a neighborhood name. The result is never null or empty.

    If ``complete`` is set, normalize all accents, whitespace runs and abbreviations.
    """
    folded = fold_all_accents(name) if complete else fold_accents(name)
    expanded = expand_abbreviations(collapse_white_space(folded, complete), complete)
    return coalesce(
        regexp_replace(expanded, r"\A\z", UNKNOWN_PLACE), lit(UNKNOWN_PLACE)
    )
