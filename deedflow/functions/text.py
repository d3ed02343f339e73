"""Trimming, splitting and hashing of text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
)

# Unicode space separators (category Zs). Includes non-breaking spaces, but not tabs or newlines.
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# All Unicode whitespace, plus the four ASCII information separators.
WHITE_SPACE = SPACE_SEPARATORS + "\t\n\v\f\r\x1c\x1d\x1e\x1f\x85\u2028\u2029"


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing space separators, preserving tabs and newlines."""
    return trim(text, lit(SPACE_SEPARATORS))


def clean_cell(text: Column) -> Column:
    """Trim all leading and trailing whitespace, then convert empty strings to null."""
    return nullif(trim(text, lit(WHITE_SPACE)), lit(""))


def split_code_label(text: Column) -> tuple[Column, Column]:
    """Split ``12. Permuta`` into ``12`` and ``Permuta``. Without a prefix the code is empty."""
    prefix_pattern = r"\A([0-9]+)\.\s*"
    return regexp_extract(text, prefix_pattern, 1), regexp_replace(
        text, prefix_pattern, ""
    )


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the ``|``-joined columns, treating nulls as empty strings."""
    parts = [coalesce(col(name).cast("string"), lit("")) for name in columns]
    return md5(concat_ws("|", *parts))
