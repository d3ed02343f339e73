"""An exact self-join on edit distance 1 that avoids comparing all pairs of strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from deedflow.operators.joins import lookup


def find_one_edit_pairs(rows: DataFrame, text_col: str) -> DataFrame:
    """Find all row pairs whose strings differ by one inserted, deleted or substituted code point.

    Strings must be distinct. Pairs are returned as structs ``a`` and ``b``, smaller string first.

    Each string is split at every position, skipping zero or one code point, and the prefix and
    suffix are hashed into a join key. Two strings share both parts if and only if they are one edit
    apart, so the join yields no extra candidates, even when many strings share a prefix.
    """
    text = col(text_col)
    split_pos = col("cut")
    gap = col("gap")
    split_hashes = (
        rows.select(
            xxhash64(text_col).alias("id"), text_col, length(text_col).alias("length")
        )
        .withColumn("cut", explode(sequence(lit(0), "length")))
        .withColumn("gap", explode(lit([0, 1])))
        .filter(split_pos + gap <= col("length"))
        .select(
            "id",
            xxhash64(
                left(text, split_pos), split_pos, substr(text, split_pos + gap + 1)
            ),
        )
    )
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    pairs = (
        split_hashes.toDF("first_id", "halves")
        .join(split_hashes.toDF("second_id", "halves").hint("shuffle_merge"), "halves")
        .filter(col("first_id") < col("second_id"))
        .select("first_id", "second_id")
        .distinct()
    )
    rows_by_id = rows.select(
        xxhash64(text_col), struct(text_col, *rows.drop(text_col).columns)
    )
    for side in ("first", "second"):
        pairs = lookup(pairs, rows_by_id.toDF(f"{side}_id", side), [f"{side}_id"])
    # This filter only removes false positives caused by hash collisions.
    verified_pairs = pairs.filter(
        levenshtein(col("first")[text_col], col("second")[text_col], 1) == 1
    )
    return verified_pairs.select(
        least("first", "second").alias("a"), greatest("first", "second").alias("b")
    )
