"""Find strings at edit distance 1 without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

_NO_DELETION = 0


def find_one_edit_pairs(df: DataFrame, column: str) -> DataFrame:
    """Return all pairs `a < b` of distinct strings that differ by one insertion, deletion or substitution.

    Each string's join keys are the string itself and its single-character deletions. For a substitution,
    both strings match after deleting the same position; for an insertion, a deletion from the longer one
    matches the shorter one. A key is shared by at most one string per position and alphabet character,
    so there are no hot keys, and no pair is missed. The self-join shuffles 64-bit hashes regardless of
    string length, and the few candidate pairs are verified against the strings. `df` is read three times.
    """
    text, position = col(column), col("place")
    hashed = df.select(text, xxhash64(text).alias("id"))
    variant = when(position == _NO_DELETION, text).otherwise(
        overlay(text, lit(""), position, 1)
    )
    keys = hashed.withColumn("place", explode(sequence(lit(0), length(text)))).select(
        "id", "place", xxhash64(variant).alias("key")
    )
    # Force a sort-merge join: the planner underestimates the exploded keys, which are too large to broadcast.
    other_keys = keys.toDF("other_id", "other_place", "key").hint("merge")
    is_substitution = (position == col("other_place")) & (col("id") < col("other_id"))
    is_insertion = (position != _NO_DELETION) & (col("other_place") == _NO_DELETION)
    candidates = (
        keys.join(other_keys, "key")
        .where(is_substitution | is_insertion)
        .select("id", "other_id")
        .distinct()
    )
    return (
        candidates.join(hashed.toDF("one", "id"), "id")
        .join(hashed.toDF("other", "other_id"), "other_id")
        .where(levenshtein("one", "other", 1) == 1)
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )
