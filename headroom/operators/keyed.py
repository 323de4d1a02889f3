"""Null-safe joins and upserts. Null keys compare as equal because a limit's key can contain nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    left: DataFrame, right: DataFrame, key_columns: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_aliases = {column: f"_other_{column}" for column in key_columns}
    join_condition = [
        col(column).eqNullSafe(col(alias)) for column, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def upsert(
    target: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return `target` with rows replaced or inserted by key from `updates`. `updates` is read twice."""
    return null_safe_join(
        target, updates.select(*key_columns), key_columns, "left_anti"
    ).unionByName(updates)
