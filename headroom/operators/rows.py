"""Union, filter and sort helpers that avoid recomputation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns that are evaluated once, regardless of downstream filters or joins.

    Predicate pushdown inlines projected expressions into the filter, so a parsed field is parsed again
    for every reference with no benefit to the scan. Wrapping the columns in a generator prevents this,
    because filters on a generator's output are not pushed below it.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))


def filter_no_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply `df.where(condition)` without predicate pushdown, so the condition's columns are parsed once."""
    return (
        with_columns_no_pushdown(df, {"_kept": condition}).where("_kept").drop("_kept")
    )


def shuffle_before_sort(df: DataFrame) -> DataFrame:
    """Add a shuffle to avoid recomputing an expensive result when it is sorted or range-partitioned.

    Spark samples range boundaries by running the preceding stage an extra time. After a shuffle,
    that stage only reads shuffle files.
    """
    return df.hint("rebalance")
