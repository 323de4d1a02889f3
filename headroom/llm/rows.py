"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from headroom.operators.skew import get_salt_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def text_hash() -> Column:
    return xxhash64(text_or_empty())


def row_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared with a different text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` or its lambdas reference it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def pack_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct so that their names cannot collide with `extra_cols`."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_columns(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the `row` struct and append `result_cols`, which replace any columns of the same name."""
    original_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in original_cols), *result_cols
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one packed document (see `pack_columns`) and its `key` per key value, breaking ties by row content."""
    window_spec = Window.partitionBy("key").orderBy("tie")
    # Match the nullable fields of a stored key. Otherwise a join would cast the key and reshuffle the texts.
    nullable_key = key.cast(docs.select(key).schema.toNullable()[0].dataType)
    packed_df = pack_columns(docs, key=nullable_key).withColumn(
        "tie", xxhash64(col("row").dropFields("text").cast("string"))
    )
    return (
        packed_df.withColumn("nth", row_number().over(window_spec))
        .where("nth = 1")
        .select("row", "key")
    )


def exclude_by_row_key(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in the `key` column of `excluded_df`."""
    return unpack_columns(
        pack_columns(docs, key=row_key()).join(
            excluded_df.select("key"), "key", "left_anti"
        )
    )


def with_cumulative_offset(
    df: DataFrame, group_cols: Sequence[str], order_col: str, size: Column
) -> DataFrame:
    """Add `start`, the cumulative `size` of the preceding rows in each group. `group_cols` must not contain nulls.

    `order_col` must be a 64-bit hash. Its leading bits split a group of any size into even range buckets without
    sampling, so the rows are shuffled once and the result does not depend on the number of partitions.
    """
    bucket_bits = get_salt_count(df.sparkSession).bit_length() + 2
    bucket_cols = [*group_cols, "stretch"]
    df = df.withColumn("stretch", shiftright(order_col, 64 - bucket_bits))

    def sum_preceding(value: Column, window_spec: Window) -> Column:
        return (
            F.sum(value).over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
            - value
        )

    totals_df = df.groupBy(*bucket_cols).agg(F.sum(size).alias("total"))
    bucket_offset = sum_preceding(
        col("total"), Window.partitionBy(*group_cols).orderBy("stretch")
    )
    offsets_df = totals_df.select(*bucket_cols, bucket_offset.alias("start"))
    offset_in_bucket = sum_preceding(
        size, Window.partitionBy(*bucket_cols).orderBy(order_col)
    )
    return (
        df.join(offsets_df, bucket_cols)
        .withColumn("start", col("start") + offset_in_bucket)
        .drop("stretch")
    )
