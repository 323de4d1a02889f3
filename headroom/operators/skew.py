"""Windows and joins for skewed groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from headroom.operators.rows import union_by_name
from headroom.sources.workspace import materialize

TASK_ROWS = 500_000


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Compute exact running totals within groups of any size.

    Each keyword `name=value` adds two columns: `name`, the sum up to and including the row, and
    `name_in_all`, the group total. Summing a literal 1 gives row numbers. `order` must be unique
    within each group.

    A plain window would sort each group in one task. Instead, the rows are range-partitioned, each
    partition is summed independently, and a second window over the subtotals supplies each partition's
    offset. Range boundaries are sampled, so the partitioned rows are materialized before being read twice.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_piece", struct(*group, "_range"))

    group_window = Window.partitionBy(*(f"_piece.{column}" for column in group))
    offset_window = group_window.orderBy("_piece._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_piece")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            "_piece",
            *(
                F.sum(name).over(offset_window).alias(f"_before_{name}")
                for name in values
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_all")
                for name in values
            ),
        )
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = []
    for name, value in values.items():
        running_sum = coalesce(f"_before_{name}", lit(0)) + coalesce(
            F.sum(value).over(running_window), lit(0)
        )
        totals += [running_sum.alias(name), f"{name}_in_all"]
    return partitioned.join(offsets, "_piece").select(*rows.columns, *totals)


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a hot key, which equals the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(*tables: DataFrame) -> int:
    """Estimate the partition count for data derived from `tables`, at one partition per `TASK_ROWS` input rows.

    Adaptive execution sizes partitions by compressed bytes, which yields too few for a stage that holds its
    rows in several sorts and hash tables at once. The count is rounded up to keep every core busy.
    """
    cores = tables[0].sparkSession.sparkContext.defaultParallelism
    row_count = union_by_name(table.select() for table in tables).count()
    return cores * max(-(-row_count // (cores * TASK_ROWS)), 1)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that distributes each key's `rows` across many tasks.

    The salt is a hash of the `spread_by` columns. Each `lookup` row is replicated only for the salts its
    key uses, so unskewed keys add little overhead and hot keys need not be known in advance. Use this
    where adaptive execution cannot split a skewed join: next to an aggregation, or when the skew is in
    the join output. `rows` is read twice.
    """
    salted = rows.withColumn(
        "_lane", pmod(xxhash64(*spread_by), lit(get_salt_count(rows.sparkSession)))
    )
    replicated_lookup = lookup.join(salted.select(*on, "_lane").distinct(), list(on))
    return salted.join(replicated_lookup, [*on, "_lane"], how).drop("_lane")
