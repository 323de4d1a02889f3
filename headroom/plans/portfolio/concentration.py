"""Exposure concentration by customer, source and branch. All metrics are exact."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    desc,
    floor,
    grouping_id,
    lit,
    row_number,
    when,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import safe_divide, sum_known, sum_or_zero
from headroom.operators.rows import shuffle_before_sort
from headroom.operators.skew import running_totals
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize

PERCENTILES = (25, 50, 75, 90, 99)
MEDIUM_THRESHOLD = 1_000_000_000
LARGE_THRESHOLD = 50_000_000_000

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def size_band(granted: Column) -> Column:
    return (
        when(granted < MEDIUM_THRESHOLD, "small")
        .when(granted < LARGE_THRESHOLD, "medium")
        .otherwise("large")
    )


def top_exposures(
    spark: SparkSession, data: Data, *, top: int = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the largest customer exposures per extract, with their share of total exposure.

    Avoids sorting a whole extract in one partition. Each task keeps its local `top` customers before the
    shuffle. If `top` exceeds Spark's window group limit threshold, all customers are ranked across tasks instead.
    """
    exposures = CreditBook(spark, data, rules).customer_exposure().where("exposure > 0")
    exposures = materialize(
        exposures.select("extract_date", "customer", "exposure", "granted")
    )
    totals = exposures.groupBy("extract_date").agg(F.sum("exposure").alias("total"))
    order = (desc("exposure"), "customer")
    is_top = col("exposure_rank") <= top
    if top <= int(spark.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        rank_window = Window.partitionBy("extract_date").orderBy(*order)
        ranked = exposures.withColumn(
            "exposure_rank", row_number().over(rank_window)
        ).where(is_top)
        ranked = ranked.withColumn("cumulative", F.sum("exposure").over(rank_window))
    else:
        ranked = running_totals(
            exposures,
            ["extract_date"],
            order,
            exposure_rank=lit(1),
            cumulative=col("exposure"),
        )
    return (
        ranked.where(is_top)
        .join(totals, "extract_date")
        .select(
            "extract_date",
            col("exposure_rank").cast("int"),
            "customer",
            "exposure",
            "granted",
            safe_divide("exposure", "total").alias("share"),
            safe_divide("cumulative", "total").alias("cumulative_share"),
        )
    )


def exposure_concentration(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each extract's Herfindahl and Gini indices, top 1% share and customer count covering 80% of exposure."""
    exposure = col("exposure")
    exposures = CreditBook(spark, data, rules).customer_exposure().where(exposure > 0)
    ranked = running_totals(
        shuffle_before_sort(exposures.select("extract_date", "customer", exposure)),
        ["extract_date"],
        [exposure.desc(), "customer"],
        rank=lit(1),
        held=exposure,
    )
    rank = col("rank")
    count = col("customer_count")
    total = col("total")
    return (
        ranked.withColumnsRenamed(
            {"rank_in_all": "customer_count", "held_in_all": "total"}
        )
        .groupBy("extract_date", count, total)
        .agg(
            F.sum(F.pow(safe_divide(exposure, total), 2)).alias("hhi"),
            safe_divide(F.sum((count + 1 - 2 * rank) * exposure), count * total).alias(
                "gini"
            ),
            safe_divide(sum_known(exposure, (rank - 1) * 100 < count), total).alias(
                "top_percent_share"
            ),
            F.min(when(col("held") * 100 >= total * 80, rank)).alias(
                "customers_for_80"
            ),
        )
    )


def utilisation_percentiles(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute limit utilisation percentiles for small, medium and large customers.

    Spark's exact `percentile` collects a group's values in one task. This ranks them across tasks and
    interpolates between the two ranks closest to each percentile's position.
    """
    group_cols = ("extract_date", "size_band")
    customers = (
        CreditBook(spark, data, rules)
        .customer_exposure()
        .where("granted > 0")
        .withColumn("size_band", size_band(col("granted")))
        .select(*group_cols, "customer", "granted", "exposure", "utilisation")
    )
    rank = col("rank")
    count = col("customer_count")

    def interpolate_percentile(percent: int) -> Column:
        scaled_index = (count - 1) * percent
        position = scaled_index / 100 + 1
        lower = F.max(when(rank == floor(position), col("utilisation")))
        upper = F.max(when(rank == ceil(position), col("utilisation")))
        return lower + (upper - lower) * (scaled_index % 100 / 100)

    return (
        running_totals(
            shuffle_before_sort(customers),
            group_cols,
            ["utilisation", "customer"],
            rank=lit(1),
        )
        .withColumnRenamed("rank_in_all", "customer_count")
        .groupBy(*group_cols, count)
        .agg(
            safe_divide(F.sum("exposure"), F.sum("granted")).alias("overall"),
            *(
                interpolate_percentile(percent).alias(f"p{percent}")
                for percent in PERCENTILES
            ),
        )
    )


def exposure_cube(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate position count, borrower count and exposure by source, class and branch, with all subtotals.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for source, 2 for class and 1 for branch. Positions
    are pre-aggregated by customer and all dimensions, so the eight grouping sets expand far fewer rows.
    """
    dimensions = ("source", "loaiduno", "branch")
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        CreditBook(spark, data, rules)
        .positions()
        .groupBy(
            "extract_date",
            *dimensions,
            when(is_valid_customer_key(), col("customer")).alias("borrower"),
        )
        .agg(F.count("*").alias("positions"), F.sum("amount").alias("amount"))
        .groupingSets(
            [("extract_date", *subset) for subset in subsets],
            "extract_date",
            *dimensions,
        )
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("positions").alias("position_count"),
            count_distinct("borrower").alias("customer_count"),
            sum_or_zero("amount").alias("amount"),
        )
        .select(
            "extract_date",
            "rolled_up",
            *dimensions,
            "position_count",
            "customer_count",
            "amount",
        )
    )
