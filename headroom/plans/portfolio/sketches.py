"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import MONEY
from headroom.operators.balances import ACCOUNT_SOURCES
from headroom.plans.book import CreditBook
from headroom.plans.portfolio.concentration import PERCENTILES
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import DEBT_SOURCES
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize, output_folder

# 2^14 registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of counters in the frequent-items sketch. The frequency error is at most 10% of MIN_SHARE.
TRACKED_KEYS = 10_000
MIN_SHARE = 0.0035


def approx_distinct_borrowers(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct borrowers per extract and branch; a null in either column marks a rollup over it.

    Stores one HyperLogLog sketch per extract and branch and queries only the stored sketches,
    so a new extract can be added without rereading the old ones. Duplicates do not affect a sketch,
    so the loans need no deduplication.
    """
    amount = col("amount")
    in_debt = when(col("source").isin(*ACCOUNT_SOURCES), amount < 0).otherwise(
        amount > 0
    )
    table = StoredTable(spark, output_folder(spark, output, "borrower_sketches"))
    table.replace_partitions(
        CreditBook(spark, data)
        .typed_balances(*DEBT_SOURCES)
        .where(is_valid_customer_key() & isnotnull("branch") & in_debt)
        .groupBy("extract_date", "branch")
        .agg(hll_sketch_agg("customer", SKETCH_PRECISION).alias("sketch"))
    )
    borrower_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        table.read()
        .cube("extract_date", "branch")
        .agg(borrower_count.alias("borrowers"))
    )


def approx_balance_quantiles(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate percentiles of position amounts per extract and source. Each result is an actual input amount.

    Spark's quantile summary stores doubles. The positions are reread to recover the exact decimal
    amounts only if the cast to double loses precision.
    """
    group_cols = ["extract_date", "source"]
    positions = (
        CreditBook(spark, data, rules)
        .positions()
        .withColumn("estimate", col("amount").cast("double"))
    )
    fractions = [percent / 100 for percent in PERCENTILES]
    summaries = positions.groupBy(*group_cols).agg(
        count("amount").alias("position_count"),
        percentile_approx("estimate", fractions, QUANTILE_ACCURACY).alias("estimates"),
        bool_or(col("estimate").cast(MONEY) != col("amount")).alias("lossy"),
    )
    by_percentile = explode(map_from_arrays(lit(list(PERCENTILES)), "estimates"))
    estimates = materialize(
        summaries.select("*", by_percentile.alias("percentile", "estimate"))
    )
    output_cols = (*group_cols, "percentile", "position_count")
    if estimates.where("lossy").isEmpty():
        return estimates.select(
            *output_cols, col("estimate").cast(MONEY).alias("amount")
        )
    return (
        estimates.join(positions, [*group_cols, "estimate"])
        .groupBy(*output_cols)
        .agg(F.min("amount").alias("amount"))
    )


def approx_frequent_borrowers(
    spark: SparkSession, data: Data, *, share: float = 0.005
) -> DataFrame:
    """Find the customer keys, including placeholders, that account for at least `share` of an extract's loan rows.

    Each task keeps a fixed number of counters and only those are shuffled. The threshold is 10%
    below `share`, so that sketch error cannot cause false negatives.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1")
    threshold = 0.9 * share
    max_keys = lit(math.ceil(1 / threshold))
    frequent_keys = call_function(
        "approx_top_k", col("customer"), max_keys, lit(TRACKED_KEYS)
    )
    return (
        CreditBook(spark, data)
        .typed_balances("loan")
        .where(isnotnull("customer"))
        .groupBy("extract_date")
        .agg(frequent_keys.alias("frequent"), count("*").alias("total_rows"))
        .select(
            "extract_date",
            inline("frequent").alias("customer", "estimated_rows"),
            "total_rows",
        )
        .where(col("estimated_rows") >= threshold * col("total_rows"))
    )
