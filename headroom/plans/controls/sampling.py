"""Loan sampling for audit confirmation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, call_function, col

from headroom.operators.rows import filter_no_pushdown
from headroom.operators.skew import running_totals
from headroom.plans.book import CreditBook
from headroom.sources.tables import Data


def audit_sample(spark: SparkSession, data: Data, *, points: int = 200) -> DataFrame:
    """Return a monetary-unit sample of each extract's loans, in which larger loans are more likely to be selected.

    Amounts are accumulated in customer and contract order, the total is split into `points` equal
    intervals, and the loan containing each interval's midpoint is selected. Sampling is deterministic,
    so an auditor can reproduce it. `hits` counts the sampling points that fall within a loan.
    """
    loans = (
        filter_no_pushdown(CreditBook(spark, data).positions("loan"), col("amount") > 0)
        .groupBy("extract_date", "customer", "contract")
        .agg(F.sum("amount").alias("amount"))
    )
    sort_keys = [asc_nulls_last("customer"), asc_nulls_last("contract")]
    running_total = col("running_total")
    total = col("running_total_in_all")

    def count_points_up_to(value: Column) -> Column:
        return call_function("div", value * (2 * points) + total, total * 2)

    return (
        running_totals(loans, ["extract_date"], sort_keys, running_total=col("amount"))
        .withColumn(
            "hits",
            (
                count_points_up_to(running_total)
                - count_points_up_to(running_total - col("amount"))
            ).cast("int"),
        )
        .where("hits > 0")
        .select(*loans.columns, "running_total", "hits")
    )
