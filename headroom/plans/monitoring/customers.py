"""Customers whose exposure exceeds their granted limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    least,
    lit,
    struct,
    when,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import clamp_nonnegative
from headroom.operators import report
from headroom.operators.limits import CUSTOMER_KEY
from headroom.operators.rows import (
    shuffle_before_sort,
    union_by_name,
    filter_no_pushdown,
)
from headroom.operators.skew import running_totals
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, OTHER, Rules
from headroom.sources.tables import Data


def limit_breaches(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return customers whose reported balances exceed a class limit, regardless of headroom in the other class."""
    return report.limit_breaches(CreditBook(spark, data, rules).exposure_report())


def exposure_without_limit(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return customers with exposure who are missing from the report because they have no counted limit.

    `reason` is `lapsed` if a limit counted in an earlier extract, `not_counted` if the statement lists
    limits that the rules exclude, and `no_rows` otherwise.
    """
    book = CreditBook(spark, data, rules)
    limit_row_counts = (
        book.typed_limits().groupBy(*CUSTOMER_KEY).agg(count("*").alias("limit_rows"))
    )
    limit_snapshot = when(col("has_limit"), struct("extract_date", "granted"))
    history_window = Window.partitionBy("customer").orderBy("extract_date")
    reason = (
        when(isnotnull("last_limit"), "lapsed")
        .when(isnotnull("limit_rows"), "not_counted")
        .otherwise("no_rows")
    )
    return (
        book.customer_exposure()
        .withColumn(
            "last_limit", last(limit_snapshot, ignorenulls=True).over(history_window)
        )
        .where("NOT has_limit AND exposure > 0")
        .join(limit_row_counts, list(CUSTOMER_KEY), "left")
        .select(
            *CUSTOMER_KEY,
            "exposure",
            coalesce("limit_rows", lit(0)).alias("limit_rows"),
            col("last_limit.extract_date").alias("last_limit_date"),
            col("last_limit.granted").alias("last_granted"),
            reason.alias("reason"),
        )
    )


def limit_cover_allocation(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Allocate each customer's limit to their loans in contract order, returning covered and uncovered amounts.

    The limit sorts first as a negative amount, so the running total is the cumulative excess. This
    avoids the skew of sending all of the largest borrower's loans to one join or window partition.
    """
    book = CreditBook(spark, data, rules)
    group_key = (*CUSTOMER_KEY, "loaiduno")
    amount = col("amount")
    is_eligible = (
        is_valid_customer_key()
        & isnotnull("contract")
        & (amount > 0)
        & (col("loaiduno") != OTHER)
    )
    loans = filter_no_pushdown(book.positions("loan"), is_eligible).groupBy(
        *group_key, "contract"
    )
    limits = report.limits_by_class(book.limit_summary()).select(
        *group_key, (-col("granted")).alias("amount")
    )
    loans_and_limits = union_by_name(
        [loans.agg(F.sum(amount).alias("amount")), shuffle_before_sort(limits)]
    )
    uncovered = least(amount, clamp_nonnegative(col("overshoot")))
    return (
        running_totals(
            loans_and_limits, group_key, [asc_nulls_first("contract")], overshoot=amount
        )
        .where(isnotnull("contract"))
        .select(
            *group_key,
            "contract",
            amount,
            (amount - uncovered).alias("covered"),
            uncovered.alias("uncovered"),
        )
    )
