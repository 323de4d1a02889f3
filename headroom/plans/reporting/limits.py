"""Granted and remaining credit limits per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.limits import aggregate_by_kind
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data


def limit_summary(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return granted and remaining limits, revolving and non-revolving, per customer and extract."""
    return CreditBook(spark, data, rules).limit_summary()


def counted_limits(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the limit rows included in the summary, for tracing a customer's total back to the statement."""
    return CreditBook(spark, data, rules).counted_limits()


def limit_totals_by_kind(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's parent, standalone and card subtotals; an invalidated subtotal is null."""
    return aggregate_by_kind(CreditBook(spark, data, rules).counted_limits(), rules)
