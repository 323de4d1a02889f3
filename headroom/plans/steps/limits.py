"""Intermediate steps that transform the limit statement into the limit summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from headroom.functions.money import sum_or_zero
from headroom.operators import limits
from headroom.operators.keyed import null_safe_join
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize


def active_limits(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return unexpired limits of any kind that have a granted amount."""
    return limits.filter_active_limits(CreditBook(spark, data, rules).typed_limits())


def parent_limits(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return active parent limits."""
    return CreditBook(spark, data, rules).candidate_limits().where("kind = 'parent'")


def standalone_limits(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return active standalone limits, except those last modified on an excluded date."""
    return (
        CreditBook(spark, data, rules).candidate_limits().where("kind = 'standalone'")
    )


def card_limits(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return active card limits for customers with no active parent limit."""
    parent_keys_df = materialize(
        parent_limits(spark, data, rules=rules).select(*limits.CUSTOMER_KEY).distinct()
    )
    cards_df = CreditBook(spark, data, rules).candidate_limits().where("kind = 'card'")
    return null_safe_join(cards_df, parent_keys_df, limits.CUSTOMER_KEY, "left_anti")


def latest_limit(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the active row with the highest serial for each parent, standalone and card limit line."""
    return limits.get_latest_limits(CreditBook(spark, data, rules).candidate_limits())


def cards_without_parent(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the latest card limits that are not covered by a parent limit."""
    return limits.drop_cards_with_parent(latest_limit(spark, data, rules=rules)).where(
        "kind = 'card'"
    )


def conditional_aggregate(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the largest limit flagged revolving and the sum of those flagged non-revolving per customer."""
    flag = col("flag")
    limits_df = CreditBook(spark, data, rules).counted_limits()
    return limits_df.groupBy(*limits.CUSTOMER_KEY).agg(
        F.max(when(flag == limits.REVOLVING_FLAG, col("granted"))).alias(
            "largest_revolving"
        ),
        sum_or_zero("granted", flag == limits.NON_REVOLVING_FLAG).alias(
            "non_revolving"
        ),
    )


def union_limit_branches(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's parent, standalone and card totals in a single DataFrame."""
    return limits.aggregate_by_kind(
        CreditBook(spark, data, rules).counted_limits(), rules
    )


def parent_limit_totals(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate parent limits per customer, flooring both remaining totals at 0."""
    return limits.aggregate_by_kind(
        limits.get_latest_limits(parent_limits(spark, data, rules=rules)), rules
    ).drop("kind")


def standalone_limit_totals(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate standalone limits per customer. The revolving remaining total may be negative."""
    return limits.aggregate_by_kind(
        limits.get_latest_limits(standalone_limits(spark, data, rules=rules)), rules
    ).drop("kind")


def card_limit_totals(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate card limits per customer, treating all of them as revolving."""
    return limits.aggregate_by_kind(
        cards_without_parent(spark, data, rules=rules), rules
    ).drop("kind")


def consolidate_limits(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum parent, standalone and card limits per customer."""
    return limits.consolidate_limits(union_limit_branches(spark, data, rules=rules))


def limit_totals(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's granted and remaining totals across revolving and non-revolving limits."""
    return consolidate_limits(spark, data, rules=rules).select(
        *limits.CUSTOMER_KEY, limits.GRANTED, limits.REMAINING
    )
