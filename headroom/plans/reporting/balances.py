"""Outstanding customer balances by source statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.balances import pivot_by_class
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import DEBT_SOURCES
from headroom.sources.tables import Data


def exposure_positions(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all eligible balance rows, classified and in local currency, for drill-down."""
    return CreditBook(spark, data, rules).positions().drop("currency")


def loan_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum loan debt per customer and class after deduplicating the loans."""
    loans = CreditBook(spark, data, rules).subtotals("loan")
    return loans.drop("source").withColumnsRenamed(
        {"row_count": "loan_count", "amount": "duno"}
    )


def revolving_account_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum debt per customer for each revolving account type: overdrafts, overdue overdrafts and cards."""
    accounts = CreditBook(spark, data, rules).subtotals("overdraft", "overdue", "card")
    return accounts.drop("loaiduno").withColumnRenamed("amount", "duno")


def guarantee_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum outstanding guarantees per customer and class. Source amounts are already in local currency."""
    guarantees = CreditBook(spark, data, rules).subtotals("guarantee")
    return guarantees.drop("source").withColumnRenamed("amount", "dubaolanh")


def lc_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum outstanding letters of credit per customer at the report's fixed rates, pivoted by class."""
    lcs = CreditBook(spark, data, rules).subtotals("lc")
    return pivot_by_class(lcs, ("lc_quayvong", "lc_khongquayvong"))


def consolidated_debt(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum all debt per customer and class, including unlisted products and customers without a limit."""
    debt = CreditBook(spark, data, rules).subtotals(*DEBT_SOURCES)
    return pivot_by_class(
        debt, ("duno_quayvong", "duno_khongquayvong", "duno_khac")
    ).drop("row_count")
