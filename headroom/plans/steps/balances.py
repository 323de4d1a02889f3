"""Transformation steps from the balance statements to the exposure report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.functions import money
from headroom.operators import balances, report
from headroom.operators.limits import CUSTOMER_KEY
from headroom.plans.book import CreditBook
from headroom.plans.reporting.report import exposure_report
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import DEBT_SOURCES, required_columns
from headroom.sources.stored import delimited_text
from headroom.sources.tables import Data

_BASE_COLUMNS = ("extract_date", "source", "customer")


def project_statement(
    spark: SparkSession, data: Data, *, kind: str = "loan"
) -> DataFrame:
    """Select only a statement's required columns, raising an error if any is missing."""
    return required_columns(CreditBook(spark, data).statement(kind), kind)


def tag_source(spark: SparkSession, data: Data) -> DataFrame:
    """Tag each balance row with its source statement and that statement's ledger category."""
    return (
        CreditBook(spark, data)
        .typed_balances()
        .select(*_BASE_COLUMNS, "cate", "amount")
    )


def distinct_loans(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate the loan rows."""
    return balances.distinct_loans(
        CreditBook(spark, data).statement("loan"), rules
    ).drop("branch", "contract")


def debit_balances(spark: SparkSession, data: Data) -> DataFrame:
    """Return overdraft and card accounts with a debit balance, expressed as a positive amount."""
    accounts = CreditBook(spark, data).typed_balances(*balances.ACCOUNT_SOURCES)
    return balances.get_debit_balances(accounts).select(
        *_BASE_COLUMNS, "contract", "amount"
    )


def drop_placeholder_customers(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep only the positions with a reportable customer key."""
    return (
        CreditBook(spark, data, rules)
        .positions()
        .where(balances.has_reportable_key())
        .select(*_BASE_COLUMNS, "amount")
    )


def strict_sum(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum amounts per customer and statement; the total is null if any amount is unparseable."""
    return (
        CreditBook(spark, data, rules)
        .positions()
        .groupBy(*_BASE_COLUMNS)
        .agg(money.strict_sum("amount").alias("amount"))
    )


def sum_or_zero(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum amounts per customer and statement, treating unparseable amounts as 0."""
    return (
        CreditBook(spark, data, rules)
        .positions()
        .groupBy(*_BASE_COLUMNS)
        .agg(money.sum_or_zero("amount").alias("amount"))
    )


def union_debt_sources(
    spark: SparkSession,
    data: Data,
    *,
    sources: tuple[str, ...] = DEBT_SOURCES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Union the debt statements' subtotals per customer and class."""
    return (
        CreditBook(spark, data, rules)
        .subtotals(*sources)
        .selectExpr(*_BASE_COLUMNS, "loaiduno", "amount AS duno")
    )


def overdraft_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's overdraft debt."""
    return union_debt_sources(spark, data, rules=rules, sources=("overdraft",))


def overdue_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's overdue overdraft debt."""
    return union_debt_sources(spark, data, rules=rules, sources=("overdue",))


def card_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's card debt."""
    return union_debt_sources(spark, data, rules=rules, sources=("card",))


def consolidate_debt(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the non-null debt subtotals per customer key and class."""
    subtotals = union_debt_sources(spark, data, rules=rules)
    return subtotals.groupBy(*CUSTOMER_KEY, "loaiduno").agg(
        money.sum_known("duno").alias("duno")
    )


def pivot_by_class(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot subtotals into the report's six balance columns, including customers without a limit."""
    return balances.pivot_by_class(CreditBook(spark, data, rules).subtotals()).drop(
        "row_count"
    )


def join_limits_balances(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join limits and balances into the exposure report, without sorting or writing it."""
    return CreditBook(spark, data, rules).exposure_report()


def order_by_customer(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sort the limit summary by extract, then by customer number."""
    return report.order_by_customer(CreditBook(spark, data, rules).limit_summary())


def write_report(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    delimiter: str = ",",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the exposure report as spreadsheet-compatible delimited text with a header, and read it back."""
    return exposure_report(
        spark, data, rules=rules, output=output, file_format=delimited_text(delimiter)
    )
