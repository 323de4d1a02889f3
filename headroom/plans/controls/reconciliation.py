"""Reconciliation of amounts between the balance statements and the exposure report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from headroom.functions.codes import classify_product, clean_reference, product_code
from headroom.functions.fields import parse_amount
from headroom.functions.money import convert_currency, sum_or_zero
from headroom.operators.balances import (
    SUBTOTAL_KEY,
    DEFAULT_CLASS_BY_SOURCE,
    has_reportable_key,
)
from headroom.operators.limits import CUSTOMER_KEY
from headroom.operators.rows import union_by_name
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, OTHER, Rules
from headroom.sources.layouts import LAYOUTS
from headroom.sources.tables import Data, Tables


def _aggregate_position_stats(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*SUBTOTAL_KEY).agg(
        count("*").alias("position_count"),
        count_if(isnull("amount")).alias("unreadable_count"),
        sum_or_zero("amount").alias("readable_amount"),
    )


def erased_subtotals(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the subtotals voided by an unparseable amount, with the sum of the valid amounts lost in each."""
    positions = CreditBook(spark, data, rules).positions(
        "loan", "overdue", "guarantee", "lc"
    )
    erased = _aggregate_position_stats(positions).where("unreadable_count > 0")
    return erased.withColumnRenamed("readable_amount", "lost_amount")


def report_reconciliation(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Split each statement's total into reported and excluded amounts, by the first matching exclusion reason."""
    book = CreditBook(spark, data, rules)
    # Any candidate limit gives its customer a summary row, so the limit lines need not be ranked here.
    customers_with_limit = (
        book.candidate_limits()
        .select(*CUSTOMER_KEY, lit(True).alias("has_limit"))
        .distinct()
    )
    outcome = (
        when(~has_reportable_key(), "dropped_key")
        .when(isnull("has_limit"), "no_limit")
        .when(col("loaiduno") == OTHER, "unclassified")
        .when(
            (col("unreadable_count") > 0) & (not rules.skip_unreadable_balances),
            "erased",
        )
        .otherwise("reported")
    )
    outcomes = ("dropped_key", "no_limit", "unclassified", "erased", "reported")
    return (
        _aggregate_position_stats(book.positions())
        .join(customers_with_limit, list(CUSTOMER_KEY), "left")
        .withColumn("fate", outcome)
        .groupBy("extract_date", "source")
        .agg(
            sum_or_zero("readable_amount").alias("total"),
            *(
                sum_or_zero("readable_amount", col("fate") == name).alias(name)
                for name in outcomes
            ),
        )
    )


def reference_format_impact(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the exposure that would be reclassified if limit references were read as text instead of numbers."""
    tables = Tables(spark, data)

    def select_references(source: str) -> DataFrame:
        layout = LAYOUTS[source]
        amount = parse_amount(col(layout.amount))
        if source == "lc":
            amount = convert_currency(amount, col(layout.currency), rules.lc_rates)
        return tables.statement(source).select(
            "extract_date",
            lit(source).alias("source"),
            lit(DEFAULT_CLASS_BY_SOURCE[source]).alias("unlisted_class"),
            clean_reference(layout.reference).alias("numeric"),
            col(layout.reference).alias("text"),
            amount.alias("amount"),
        )

    formats = ("numeric", "text")
    class_columns = [
        coalesce(classify_product(col(fmt), rules), "unlisted_class").alias(
            f"{fmt}_class"
        )
        for fmt in formats
    ]
    return (
        union_by_name(select_references(source) for source in DEFAULT_CLASS_BY_SOURCE)
        .withColumns({fmt: product_code(fmt) for fmt in formats})
        .groupBy("extract_date", "source", *class_columns)
        .agg(count("*").alias("row_count"), sum_or_zero("amount").alias("amount"))
    )
