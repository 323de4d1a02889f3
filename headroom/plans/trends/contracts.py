"""Trend analysis of limit lines and debt contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    isnotnull,
    isnull,
    lead,
    sequence,
    when,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import coalesce_zero, safe_divide, sum_or_zero
from headroom.operators.extracts import join_previous_extract
from headroom.operators.limits import LINE_KEY
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import DEBT_SOURCES
from headroom.sources.tables import Data


def limit_changes(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return limit lines opened, closed, renewed, raised, cut or reflagged since the previous extract."""
    book = CreditBook(spark, data, rules)
    limits_df = (
        book.counted_limits()
        .where(is_valid_customer_key())
        .select(*LINE_KEY, "serial", "granted", "flag")
    )
    previous, current = col("before"), col("now")
    change_type = (
        when(isnull(previous), "opened")
        .when(isnull(current), "closed")
        .when(current["serial"] != previous["serial"], "renewed")
        .when(current["granted"] > previous["granted"], "raised")
        .when(current["granted"] < previous["granted"], "cut")
        .when(~current["flag"].eqNullSafe(previous["flag"]), "reflagged")
    )
    return (
        join_previous_extract(
            limits_df,
            ["customer", "parent_code", "product_code"],
            book.extracts("limit"),
        )
        .select(
            *LINE_KEY,
            change_type.alias("change_type"),
            previous["serial"].alias("old_serial"),
            current["serial"].alias("new_serial"),
            previous["granted"].alias("old_granted"),
            current["granted"].alias("new_granted"),
        )
        .where(isnotnull("change_type"))
    )


def exposure_movements(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile opening to closing debt per source using opened, increased, decreased and closed amounts."""
    book = CreditBook(spark, data)
    balances_df = (
        book.positions(*DEBT_SOURCES)
        .groupBy("extract_date", "source", "contract")
        .agg(sum_or_zero("amount").alias("balance"))
    )
    previous = col("before.balance")
    current = col("now.balance")
    return (
        join_previous_extract(
            balances_df, ["source", "contract"], book.extracts(*DEBT_SOURCES)
        )
        .groupBy("extract_date", "source")
        .agg(
            sum_or_zero(previous).alias("opening"),
            sum_or_zero(current, isnull(previous)).alias("opened"),
            sum_or_zero(current - previous, current > previous).alias("increased"),
            sum_or_zero(previous - current, current < previous).alias("decreased"),
            sum_or_zero(previous, isnull(current)).alias("closed"),
            sum_or_zero(current).alias("closing"),
        )
    )


def loan_reclassifications(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return loans whose class or customer changed since the previous extract.

    These changes affect the report without any repayment: a renewal to serial 10 or a malformed key is
    enough to drop a loan from it. A contract with multiple classes in one extract is labelled "mixed",
    and one with multiple customers is assigned to the lowest customer key.
    """
    book = CreditBook(spark, data, rules)
    loan_class = when(
        F.min("loaiduno") == F.max("loaiduno"), F.min("loaiduno")
    ).otherwise("mixed")
    contracts_df = (
        book.positions("loan")
        .where(isnotnull("contract"))
        .groupBy("contract", "extract_date")
        .agg(
            loan_class.alias("loaiduno"),
            F.min("customer").alias("customer"),
            sum_or_zero("amount").alias("amount"),
        )
    )
    return (
        join_previous_extract(contracts_df, ["contract"], book.extracts("loan"))
        .where(isnotnull("before") & isnotnull("now"))
        .selectExpr(
            "extract_date",
            "contract",
            "before.loaiduno AS old_class",
            "now.loaiduno AS new_class",
            "before.customer AS old_customer",
            "now.customer AS new_customer",
            "now.amount",
        )
        .where("old_class != new_class OR old_customer IS DISTINCT FROM new_customer")
    )


def loan_vintage_runoff(spark: SparkSession, data: Data) -> DataFrame:
    """Track open contracts and outstanding balance by vintage, the extract in which a loan first appears."""
    book = CreditBook(spark, data)
    extracts = book.extracts("loan")
    cohorts_df = (
        book.positions("loan")
        .where(isnotnull("contract"))
        .groupBy("contract", "extract_date")
        .agg(F.sum("amount").alias("balance"))
        .withColumn(
            "vintage", F.min("extract_date").over(Window.partitionBy("contract"))
        )
        .groupBy("vintage", extracts.number().alias("seen"))
        .agg(count("*").alias("contracts"), sum_or_zero("balance").alias("balance"))
    )
    # Expand each row up to the cohort's next row, so extracts with no open loans are filled with zeros.
    vintage_window = Window.partitionBy("vintage").orderBy("seen")
    extract_range = sequence(
        "seen", lead("seen", default=len(extracts)).over(vintage_window) - 1
    )
    extract_index = col("number")
    is_observed = extract_index == col("seen")
    balance = coalesce_zero(when(is_observed, col("balance")))
    return (
        cohorts_df.withColumns(
            {
                "covered": extract_range,
                "first_balance": first("balance").over(vintage_window),
            }
        )
        .withColumn("number", explode("covered"))
        .select(
            "vintage",
            extracts.date_at(extract_index).alias("extract_date"),
            (extract_index - extracts.number("vintage")).alias("age"),
            when(is_observed, col("contracts")).otherwise(0).alias("open_contracts"),
            balance.alias("balance"),
            safe_divide(balance, "first_balance").alias("balance_share"),
        )
    )
