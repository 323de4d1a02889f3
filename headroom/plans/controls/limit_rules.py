"""Audit the rows excluded and the totals zeroed by the limit summary rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from headroom.functions.money import add, sum_or_zero
from headroom.operators import limits
from headroom.operators.keyed import null_safe_join
from headroom.operators.rows import union_by_name
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import LAYOUTS
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize, output_folder


def limit_exclusion_reasons(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile all limit rows, returning the row count and granted amount counted or excluded by each rule.

    Also writes each excluded row with its raw values and the first matching exclusion reason.
    """
    book = CreditBook(spark, data, rules)
    raw_columns = LAYOUTS["limit"].required
    # Row IDs distinguish a counted row from exact duplicates. Materialize them, as a retry may change them.
    limit_rows = materialize(
        book.typed_limits().select(
            *dict.fromkeys((*limits.LINE_COLUMNS, *raw_columns)),
            _row_exclusion_reason(rules).alias("reason"),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    candidates = limit_rows.where(isnull("reason"))
    counted = limits.drop_cards_with_parent(limits.get_latest_limits(candidates))
    counted = materialize(
        counted.select(*limits.CUSTOMER_KEY, "kind", "granted", "row_id")
    )
    excluded_candidates = _explain_excluded_candidates(
        candidates.join(counted, "row_id", "left_anti"), counted
    )

    extract_dates = book.extracts("limit").dates
    excluded = union_by_name(
        [limit_rows.where(isnotnull("reason")), excluded_candidates]
    )
    table = StoredTable(spark, output_folder(spark, output, "excluded_limits"))
    table.replace_partitions(
        excluded.select("extract_date", "reason", *raw_columns, "granted"),
        extract_dates,
    )
    return (
        union_by_name(
            [
                table.read(only=extract_dates),
                counted.withColumn("reason", lit("counted")),
            ]
        )
        .groupBy("extract_date", "reason")
        .agg(count("*").alias("row_count"), sum_or_zero("granted").alias("granted"))
    )


def _row_exclusion_reason(rules: Rules) -> Column:
    """Return a typed row's exclusion reason based on that row alone, or null if it is a candidate."""
    kind = col("kind")
    return (
        when(kind.isin("malformed", "sub", "ignored"), kind)
        .when(limits.has_excluded_change_date(rules), "excluded_date_time")
        .when(isnull("granted") | (col("granted") <= 0), "no_amount")
        .when(isnull("statement_date") | isnull("expiry_date"), "no_date")
        .when(~col("is_active"), "expired")
    )


def _explain_excluded_candidates(excluded: DataFrame, counted: DataFrame) -> DataFrame:
    """Add a `reason` to each excluded candidate. Only card rows need the parent lookup."""
    is_card = col("kind") == "card"
    with_parent = materialize(
        counted.where(col("kind") == "parent").select(*limits.CUSTOMER_KEY).distinct()
    )
    with_parent = with_parent.withColumn("has_parent", lit(True))
    cards = null_safe_join(
        excluded.where(is_card), with_parent, limits.CUSTOMER_KEY, "left"
    )
    reason = when(col("has_parent"), "card_under_parent").otherwise("superseded")
    return union_by_name([cards, excluded.where(~is_card)]).withColumn("reason", reason)


def limit_rule_impact(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return reported and corrected totals for customers where an anomalous line zeroes an entire sum."""
    lenient_rules = replace(
        rules,
        sum_mixed_parents=True,
        skip_missing_flags=True,
        skip_unreadable_card_remaining=True,
    )
    versions = {
        "reported": limits.kind_totals(rules),
        "corrected": limits.kind_totals(lenient_rules),
    }
    measures = {
        "granted": (limits.GRANTED_REVOLVING, limits.GRANTED_NON_REVOLVING),
        "remaining": (limits.REMAINING_REVOLVING, limits.REMAINING_NON_REVOLVING),
    }
    agg_exprs = {
        f"{version}_{measure}": add(*(totals[name] for name in class_columns))
        for measure, class_columns in measures.items()
        for version, totals in versions.items()
    }
    return (
        CreditBook(spark, data, rules)
        .counted_limits()
        .groupBy(*limits.CUSTOMER_KEY, "kind")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy(*limits.CUSTOMER_KEY)
        .agg(*(sum_or_zero(name).alias(name) for name in agg_exprs))
        .where(
            "reported_granted != corrected_granted OR reported_remaining != corrected_remaining"
        )
    )
