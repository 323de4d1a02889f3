"""Monitoring of individual limit lines: utilisation, sub-limit allocation and expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from headroom.functions.codes import NO_PARENT, NO_PRODUCT, split_reference
from headroom.functions.fields import (
    NULL_STRING,
    parse_compact_date,
    is_valid_customer_key,
)
from headroom.functions.money import coalesce_zero, safe_divide, sum_known, sum_or_zero
from headroom.operators.limits import (
    CUSTOMER_KEY,
    LINE_KEY,
    filter_active_limits,
    get_latest_limits,
)
from headroom.operators.rows import with_columns_no_pushdown
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data

# Inclusive upper bound of each band, in days from the extract date.
EXPIRY_BANDS = {"past": -1, "d0_30": 30, "d31_90": 90, "d91_180": 180, "d181_365": 365}


def limit_line_utilisation(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the amount drawn on each parent and standalone line, reconciled against its stated remaining amount.

    A drawing on any product under a parent counts against the parent. `gap` is 0 where the statement's
    remaining amount agrees with the balances.
    """
    book = CreditBook(spark, data, rules)
    line_product_code = when(
        col("parent_code") == NO_PARENT, col("product_code")
    ).otherwise(NO_PRODUCT)
    drawings = (
        with_columns_no_pushdown(
            book.positions("loan", "overdue", "guarantee", "lc"),
            split_reference("reference"),
        )
        .withColumn("product_code", line_product_code)
        .groupBy(*LINE_KEY)
        .agg(count("*").alias("position_count"), F.sum("amount").alias("drawn"))
    )
    drawn = coalesce_zero("drawn")
    return (
        get_latest_limits(
            book.candidate_limits().where(
                is_valid_customer_key() & (col("kind") != "card")
            )
        )
        .join(drawings, list(LINE_KEY), "left")
        .select(
            *LINE_KEY,
            "granted",
            "remaining",
            coalesce("position_count", lit(0)).alias("position_count"),
            drawn.alias("drawn"),
            safe_divide(drawn, "granted").alias("utilisation"),
            (col("remaining") + drawn - col("granted")).alias("gap"),
        )
    )


def drawings_on_lapsed_limits(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the loans, guarantees and letters of credit booked against a limit serial that is not active.

    `status` is `unusable` (the reference has no serial), `other_serial_active` (the line was renewed
    but the booking was not moved), `lapsed` (no serial of the line is active) or `unknown` (no such line).
    """
    book = CreditBook(spark, data, rules)
    drawings = (
        with_columns_no_pushdown(
            book.positions("loan", "guarantee", "lc"), split_reference("reference")
        )
        .where(is_valid_customer_key())
        .groupBy(*LINE_KEY, "serial", "source")
        .agg(count("*").alias("position_count"), F.sum("amount").alias("amount"))
    )
    # Serials are two characters long, which bounds the size of the collected set.
    active_serials = collect_set(when(col("is_active"), col("serial")))
    lines = (
        book.typed_limits()
        .groupBy(*LINE_KEY)
        .agg(active_serials.alias("active_serials"))
    )
    status = (
        when(isnull("serial"), "unusable")
        .when(isnull("active_serials"), "unknown")
        .when(size("active_serials") == 0, "lapsed")
        .when(~array_contains("active_serials", col("serial")), "other_serial_active")
    )
    return (
        drawings.join(lines, list(LINE_KEY), "left")
        .withColumn("status", status)
        .where(isnotnull("status"))
        .groupBy(*CUSTOMER_KEY, "source", "status")
        .agg(
            F.sum("position_count").alias("position_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def sublimit_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Compare active sub-limit totals with their parent limit: `covered`, `over_allocated` or `orphan` (no parent)."""
    kind = col("kind")
    parents_and_sublimits = (
        CreditBook(spark, data)
        .typed_limits()
        .where(kind.isin("parent", "sub") & is_valid_customer_key())
    )
    status = (
        when(isnull("parent_granted"), "orphan")
        .when(col("sub_granted") > col("parent_granted"), "over_allocated")
        .otherwise("covered")
    )
    return (
        get_latest_limits(filter_active_limits(parents_and_sublimits))
        .groupBy(*CUSTOMER_KEY, "parent_code")
        .agg(
            count_if(kind == "sub").alias("sub_count"),
            sum_known("granted", kind == "sub").alias("sub_granted"),
            sum_known("granted", kind == "parent").alias("parent_granted"),
        )
        .where("sub_count > 0")
        .withColumn("status", status)
    )


def limit_expiry_ladder(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate counted limits by days-to-expiry band, to help plan the renewal review workload."""
    days_left = col("days_left")
    band = coalesce(
        *(when(days_left <= max_days, name) for name, max_days in EXPIRY_BANDS.items()),
        when(isnotnull(days_left), "over_365")
        .when(col("expiry_date") == NULL_STRING, "open_ended")
        .otherwise("unreadable"),
    )
    return (
        CreditBook(spark, data, rules)
        .counted_limits()
        .withColumn(
            "days_left", datediff(parse_compact_date("expiry_date"), "extract_date")
        )
        .groupBy("extract_date", "kind", band.alias("expiry_band"), "customer")
        .agg(
            count("*").alias("lines"),
            F.sum("granted").alias("granted"),
            F.sum("remaining").alias("remaining"),
        )
        .groupBy("extract_date", "kind", "expiry_band")
        .agg(
            F.sum("lines").alias("line_count"),
            count_if(is_valid_customer_key()).alias("customer_count"),
            sum_or_zero("granted").alias("granted"),
            sum_or_zero("remaining").alias("remaining"),
        )
    )
