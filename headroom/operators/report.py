"""Join limits with balances for reporting.

Both sides of each join are aggregated by customer. They are co-partitioned and have one row per key,
so the joins need no extra shuffle and cannot be skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    inline,
    isnotnull,
    length,
    lit,
    struct,
)

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import add, coalesce_zero, safe_divide, sum_known
from headroom.operators.balances import BALANCE_COLUMNS, pivot_by_class
from headroom.operators.limits import (
    CUSTOMER_FIRST_KEY,
    CUSTOMER_KEY,
    GRANTED,
    GRANTED_COLUMNS,
    GRANTED_NON_REVOLVING,
    GRANTED_REVOLVING,
    REMAINING_COLUMNS,
)
from headroom.operators.rows import shuffle_before_sort
from headroom.rules import NON_REVOLVING, REVOLVING
from headroom.sources.layouts import require_columns

REPORT_KEY = ("extract_date", "liability_number")
REPORT_AMOUNTS = (*GRANTED_COLUMNS, *BALANCE_COLUMNS)
GRANTED_BY_CLASS = {REVOLVING: GRANTED_REVOLVING, NON_REVOLVING: GRANTED_NON_REVOLVING}
EXPOSURE_COLUMNS = {
    "loan": "loans",
    "overdraft": "overdrafts",
    "overdue": "overdue",
    "card": "cards",
    "guarantee": "guarantees",
    "lc": "lcs",
}


def exposure_report(summary: DataFrame, subtotals: DataFrame) -> DataFrame:
    """Left-join a limit summary to each customer's debt, guarantees and letters of credit by class.

    The summary's remaining amounts are dropped, and any extra input columns pass through. Missing
    balances are null. Customers without a limit and loans of unlisted products are excluded.
    """
    require_columns(summary, "the limit summary", (*REPORT_KEY, *GRANTED_COLUMNS))
    balances = pivot_by_class(subtotals).select(
        "extract_date", col("customer").alias("liability_number"), *BALANCE_COLUMNS
    )
    return summary.drop(*REMAINING_COLUMNS).join(balances, list(REPORT_KEY), "left")


def customer_sort_keys(key: str = "liability_number") -> list[Column]:
    """Return sort keys by length and then string value, giving numeric order for numbers. Nulls sort last."""
    return [asc_nulls_last(length(key)), asc_nulls_last(key)]


def order_by_customer(report: DataFrame) -> DataFrame:
    return shuffle_before_sort(report).orderBy("extract_date", *customer_sort_keys())


def limits_by_class(summary: DataFrame) -> DataFrame:
    """Unpivot a limit summary to one row per extract, `customer` and class, with the `granted` amount."""
    classes = [
        col(granted).alias(debt_class)
        for debt_class, granted in GRANTED_BY_CLASS.items()
    ]
    return summary.withColumnRenamed("liability_number", "customer").unpivot(
        CUSTOMER_KEY, classes, "loaiduno", "granted"
    )


def limit_breaches(report: DataFrame) -> DataFrame:
    """Return one row per valid customer and class whose reported balances exceed the limit for that class."""
    classes = [
        struct(
            lit(debt_class).alias("loaiduno"),
            col(granted).alias("granted"),
            add(
                *(
                    name
                    for name, (_, col_class) in BALANCE_COLUMNS.items()
                    if col_class == debt_class
                )
            ).alias("used"),
        )
        for debt_class, granted in GRANTED_BY_CLASS.items()
    ]
    return (
        report.where(is_valid_customer_key("liability_number"))
        .select(
            "extract_date",
            col("liability_number").alias("customer"),
            inline(array(*classes)),
        )
        .where("used > granted")
        .withColumn("excess", col("used") - col("granted"))
    )


def customer_exposure(
    summary: DataFrame, positions: DataFrame, **extra_filters: Column
) -> DataFrame:
    """Return each valid customer's total exposure by source, along with the granted limit.

    This risk view is more inclusive than the report: it covers customers without a limit and unlisted
    products, and an unparseable amount excludes only its own row. Each keyword argument adds a
    column that sums the positions matching its condition.
    """
    sum_filters = {
        name: col("source") == source for source, name in EXPOSURE_COLUMNS.items()
    }
    sum_filters |= {name: col(name) for name in extra_filters}
    balances = (
        positions.groupBy(
            *CUSTOMER_KEY,
            "source",
            *(condition.alias(name) for name, condition in extra_filters.items()),
        )
        .agg(F.sum("amount").alias("amount"))
        .repartition(*CUSTOMER_FIRST_KEY)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            *(
                sum_known("amount", condition).alias(name)
                for name, condition in sum_filters.items()
            )
        )
    )
    limits = summary.select(
        "extract_date", col("liability_number").alias("customer"), GRANTED
    )
    return (
        limits.join(balances, list(CUSTOMER_KEY), "full")
        .where(is_valid_customer_key())
        .select(
            *CUSTOMER_KEY,
            isnotnull(GRANTED).alias("has_limit"),
            coalesce_zero(GRANTED).alias("granted"),
            *(coalesce_zero(name).alias(name) for name in sum_filters),
            add(*EXPOSURE_COLUMNS.values()).alias("exposure"),
        )
        .withColumn("utilisation", safe_divide("exposure", "granted"))
    )


def overdue_customers(overdue_positions: DataFrame) -> DataFrame:
    """Return valid customers with a positive total overdue `amount`, ignoring unparseable amounts."""
    return (
        overdue_positions.groupBy(*CUSTOMER_KEY)
        .agg(F.sum("amount").alias("amount"))
        .where(is_valid_customer_key() & (col("amount") > 0))
    )
