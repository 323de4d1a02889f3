"""Customer-level trend analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
)

from headroom.functions.money import coalesce_zero, safe_divide
from headroom.operators.extracts import join_previous_extract, with_run_start
from headroom.operators.limits import CUSTOMER_KEY
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data


def rolling_exposure(
    spark: SparkSession, data: Data, *, period: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each customer's rolling average and peak exposure over the last `period` extracts.

    Includes the change since the previous extract. Exposure is treated as 0 for any extract in which
    the customer is missing.
    """
    book = CreditBook(spark, data, rules)
    extract_index = col("number")
    exposure = col("exposure")
    customer_window = Window.partitionBy("customer").orderBy(extract_index)
    rolling_window = customer_window.rangeBetween(1 - period, 0)
    window_size = least(extract_index + 1, lit(period))
    zero_if_missing = when(count("*").over(rolling_window) < window_size, 0)
    previous_exposure = coalesce_zero(
        F.max(exposure).over(customer_window.rangeBetween(-1, -1))
    )
    return (
        book.customer_exposure()
        .withColumn("number", book.extracts().number())
        .select(
            *CUSTOMER_KEY,
            exposure,
            safe_divide(F.sum(exposure).over(rolling_window), window_size).alias(
                "average_exposure"
            ),
            greatest(F.max(exposure).over(rolling_window), zero_if_missing).alias(
                "peak_exposure"
            ),
            when(extract_index > 0, exposure - previous_exposure).alias(
                "exposure_change"
            ),
        )
    )


def utilisation_migration(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customer transitions between limit utilisation bands since the previous extract."""
    book = CreditBook(spark, data, rules)
    exposure = col("exposure")
    granted = col("granted")
    band = (
        when(granted == 0, "no_limit")
        .when(exposure <= 0, "unused")
        .when(exposure * 2 <= granted, "low")
        .when(exposure <= granted, "high")
        .otherwise("over")
    )
    bands_df = book.customer_exposure().select(*CUSTOMER_KEY, band.alias("band"))
    from_band_total = F.sum("customer_count").over(
        Window.partitionBy("extract_date", "from_band")
    )
    return (
        join_previous_extract(bands_df, ["customer"], book.extracts())
        .groupBy(
            "extract_date",
            coalesce("before.band", lit("absent")).alias("from_band"),
            coalesce("now.band", lit("absent")).alias("to_band"),
        )
        .agg(count("*").alias("customer_count"))
        .withColumn("share", safe_divide("customer_count", from_band_total))
    )


def breach_spells(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each run of consecutive extracts in which a customer exceeded the total limit, with its peak excess."""
    book = CreditBook(spark, data, rules)
    extracts = book.extracts()
    breaches_df = (
        book.customer_exposure()
        .where("granted > 0 AND exposure > granted")
        .select(*CUSTOMER_KEY, (col("granted") - col("exposure")).alias("room"))
    )
    peak_breach = F.min(struct("room", "extract_date"))
    return (
        with_run_start(breaches_df, ["customer"], extracts)
        .groupBy("customer", col("run_start").alias("first_date"))
        .agg(
            F.max("extract_date").alias("last_date"),
            count("*").cast("int").alias("extract_count"),
            (-peak_breach["room"]).alias("peak_excess"),
            peak_breach["extract_date"].alias("peak_date"),
        )
        .withColumn("is_open", extracts.is_latest("last_date"))
    )


def dormant_limits(
    spark: SparkSession,
    data: Data,
    *,
    least_extracts: int = 3,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return customers whose limit has been unused for at least the last `least_extracts` extracts.

    These limits are candidates for cancellation.
    """
    book = CreditBook(spark, data, rules)
    extracts = book.extracts()
    usage_date = when(col("exposure") > 0, col("extract_date"))
    unused_df = (
        book.customer_exposure()
        .withColumn(
            "last_used",
            F.max(usage_date).over(
                Window.partitionBy("customer").orderBy("extract_date")
            ),
        )
        .where("granted > 0 AND exposure <= 0")
    )
    return (
        with_run_start(unused_df, ["customer"], extracts)
        .withColumn("idle_extracts", len(extracts) - extracts.number("run_start"))
        .where(extracts.is_latest() & (col("idle_extracts") >= least_extracts))
        .select(
            "customer",
            col("run_start").alias("idle_since"),
            "idle_extracts",
            "granted",
            "last_used",
        )
    )


def overdue_roll_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the share of overdue customers still overdue in the next extract, by delinquency age in extracts."""
    book = CreditBook(spark, data)
    extracts = book.extracts("overdue")
    next_run_start = lead("run_start").over(
        Window.partitionBy("customer").orderBy("extract_date")
    )
    return (
        with_run_start(book.overdue_customers(), ["customer"], extracts)
        .withColumn("rolls", next_run_start.eqNullSafe(col("run_start")))
        .where(~extracts.is_latest())
        .groupBy(
            "extract_date",
            (extracts.number() - extracts.number("run_start") + 1).alias("age"),
        )
        .agg(
            count("*").alias("customer_count"),
            F.sum("amount").alias("amount"),
            count_if("rolls").alias("rolled"),
            count_if(~col("rolls")).alias("cured"),
        )
        .withColumn("roll_rate", safe_divide("rolled", "customer_count"))
    )
