"""FX revaluation and stress testing of the portfolio, which the report values at fixed rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    trim,
    upper,
    when,
)

from headroom.functions.money import (
    RATE,
    convert_currency,
    multiply,
    sum_known,
    sum_or_zero,
)
from headroom.operators.extracts import Extracts
from headroom.operators.limits import CUSTOMER_KEY
from headroom.operators.report import customer_exposure
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize

LOCAL_CURRENCY = "VND"


def get_effective_rates(quotes: DataFrame, extracts: Extracts) -> DataFrame:
    """Return the latest positive rate per currency as of each extract date, breaking ties by latest `published_at`."""
    return (
        quotes.where("rate > 0")
        .withColumn("extract_date", explode(extracts.as_array()))
        .where("rate_date <= extract_date")
        .groupBy("extract_date", "currency")
        .agg(F.max(struct("rate_date", "published_at", "rate")).alias("quote"))
        .select("extract_date", "currency", "quote.rate", "quote.rate_date")
    )


def lc_revaluation(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Revalue letters of credit at each extract date's market rate and compare with the reported value.

    Unlike the report, this trims and upper-cases currency codes. A currency with no quote
    as of the extract date is not revalued.
    """
    book = CreditBook(spark, data, rules)
    amount = col("amount")
    currency = col("currency")
    currency_code = upper(trim(currency))
    holdings = (
        book.typed_balances("lc")
        .withColumn("booked", convert_currency(amount, currency, rules.lc_rates))
        .withColumn(
            "currency",
            when(~currency_code.isin("", "NULL"), currency_code).otherwise(
                LOCAL_CURRENCY
            ),
        )
        .groupBy(*CUSTOMER_KEY, "currency")
        .agg(sum_known(amount).alias("amount"), sum_known("booked").alias("booked"))
        .where(isnotnull(amount))
    )
    # Materialize the rates so Spark knows their size and broadcasts them instead of shuffling by currency.
    rates = materialize(
        get_effective_rates(book.table("fx_rates"), book.extracts("lc"))
    )
    return (
        holdings.join(rates, ["extract_date", "currency"], "left")
        .withColumn(
            "rate",
            when(currency == LOCAL_CURRENCY, 1).otherwise(col("rate")).cast(RATE),
        )
        .withColumn("rate_date", when(currency != LOCAL_CURRENCY, col("rate_date")))
        .select(
            *holdings.columns,
            "rate",
            "rate_date",
            multiply(amount, col("rate")).alias("revalued"),
        )
        .withColumn("difference", col("revalued") - col("booked"))
    )


def currency_stress(
    spark: SparkSession,
    data: Data,
    *,
    shocks: Sequence[int] = (-10, 0, 5, 10, 20, 30),
    currencies: Sequence[str] = ("USD", "EUR"),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count limit breaches and sum the excess exposure under each FX shock.

    Each shock, in percent, is applied to the guarantees and letters of credit issued in `currencies`.
    """
    book = CreditBook(spark, data, rules)
    is_foreign = col("currency").isin(*currencies)
    exposure = col("exposure")
    granted = col("granted")
    stressed = col("stressed")
    in_breach = stressed > granted
    return (
        customer_exposure(book.limit_summary(), book.positions(), foreign=is_foreign)
        .where(granted > 0)
        .withColumn("shock_percent", explode(lit(list(shocks))))
        .withColumn(
            "stressed",
            multiply(col("foreign"), col("shock_percent") / 100, plus=exposure),
        )
        .groupBy("extract_date", "shock_percent")
        .agg(
            sum_known(stressed).alias("stressed_exposure"),
            count_if(in_breach).alias("breaches"),
            count_if(in_breach & (exposure <= granted)).alias("new_breaches"),
            sum_or_zero(stressed - granted, in_breach).alias("excess"),
        )
    )
