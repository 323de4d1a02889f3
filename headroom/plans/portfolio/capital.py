"""Exposure at default (EAD) per customer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from headroom.functions.money import add, clamp_nonnegative, multiply
from headroom.operators.limits import CUSTOMER_KEY
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.tables import Data

# The credit conversion factors of the Basel standardised approach for direct credit substitutes,
# short-term trade letters of credit and commitments.
CONVERSION_FACTORS = {"guarantees": 1.0, "lcs": 0.2, "undrawn": 0.4}


def exposure_at_default(
    spark: SparkSession,
    data: Data,
    *,
    guarantee_factor: float = CONVERSION_FACTORS["guarantees"],
    lc_factor: float = CONVERSION_FACTORS["lcs"],
    undrawn_factor: float = CONVERSION_FACTORS["undrawn"],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute EAD per customer: debt plus guarantees, LCs and undrawn limit weighted by their conversion factors."""
    factors = {
        "guarantees": guarantee_factor,
        "lcs": lc_factor,
        "undrawn": undrawn_factor,
    }
    return with_exposure_at_default(
        CreditBook(spark, data, rules).customer_exposure(), factors
    )


def with_exposure_at_default(
    exposures: DataFrame,
    factors: Mapping[str, float] = CONVERSION_FACTORS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each customer's exposure components, floored at 0, and their weighted sum `at_default`."""
    components = {
        "debt": add("loans", "overdrafts", "overdue", "cards"),
        "guarantees": col("guarantees"),
        "lcs": col("lcs"),
    }
    clamped_cols = [
        clamp_nonnegative(amount).alias(name) for name, amount in components.items()
    ]
    weighted_cols = [
        multiply(col(name), lit(factor)) for name, factor in factors.items()
    ]
    return (
        exposures.select(*CUSTOMER_KEY, "granted", *clamped_cols, *keep)
        .withColumn("undrawn", clamp_nonnegative(col("granted") - add(*components)))
        .withColumn("at_default", add("debt", *weighted_cols))
    )
