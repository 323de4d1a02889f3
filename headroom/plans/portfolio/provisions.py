"""Monthly loan loss provisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import (
    MONEY,
    clamp_nonnegative,
    multiply,
    coalesce_zero,
    sum_or_zero,
)
from headroom.operators.extracts import join_previous_extract, run_length
from headroom.operators.limits import CUSTOMER_KEY
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import DEBT_SOURCES
from headroom.sources.tables import Data


def loan_loss_provisions(
    spark: SparkSession,
    data: Data,
    *,
    first_ages: tuple[int, ...] = (0, 1, 4, 7, 13),
    rates: tuple[float, ...] = (0, 0.05, 0.2, 0.5, 1),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign each borrower a debt group by time overdue, and compute the provision and its monthly change.

    `age` is the number of consecutive extracts in which a borrower has been overdue. `first_ages` gives each debt
    group's minimum age, and `rates` its provision rate, applied to the borrower's total debt. A borrower who
    leaves the portfolio gets a final row releasing the provision, so cumulative charges always equal the provision.
    """
    if len(first_ages) != len(rates) or list(first_ages) != sorted({0, *first_ages}):
        raise ValueError(
            "give one rate for each debt group, and first ages that rise from 0"
        )
    book = CreditBook(spark, data, rules)
    extracts = book.extracts(*DEBT_SOURCES)
    debt_group = sum((col("age") >= min_age).cast("int") for min_age in first_ages)
    provisions = (
        book.positions(*DEBT_SOURCES)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            clamp_nonnegative(sum_or_zero("amount")).alias("debt"),
            (sum_or_zero("amount", col("source") == "overdue") > 0).alias("is_overdue"),
        )
        .where(is_valid_customer_key())
        .withColumn("age", run_length(col("is_overdue"), ["customer"], extracts))
        .withColumn("debt_group", debt_group)
        .withColumn(
            "provision",
            multiply(col("debt"), get(lit(list(map(float, rates))), debt_group - 1)),
        )
    )
    return join_previous_extract(
        provisions, ["customer"], extracts, from_first=True
    ).select(
        *CUSTOMER_KEY,
        coalesce_zero("now.debt").alias("debt"),
        coalesce("now.age", lit(0)).alias("age"),
        coalesce("now.debt_group", lit(1)).alias("debt_group"),
        coalesce_zero("now.provision").alias("provision"),
        (coalesce_zero("now.provision") - coalesce_zero("before.provision"))
        .cast(MONEY)
        .alias("charge"),
    )
