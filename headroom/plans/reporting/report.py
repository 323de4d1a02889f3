"""The exposure report: each customer's limits joined with their debt, guarantees and letters of credit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from headroom.operators import balances, report
from headroom.plans.book import CreditBook
from headroom.rules import (
    DEFAULT_RULES,
    NON_REVOLVING_PRODUCTS,
    REVOLVING_PRODUCTS,
    Rules,
)
from headroom.sources.layouts import BALANCE_SOURCES
from headroom.sources.published import is_published, publish
from headroom.sources.stored import PARQUET, FileFormat
from headroom.sources.tables import Data
from headroom.sources.workspace import output_folder

# Changes from the defaults: later excluded dates, product 5900 included, updated rates, three more products.
REVISED_RULES = Rules(
    excluded_change_dates=("20250901", "20251231"),
    ignored_products=("0000", "5999", "8000", "9700"),
    lc_rates={"USD": 26350, "EUR": 30800, "JPY": 170},
    revolving_products=(*REVOLVING_PRODUCTS, "4400"),
    non_revolving_products=(*NON_REVOLVING_PRODUCTS, "3300", "3700"),
    skip_unreadable_balances=True,
)


def save_exposure_report(
    summary: DataFrame,
    statements: Mapping[str, DataFrame],
    output: str,
    *,
    rules: Rules = DEFAULT_RULES,
    file_format: FileFormat = PARQUET,
    covering: Iterable[date] = (),
) -> DataFrame:
    """Build the report from a limit summary and the six balance statements, publish it and read it back.

    `statements` maps loan, overdraft, overdue, card, guarantee and lc to their DataFrames. Each extract has
    one partition directly under `output`, sorted by customer. The summary's extracts are overwritten,
    as are those in `covering` even if the summary has no rows for them. Other partitions are preserved.
    """
    if missing := [source for source in BALANCE_SOURCES if source not in statements]:
        raise ValueError(
            f"the exposure report also needs these statements: {', '.join(missing)}"
        )
    positions = balances.positions(
        {source: statements[source] for source in BALANCE_SOURCES}, rules
    )
    report_rows = report.exposure_report(summary, balances.subtotals(positions, rules))
    return publish(
        report.order_by_customer(report_rows), output, file_format, covering=covering
    )


def exposure_report(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Summarise the limits, join the balances, and publish the report for every extract."""
    book = CreditBook(spark, data, rules)
    output = output_folder(spark, output, "exposure_report")
    covering = book.extracts("limit").dates if is_published(spark, output) else ()
    return publish(
        report.order_by_customer(book.exposure_report()),
        output,
        file_format,
        covering=covering,
    )


def exposure_report_custom_rules(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = REVISED_RULES,
) -> DataFrame:
    """Publish the exposure report under revised rules, to preview a policy change.

    Settings not specified in `rules` keep their defaults.
    """
    return exposure_report(spark, data, output=output, rules=rules)


def customer_exposure(
    spark: SparkSession, data: Data, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each customer's total exposure by source and limit utilisation, with no exclusions."""
    return CreditBook(spark, data, rules).customer_exposure()
