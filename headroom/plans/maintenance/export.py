"""Export of the exposure report, partitioned by branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from headroom.functions.money import sum_known
from headroom.operators.balances import SUBTOTAL_KEY, merge_subtotals, subtotal_amount
from headroom.operators.limits import CUSTOMER_KEY
from headroom.operators.report import (
    REPORT_AMOUNTS,
    REPORT_KEY,
    customer_sort_keys,
    exposure_report,
)
from headroom.operators.rows import shuffle_before_sort
from headroom.operators.skew import get_salt_count, running_totals
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.published import publish
from headroom.sources.stored import delimited_text
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize, output_folder

UNASSIGNED = "unassigned"


def branch_subtotals(book: CreditBook) -> DataFrame:
    """Return the subtotals by branch, each with the sum of its positive amounts as `owed`."""
    return (
        book.positions()
        .groupBy(*SUBTOTAL_KEY, "branch")
        .agg(
            count("*").alias("row_count"),
            subtotal_amount(book.rules).alias("amount"),
            sum_known("amount", col("amount") > 0).alias("owed"),
        )
    )


def home_branches(subtotals_by_branch: DataFrame) -> DataFrame:
    """Return the `branch` where each customer owes most in each extract, breaking ties by the smallest code."""
    return (
        subtotals_by_branch.where(isnotnull("branch") & isnotnull("owed"))
        .groupBy(*CUSTOMER_KEY, "branch")
        .agg(F.sum("owed").alias("owed"))
        .groupBy(*CUSTOMER_KEY)
        .agg(F.min(struct(-col("owed"), "branch"))["branch"].alias("branch"))
    )


def branch_report_export(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    delimiter: str = "$",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Export each home branch's numbered report lines as delimited text with a header, and read them back.

    Files are written to `output`/extract_date=.../branch=... A large branch gets several, whose names sort
    in line order. A rerun replaces all of an extract's partitions, including those of now-empty branches.
    """
    book = CreditBook(spark, data, rules)
    subtotals_by_branch = materialize(branch_subtotals(book))
    customer_branches = home_branches(subtotals_by_branch).withColumnRenamed(
        "customer", "liability_number"
    )
    report = exposure_report(
        book.limit_summary(), merge_subtotals(subtotals_by_branch, rules)
    )
    lines = report.join(customer_branches, list(REPORT_KEY), "left").fillna(
        {"branch": UNASSIGNED}
    )
    partition_columns = ("extract_date", "branch")
    sorted_lines = (
        running_totals(
            shuffle_before_sort(lines),
            partition_columns,
            customer_sort_keys(),
            line_no=lit(1),
        )
        .select(*REPORT_KEY, "branch", "line_no", *REPORT_AMOUNTS)
        .repartitionByRange(get_salt_count(spark), *partition_columns, "line_no")
        .sortWithinPartitions(*partition_columns, "line_no")
    )
    output = output_folder(spark, output, "branch_export")
    return publish(
        sorted_lines,
        output,
        delimited_text(delimiter),
        ["branch"],
        covering=book.extracts("limit").dates,
    )
