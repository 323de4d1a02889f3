"""Backfill of the stored report for past extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from headroom.functions.money import sum_or_zero
from headroom.operators.report import REPORT_AMOUNTS, order_by_customer
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import output_folder


def backfill(
    book: CreditBook,
    extracts: Sequence[date],
    output: str,
    extracts_per_commit: int = 3,
) -> list[date]:
    """Write the report for the `extracts` not yet marked complete, and return their dates.

    An extract is marked complete in the same commit that publishes its rows. A partial write from
    an interrupted run is never visible to readers, and its extract is rebuilt on the next run.
    """
    table = StoredTable(book.spark, output)
    completed = table.notes().get("complete", [])
    pending = [day for day in extracts if day.isoformat() not in completed]
    for batch_dates in batched(pending, extracts_per_commit):
        completed = sorted([*completed, *(day.isoformat() for day in batch_dates)])
        report = book.where(col("extract_date").isin(*batch_dates)).exposure_report()
        table.replace_partitions(
            order_by_customer(report), covering=batch_dates, complete=completed
        )
    return pending


def report_backfill(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the report for every extract, and return the control totals of the stored table.

    The first pass builds the older half. The second resumes from the table's metadata alone,
    as it would after an interruption.
    """
    book = CreditBook(spark, data, rules)
    output = output_folder(spark, output, "report_backfill")
    extracts = book.extracts().dates
    backfill(book, extracts[: len(extracts) // 2], output)
    backfill(book, extracts, output)
    stored = StoredTable(spark, output).read() if extracts else book.exposure_report()
    return stored.groupBy("extract_date").agg(
        count("*").alias("row_count"),
        *(sum_or_zero(name).alias(name) for name in REPORT_AMOUNTS),
    )
