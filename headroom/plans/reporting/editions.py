"""Publish report editions: provisional at the cut-off, and final once late-arriving rows are included."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from headroom.functions.fields import is_late
from headroom.operators.report import REPORT_AMOUNTS, REPORT_KEY, order_by_customer
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.published import publish
from headroom.sources.stored import delimited_text
from headroom.sources.tables import Data
from headroom.sources.workspace import output_folder


def publish_edition(
    book: CreditBook,
    edition: str,
    extracts: Iterable[date],
    output: str,
    delimiter: str,
) -> DataFrame:
    """Overwrite the report partitions for `extracts` as delimited text with a header; return all rows at `output`."""
    extracts = list(extracts)
    report = book.where(col("extract_date").isin(extracts)).exposure_report()
    tagged_report = report.select(
        *REPORT_KEY, lit(edition).alias("edition"), *REPORT_AMOUNTS
    )
    return publish(
        order_by_customer(tagged_report),
        output,
        delimited_text(delimiter),
        covering=extracts,
    )


def publish_report(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    delimiter: str = ",",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish every extract as provisional from its on-time rows, then republish all but the latest as final.

    Returns the published rows. `folder` is each row's partition directory under `output`.
    """
    book = CreditBook(spark, data, rules)
    output = output_folder(spark, output, "published_report")
    extracts = book.extracts().dates
    publish_edition(book.where(~is_late()), "provisional", extracts, output, delimiter)
    published = publish_edition(book, "final", extracts[:-1], output, delimiter)
    folder = regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+$", 1)
    return published.select(
        *REPORT_KEY, folder.alias("folder"), "edition", *REPORT_AMOUNTS
    )
