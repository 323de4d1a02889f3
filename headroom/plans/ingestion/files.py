"""Validate, load and report on the raw statement files that offices deliver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from headroom.operators.extracts import Extracts
from headroom.operators.report import exposure_report, order_by_customer
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources import feed
from headroom.sources.layouts import STATEMENT_KINDS
from headroom.sources.published import publish
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data, Tables
from headroom.sources.workspace import in_parallel, materialize, output_folder


def validate_statement_files(spark: SparkSession, data: Data) -> DataFrame:
    """Return each delivered file's column names, its missing required columns, and whether it can be loaded."""
    tables = Tables(spark, data)
    line_counts = (
        tables.table("feed_lines")
        .where(col("raw_line") != "")
        .groupBy("file_id")
        .count()
    )
    return (
        feed.file_layouts(tables.table("feed_files"))
        .join(line_counts, "file_id", "left")
        .select(
            "file_id",
            "column_names",
            "missing_columns",
            "accepted",
            coalesce("count", lit(0)).alias("data_lines"),
        )
    )


def read_statement_files(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Parse the delivered lines, and return the status and the required fields of each.

    Writes a `<kind>_statement` table for each kind. The raw text of malformed lines, and of all lines
    from rejected or unknown files, goes to `quarantine`. A rerun overwrites all of these tables.
    """
    tables = Tables(spark, data)
    output = output_folder(spark, output, "statement_files")
    layouts = feed.file_layouts(tables.table("feed_files"))
    parsed = _materialize_parsed_lines(tables, layouts)
    routed = feed.route_lines(parsed)
    in_parallel(
        spark,
        lambda name: StoredTable(spark, f"{output}/{name}").overwrite(routed[name]),
        routed,
    )
    return parsed.where(
        col("status").isin(*feed.LOADABLE_STATUSES, "malformed")
    ).select(
        "line_id", "file_id", "statement_kind", "extract_date", "status", "field_values"
    )


def exposure_report_from_files(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the month-end pipeline, from delivered files to the stored limit summary and exposure report.

    An extract with a missing statement or a rejected file would understate exposure, so it is skipped
    and listed in `refused_extracts`; the others are still processed. Lines that cannot be loaded go to
    `quarantine`. A rerun overwrites the delivered extracts' partitions in every table and keeps the rest.
    """
    tables = Tables(spark, data)
    output = output_folder(spark, output, "month_end")
    layouts = materialize(feed.file_layouts(tables.table("feed_files")))
    parsed = _materialize_parsed_lines(tables, layouts)
    delivered_dates = Extracts.of(layouts).dates

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(spark, f"{output}/{name}")
        table.replace_partitions(df, covering=(*delivered_dates, None))
        return table.read(only=delivered_dates)

    error_tables = {
        "quarantine": feed.rejected_lines(parsed),
        "refused_extracts": feed.find_extract_errors(layouts),
    }
    _, rejected_extracts = in_parallel(
        spark, write_table, error_tables.keys(), error_tables.values()
    )
    usable_lines = parsed.where(
        ~col("extract_date").isin(*Extracts.of(rejected_extracts).dates)
    )
    statements = {
        f"{kind}_statement": feed.statement_rows(usable_lines, kind)
        for kind in STATEMENT_KINDS
    }
    book = CreditBook(spark, statements, rules)
    summary = write_table("limit_summary", book.limit_summary())
    report = order_by_customer(exposure_report(summary, book.subtotals()))
    published = publish(report, f"{output}/exposure_report", covering=delivered_dates)
    return published.where(col("extract_date").isin(*delivered_dates))


def _materialize_parsed_lines(tables: Tables, layouts: DataFrame) -> DataFrame:
    """Materialize the parsed lines, partitioned by destination so each statement and the quarantine can prune files."""
    return materialize(
        feed.parse_lines(tables.table("feed_lines"), layouts), "destination"
    )
