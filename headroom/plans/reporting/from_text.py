"""Build the limit summary and the exposure report directly from delimited text files.

See `read_statement` for parsing behaviour and the meaning of `extract_date` and `multi_line`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_count

from headroom.functions.fields import normalize_key
from headroom.operators.keyed import null_safe_join
from headroom.operators.limits import limit_summary
from headroom.operators.report import REPORT_KEY
from headroom.plans.reporting.report import save_exposure_report
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.stored import PARQUET, FileFormat
from headroom.sources.text_files import read_statement
from headroom.sources.workspace import in_parallel


def limit_summary_from_text(
    spark: SparkSession,
    path: str | Sequence[str],
    delimiter: str,
    extract_date: date | None,
    *,
    multi_line: bool = False,
    count_records: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the limit summary, an input to the exposure report, from a limit statement with a header row.

    `count_records` adds two control totals so the sender can check for dropped or truncated records:
    `limit_records`, the customer's record count, and `note_breaks`, the number of line feeds in their notes.
    """
    statement = read_statement(
        spark,
        path,
        "limit",
        delimiter,
        extract_date,
        multi_line=multi_line,
        keep=["note"],
    )
    summary = limit_summary(statement, rules)
    if not count_records:
        return summary
    control_totals = statement.groupBy(
        "extract_date", normalize_key("liability_number").alias("liability_number")
    ).agg(
        count("*").alias("limit_records"),
        coalesce(F.sum(regexp_count("note", lit("\n"))), lit(0)).alias("note_breaks"),
    )
    return null_safe_join(summary, control_totals, REPORT_KEY, "inner")


def exposure_report_from_text(
    summary: DataFrame,
    paths: Mapping[str, str | Sequence[str]],
    delimiter: str,
    extract_date: date | None,
    output: str,
    *,
    multi_line: bool = False,
    rules: Rules = DEFAULT_RULES,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Build, publish and return the report from a limit summary and the files of the six balance statements.

    `paths` maps loan, overdraft, overdue, card, guarantee and lc to their files. If `extract_date` is set,
    other extracts, in the summary or already at `output`, are neither modified nor returned.
    """
    spark = summary.sparkSession

    def read_source(source: str) -> DataFrame:
        return read_statement(
            spark, paths[source], source, delimiter, extract_date, multi_line=multi_line
        )

    statements = dict(zip(paths, in_parallel(spark, read_source, paths), strict=True))
    date_filter, covering = (
        (col("extract_date") == extract_date, [extract_date])
        if extract_date
        else (lit(True), [])
    )
    return save_exposure_report(
        summary.where(date_filter),
        statements,
        output,
        rules=rules,
        file_format=file_format,
        covering=covering,
    ).where(date_filter)
