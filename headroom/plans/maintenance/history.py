"""A versioned history (SCD Type 2) of each customer's granted limits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, sequence, when

from headroom.functions.fields import is_valid_customer_key
from headroom.functions.money import MONEY
from headroom.operators.extracts import Extracts, with_run_start
from headroom.operators.limits import GRANTED_NON_REVOLVING, GRANTED_REVOLVING
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize, output_folder

TRACKED_COLUMNS = (GRANTED_REVOLVING, GRANTED_NON_REVOLVING)
HISTORY_SCHEMA = (
    "customer string, valid_from date, valid_to date, is_current boolean, "
    f"{GRANTED_REVOLVING} {MONEY}, {GRANTED_NON_REVOLVING} {MONEY}"
)


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the history table, partitioned by `valid_to` so an in-order merge never rewrites closed versions."""
    return StoredTable(spark, path, partition_by=("valid_to",))


def merged_extracts(history: StoredTable) -> list[date]:
    return [date.fromisoformat(day) for day in history.notes().get("merged", [])]


def merge_extract(history: StoredTable, summary: DataFrame, extract_date: date) -> None:
    """Merge one extract of a limit summary, unless it is already merged. Extracts may arrive in any order."""
    if extract_date in (merged_dates := merged_extracts(history)):
        return
    incoming = summary.where(
        (col("extract_date") == extract_date)
        & is_valid_customer_key("liability_number")
    ).select(
        col("liability_number").alias("customer"),
        *TRACKED_COLUMNS,
        col("extract_date").alias("valid_from"),
    )
    extracts = Extracts(tuple(sorted([*merged_dates, extract_date])))
    affected_partitions = [None, *(day for day in merged_dates if day > extract_date)]
    affected = history.read_or_empty(HISTORY_SCHEMA, only=affected_partitions)
    is_latest = extract_date == extracts.dates[-1]
    versions = (
        _merge_latest_extract(affected, incoming, extract_date)
        if is_latest
        else _merge_late_extract(affected, incoming, extract_date, extracts)
    )
    versions = versions.select(
        "customer",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *TRACKED_COLUMNS,
    )
    history.append(
        versions,
        dropping=affected_partitions,
        merged=[day.isoformat() for day in extracts.dates],
    )


def _merge_latest_extract(
    current: DataFrame, incoming: DataFrame, extract_date: date
) -> DataFrame:
    """Keep unchanged versions open, close changed or missing ones, and open versions for new amounts."""
    valid_to = when(F.max("valid_from") != extract_date, lit(extract_date))
    return (
        current.select(*incoming.columns)
        .unionByName(incoming)
        .groupBy("customer", *TRACKED_COLUMNS)
        .agg(F.min("valid_from").alias("valid_from"), valid_to.alias("valid_to"))
    )


def _merge_late_extract(
    versions: DataFrame, incoming: DataFrame, extract_date: date, extracts: Extracts
) -> DataFrame:
    """Merge an out-of-order extract: explode versions into one row per extract, then rebuild the validity intervals."""
    last_extract_number = coalesce(extracts.number("valid_to"), lit(len(extracts))) - 1
    snapshots = (
        versions.withColumn(
            "number",
            explode(sequence(extracts.number("valid_from"), last_extract_number)),
        )
        .select(
            "customer",
            *TRACKED_COLUMNS,
            extracts.date_at(col("number")).alias("extract_date"),
        )
        .where(col("extract_date") != extract_date)
        .unionByName(incoming.withColumnRenamed("valid_from", "extract_date"))
    )
    return (
        with_run_start(snapshots, ["customer", *TRACKED_COLUMNS], extracts)
        .groupBy("customer", *TRACKED_COLUMNS, col("run_start").alias("valid_from"))
        .agg(extracts.date_at(F.max(extracts.number()) + 1).alias("valid_to"))
    )


def limit_history(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge pending extracts into the history and return it, with one row per customer and period of unchanged limits."""
    book = CreditBook(spark, data, rules)
    history = history_table(spark, output_folder(spark, output, "limit_history"))
    if pending := sorted(
        set(book.extracts("limit").dates) - set(merged_extracts(history))
    ):
        summary = materialize(
            book.limit_summary().where(col("extract_date").isin(*pending)),
            "extract_date",
        )
        for extract_date in pending:
            merge_extract(history, summary, extract_date)
    return history.read_or_empty(HISTORY_SCHEMA)
