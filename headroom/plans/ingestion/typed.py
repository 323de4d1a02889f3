"""Typed copies of the statements, so that analysts need not parse text. Invalid values never fail a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import BALANCE_SOURCES
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import output_folder

TYPED_LIMIT_COLUMNS = (
    "extract_date",
    "limit_id",
    "customer",
    "parent_code",
    "product_code",
    "serial",
    "kind",
    "statement_date",
    "expiry_date",
    "flag",
    "granted",
    "remaining",
    "is_active",
)


def load_typed_limits(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write every limit row with its id components, parsed fields and `is_active` flag.

    Reloading an extract overwrites only that extract's partition. Returns the whole stored table.
    """
    table = StoredTable(spark, output_folder(spark, output, "typed_limits"))
    table.replace_partitions(
        CreditBook(spark, data, rules).typed_limits().select(*TYPED_LIMIT_COLUMNS)
    )
    return table.read()


def load_typed_balances(
    spark: SparkSession,
    data: Data,
    *,
    sources: Sequence[str] = BALANCE_SOURCES,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the balance statements to one table with a common schema and a `source` column.

    Reloading one source's extract overwrites only that partition. Returns the whole stored table.
    """
    table = StoredTable(
        spark,
        output_folder(spark, output, "typed_balances"),
        ("extract_date", "source"),
    )
    table.replace_partitions(CreditBook(spark, data, rules).typed_balances(*sources))
    return table.read()
