"""Publish the report on time, and restate it when late rows arrive.

Three tables are maintained: `first_report` as originally published, `restatements`, and the current
`exposure_report`. The last two are derived only from the first and the statements, so applying
late rows is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from headroom.functions.fields import is_late
from headroom.functions.money import add
from headroom.operators import balances, limits
from headroom.operators.balances import BALANCE_COLUMNS
from headroom.operators.keyed import null_safe_join, upsert
from headroom.operators.limits import GRANTED
from headroom.operators.report import REPORT_AMOUNTS, REPORT_KEY, order_by_customer
from headroom.operators.rows import union_by_name
from headroom.plans.book import CreditBook
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import BALANCE_SOURCES, STATEMENT_KINDS
from headroom.sources.stored import StoredTable
from headroom.sources.tables import Data
from headroom.sources.workspace import materialize, output_folder


class _AggregatedBook(CreditBook):
    """A book built from precomputed counted limit lines and subtotals, the only inputs a report needs."""

    def __init__(self, lines: DataFrame, subtotals: DataFrame, rules: Rules) -> None:
        super().__init__(lines.sparkSession, {}, rules)
        self._lines, self._subtotals = lines, subtotals

    def counted_limits(self) -> DataFrame:
        return self._lines

    def subtotals(self, *sources: str) -> DataFrame:
        return (
            self._subtotals.where(col("source").isin(*sources))
            if sources
            else self._subtotals
        )


def _aggregate_by_lateness(book: CreditBook) -> tuple[DataFrame, DataFrame]:
    """Return the counted limit lines and the subtotals, computed separately for `on_time` rows and the rest."""
    is_on_time = coalesce(~is_late(), lit(False))
    subsets = {True: book.where(is_on_time), False: book.where(~is_on_time)}

    def union_subsets(view: Callable[[CreditBook], DataFrame]) -> DataFrame:
        return union_by_name(
            view(subset).withColumn("on_time", lit(on_time))
            for on_time, subset in subsets.items()
        )

    # Deduplicate loans across both subsets. A row is on time if any of its duplicates was.
    all_loans = union_subsets(
        lambda subset: balances.loans_with_duplicates(
            subset.statement("loan"), book.rules
        )
    )
    deduplicated_loans = all_loans.groupBy(*balances.LOAN_DEDUP_KEY).agg(
        bool_or("on_time").alias("on_time")
    )
    loan_subtotals = (
        balances.classify_loans(deduplicated_loans, book.rules)
        .groupBy(*balances.SUBTOTAL_KEY, "on_time")
        .agg(
            count("*").alias("row_count"),
            balances.subtotal_amount(book.rules).alias("amount"),
        )
    )
    other_sources = [source for source in BALANCE_SOURCES if source != "loan"]
    other_subtotals = union_subsets(lambda subset: subset.subtotals(*other_sources))
    return union_subsets(CreditBook.counted_limits), union_by_name(
        [loan_subtotals, other_subtotals]
    )


@contextmanager
def _first_and_final_reports(book: CreditBook) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the first and final reports, parsing and shuffling the statement rows once for both.

    The aggregated rows are persisted to executor disk until the context exits, partitioned by customer,
    so neither report needs its own shuffle. Each limit line or subtotal has at most two persisted rows.
    """
    with ExitStack() as cleanup:

        def persist(df: DataFrame) -> DataFrame:
            cleanup.callback(df.unpersist)
            return df.persist(StorageLevel.DISK_ONLY)

        lines, subtotals = (
            persist(df.repartition(*limits.CUSTOMER_FIRST_KEY))
            for df in _aggregate_by_lateness(book)
        )
        first_book = _AggregatedBook(
            lines.where("on_time"), subtotals.where("on_time"), book.rules
        )
        # A card covered by a parent in one subset stays covered in the union, since adding rows never removes a line.
        all_lines = limits.drop_cards_with_parent(
            limits.get_latest_limits(lines.drop("on_time"))
        )
        final_book = _AggregatedBook(
            persist(all_lines),
            persist(balances.merge_subtotals(subtotals, book.rules)),
            book.rules,
        )
        yield first_book.exposure_report(), final_book.exposure_report()


def publish_first_report(
    book: CreditBook, output: str, report: DataFrame | None = None
) -> None:
    """Write the report for the rows that met their extract's cut-off. Pass that `report` if it is already computed."""
    on_time_report = (
        book.where(~is_late()).exposure_report() if report is None else report
    )
    StoredTable(book.spark, f"{output}/first_report").replace_partitions(on_time_report)


def apply_late_rows(
    book: CreditBook, output: str, report: DataFrame | None = None
) -> DataFrame:
    """Update the stored report with late-arriving rows, and return the restatements.

    Only extracts with late rows are recomputed. Narrowing that to the affected customers would
    require shuffling their statement rows, which costs more than aggregating all rows in place.
    Pass the `report` for the whole book if it is already computed.
    """
    spark = book.spark
    arrivals = union_by_name(
        df.select("extract_date", "received_at")
        for df in book.statements(*STATEMENT_KINDS).values()
    )
    has_late_rows = dict(
        arrivals.groupBy("extract_date").agg(bool_or(is_late())).collect()
    )
    affected_dates = [day for day in has_late_rows if has_late_rows[day]]
    first_report = StoredTable(spark, f"{output}/first_report").read(only=has_late_rows)
    is_affected = col("extract_date").isin(*affected_dates)
    final_report = (
        book.where(is_affected).exposure_report()
        if report is None
        else report.where(is_affected)
    )
    amounts = struct(*REPORT_AMOUNTS)
    restated = materialize(
        null_safe_join(
            final_report,
            first_report.select(*REPORT_KEY, amounts.alias("first")),
            REPORT_KEY,
            "left",
        ).where(~amounts.eqNullSafe(col("first")))
    )

    was_reported = isnotnull("first")
    changes = restated.select(
        *REPORT_KEY,
        when(was_reported, "changed").otherwise("added").alias("change_type"),
        col(f"first.{GRANTED}").alias("first_total_hm"),
        col(GRANTED).alias("final_total_hm"),
        when(was_reported, add(*(f"first.{name}" for name in BALANCE_COLUMNS))).alias(
            "first_balance"
        ),
        add(*BALANCE_COLUMNS).alias("final_balance"),
    )
    restatements = StoredTable(spark, f"{output}/restatements")
    restatements.replace_partitions(changes, covering=affected_dates)
    current_report = upsert(first_report, restated.drop("first"), REPORT_KEY)
    StoredTable(spark, f"{output}/exposure_report").replace_partitions(
        order_by_customer(current_report)
    )
    return restatements.read()


def late_row_restatement(
    spark: SparkSession,
    data: Data,
    *,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the report from on-time rows, merge in the late rows, and return the customers whose figures changed."""
    book = CreditBook(spark, data, rules)
    output = output_folder(spark, output, "restatement")
    with _first_and_final_reports(book) as (first_report, final_report):
        publish_first_report(book, output, first_report)
        return apply_late_rows(book, output, final_report)
