"""The credit book: the statements of a job under one set of rules, and the views that jobs start from."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession

from headroom.operators import balances, limits, report
from headroom.operators.extracts import Extracts
from headroom.operators.rows import union_by_name
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import BALANCE_SOURCES, STATEMENT_KINDS
from headroom.sources.tables import Data, Tables


def _shareable(method: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a view as worth storing when jobs under the same rules share their data."""

    @wraps(method)
    def view(book: CreditBook, *arguments: str) -> DataFrame:
        return book.view(
            (method.__name__, arguments, book.rules), lambda: method(book, *arguments)
        )

    return view


class CreditBook(Tables):
    """Where a method takes sources or kinds, giving none means all of them."""

    def __init__(
        self, spark: SparkSession, data: Data, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, data)
        self.rules = rules

    def where(self, condition: Column) -> CreditBook:
        """The book made of the statement rows that meet a condition, such as one extract's."""
        statements = self.statements(*STATEMENT_KINDS)
        tables = {
            f"{kind}_statement": statement.where(condition)
            for kind, statement in statements.items()
        }
        return CreditBook(self.spark, tables, self.rules)

    def extracts(self, *kinds: str) -> Extracts:
        return Extracts.of(*self.statements(*(kinds or STATEMENT_KINDS)).values())

    def typed_limits(self) -> DataFrame:
        return limits.typed_limits(self.statement("limit"), self.rules)

    def candidate_limits(self) -> DataFrame:
        return limits.candidate_limits(self.typed_limits(), self.rules)

    @_shareable
    def counted_limits(self) -> DataFrame:
        return limits.counted_limits(self.statement("limit"), self.rules)

    @_shareable
    def limit_summary(self) -> DataFrame:
        return limits.summarize_lines(self.counted_limits(), self.rules)

    def typed_balances(self, *sources: str) -> DataFrame:
        return union_by_name(
            balances.typed_balances(statement, source, self.rules)
            for source, statement in self.statements(
                *(sources or BALANCE_SOURCES)
            ).items()
        )

    @_shareable
    def _source_positions(self, source: str) -> DataFrame:
        return balances.build_source_positions(
            self.statement(source), source, self.rules
        )

    def positions(self, *sources: str) -> DataFrame:
        return union_by_name(
            map(self._source_positions, self.statements(*(sources or BALANCE_SOURCES)))
        )

    def subtotals(self, *sources: str) -> DataFrame:
        return balances.subtotals(self.positions(*sources), self.rules)

    @_shareable
    def exposure_report(self) -> DataFrame:
        return report.exposure_report(self.limit_summary(), self.subtotals())

    @_shareable
    def customer_exposure(self) -> DataFrame:
        return report.customer_exposure(self.limit_summary(), self.positions())

    def overdue_customers(self) -> DataFrame:
        return report.overdue_customers(self.positions("overdue"))
