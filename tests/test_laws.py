"""Test cross-job invariants that must hold for any input and need no reference implementation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from headroom import CreditBook, Shared
from headroom.functions.money import add
from headroom.jobs import all_jobs
from headroom.operators.balances import BALANCE_COLUMNS
from headroom.sources.layouts import STATEMENT_KINDS
from tests.awkward import make_edge_case_tables
from tests.builders import JAN, write_tables
from tests.comparing import assert_same_rows, collect_sorted

TABLES = make_edge_case_tables(seed=11)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data = Shared(write_tables(tmp_path_factory.mktemp("laws"), **TABLES))
    return lambda job: all_jobs()[job](spark, data)


def totals(df, value_col, *group_cols):
    return collect_sorted(df.groupBy("extract_date", *group_cols).agg(F.sum(value_col)))


def test_reports_are_invariant_to_row_order_partitioning_and_duplicate_loans_and_limits(
    spark, run, book
):
    rng = random.Random(0)
    duplicated = {
        kind: TABLES[kind] * (2 if kind in ("limit", "loan") else 1)
        for kind in STATEMENT_KINDS
    }
    shuffled = CreditBook(
        spark,
        book(
            **{kind: rng.sample(rows, len(rows)) for kind, rows in duplicated.items()}
        ),
    )
    repartitioned = {
        f"{kind}_statement": shuffled.statement(kind).repartition(5)
        for kind in STATEMENT_KINDS
    }
    assert_same_rows(
        CreditBook(spark, repartitioned).limit_summary(), run("limit_summary")
    )
    assert_same_rows(
        CreditBook(spark, repartitioned).exposure_report(), run("exposure_report")
    )


def test_exposure_report_customers_match_limit_summary(run):
    columns = ("extract_date", "liability_number", "total_hm")
    assert collect_sorted(run("exposure_report"), *columns) == collect_sorted(
        run("limit_summary"), *columns
    )


def test_reconciliation_matches_position_and_report_totals(run):
    reconciliation_df = run("report_reconciliation")
    reconciled_total = add(
        "dropped_key", "no_limit", "unclassified", "erased", "reported"
    )
    assert totals(reconciliation_df, reconciled_total, "source") == totals(
        run("exposure_positions"), "amount", "source"
    )
    # January has balances but no limit statement, so it has no report rows.
    assert totals(reconciliation_df, "reported") == sorted(
        [*totals(run("exposure_report"), add(*BALANCE_COLUMNS)), (JAN, 0)]
    )


def test_exclusion_reason_counts_sum_to_limit_row_count(run):
    assert totals(run("limit_exclusion_reasons"), "row_count") == totals(
        run("load_typed_limits"), lit(1)
    )


def test_movements_reconcile_opening_and_closing_balances(run):
    assert (
        run("exposure_movements")
        .where("opening + opened + increased - decreased - closed != closing")
        .isEmpty()
    )


def test_audit_sample_hits_sum_to_sample_size(run):
    assert {hits for _, hits in totals(run("audit_sample"), "hits")} == {200}


def test_every_level_of_the_cube_has_the_same_total(run):
    level_totals = {
        (day, amount)
        for day, _, amount in totals(run("exposure_cube"), "amount", "rolled_up")
    }
    assert sorted(level_totals) == totals(run("exposure_positions"), "amount")
