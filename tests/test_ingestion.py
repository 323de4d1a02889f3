"""Test the tables that ingestion jobs write in addition to the rows they return."""

from __future__ import annotations

import pytest

from headroom import CreditBook, MissingColumnsError, read_table
from headroom.plans.controls.limit_rules import limit_exclusion_reasons
from headroom.plans.ingestion.files import (
    exposure_report_from_files,
    read_statement_files,
)
from headroom.plans.ingestion.typed import load_typed_balances, load_typed_limits
from tests.awkward import DAYS
from tests.builders import CARD, FEB, JAN, PARENT, SUB, balance, limit, loan
from tests.comparing import (
    assert_every_line_is_stored_once,
    assert_same_rows,
    collect_sorted,
)


def test_each_line_is_loaded_or_quarantined_exactly_once_across_reruns(
    spark, awkward_book, output
):
    for _ in range(2):
        read_statement_files(spark, awkward_book, output=output)
    assert_every_line_is_stored_once(spark, awkward_book, output)


def test_month_end_run_is_idempotent_and_records_rejection_reasons(
    spark, awkward_book, output
):
    table_names = ("quarantine", "refused_extracts", "limit_summary", "exposure_report")
    exposure_report_from_files(spark, awkward_book, output=output)
    first_run = {
        name: read_table(spark, f"{output}/{name}").toArrow() for name in table_names
    }
    exposure_report_from_files(spark, awkward_book, output=output)
    for name in table_names:
        assert_same_rows(read_table(spark, f"{output}/{name}"), first_run[name])

    rejections = set(
        collect_sorted(
            first_run["refused_extracts"], "extract_date", "statement_kind", "reason"
        )
    )
    assert {
        (JAN, "limit", "no file"),
        (DAYS[1], "deposit", "unknown statement kind"),
    } < rejections
    assert (
        DAYS[1],
        "lc",
        "missing columns: cif_id, os_lc_amount, contract_ccy, credit_line",
    ) in rejections
    reported_dates = {
        day for (day,) in collect_sorted(first_run["limit_summary"], "extract_date")
    }
    assert reported_dates == set(DAYS) - {day for day, _, _ in rejections}


def test_reloading_an_extract_overwrites_only_that_extract(spark, book, output):
    load_typed_limits(
        spark,
        book(limit=[limit(1, PARENT, 10), limit(1, PARENT, 20, day=FEB)]),
        output=output,
    )
    stored_df = load_typed_limits(
        spark, book(limit=[limit(2, CARD, 30, day=FEB)]), output=output
    )
    assert collect_sorted(stored_df, "extract_date", "customer", "granted") == [
        (JAN, "1", 10),
        (FEB, "2", 30),
    ]


def test_reloading_a_statement_overwrites_only_its_rows(spark, book, output):
    load_typed_balances(
        spark,
        book(loan=[loan(1, 1), loan(1, 2, day=FEB)], lc=[balance("lc", 1, 3)]),
        output=output,
    )
    stored_df = load_typed_balances(
        spark, book(loan=[loan(1, 4)]), sources=["loan"], output=output
    )
    assert collect_sorted(stored_df, "extract_date", "source", "amount") == [
        (JAN, "lc", 3),
        (JAN, "loan", 4),
        (FEB, "loan", 2),
    ]


def test_load_raises_on_missing_required_column(spark, book):
    cards_df = CreditBook(spark, book()).statement("card").drop("current_bal")
    with pytest.raises(
        MissingColumnsError,
        match="the card statement lacks required columns: current_bal",
    ):
        load_typed_balances(spark, {"card_statement": cards_df}, sources=["card"])


def test_every_excluded_limit_row_is_stored_with_its_reason(spark, book, output):
    latest_limit = limit(1, PARENT, 10, serial="02")
    rows = [
        latest_limit,
        latest_limit,
        limit(1, PARENT, 20),
        limit(1, CARD, 30),
        limit(1, SUB, 40),
        limit(2, CARD, "x"),
    ]
    limit_exclusion_reasons(spark, book(limit=rows), output=output)
    assert collect_sorted(read_table(spark, output), "internal_amount", "reason") == [
        ("10", "superseded"),
        ("20", "superseded"),
        ("30", "card_under_parent"),
        ("40", "sub"),
        ("x", "no_amount"),
    ]
