"""Tests for the table maintenance jobs: recovery after interruption and idempotent reruns."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from headroom import CreditBook, Rules, read_table, save_exposure_report
from headroom.plans.maintenance import restatement
from headroom.plans.maintenance.backfill import backfill
from headroom.plans.maintenance.export import branch_report_export
from headroom.plans.maintenance.history import limit_history
from headroom.plans.maintenance.register import loan_register_upsert, read_register
from headroom.plans.maintenance.restatement import (
    apply_late_rows,
    late_row_restatement,
    publish_first_report,
)
from headroom.plans.reporting.editions import publish_report
from headroom.sources.layouts import BALANCE_SOURCES
from headroom.sources.stored import StoredTable
from tests.awkward import DAYS
from tests.builders import APR, CARD, FEB, JAN, MAR, PARENT, after, balance, limit, loan
from tests.comparing import assert_same_rows, expected_rows, collect_sorted
from tests.stopping import stopped_before_commit


def test_saving_one_extract_preserves_other_partitions(spark, book, output):
    credit_book = CreditBook(
        spark,
        book(
            limit=[limit(1, PARENT, 10), limit(1, PARENT, 20, day=FEB)],
            loan=[loan(1, 5)],
        ),
    )
    for day in (JAN, FEB):
        summary_df = credit_book.limit_summary().where(col("extract_date") == day)
        stored_df = save_exposure_report(
            summary_df, credit_book.statements(*BALANCE_SOURCES), output
        )
    assert collect_sorted(stored_df, "extract_date", "total_hm", "duno_quayvong") == [
        (JAN, 10, 5),
        (FEB, 20, None),
    ]


def test_backfill_resumes_after_interruption_and_is_idempotent(
    spark, awkward_book, output
):
    credit_book = CreditBook(spark, awkward_book)
    with stopped_before_commit(output, version=2):
        backfill(credit_book, DAYS, output)
    assert set(collect_sorted(read_table(spark, output), "extract_date")) == {
        (DAYS[0],),
        (DAYS[1],),
    }

    assert backfill(credit_book, DAYS, output) == [FEB, MAR, APR]
    assert backfill(credit_book, DAYS, output) == []
    assert_same_rows(
        read_table(spark, output), expected_rows(awkward_book, "exposure_report")
    )


def test_restatement_matches_full_report_and_is_idempotent(spark, awkward_book, output):
    restatements_df = late_row_restatement(spark, awkward_book, output=output)
    assert_same_rows(
        apply_late_rows(CreditBook(spark, awkward_book), output), restatements_df
    )
    assert_same_rows(
        read_table(spark, f"{output}/exposure_report"),
        expected_rows(awkward_book, "exposure_report"),
    )


def restate_in_two_runs(spark, data, *, output, **options):
    publish_first_report(CreditBook(spark, data, **options), output)
    return apply_late_rows(CreditBook(spark, data, **options), output)


@pytest.mark.parametrize("skip_unreadable", [False, True])
def test_one_run_and_two_run_restatements_match_on_edge_cases(
    spark, book, output, skip_unreadable
):
    late = {"received_at": after(JAN, days=3)}
    rules = Rules(skip_unreadable_balances=skip_unreadable)
    limits = [limit(key, PARENT, 10) for key in (None, 1, 2, 3, 4)] + [
        limit(5, CARD, 3),
        limit(1, CARD, 1, day=FEB),
    ]
    limits += [
        limit(None, PARENT, 20, serial="02", **late),
        limit(1, PARENT, 10, **late),
        limit(1, CARD, 8, **late),
    ]
    limits += [limit(5, PARENT, 30, **late), limit(6, PARENT, 40, **late)]
    loans = [
        loan(1, 5, contract=None),
        loan("01", "5.0", contract=None, **late),
        loan(None, 9, **late),
        loan(6, 2),
    ]
    loans += [
        loan(2, 5),
        loan(2, None, **late),
        loan(3, 7, received_at=None),
        loan(3, 7, **late),
    ]
    data = book(
        limit=limits,
        loan=loans,
        card=[balance("card", 4, -6), balance("card", 4, -6, **late)],
    )

    restatements_df = late_row_restatement(
        spark, data, output=f"{output}/one", rules=rules
    )
    restate_in_two_runs(spark, data, output=f"{output}/two", rules=rules)
    for table in ("first_report", "restatements", "exposure_report"):
        assert_same_rows(
            read_table(spark, f"{output}/one/{table}"),
            read_table(spark, f"{output}/two/{table}"),
        )
    zeroed = [] if skip_unreadable else [("2", 10, 0)]
    others = [("3", 10, 7), ("4", 10, 12), ("5", 30, 0), ("6", 40, 2), (None, 20, 0)]
    assert (
        collect_sorted(
            restatements_df, "liability_number", "final_total_hm", "final_balance"
        )
        == zeroed + others
    )


def test_final_report_does_not_reaggregate_statements_or_leak_cached_rdds(
    spark, book, output, monkeypatch
):
    materialize = restatement.materialize
    scanned_files = []
    monkeypatch.setattr(
        restatement,
        "materialize",
        lambda df: scanned_files.extend(df.inputFiles()) or materialize(df),
    )
    data = book(
        limit=[limit(1, PARENT, 10)],
        loan=[loan(1, 4), loan(1, 5, received_at=after(JAN, days=3))],
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert collect_sorted(
        late_row_restatement(spark, data, output=output),
        "first_balance",
        "final_balance",
    ) == [(4, 9)]
    assert scanned_files and all("/first_report/" in file for file in scanned_files)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_history_merge_is_incremental_and_idempotent(spark, book, output):
    unchanged = [
        limit(1, PARENT, 10, remaining=day.month, day=day)
        for day in (JAN, FEB, MAR, APR)
    ]
    reopened = [
        limit(2, PARENT, 10),
        limit(2, PARENT, 10, day=MAR),
        limit(2, PARENT, 20, day=APR),
    ]
    rows = unchanged + reopened
    with stopped_before_commit(output, version=3):
        limit_history(spark, book(limit=rows), output=output)
    later_extracts = book(limit=[row for row in rows if row["extract_date"] >= FEB])
    for _ in range(2):
        assert collect_sorted(limit_history(spark, later_extracts, output=output)) == [
            ("1", JAN, None, True, 10, 0),
            ("2", JAN, FEB, False, 10, 0),
            ("2", MAR, APR, False, 10, 0),
            ("2", APR, None, True, 20, 0),
        ]


@pytest.mark.parametrize("order", [(JAN, MAR, APR, FEB), (FEB, APR, JAN, MAR)])
def test_history_merges_out_of_order_extracts(spark, book, output, order):
    granted = {
        1: (10, 10, 10, 10),
        2: (10, 20, 10, 10),
        3: (10, 0, 10, 0),
        4: (0, 5, 0, 0),
        5: (10, 30, 30, 0),
    }
    for day in order:
        rows = [
            limit(key, PARENT, amounts[day.month - 1], day=day)
            for key, amounts in granted.items()
        ]
        history_df = limit_history(spark, book(limit=rows), output=output)
    assert collect_sorted(
        history_df,
        "customer",
        "valid_from",
        "valid_to",
        "is_current",
        "total_hm_quayvong",
    ) == [
        ("1", JAN, None, True, 10),
        ("2", JAN, FEB, False, 10),
        ("2", FEB, MAR, False, 20),
        ("2", MAR, None, True, 10),
        ("3", JAN, FEB, False, 10),
        ("3", MAR, APR, False, 10),
        ("4", FEB, MAR, False, 5),
        ("5", JAN, FEB, False, 10),
        ("5", FEB, APR, False, 30),
    ]


def test_same_month_upserts_preserve_quarantine_and_rewrite_only_affected_buckets(
    spark, book, output
):
    loans = [loan(1, 5, contract=f"C{i}") for i in range(40)]
    first_batch = book(
        loan=[*loans, loan(1, 1, contract=None), loan(1, 1, contract=None)]
    )
    second_batch = book(loan=[loan(1, 9, contract="C3"), loan(2, 2, contract="")])
    loan_register_upsert(spark, first_batch, output=output, buckets=4)
    old_dirs = set(StoredTable(spark, f"{output}/register").folders())
    loan_register_upsert(spark, second_batch, output=output)
    assert (
        len(old_dirs),
        len(old_dirs - set(StoredTable(spark, f"{output}/register").folders())),
    ) == (4, 1)
    assert collect_sorted(
        loan_register_upsert(spark, first_batch, output=output), "amount"
    ) == [(5,)] * 39 + [(9,)]
    assert collect_sorted(read_table(spark, f"{output}/quarantine"), "amount_lcy") == [
        ("1",),
        ("1",),
        ("2",),
    ]


def test_published_report_has_one_edition_per_extract_sorted_by_customer(
    spark, book, output
):
    limits = [
        limit(key, PARENT, 10, holder=1, day=day)
        for key in (None, "null", 100, 20, 3)
        for day in (JAN, FEB)
    ]
    late_loans = [
        loan(3, 7, day=day, received_at=after(day, days=3)) for day in (JAN, FEB)
    ]
    publish_report(spark, book(limit=limits, loan=late_loans), output=output)
    published_rows = [
        (
            path.parent.relative_to(output).as_posix(),
            row["liability_number"],
            row["edition"],
            row["duno_quayvong"],
        )
        for path in sorted(Path(output).rglob("[!._]*.*"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert published_rows == [
        (
            f"extract_date={day}",
            key,
            edition,
            "7.0000" if (key, day) == ("3", JAN) else "",
        )
        for day, edition in ((JAN, "final"), (FEB, "provisional"))
        for key in ("3", "20", "100", "null", "")
    ]


def test_register_upsert_handles_interruption_late_rows_and_replay(spark, book, output):
    late_loan = loan(1, 100, day=JAN, received_at=after(APR, days=1))
    data = book(
        loan=[
            loan(1, 90, day=FEB),
            late_loan,
            loan(2, 5, contract="null"),
            loan(3, 7, contract="C2"),
        ]
    )
    columns = ("contract", "amount", "first_seen", "last_seen", "is_open")
    with stopped_before_commit("register", version=3):
        loan_register_upsert(spark, data, output=output)
    closed_row = ("C2", 7, JAN, JAN, False)
    assert collect_sorted(read_register(spark, output), *columns) == [
        ("C1", 90, FEB, FEB, True),
        closed_row,
    ]

    for _ in range(2):
        assert collect_sorted(
            loan_register_upsert(spark, data, output=output), *columns
        ) == [("C1", 90, JAN, FEB, True), closed_row]
        assert collect_sorted(
            read_table(spark, f"{output}/quarantine"), "ld_id", "amount_lcy"
        ) == [("null", "5")]


def test_branch_export_writes_sorted_files_with_headers_and_overwrites_on_rerun(
    spark, book, output
):
    customers = range(5, 125)
    limits = [limit(customer, PARENT, 10) for customer in customers]
    branch_report_export(
        spark, book(limit=limits, loan=[loan(5, 1, branch="OLD")]), output=output
    )
    branch_report_export(
        spark,
        book(limit=limits, loan=[loan(customer, 1) for customer in customers]),
        output=output,
    )

    [partition_dir] = {path.parent for path in Path(output).rglob("*.csv")}
    assert partition_dir == Path(output, f"extract_date={JAN}", "branch=B1")
    files = [
        path.read_text().splitlines() for path in sorted(partition_dir.glob("*.csv"))
    ]
    assert all(
        lines[0].startswith("liability_number$line_no$total_hm_quayvong$")
        for lines in files
    )
    assert [line for lines in files for line in lines[1:]] == [
        f"{customer}${line_no}$10.0000$0.0000$10.0000$$1.0000$$$$"
        for line_no, customer in enumerate(customers, 1)
    ]
