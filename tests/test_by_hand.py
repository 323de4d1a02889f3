"""Test jobs on small inputs against hand-calculated results, covering ties, nulls and boundary values."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from headroom.jobs import all_jobs
from tests.builders import (
    APR,
    CARD,
    FEB,
    JAN,
    MAR,
    OTHER_PARENT,
    PARENT,
    STANDALONE,
    SUB,
    after,
    balance,
    limit,
    loan,
)
from tests.comparing import collect_sorted

MONTHS = (JAN, FEB, MAR, APR)
REVOLVING = "quayvong"
FIXED = "khongquayvong"
OTHER = "khac"


@pytest.fixture
def run(spark, book):
    return lambda job, options=None, **tables: collect_sorted(
        all_jobs()[job](spark, book(**tables), **options or {})
    )


def make_monthly_rows(row_factory, amounts_by_key):
    """Build one row per key and month, skipping months with no amount."""
    return [
        row_factory(key, amount, day)
        for key, amounts in amounts_by_key.items()
        for day, amount in zip(MONTHS, amounts)
        if amount is not None
    ]


def make_monthly_limits(amounts_by_key):
    return make_monthly_rows(
        lambda key, amount, day: limit(key, PARENT, amount, day=day), amounts_by_key
    )


def make_monthly_balances(amounts_by_key, kind="loan"):
    return make_monthly_rows(
        lambda key, amount, day: balance(
            kind, key, amount, contract=f"C{key}", day=day
        ),
        amounts_by_key,
    )


def test_limit_rule_impact(run):
    mixed_flags = [
        limit(1, PARENT, 500, 300),
        limit(1, OTHER_PARENT, 200, 50, flag="Y"),
    ]
    unflagged = [
        limit(None, STANDALONE, 70, 7),
        limit(None, "0002000", 9, 1, flag=None),
    ]
    cards = [limit(3, CARD, 10, 4), limit(3, "0004200", 20, "null")]
    already_clamped = [
        limit(4, PARENT, 500, -1),
        limit(4, OTHER_PARENT, 200, 50, flag="Y"),
    ]
    assert run(
        "limit_rule_impact", limit=mixed_flags + unflagged + cards + already_clamped
    ) == [
        (JAN, "1", 700, 700, 50, 350),
        (JAN, "3", 30, 30, 0, 4),
        (JAN, None, 0, 70, 7, 7),
    ]


def test_statement_quality_profile(run):
    loans = [
        loan(None, "1,000"),
        loan(None, "1,000"),
        loan("000", 1, txn_date="31/01/2026"),
    ]
    loans += [loan("null", 1, txn_date="1/30/2026", received_at=after(JAN, days=3))]
    loans += [
        loan(1, 1, received_at=after(JAN, days=3, microseconds=-1)),
        loan(1, "1.0"),
    ]
    limits = [limit(1, PARENT, 5, None)]
    lcs = [balance("lc", " ", 1)]
    assert run("statement_quality_profile", loan=loans, limit=limits, lc=lcs) == [
        ("lc", JAN, 1, 0, 1, 0, 0, 0, 0, 0),
        ("limit", JAN, 1, 0, 0, 0, 1, 0, 0, 0),
        ("loan", JAN, 6, 1, 2, 2, 2, 1, 1, 1),
    ]


def test_short_deliveries(run):
    row_counts = {
        "half": (6, 3, 0),
        "late": (6, 2, 1),
        "short": (6, 1, 1),
        "gone": (5, 0, 0),
    }
    row_counts |= {"tiny": (4, 0, 0), None: (6, 0, 0)}
    loans = []
    for branch, (previous, on_time, late) in row_counts.items():
        loans += [loan(1, 1, branch=branch)] * previous + [
            loan(1, 1, branch=branch, day=FEB)
        ] * on_time
        loans += [
            loan(1, 1, branch=branch, day=FEB, received_at=after(FEB, days=3))
        ] * late
    assert run("short_deliveries", loan=loans) == [
        (FEB, "loan", "gone", 5, 0, 0, "missing"),
        (FEB, "loan", "late", 6, 2, 3, "late"),
        (FEB, "loan", "short", 6, 1, 2, "short"),
    ]


def test_repeated_contract_audit(run):
    rows = {
        "A": [(1, "200"), ("01", "200.0")],
        "B": [(1, -5), (1, "x")],
        "C": [(1, "x"), (None, "")],
        "D": [(1, 1)],
    }
    rows[None] = [(1, 1), (1, 1)]
    loans = [
        loan(*row, contract=contract)
        for contract, contract_rows in rows.items()
        for row in contract_rows
    ]
    assert run(
        "repeated_contract_audit",
        loan=loans,
        card=[balance("card", 1, 1, contract="D")],
    ) == [
        (JAN, "loan", "A", 2, 1, 1, "repeated", 200, 200),
        (JAN, "loan", "B", 2, 1, 2, "conflicting", -5, -5),
        (JAN, "loan", "C", 2, 2, 1, "shared", None, None),
    ]


def test_classify_limit_references(run):
    loans = [
        loan(1, 1, reference=ref)
        for ref in ("0001700.01", "0001700.01", "1800.01", "2000.10", "", None)
    ]
    lcs = [balance("lc", 1, 1, reference=ref) for ref in ("0102000.01", "1800.01")]
    assert run("classify_limit_references", loan=loans, lc=lcs) == [
        ("lc", "0102000.01", "102000.01", "2000", True, FIXED, 1),
        ("lc", "1800.01", "1800.01", "1800", False, REVOLVING, 1),
        ("loan", "", None, None, False, OTHER, 1),
        ("loan", "0001700.01", "1700.01", "1700", True, REVOLVING, 2),
        ("loan", "1800.01", "1800.01", "1800", False, OTHER, 1),
        ("loan", "2000.10", "2000.1", None, False, OTHER, 1),
        ("loan", None, None, None, False, OTHER, 1),
    ]


def test_erased_subtotals(run):
    loans = [
        loan(1, 30),
        loan(1, "30.0"),
        loan(1, -4),
        loan(1, "x"),
        loan(2, 9),
        loan(None, "", reference=None),
    ]
    lcs = [balance("lc", 1, 2, currency="USD"), balance("lc", 1, None)]
    assert run(
        "erased_subtotals", loan=loans, lc=lcs, card=[balance("card", 1, "x")]
    ) == [
        (JAN, "lc", "1", REVOLVING, 2, 1, 52_000),
        (JAN, "loan", "1", REVOLVING, 3, 1, 26),
        (JAN, "loan", None, OTHER, 1, 1, 0),
    ]


def test_reference_format_impact(run):
    loans = [loan(1, 5, reference="0101000.01")] * 2 + [
        loan(1, "x", reference="2000.10"),
        loan(1, 3, reference=None),
    ]
    lcs = [balance("lc", 1, 1, currency="EUR", reference="2000.10")]
    assert run("reference_format_impact", loan=loans, lc=lcs) == [
        (JAN, "lc", REVOLVING, FIXED, 1, 31_000),
        (JAN, "loan", OTHER, OTHER, 1, 3),
        (JAN, "loan", OTHER, FIXED, 1, 0),
        (JAN, "loan", REVOLVING, OTHER, 2, 10),
    ]


def test_limit_cover_allocation(run):
    balances = [
        ("C10", 40),
        ("C10", 20),
        ("C2", 50),
        ("C3", 1),
        (None, 9),
        ("C0", -9),
        ("C1", "x"),
    ]
    loans = [loan(1, amount, contract=contract) for contract, amount in balances]
    loans += [loan(1, 7, contract="F", reference="2000.01"), loan(2, 100), loan(3, 8)]
    assert run(
        "limit_cover_allocation",
        loan=loans,
        limit=make_monthly_limits({1: [100], 2: [100]}),
    ) == [
        (JAN, "1", FIXED, "F", 7, 0, 7),
        (JAN, "1", REVOLVING, "C10", 60, 60, 0),
        (JAN, "1", REVOLVING, "C2", 50, 40, 10),
        (JAN, "1", REVOLVING, "C3", 1, 0, 1),
        (JAN, "2", REVOLVING, "C1", 100, 100, 0),
        (JAN, "3", REVOLVING, "C1", 8, 0, 8),
    ]


def test_limit_line_utilisation(run):
    limits = [
        limit(1, PARENT, 200, 140),
        limit(1, STANDALONE, 50, None),
        limit(1, "0002000", 10, 10),
    ]
    limits += [limit(2, CARD, 5)]
    drawn = {
        "0101000.07": 30,
        "102000": 20,
        "1000.02": 50,
        "1000.03": "x",
        "10101000.01": 999,
        None: 999,
    }
    loans = [
        loan(1, amount, reference=reference) for reference, amount in drawn.items()
    ]
    assert run("limit_line_utilisation", limit=limits, loan=loans) == [
        (JAN, "1", "000", "1000", 50, None, 2, 50, 1.0, None),
        (JAN, "1", "000", "2000", 10, 10, 0, 0, 0.0, 0),
        (JAN, "1", "010", "0000", 200, 140, 2, 50, 0.25, -10),
    ]


def test_drawings_on_lapsed_limits(run):
    limits = [limit(1, STANDALONE, 9, serial="10", expiry_date="20260131")]
    limits += [limit(1, "0002000", 9, expiry_date="20260130")] * 2
    drawn = {
        "1000.10": 1,
        "1000.01": 2,
        "2000.01": 4,
        "3000.01": "x",
        "1000": 8,
        None: 16,
    }
    loans = [
        loan(1, amount, reference=reference) for reference, amount in drawn.items()
    ]
    assert run(
        "drawings_on_lapsed_limits", limit=limits, loan=[*loans, loan(0, 1)]
    ) == [
        (JAN, "1", "loan", "lapsed", 1, 4),
        (JAN, "1", "loan", "other_serial_active", 1, 2),
        (JAN, "1", "loan", "unknown", 1, 0),
        (JAN, "1", "loan", "unusable", 2, 24),
    ]


def test_sublimit_coverage(run):
    covered = [
        limit(1, SUB, 999),
        limit(1, SUB, 60, serial="02"),
        limit(1, SUB, 59, serial="02"),
    ]
    covered += [limit(1, "0102000", 40, flag=None)]
    others = [limit(2, SUB, 101), limit(2, "0201000", 5), limit(None, SUB, 5)]
    assert run(
        "sublimit_coverage",
        limit=covered + others + make_monthly_limits({1: [100], 2: [100]}),
    ) == [
        (JAN, "1", "010", 2, 100, 100, "covered"),
        (JAN, "2", "010", 1, 101, 100, "over_allocated"),
        (JAN, "2", "020", 1, 5, None, "orphan"),
    ]


def test_limit_expiry_ladder(run):
    day_offsets = (-1, 0, 30, 31, 90, 91, 180, 181, 365, 366)
    expiries = [f"{JAN + timedelta(offset):%Y%m%d}" for offset in day_offsets] + [
        "null",
        "20270230",
    ]
    limits = [
        limit(key, PARENT, 10, -1, expiry_date=expiry, txn_date="1/1/2026")
        for key, expiry in enumerate(expiries, 1)
    ]
    assert run(
        "limit_expiry_ladder",
        limit=[*limits, limit(None, PARENT, 5, None, expiry_date="null")],
    ) == [
        *(
            (JAN, "parent", band, 2, 2, 20, -2)
            for band in ("d0_30", "d181_365", "d31_90", "d91_180")
        ),
        (JAN, "parent", "open_ended", 2, 1, 15, -1),
        *(
            (JAN, "parent", band, 1, 1, 10, -1)
            for band in ("over_365", "past", "unreadable")
        ),
    ]


def test_top_exposures(run):
    loans = make_monthly_balances(
        {5: [40], 9: [25], 10: [25], 2: [10], 3: [0], 4: [-50], None: [999]}
    )
    assert run(
        "top_exposures", {"top": 2}, loan=loans, limit=make_monthly_limits({5: [70]})
    ) == [
        (JAN, 1, "5", 40, 70, 0.4, 0.4),
        (JAN, 2, "10", 25, 0, 0.25, 0.65),
    ]


def test_exposure_concentration(run):
    loans = make_monthly_balances(
        {1: [60, 7], 2: [20], 3: [10], 4: [10], 5: [0], 6: ["x"], None: [999]}
    )
    assert run("exposure_concentration", loan=loans) == [
        (JAN, 4, 100, approx(0.42), approx(0.4), 0.6, 2),
        (FEB, 1, 7, 1.0, 0.0, 1.0, 1),
    ]


def test_utilisation_percentiles(run):
    limits = make_monthly_limits(
        {1: [100], 2: [100], 3: [200], 4: [100], 5: [10**9], 6: [5 * 10**10]}
    )
    loans = make_monthly_balances(
        {1: ["x"], 2: [20], 3: [40], 4: [120], 5: [10**9], 7: [999]}
    )
    assert run("utilisation_percentiles", limit=limits, loan=loans) == [
        (JAN, "large", 1, *[0.0] * 6),
        (JAN, "medium", 1, *[1.0] * 6),
        (JAN, "small", 4, *map(approx, (0.36, 0.15, 0.2, 0.45, 0.9, 1.17))),
    ]


def test_lc_revaluation(run):
    prior_day = date(2026, 1, 30)
    rate_rows = [
        (prior_day, "USD", 9, 1),
        (prior_day, "USD", 2, 2),
        (prior_day, "USD", 3, 2),
        (JAN, "USD", 0, 3),
        (JAN, "USD", None, 3),
    ]
    rate_rows += [
        (FEB, "USD", 7, 4),
        (JAN, "JPY", Decimal("0.5"), 1),
        (FEB, "CNY", 1, 1),
    ]
    quotes = [
        {
            "rate_date": day,
            "currency": currency,
            "rate": rate,
            "published_at": after(JAN, hours=hour),
        }
        for day, currency, rate, hour in rate_rows
    ]
    balances = [
        ("USD", 1),
        (" usd", 4),
        ("USD", "x"),
        ("JPY", "-0.0001"),
        ("CNY", 8),
        (None, 5),
        ("null", 1),
    ]
    assert run(
        "lc_revaluation",
        fx_rates=quotes,
        lc=[balance("lc", 1, amount, currency=c) for c, amount in balances],
    ) == [
        (JAN, "1", "CNY", 8, 8, None, None, None, None),
        (
            JAN,
            "1",
            "JPY",
            Decimal("-0.0001"),
            Decimal("-0.0001"),
            0.5,
            JAN,
            Decimal("-0.0001"),
            0,
        ),
        (JAN, "1", "USD", 5, 26_004, 3, prior_day, 15, -25_989),
        (JAN, "1", "VND", 6, 6, 1, None, 6, 0),
    ]


def test_currency_stress(run):
    balances = [
        (1, 100, "USD"),
        (2, 100, "EUR"),
        (3, 100, "usd"),
        (3, "x", "USD"),
        (4, 999, "USD"),
    ]
    guarantees = [
        balance("guarantee", key, amount, currency=currency)
        for key, amount, currency in balances
    ]
    assert run(
        "currency_stress",
        guarantee=guarantees,
        limit=make_monthly_limits({1: [110], 2: [95], 3: [100]}),
    ) == [
        (JAN, -10, 280, 0, 0, 0),
        (JAN, 0, 300, 1, 0, 5),
        (JAN, 5, 310, 1, 0, 10),
        (JAN, 10, 320, 1, 0, 15),
        (JAN, 20, 340, 2, 1, 35),
        (JAN, 30, 360, 2, 1, 55),
    ]


def test_exposure_at_default(run):
    assert run(
        "exposure_at_default",
        limit=make_monthly_limits({1: [1000], 2: [100], 3: [100]}),
        loan=make_monthly_balances({1: [300], 2: [100], 3: [-20], 4: [7], None: [9]}),
        guarantee=make_monthly_balances({1: [100], 4: ["x"]}, "guarantee"),
        lc=make_monthly_balances({1: [100]}, "lc"),
    ) == [
        (JAN, "1", 1000, 300, 100, 100, 500, 620),
        (JAN, "2", 100, 100, 0, 0, 0, 100),
        (JAN, "3", 100, 0, 0, 0, 100, 40),
        (JAN, "4", 0, 7, 0, 0, 0, 7),
    ]


def test_loan_loss_provisions(run):
    overdue = make_monthly_balances(
        {1: [20] * 4, 2: [10, 0, 10, None], 3: ["0.001", None, 10, 10], None: [9]},
        "overdue",
    )
    loans = make_monthly_balances({1: [80, 80, "x", 180], 3: [None, None, -50, None]})
    assert run("loan_loss_provisions", overdue=overdue, loan=loans) == [
        (JAN, "1", 100, 1, 2, 5, 5),
        (JAN, "2", 10, 1, 2, 0.5, 0.5),
        (JAN, "3", Decimal("0.001"), 1, 2, Decimal("0.0001"), Decimal("0.0001")),
        (FEB, "1", 100, 2, 2, 5, 0),
        (FEB, "2", 0, 0, 1, 0, -0.5),
        (FEB, "3", 0, 0, 1, 0, Decimal("-0.0001")),
        (MAR, "1", 20, 3, 2, 1, -4),
        (MAR, "2", 10, 1, 2, 0.5, 0.5),
        (MAR, "3", 0, 1, 2, 0, 0),
        (APR, "1", 200, 4, 3, 40, 39),
        (APR, "2", 0, 0, 1, 0, -0.5),
        (APR, "3", 10, 2, 2, 0.5, 0.5),
    ]


def test_provisions_increase_with_debt_group(run):
    overdue = [
        balance("overdue", 1, 100, day=JAN + timedelta(30 * month))
        for month in range(14)
    ]
    expected = [(2, 5)] * 3 + [(3, 20)] * 3 + [(4, 50)] * 6 + [(5, 100)] * 2
    assert [
        row[4:6] for row in run("loan_loss_provisions", overdue=overdue)
    ] == expected


def test_limit_changes(run):
    previous = [limit(key, PARENT, 10, serial="02", flag=None) for key in range(1, 7)]
    changes = {
        2: {"serial": "01", "granted": 11},
        3: {"granted": 11, "flag": "N"},
        4: {"granted": 9},
        5: {"flag": ""},
    }
    changes |= {6: {"remaining": 3}, 7: {}, None: {}}
    defaults = {"granted": 10, "serial": "02", "flag": None, "day": FEB}
    assert run(
        "limit_changes",
        limit=previous
        + [
            limit(key, PARENT, **defaults | overrides)
            for key, overrides in changes.items()
        ],
    ) == [
        (FEB, "1", "010", "0000", "closed", "02", None, 10, None),
        (FEB, "2", "010", "0000", "renewed", "02", "01", 10, 11),
        (FEB, "3", "010", "0000", "raised", "02", "02", 10, 11),
        (FEB, "4", "010", "0000", "cut", "02", "02", 10, 9),
        (FEB, "5", "010", "0000", "reflagged", "02", "02", 10, 10),
        (FEB, "7", "010", "0000", "opened", None, "02", None, 10),
    ]


def test_loan_reclassifications(run):
    previous = [
        loan(1, 10, contract=contract)
        for contract in ("A", "B", "C", "D", "gone", None)
    ]
    current = [
        ("A", 1, 9, "1000.10"),
        ("B", None, "x", "1000.01"),
        ("C", 1, 4, "1000.01"),
        ("C", 2, 5, "2000.01"),
    ]
    current += [("D", 1, 3, "1100.02"), (None, 2, 1, None), ("new", 2, 1, None)]
    loans = [
        loan(key, amount, contract=contract, reference=ref, day=FEB)
        for contract, key, amount, ref in current
    ]
    assert run("loan_reclassifications", loan=previous + loans) == [
        (FEB, "A", REVOLVING, OTHER, "1", "1", 9),
        (FEB, "B", REVOLVING, REVOLVING, "1", None, 0),
        (FEB, "C", REVOLVING, "mixed", "1", "1", 9),
    ]


def test_loan_vintage_runoff(run):
    loans = make_monthly_balances(
        {1: [60, None, 25], None: [40, 10], 3: [None, "x"]}
    ) + [loan(1, 999, contract=None)]
    assert run("loan_vintage_runoff", loan=loans + loans[:1]) == [
        (JAN, JAN, 0, 2, 100, 1.0),
        (JAN, FEB, 1, 1, 10, 0.1),
        (JAN, MAR, 2, 1, 25, 0.25),
        (FEB, FEB, 0, 1, 0, None),
        (FEB, MAR, 1, 0, 0, None),
    ]


def test_rolling_exposure(run):
    assert run(
        "rolling_exposure",
        loan=make_monthly_balances({1: [90, None, 30, 30], 2: [None, -8], None: [5]}),
    ) == [
        (JAN, "1", 90, 90.0, 90, None),
        (FEB, "2", -8, -4.0, 0, -8),
        (MAR, "1", 30, 40.0, 90, 30),
        (APR, "1", 30, 20.0, 30, 0),
    ]


def test_utilisation_migration(run):
    limits = make_monthly_limits(
        {1: [100, 100], 2: [100, 100], 3: [100, 100], 4: [100]}
    )
    loans = make_monthly_balances(
        {1: [50, 51], 2: [1, 50], 3: [100, 101], 4: ["x"], 5: [None, 1], None: [1, 1]}
    )
    assert run("utilisation_migration", limit=limits, loan=loans) == [
        (FEB, "absent", "no_limit", 1, 1.0),
        (FEB, "high", "over", 1, 1.0),
        (FEB, "low", "high", 1, 0.5),
        (FEB, "low", "low", 1, 0.5),
        (FEB, "unused", "absent", 1, 1.0),
    ]


def test_breach_spells(run):
    limits = make_monthly_limits({1: [100] * 4, 2: [100, None, 100], None: [1]})
    loans = make_monthly_balances(
        {1: [105, 105, 100, 101], 2: [120, None, 130], 3: [9], None: [9]}
    )
    assert run("breach_spells", limit=limits, loan=loans) == [
        ("1", JAN, FEB, 2, 5, JAN, False),
        ("1", APR, APR, 1, 1, APR, True),
        ("2", JAN, JAN, 1, 20, JAN, False),
        ("2", MAR, MAR, 1, 30, MAR, False),
    ]


def test_dormant_limits(run):
    limits = make_monthly_limits(
        {
            1: [5, 5, 5, 7],
            2: [5] * 4,
            3: [5] * 4,
            4: [5, None, 5, 5],
            5: [5, 5, 5],
            None: [5] * 4,
        }
    )
    loans = make_monthly_balances({1: [1, 0, -1, "x"], 3: [None, 1]})
    assert run("dormant_limits", limit=limits, loan=loans) == [
        ("1", FEB, 3, 7, JAN),
        ("2", JAN, 4, 5, None),
    ]


def test_overdue_roll_rates(run):
    overdue = make_monthly_balances(
        {1: [10, 20, 30], 2: [5, 0, 5], 3: [None, 7, "x"], None: [9, 9]}, "overdue"
    )
    assert run("overdue_roll_rates", overdue=overdue + overdue[:1]) == [
        (JAN, 1, 2, 25, 1, 1, 0.5),
        (FEB, 1, 1, 7, 0, 1, 0.0),
        (FEB, 2, 1, 20, 1, 0, 1.0),
    ]


def test_group_exposure(run):
    limits = [
        limit(9, PARENT, 50, holder=10),
        limit(5, PARENT, 30, holder=6),
        limit(None, PARENT, 999, holder=9),
    ]
    loans = make_monthly_balances({9: [40], 10: [35], 5: [30], 7: [999]}) + [
        loan(3, "x", contract="C9")
    ]
    assert run(
        "group_exposure", limit=limits, loan=loans, overdue=[balance("overdue", 10, 5)]
    ) == [
        (JAN, "10", 3, 50, 80, 5, 30, "10"),
        (JAN, "5", 1, 30, 30, 0, 0, "5"),
    ]


def test_contingent_liabilities(run):
    guarantees = [
        (1, 100, 2),
        (2, 10, 3),
        (9, 10, 3),
        (4, 30, 5),
        (6, 1, 7),
        (7, 1, 6),
        (None, 999, 2),
    ]
    limits = [
        limit(guarantor, PARENT, granted, holder=holder)
        for guarantor, granted, holder in guarantees
    ]
    loans = make_monthly_balances({1: [50], 2: [40], 3: [15], 5: [30], 6: [999]})
    assert run(
        "contingent_liabilities",
        limit=limits,
        loan=loans,
        overdue=[balance("overdue", 3, 5)],
    ) == [
        (JAN, "1", 2, 60, 5, 50, 100, 10),
        (JAN, "4", 1, 30, 0, 0, 30, 0),
    ]
