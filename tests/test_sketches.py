"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from headroom.plans.portfolio.sketches import (
    approx_balance_quantiles,
    approx_distinct_borrowers,
    approx_frequent_borrowers,
)
from tests.builders import FEB, JAN, loan
from tests.comparing import expected_rows, collect_sorted


@pytest.fixture(params=["awkward", "sf0.1"])
def data(request, awkward_book, sample_data):
    return awkward_book if request.param == "awkward" else sample_data / request.param


def test_borrower_counts_are_within_five_percent(spark, data):
    exact = defaultdict(set)
    for row in expected_rows(data, "exposure_positions").to_pylist():
        if (
            row["branch"]
            and row["customer"] not in (None, "0", "null")
            and (row["amount"] or 0) > 0
        ):
            for day in (row["extract_date"], None):
                for branch in (row["branch"], None):
                    exact[day, branch].add(row["customer"])
    estimates = {
        (day, branch): count
        for day, branch, count in collect_sorted(approx_distinct_borrowers(spark, data))
    }
    assert estimates == pytest.approx(
        {group: len(keys) for group, keys in exact.items()}, rel=0.05, abs=3
    )


def test_new_extract_is_merged_with_stored_sketches(spark, book, output):
    approx_distinct_borrowers(spark, book(loan=[loan(1, 5), loan(2, 5)]), output=output)
    merged_df = approx_distinct_borrowers(
        spark, book(loan=[loan(2, 5, day=FEB), loan(3, 5, day=FEB)]), output=output
    )
    assert collect_sorted(merged_df.where("branch IS NULL")) == [
        (JAN, None, 2),
        (FEB, None, 2),
        (None, None, 3),
    ]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data):
    groups = defaultdict(list)
    for row in expected_rows(data, "exposure_positions").sort_by("amount").to_pylist():
        if row["amount"] is not None:
            groups[row["extract_date"], row["source"]].append(row["amount"])
    estimates = collect_sorted(approx_balance_quantiles(spark, data))
    assert [row[:3] for row in estimates] == [
        (*group, p) for group in sorted(groups) for p in (25, 50, 75, 90, 99)
    ]
    for day, source, percentile, count, amount in estimates:
        amounts = groups[day, source]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = count / 1000 + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def assert_frequent_keys_found(estimates, exact_counts: Counter):
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count >= total * 0.005} <= {
        key for key, _, _ in estimates
    }
    for key, estimate, total_rows in estimates:
        assert total_rows == total and exact_counts[key] >= total * 0.004
        assert abs(estimate - exact_counts[key]) <= total / 1000


def test_frequent_keys(spark, data):
    counts_by_day = defaultdict(Counter)
    for row in expected_rows(data, "normalize_key").drop_null().to_pylist():
        counts_by_day[row["extract_date"]][row["customer_key"]] += 1
    estimates = collect_sorted(approx_frequent_borrowers(spark, data))
    for day, exact_counts in counts_by_day.items():
        assert_frequent_keys_found(
            [row[1:] for row in estimates if row[0] == day], exact_counts
        )


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark, book):
    keys = [
        "1" if i % 200 == 0 else "2" if i % 260 == 1 else str(i + 3)
        for i in range(60_000)
    ]
    estimates_df = approx_frequent_borrowers(
        spark, book(loan=[loan(key, 1) for key in keys])
    )
    assert_frequent_keys_found(
        collect_sorted(estimates_df.drop("extract_date")), Counter(keys)
    )
