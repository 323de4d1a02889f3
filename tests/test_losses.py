"""Tests comparing the loss simulation with the model's numerically integrated loss distribution."""

from __future__ import annotations

from math import comb, sqrt
from statistics import NormalDist

import numpy as np
import pytest

from headroom.plans.portfolio.losses import credit_loss_simulation
from tests.builders import JAN, balance, loan
from tests.comparing import collect_sorted


def default_count_distribution(num_performing: int, num_overdue: int) -> np.ndarray:
    normal, steps = NormalDist(), 1000

    def binomial_pmf(n, base_pd, systematic_factor):
        conditional_pd = normal.cdf(
            (normal.inv_cdf(base_pd) - 0.4 * systematic_factor) / sqrt(0.84)
        )
        return [
            comb(n, k) * conditional_pd**k * (1 - conditional_pd) ** (n - k)
            for k in range(n + 1)
        ]

    factors = (normal.inv_cdf((step + 0.5) / steps) for step in range(steps))
    return np.mean(
        [
            np.convolve(
                binomial_pmf(num_performing, 0.02, z), binomial_pmf(num_overdue, 0.2, z)
            )
            for z in factors
        ],
        axis=0,
    )


def test_value_at_risk_is_within_sampling_error_and_deterministic(
    spark, settings, book
):
    loans = [loan(key, 100, contract=f"C{key}") for key in range(1, 201)] + [
        loan(None, 999),
        loan(500, -9),
    ]
    data = book(
        loan=loans, overdue=[balance("overdue", key, 100) for key in range(201, 251)]
    )
    results = collect_sorted(credit_loss_simulation(spark, data))
    cdf = np.cumsum(default_count_distribution(200, 50))
    assert [row[:2] for row in results] == [
        (JAN, percent) for percent in (50, 90, 95, 99)
    ]
    for _, percent, expected_loss, value_at_risk in results:
        quantile = percent / 100
        lower, upper = np.searchsorted(
            cdf, quantile + np.array([-0.05, 0.05]) * sqrt(quantile * (1 - quantile))
        )
        assert lower <= round(value_at_risk / 45) <= upper
        assert expected_loss == pytest.approx(45 * (200 * 0.02 + 50 * 0.2))
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted(credit_loss_simulation(spark, data)) == results


def test_connected_borrowers_default_together_with_overdue_borrowers_first(spark, book):
    data = book(
        loan=[loan(key, 100) for key in range(1, 11)],
        overdue=[balance("overdue", 1, 100)],
    )
    results = collect_sorted(
        credit_loss_simulation(spark, data), "confidence_percent", "value_at_risk"
    )
    assert results == [(50, 0), (90, 90), (95, 90), (99, 495)]
