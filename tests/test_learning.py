"""Tests for the ML jobs: accuracy on held-out data and checks for data leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from headroom import CreditBook, Shared, read_table
from headroom.learning.anomalies import _compare_to_baselines, balance_anomalies
from headroom.learning.forecasts import overdue_early_warning, utilisation_forecast
from headroom.learning.loan_classes import loan_class_suggestions
from headroom.learning.resizing import limit_resizing_advice
from headroom.learning.segments import SHARE_COLUMNS, customer_segments
from headroom.sources.layouts import DEBT_SOURCES, STATEMENT_KINDS
from tests.builders import APR, FEB, JAN, MAR, PARENT, balance, limit, loan
from tests.comparing import assert_same_rows, expected_rows, collect_sorted

MONTHS = (JAN, FEB, MAR, APR)


def area_under_roc(scored: list[tuple[float, bool]]) -> float:
    neg = np.sort([score for score, label in scored if not label])
    pos = [score for score, label in scored if label]
    return (
        (np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).mean()
        / 2
        / len(neg)
    )


def read_quality_metrics(spark, output) -> dict[str, float]:
    return dict(
        collect_sorted(read_table(spark, f"{output}/quality"), "measure", "value")
    )


def test_early_warning_meets_auc_threshold_and_saves_model(spark, sample_data, output):
    scored = collect_sorted(
        overdue_early_warning(spark, sample_data / "sf0.1", output=output),
        "score",
        "became_overdue",
    )
    assert area_under_roc(scored) > 0.72
    assert read_quality_metrics(spark, output) == pytest.approx(
        {"area_under_roc": area_under_roc(scored)}, abs=0.005
    )
    [(model_path,)] = collect_sorted(read_table(spark, f"{output}/quality"), "model")
    assert PipelineModel.load(model_path).stages


def test_forecast_beats_carry_forward_baseline(spark, sample_data, output):
    forecast_df = utilisation_forecast(
        spark, sample_data / "sf0.01", output=output
    ).dropna()
    previous, predicted, actual = np.array(
        collect_sorted(forecast_df, "previous", "predicted", "actual")
    ).T
    errors = {"rmse": predicted - actual, "carry_forward_rmse": previous - actual}
    metrics = read_quality_metrics(spark, output)
    assert metrics == pytest.approx(
        {name: np.sqrt(np.mean(error**2)) for name, error in errors.items()}
    )
    assert metrics["rmse"] < 0.97 * metrics["carry_forward_rmse"]


def test_models_learn_synthetic_patterns(spark, book):
    """Utilisation oscillates around 50%, and customers above 80% become overdue the following month."""
    rng = random.Random(4)
    limits = [limit(None, PARENT, "x")]
    accounts = [balance("overdraft", 0, None)]
    overdue = []
    for customer in range(1, 150):
        used = rng.randint(1, 999)
        for day in MONTHS:
            overdue += [balance("overdue", customer, "0.01", day=day)] * (used > 800)
            used = 1000 - used
            limits += [limit(customer, PARENT, 1000, "null", day=day)] * 2
            accounts.append(balance("overdraft", f" 0{customer}", -used, day=day))
    data = Shared(book(limit=limits, overdraft=accounts, overdue=overdue))

    assert (
        area_under_roc(
            collect_sorted(
                overdue_early_warning(spark, data), "score", "became_overdue"
            )
        )
        > 0.95
    )
    predicted, actual = np.array(
        collect_sorted(utilisation_forecast(spark, data), "predicted", "actual")
    ).T
    assert np.sqrt(np.mean((predicted - actual) ** 2)) < 0.15


def downsample_latest_extract(spark, data_dir):
    return filter_statements(
        spark, data_dir, (col("extract_date") < APR) | (F.hash("received_at") % 2 == 0)
    )


def filter_statements(spark, data_dir, condition):
    statements = (
        CreditBook(spark, data_dir).where(condition).statements(*STATEMENT_KINDS)
    )
    return {f"{kind}_statement": df for kind, df in statements.items()}


def test_early_warning_scores_all_candidates_without_leaking_latest_extract(
    spark, awkward_book
):
    scored_df = overdue_early_warning(spark, awkward_book)
    overdue = set(
        collect_sorted(
            expected_rows(awkward_book, "overdue_customers"), "extract_date", "customer"
        )
    )
    accounts = collect_sorted(
        expected_rows(awkward_book, "load_typed_balances"),
        "extract_date",
        "source",
        "customer",
    )
    candidates = {
        key for day, source, key in accounts if (day, source) == (MAR, "overdraft")
    } - {None, "0", "null"}
    assert collect_sorted(scored_df, "customer", "became_overdue") == [
        (key, (APR, key) in overdue)
        for key in sorted(candidates)
        if (MAR, key) not in overdue
    ]
    downsampled_df = overdue_early_warning(
        spark, downsample_latest_extract(spark, awkward_book)
    )
    assert_same_rows(
        downsampled_df.drop("became_overdue"), scored_df.drop("became_overdue")
    )


def test_forecast_covers_all_customers_without_leaking_latest_extract(
    spark, awkward_book
):
    forecast_df = utilisation_forecast(spark, awkward_book)
    exposures = collect_sorted(
        expected_rows(awkward_book, "customer_exposure"),
        "extract_date",
        "customer",
        "utilisation",
    )
    utilisation = {
        (day, key): min(max(value, 0), 2)
        for day, key, value in exposures
        if value is not None
    }
    rows = collect_sorted(forecast_df)
    assert [row[0] for row in rows] == [key for day, key in utilisation if day == MAR]
    for key, previous, predicted, actual in rows:
        assert (previous, actual) == pytest.approx(
            (utilisation[MAR, key], utilisation.get((APR, key)))
        )
        assert 0 <= predicted <= 2
    downsampled_df = utilisation_forecast(
        spark, downsample_latest_extract(spark, awkward_book)
    )
    assert_same_rows(downsampled_df.drop("actual"), forecast_df.drop("actual"))


def test_two_extracts_allow_forecasting_but_not_backtesting(spark, book):
    data = book(
        limit=[limit(1, PARENT, 8, day=day) for day in (JAN, FEB)],
        loan=[loan(1, 4), loan(1, 4, day=FEB)],
    )
    assert utilisation_forecast(spark, data).isEmpty()
    assert collect_sorted(utilisation_forecast(spark, data, ahead=True)) == [
        ("1", 0.5, 0.5, None)
    ]


def test_early_warning_ahead_scores_account_in_credit_without_exposure(spark, book):
    data = book(overdraft=[balance("overdraft", 1, 5, day=day) for day in (JAN, FEB)])
    [(customer, score, label)] = collect_sorted(
        overdue_early_warning(spark, data, ahead=True)
    )
    assert (customer, label) == ("1", None) and 0 < score < 0.5


def test_segments_have_low_variance_and_centroids_are_saved(spark, sample_data, output):
    rows = np.array(
        collect_sorted(
            customer_segments(spark, sample_data / "sf0.01", output=output),
            "segment",
            *SHARE_COLUMNS,
        )
    )
    labels = rows[:, 0].astype(int)
    shares = rows[:, 1:]
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(6)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert shares.sum(axis=1) == pytest.approx(1)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((shares - centroids[labels]) ** 2).sum() < 0.12 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()
    stored = np.array(
        collect_sorted(read_table(spark, output), "segment", "size", *SHARE_COLUMNS)
    )
    assert stored[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(labels), centroids])
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, book):
    data = book(
        loan=[loan(1, 5), loan(2, 9), loan(0, 9), loan(4, -1), loan(5, "x")],
        card=[balance("card", 3, -2)],
    )
    segments = dict(
        collect_sorted(customer_segments(spark, data), "customer", "segment")
    )
    assert (
        list(segments) == ["1", "2", "3"]
        and segments["1"] == segments["2"] != segments["3"]
    )


def test_loan_classifier_meets_auc_threshold(spark, sample_data, output):
    labelled_df = loan_class_suggestions(
        spark, sample_data / "sf0.01", output=output
    ).dropna()
    auc = area_under_roc(
        collect_sorted(
            labelled_df.select(
                "revolving_probability", col("known_class") == "quayvong"
            )
        )
    )
    assert auc > 0.9
    assert read_quality_metrics(spark, output) == pytest.approx(
        {"area_under_roc": auc}, abs=0.005
    )


def test_contract_label_does_not_leak_into_its_own_score(spark, book):
    def get_suggestions(reference):
        terms = {
            "own": (reference, 0),
            "unlisted": ("9999.01", 7),
            "mixed": ("1000.01", 0),
        }
        terms |= {f"R{i}": ("1000.01", 0) for i in range(9)}
        terms |= {f"T{i}": ("2000.01", 7) for i in range(9)}
        loans = [
            loan(
                contract,
                500 - repayment * day.month,
                contract=contract,
                reference=product,
                day=day,
            )
            for contract, (product, repayment) in terms.items()
            for day in MONTHS
        ]
        edge_cases = [
            loan(None, "x", contract="mixed", reference="2000.01", branch=None),
            loan(1, 1, contract=""),
        ]
        return {
            row[0]: row[1:]
            for row in collect_sorted(
                loan_class_suggestions(spark, book(loan=loans + edge_cases))
            )
        }

    baseline = get_suggestions("1000.01")
    relabelled = get_suggestions("2000.01")
    assert (baseline["own"][0], relabelled["own"][0], baseline["mixed"][0]) == (
        "quayvong",
        "khongquayvong",
        None,
    )
    assert relabelled["own"][1] == pytest.approx(baseline["own"][1])
    assert baseline["unlisted"][::2] == (None, "khongquayvong")
    assert len(baseline) == 21


def test_anomalies_flag_data_entry_errors_but_not_neighbouring_balances(spark, book):
    rng = random.Random(5)
    # Inject data entry errors into otherwise normally amortising balances.
    error_factors = {
        ("L1", JAN): 1000,
        ("L2", MAR): 100,
        ("L3", APR): 0.01,
        ("L4", FEB): -1,
        ("L5", MAR): 20,
    }
    loans = [
        loan(
            i,
            round(
                principal * (1 - day.month / 20) * error_factors.get((contract, day), 1)
            ),
            contract=contract,
            day=day,
        )
        for i in range(100)
        for contract, principal in [(f"L{i}", rng.randint(10**6, 10**9))]
        for day in MONTHS
    ]
    edge_cases = [
        loans[0],
        loan(None, "x"),
        loan(1, 0, contract="L9"),
        loan(1, 1e15, contract=None),
        loan(7, 5),
    ]
    anomalies_df = balance_anomalies(spark, book(loan=loans + edge_cases))
    assert collect_sorted(
        anomalies_df, "extract_date", "review_rank", "contract", "finding"
    ) == [
        (JAN, 1, "C1", "wrong_unit"),
        (JAN, 2, None, "jump"),
        (JAN, 3, "L1", "wrong_unit"),
        (JAN, 4, "C1", "unreadable"),
        (JAN, 5, "L9", "zero"),
        (FEB, 1, "L4", "wrong_sign"),
        (MAR, 1, "L2", "wrong_unit"),
        (MAR, 2, "L5", "jump"),
        (APR, 1, "L3", "wrong_unit"),
    ]


def test_anomalies_include_contracts_without_history(spark, book):
    million = 10**6
    typical = [loan(i, million + i, contract=f"L{i}") for i in range(1, 31)]
    large = [loan(90, 500 * million + i, contract=f"F{i}") for i in range(4)]
    # Inject data entry errors: a new loan, one of a new contract's two rows, and a large borrower's new loan.
    mistyped = [
        loan(91, 100 * million, contract="NEW"),
        loan(92, 100 * million, contract="TWICE"),
    ]
    mistyped += [
        loan(92, million, contract="TWICE"),
        loan(90, 5 * million, contract="F9"),
    ]
    anomalies_df = balance_anomalies(spark, book(loan=typical + large + mistyped))
    assert collect_sorted(anomalies_df, "contract", "amount", "basis", "finding") == [
        ("F9", 5 * million, "customer", "wrong_unit"),
        ("NEW", 100 * million, "source", "wrong_unit"),
        ("TWICE", 100 * million, "contract", "wrong_unit"),
    ]


def test_baseline_prefers_nearest_same_sign_balance_without_higher_order_functions(
    spark, book
):
    loans = [
        loan(1, amount, day=day)
        for day, amount in zip(MONTHS, (100, -101, 1000, 50), strict=True)
    ]
    compared_df = _compare_to_baselines(
        CreditBook(spark, book(loan=loans)).typed_balances(*DEBT_SOURCES)
    )
    assert (
        "lambdafunction"
        not in compared_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted(
        compared_df, "extract_date", "basis", "expected", "neighbours"
    ) == [
        (JAN, "history", 1000, 2),
        (FEB, "history", 100, 3),
        (MAR, "history", 100, 3),
        (APR, "history", 1000, 2),
    ]


def test_resizing_advice_reflects_usage_history(spark, book):
    million = 10**6
    usage = {
        1: [95] * 4,
        2: [120] * 4,
        3: [10] * 4,
        4: [0] * 4,
        5: [60] * 4,
        6: [90, 90, 90, 130],
        7: [70] * 4,
    }
    limits = [
        limit(key, PARENT, 100 * million, day=day) for key in usage for day in MONTHS
    ]
    loans = [
        loan(key, amount * million, day=day)
        for key, amounts in usage.items()
        for day, amount in zip(MONTHS, amounts, strict=True)
    ]
    stable_peers = [
        loan(key, 20 * million, day=day) for key in range(100, 130) for day in MONTHS
    ]
    data = book(
        limit=[
            *limits,
            limit(8, PARENT, 100 * million, flag="Y", day=APR),
            limit(None, PARENT, 1, day=APR),
        ],
        loan=[*loans, *stable_peers, loan(0, 5, day=APR), loan(1, "x", day=APR)],
        overdue=[balance("overdue", 5, million, day=APR)],
    )
    advice = {
        row[0]: row[1:]
        for row in collect_sorted(
            limit_resizing_advice(spark, data), "customer", "advice", "proposed"
        )
    }
    assert {
        key: (action, proposed / million)
        for key, (action, proposed) in advice.items()
        if int(key) <= 100
    } == {
        "1": ("keep", 100),
        "2": ("raise", 126),
        "3": ("cut", 50),
        "4": ("cancel", 0),
        "5": ("freeze", 61),
        "6": ("review", 100),
        "7": ("cut", 74),
        "8": ("keep", 100),
        "100": ("raise", 21),
    }


def test_proposed_limits_reduce_breaches_in_next_extract(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    advice_df = limit_resizing_advice(
        spark, filter_statements(spark, data_dir, col("extract_date") < APR)
    )
    limits = collect_sorted(
        advice_df.groupBy("customer").agg(F.sum("granted"), F.sum("proposed"))
    )
    exposures = collect_sorted(
        expected_rows(data_dir, "customer_exposure"),
        "extract_date",
        "customer",
        "exposure",
    )
    actual = {customer: exposure for day, customer, exposure in exposures if day == APR}
    headroom = np.array(
        [
            (granted - actual.get(key, 0), proposed - actual.get(key, 0))
            for key, granted, proposed in limits
        ]
    )
    breaches_if_granted, breaches_if_proposed = (headroom < 0).sum(axis=0)
    excess_if_granted, excess_if_proposed = np.maximum(-headroom, 0).sum(axis=0)
    assert breaches_if_proposed < breaches_if_granted
    assert excess_if_proposed < excess_if_granted
