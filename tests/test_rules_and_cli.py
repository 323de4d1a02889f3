from __future__ import annotations

from decimal import Decimal

import pytest

from headroom import Rules
from headroom.cli import main
from headroom.jobs import all_jobs
from headroom.plans.reporting.report import exposure_report_custom_rules
from tests.builders import JAN, balance, limit, loan
from tests.comparing import assert_same_rows, expected_rows, collect_sorted


def test_rules_file_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text('excluded_change_dates = ["20251231"]\n[lc_rates]\nJPY = 170.25\n')
    assert Rules.from_toml(path) == Rules(
        excluded_change_dates=("20251231",), lc_rates={"JPY": Decimal("170.25")}
    )
    path.write_text("lc_rate = 1\n")
    with pytest.raises(ValueError, match="unknown settings .* lc_rate"):
        Rules.from_toml(path)


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"revolving_products": ("2000",)}, "both classes: 2000"),
        ({"card_products": [100]}, "list of texts"),
        ({"excluded_change_dates": "20250830"}, "list of texts"),
        ({"lc_rates": {"USD": 0}}, "USD rate"),
        ({"lc_rates": {"USD": 1.00001}}, "USD rate"),
        ({"lc_rates": {"USD": "dear"}}, "USD rate"),
        ({"sum_mixed_parents": "false"}, "true or false"),
    ],
)
def test_invalid_rules_are_rejected(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        Rules(**changes)


def test_custom_report_with_default_rules_matches_standard_report(spark, awkward_book):
    report_df = exposure_report_custom_rules(spark, awkward_book, rules=Rules())
    assert_same_rows(report_df, expected_rows(awkward_book, "exposure_report"))


def test_pipeline_steps_apply_custom_rules(spark, book):
    rules = Rules(
        lc_rates={"JPY": 170},
        ignored_products=(),
        references_as_written=True,
        skip_missing_flags=True,
    )
    data = book(
        limit=[limit(1, "0005900", 40), limit(1, "0001000", 1, flag=None)],
        loan=[loan(1, 5, reference="2000.10")],
        lc=[balance("lc", 1, 2, currency="JPY")],
    )
    expected = {
        ("convert_currency", "amount"): 340,
        ("classify_product", "loaiduno"): "khongquayvong",
        ("consolidate_debt", "loaiduno"): "khongquayvong",
        ("standalone_limit_totals", "total_hm_quayvong"): 40,
        ("limit_totals", "total_hm"): 40,
        ("write_report", "lc_quayvong"): 340,
    }
    for (step, column), value in expected.items():
        assert collect_sorted(all_jobs()[step](spark, data, rules=rules), column) == [
            (value,)
        ]


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ] == list(all_jobs())


def test_run_loads_rules_file_and_writes_result(spark, book, output, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("lc_rates = { JPY = 170 }")
    data = book(lc=[balance("lc", 1, 2, currency="JPY")])
    main(
        [
            "run",
            "lc_balances",
            str(data),
            "--rules",
            str(rules_path),
            "--result",
            output,
        ]
    )
    assert collect_sorted(spark.read.parquet(output)) == [(JAN, "1", 1, 340, None)]


def test_run_passes_options_to_the_job(spark, book, output):
    main(
        [
            "run",
            "audit_sample",
            str(book(loan=[loan(1, 5)])),
            "--set",
            "points=7",
            "--result",
            output,
        ]
    )
    assert collect_sorted(spark.read.parquet(output), "hits") == [(7,)]


def test_run_accepts_multiple_jobs(spark, awkward_book, output, tmp_path):
    jobs = [
        "exposure_report",
        "exposure_report_custom_rules",
        "limit_breaches",
        "exposure_without_limit",
    ]
    main(
        [
            "run",
            *jobs,
            str(awkward_book),
            "--result",
            output,
            "--output",
            str(tmp_path / "kept"),
        ]
    )
    for job in jobs:
        assert_same_rows(
            spark.read.parquet(f"{output}/{job}"), expected_rows(awkward_book, job)
        )
    assert (
        sorted(
            {
                job_dir.name.removesuffix(".earlier")
                for job_dir in (tmp_path / "kept").iterdir()
            }
        )
        == jobs[:2]
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["limit_sumary", "."], "no job limit_sumary"),
        (["limit_summary", ".", "--output", "x"], "no option output"),
        (["top_exposures", ".", "--set", "top=ten"], "top must be given like 100"),
        (["limit_summary", "nowhere"], "nowhere/limit_statement.parquet"),
    ],
)
def test_run_exits_with_error_message_on_invalid_arguments(
    spark, capsys, arguments, complaint
):
    with pytest.raises(SystemExit, match="1"):
        main(["run", *arguments])
    assert complaint in capsys.readouterr().err
