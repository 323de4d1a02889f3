"""End-to-end tests from text files to the stored report, using a small synthetic extract and hand-calculated results."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from headroom import (
    Rules,
    exposure_report_from_text,
    limit_summary_from_text,
    read_table,
)
from headroom.cli import main
from tests.comparing import collect_sorted

DAY = date(2026, 4, 29)
STATEMENTS = {
    "limit": """\
LIMIT_ID$LIABILITY_NUMBER$TXN_DATE$EXPIRY_DATE$DATE_TIME$REDUCING_LIMIT$INTERNAL_AMOUNT$AVAIL_AMT
1000000001.0100000.01$1000000001$04/29/2026$20271231$20260101$N$2000$900
1000000001.0100000.02$1000000001$4/29/2026 00:00$20260429$20260101$N$1500$400
1000000001.0100000.03$1000000001$04/29/2026$20260428$20260101$N$9000$9000
1000000001.0101000.01$1000000001$04/29/2026$20271231$20260101$N$700$700
1000000001.0000100.01$1000000001$04/29/2026$20271231$20260101$N$50$50
1000000002.0100000.01$1000000002$04/29/2026$20271231$20260101$N$800$300
1000000002.0200000.01$1000000002$04/29/2026$20271231$20250830$Y$500$200
1000000003.0001000.01$1000000003$04/29/2026$20271231$20260101$N$600$-40
1000000003.0002000.01$1000000003$04/29/2026$20271231$20260101$Y$400$-35
1000000003.0002100.01$1000000003$04/29/2026$20271231$20250830$Y$999$999
1000000003.0008000.01$1000000003$04/29/2026$20271231$20260101$Y$999$999
1000000003.0004200.01$1000000003$04/29/2026$20271231$20260101$Y$70$10
1000000004.0000100.01$1000000004$04/29/2026$20271231$20260101$N$30$null
1000000004.0004200.01$1000000004$04/29/2026$20271231$20260101$N$20$15
1000000005.0001000.01$1000000005$04/29/2026$20271231$20260101$N$100$60
1000000005.0002000.01$1000000005$04/29/2026$20271231$20260101$NA$200$80
1000000006.0001000.01$1000000006$04/29/2026$null$20260101$N$100$60
1000000006.0002000.01$1000000006$04/29/2026$20271231$20260101$$200$80
1000000007.0001000.01$1000000007$04/29/2026$20271231$20260101$N$0$0
1000000007.0001100.01$1000000007$29/04/2026$20271231$20260101$N$100$100
1000000007.0001200.001$1000000007$04/29/2026$20271231$20260101$N$100$100
""",
    "loan": """\
txn_date$customer$co_code$limit_refference$ld_id$amount_lcy
04/29/2026$1000000001$B1$0101000.01$LD1$200
04/29/2026$1000000001$B1$0101000.01$LD1$200.0
04/29/2026$1000000001$B1$2000.01$LD2$300
04/29/2026$1000000001$B1$9999.01$LD3$77
04/29/2026$1000000002$B1$1000.01$LD4$100
04/29/2026$1000000002$B1$1100.01$LD5$
04/29/2026$1000000003$B1$2000.10$LD6$55
04/29/2026$0$B1$1000.01$LD7$5
04/29/2026$1000000009$B1$1000.01$LD8$66
""",
    "overdraft": """\
mov_date$customer$co_code$so_taikhoan$working_balance
04/29/2026$1000000001$B1$AC1$-25
04/29/2026$1000000001$B1$AC2$40
04/29/2026$1000000002$B1$AC3$-10
04/29/2026$1000000002$B1$AC4$null
""",
    "overdue": """\
txn_date$customer$co_code$limit_refference$ld_id$amount_lcy
04/29/2026$1000000001$B1$2000.01$PD1$5
04/29/2026$1000000001$B1$2000.01$PD1$5
04/29/2026$1000000002$B1$1000.01$PD2$null
""",
    "card": """\
txn_date$cif$branch_code_t24$visa_contract$current_bal
04/29/2026$1000000001$B1$V1$-15
04/29/2026$1000000004$B1$V2$-12
04/29/2026$1000000004$B1$V3$3
""",
    "guarantee": """\
txn_date$customer$giatri_con_lai_quydoi$currency$limit_reference
04/29/2026$1000000001$90$USD$2000.01
04/29/2026$1000000002$35$VND$9999.01
""",
    "lc": """\
cif_id$os_lc_amount$contract_ccy$credit_line
1000000001$2$USD$1000.01
1000000002$1$EUR$202000.01
1000000003$7$JPY$
null$9$USD$1000.01
""",
}

# Expected results by customer:
# 1: serial 03 has expired, so 02 is used; the parent limit includes the sub-limit and the card limit.
# 2: a non-revolving parent zeroes the revolving remaining amount; the date exclusion does not apply to parents.
# 3: a card limit is revolving regardless of its flag, and only the non-revolving remaining amount is floored at zero.
# 4: one unparseable card remaining amount zeroes the remaining total for both cards.
# 5: a null flag zeroes the granted total. 6: an empty flag excludes only its own row.
# 7 is filtered out: its rows have a zero amount, an invalid date and a 22-character ID.
EXPECTED_SUMMARY = [
    ("1000000001", 1500, 0, 1500, 400, 0, 400),
    ("1000000002", 800, 500, 1300, 0, 200, 200),
    ("1000000003", 670, 400, 1070, -30, 0, -30),
    ("1000000004", 50, 0, 50, 0, 0, 0),
    ("1000000005", 0, 0, 0, 60, 0, 60),
    ("1000000006", 100, 0, 100, 60, 0, 60),
]
# 1: 250 sums the deduplicated loan, the overdraft, both overdue rows and the card; only the LC is currency-converted.
# 2: unparseable amounts make the loan and overdue subtotals null, leaving only the overdraft.
# 3: reference 2000.10 matches no product. 4: a card in credit does not offset debt. 9 has no limit.
EXPECTED_REPORT = [
    ("1000000001", 1500, 0, 1500, 300, 250, 90, None, None, 52000),
    ("1000000002", 800, 500, 1300, None, 10, None, 35, 31000, None),
    ("1000000003", 670, 400, 1070, None, None, None, None, None, 7),
    ("1000000004", 50, 0, 50, None, 12, None, None, None, None),
    ("1000000005", 0, 0, 0, None, None, None, None, None, None),
    ("1000000006", 100, 0, 100, None, None, None, None, None, None),
]
REPORT_HEADER = (
    "liability_number,total_hm_quayvong,total_hm_khong_quayvong,total_hm,duno_khongquayvong,duno_quayvong,"
    "baolanh_khongquayvong,dbaolanh_quayvong,lc_khongquayvong,lc_quayvong"
)


@pytest.fixture
def files(tmp_path):
    for kind, text in STATEMENTS.items():
        (tmp_path / f"{kind}.txt").write_text(text)
    return {kind: str(tmp_path / f"{kind}.txt") for kind in STATEMENTS}


def summarize(spark, files, **rules):
    return limit_summary_from_text(
        spark, files["limit"], "$", DAY, rules=Rules(**rules)
    )


def report(summary_df, files, output, **rules):
    balance_paths = {kind: path for kind, path in files.items() if kind != "limit"}
    return exposure_report_from_text(
        summary_df, balance_paths, "$", DAY, output, rules=Rules(**rules)
    )


def by_customer(df):
    return {int(row.liability_number[-1]): row for row in df.collect()}


def test_month_end_command_writes_summary_and_report(spark, files, output):
    statement_args = [
        arg for kind, path in files.items() for arg in (f"--{kind}", path)
    ]
    main(
        [
            "month-end",
            *statement_args,
            "--extract-date",
            str(DAY),
            "--output",
            output,
            "--format",
            "csv",
        ]
    )

    assert (
        collect_sorted(
            read_table(spark, f"{output}/limit_summary").drop("extract_date")
        )
        == EXPECTED_SUMMARY
    )
    assert (
        collect_sorted(
            read_table(spark, f"{output}/exposure_report").drop("extract_date")
        )
        == EXPECTED_REPORT
    )
    [csv_path] = Path(output, "exposure_report", f"extract_date={DAY}").glob("*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == REPORT_HEADER
    assert [line.split(",")[0] for line in lines] == [row[0] for row in EXPECTED_REPORT]


def test_lenient_rules_do_not_zero_summary_totals(spark, files):
    lenient_rules = {
        "sum_mixed_parents": True,
        "skip_missing_flags": True,
        "skip_unreadable_card_remaining": True,
    }
    customers = by_customer(summarize(spark, files, **lenient_rules))
    assert (customers[2].total_hm_quayvong_conlai, customers[2].total_hm_conlai) == (
        300,
        500,
    )
    assert customers[4].total_hm_conlai == 15
    assert customers[5].total_hm == 100


def test_report_can_skip_unparseable_balances_and_use_raw_references(
    spark, files, output
):
    rules = {
        "skip_unreadable_balances": True,
        "references_as_written": True,
        "lc_rates": {"JPY": 170.5},
    }
    customers = by_customer(report(summarize(spark, files), files, output, **rules))
    assert (customers[1].duno_quayvong, customers[1].lc_quayvong) == (50, 2)
    assert customers[2].duno_quayvong == 110
    assert (customers[3].duno_khongquayvong, customers[3].lc_quayvong) == (55, 1193.5)


def test_extra_summary_columns_pass_through_and_rerun_overwrites_partition(
    spark, files, output
):
    summary_df = summarize(spark, files).withColumn("Officer no. (desk)", lit("K7"))
    assert (
        collect_sorted(report(summary_df, files, output), "Officer no. (desk)")
        == [("K7",)] * 6
    )
    assert report(summary_df.where("total_hm > 1200"), files, output).count() == 2
    assert report(summary_df.where("total_hm < 0"), files, output).count() == 0


def test_report_error_lists_missing_statements(spark, files, output):
    with pytest.raises(ValueError, match="overdraft, overdue, card, guarantee, lc"):
        report(summarize(spark, files), {"loan": files["loan"]}, output)
