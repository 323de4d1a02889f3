"""Test column expressions on edge cases and against Python reference implementations on generated input."""

from __future__ import annotations

import re
import sys
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from headroom.functions import codes, fields, money, text
from headroom.functions.delimited import build_line_patterns, split_fields, unquote
from headroom.rules import DEFAULT_RULES
from tests.builders import JAN, after
from tests.comparing import make_df

batch_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, expression, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, data_type), strict=True))
        == cases
    )


def test_normalize_key_strips_padding(spark):
    cases = {
        " 0012 ": "12",
        "000": "0",
        "00T1": "0T1",
        "T001": "T001",
        "100": "100",
        "\t1": "\t1",
        "null": "null",
    }
    assert_evaluates_to(
        spark, fields.normalize_key, {**cases, "": None, "  ": None, None: None}
    )


def test_parse_amount(spark):
    valid = {
        " 200.0 ": "200",
        "+.5": "0.5",
        "5.": "5",
        "1.2E+09": "1.2e9",
        "-0.00005": "-0.0001",
        "0.00004": "0",
    }
    extremes = {
        "1E-999999999": "0",
        "0E+99": "0",
        "9" * 20: "9" * 20,
        "0" * 50 + "1": "1",
        "0." + "3" * 60: "0.3333",
    }
    invalid = [
        None,
        "",
        "null",
        "1,000",
        "Inf",
        "NaN",
        "0x10",
        "1d",
        "1\n",
        "\t1",
        "٣",
        "1E+20",
        "1E2147483647",
    ]
    expected = {raw: Decimal(value) for raw, value in (valid | extremes).items()}
    assert_evaluates_to(
        spark,
        fields.parse_amount,
        expected | dict.fromkeys([*invalid, "9" * 20 + ".99995"]),
    )


def test_statement_dates(spark):
    valid = dict.fromkeys(
        ["01/31/2026", "1/31/2026", "  1/31/2026 00:00", "1/31/2026x\ny"], JAN
    )
    invalid = [
        None,
        "",
        "31/01/2026",
        "2/29/2026",
        "1/0/2026",
        "1/31/26",
        "2026-01-31",
        "001/31/2026",
        "1/1/0000",
    ]
    assert_evaluates_to(
        spark,
        fields.statement_date,
        {**valid, "2/29/2028": date(2028, 2, 29), **dict.fromkeys(invalid)},
    )
    assert_evaluates_to(
        spark,
        fields.as_compact_date,
        {JAN: "20260131", date(26, 1, 5): "00260105", None: None},
        "date",
    )


def test_late_arrival_cutoff_is_midnight_utc(spark):
    arrivals = [(JAN, after(JAN, days=3, microseconds=-1)), (JAN, after(JAN, days=3))]
    df = make_df(spark, "extract_date date, received_at timestamp", arrivals)
    assert [is_late for (is_late,) in df.select(fields.is_late()).collect()] == [
        False,
        True,
    ]


def test_reference_cleaning_and_product_classification(spark):
    cleaned = {
        "0001000.01": "1000.01",
        "2000.10": "2000.1",
        "2000.00": "2000",
        "2000": "2000",
        "2000.": "2000",
    }
    assert_evaluates_to(
        spark,
        codes.clean_reference,
        {**cleaned, " 00.010 ": "0.01", "1.A0": "1.A0", "": None},
    )
    assert_evaluates_to(
        spark,
        codes.product_code,
        {"1000.01": "1000", "202100.01": "2100", "2000.1": None, "0101000.01": None},
    )
    classes = {
        "7500": "quayvong",
        "9700": "khongquayvong",
        "9600": "khac",
        "1050": "khac",
        None: "khac",
    }
    assert_evaluates_to(
        spark,
        lambda product: codes.classify_product(product, DEFAULT_RULES, "khac"),
        classes,
    )


def test_sum_and_clamp_null_handling(spark):
    df = make_df(
        spark,
        "key string, amount int",
        [("a", 1), ("a", 2), ("b", 1), ("b", None), ("c", None)],
    )
    sums = [
        sum_fn("amount")
        for sum_fn in (money.strict_sum, money.sum_known, money.sum_or_zero)
    ]
    assert sorted(df.groupBy("key").agg(*sums).collect()) == [
        ("a", 3, 3, 3),
        ("b", None, 1, 1),
        ("c", None, None, 0),
    ]
    assert_evaluates_to(
        spark, money.clamp_nonnegative, {-1: 0, 2: 2, None: None}, "int"
    )


def decimals(digits: int):
    return st.integers(-(10**digits), 10**digits).map(
        lambda unscaled: Decimal(f"{unscaled}E-4")
    )


@batch_settings
@given(st.lists(st.tuples(decimals(25), decimals(11), decimals(25)), min_size=50))
def test_multiplying_money_rounds_exactly_once(spark, cases):
    quantum = Decimal("0.0001")
    cases = [
        *cases,
        (quantum, Decimal("0.4999"), Decimal(0)),
        (quantum, Decimal("-0.5"), Decimal(1)),
    ]
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    data_type = f"struct<a: {money.MONEY}, b: {money.RATE}, c: {money.MONEY}>"
    products = evaluate(
        spark,
        lambda value: money.multiply(value["a"], value["b"], value["c"]),
        cases,
        data_type,
    )
    assert products == [context.quantize(context.fma(*case), quantum) for case in cases]


def test_fold_name_matches_unicode_normalization(spark):
    chars = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode)
        if unicodedata.category(chr(codepoint))[0] != "C"
    ]
    names = ["".join(chars[start : start + 500]) for start in range(0, len(chars), 500)]
    expected = [
        re.sub(
            "[^a-z0-9]",
            "",
            unicodedata.normalize("NFD", name).lower().replace("đ", "d"),
        )
        for name in names
    ]
    assert evaluate(spark, text.fold_name, names) == expected


def test_headers_normalize_to_unique_snake_case(spark):
    headers = {
        "AmountLcy": "amount_lcy",
        " CO - CODE ": "co_code",
        "Giátrị còn lại (quyđổi)": "giatri_con_lai_quydoi",
        unicodedata.normalize("NFD", "ĐơnVị"): "don_vi",
        "BranchCodeT24": "branch_code_t24",
        "2nd Officer": "x2nd_officer",
        "": "x",
        "x_2": "x_2",
        "%": "x_3",
        "X 2": "x_2_2",
    }
    assert evaluate(
        spark, text.normalize_headers, [list(headers), []], "array<string>"
    ) == [[*headers.values()], []]


def reference_split(line: str, separator: str) -> list[str] | None:
    tokens, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, tokens[-1] = (
                ("closed", tokens[-1]) if char == '"' else (state, tokens[-1] + char)
            )
        elif char == separator:
            state, tokens = "start", [*tokens, ""]
        elif char == '"' and state != "plain":
            state, tokens[-1] = "quoted", tokens[-1] + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, tokens[-1] = "plain", tokens[-1] + char
    return None if state == "quoted" else tokens


@batch_settings
@given(
    st.lists(
        st.tuples(st.text('a""#', max_size=9), st.sampled_from("$|,;\t .^]\\-&x7¦")),
        min_size=200,
    )
)
def test_split_fields_matches_reference_parser_for_any_separator(spark, cases):
    cases = [(line.replace("#", separator), separator) for line, separator in cases]
    cases.append(('"' + 'a""$' * 50_000 + '"$b', "$"))

    def parse_line(value):
        return transform(
            split_fields(value["line"], build_line_patterns(value["separator"])),
            unquote,
        )

    actual = evaluate(
        spark, parse_line, cases, "struct<line: string, separator: string>"
    )
    assert actual == [reference_split(*case) for case in cases]
