"""Generate a synthetic credit book with deliberately corrupted rows.

Values are sampled from short lists so that ties, duplicates and every rule's boundary values occur frequently.
"""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from itertools import count
from unicodedata import normalize

from headroom.sources.layouts import BALANCE_SOURCES, LAYOUTS
from tests.builders import APR, FEB, JAN, MAR, after, balance, limit

DAYS = (date(2025, 10, 31), date(2025, 12, 31), JAN, FEB, MAR, APR)
CUSTOMERS = [str(number) for number in (*range(95, 125), 1_000_000_001, 999_999_999)]
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "0",
    "000",
    "null",
    "NULL",
    " 0097 ",
    "0100",
    "T100",
    "0T",
    "\t98",
    'A"$,b',
    "é1",
]
AMOUNTS = [
    "100",
    "100.0",
    "250",
    "1E+3",
    "40.5",
    "7000",
    "0.00005",
    "2000000000",
    "60000000000.12345",
]
EDGE_CASE_AMOUNTS = [
    *(
        None,
        "",
        "null",
        "NaN",
        "Inf",
        "1,000",
        "0x10",
        "1e",
        ".",
        "\t5",
        "5\n",
        "٥",
        "1d",
        "1E+20",
    ),
    *(
        "0",
        "-0.00004",
        "-100",
        "+.5",
        "5.",
        " 12 ",
        "1e-9",
        "99999999999999999999.9999",
    ),
]
EDGE_CASE_DATES = [
    None,
    "",
    "null",
    "31/01/2026",
    "2/30/2026",
    "2026-01-31",
    "1/31/26",
    " 1/5/2026 00:00",
    "9/30/20251",
]
REFERENCES = [
    "1000.01",
    "0001000.02",
    "2000.01",
    "101000.01",
    "0202000.02",
    "100000.1",
    "3300.01",
    "4400.01",
]
EDGE_CASE_REFERENCES = [
    None,
    "",
    "null",
    "0",
    "0.00",
    "2000.10",
    "2000.00",
    "2000.",
    " 1000.01 ",
    "1000.011",
    "A1000.1",
]
CODES = [
    "0100000",
    "0200000",
    "0101000",
    "0202000",
    "0001000",
    "0002000",
    "0000100",
    "0004200",
    "0005900",
]
CURRENCIES = ["USD", "EUR", "VND", "JPY", "usd", "EUR ", "null", "", None, "XXX"]
NAMES = [
    *(
        "Đặng Vơn Trưởng",
        "DANG VON TRUONG",
        normalize("NFD", "Đặng Vơn  Trưởng"),
        "dang-von truongg",
        "ang von truong",
    ),
    *(
        "Dang Von Truonh",
        "Dang Von Turong",
        "Zix Qor1",
        "Zix Qor12",
        "Zix Qor13",
        "null",
        None,
        "x" * 300,
        "x" * 301,
    ),
]
# Minutes after the start of the extract date, chosen around the session gap, the cut-off and the matching tolerance.
ARRIVAL_DELAY_MINUTES = [
    1440,
    1440,
    1470,
    1501,
    1531,
    4319,
    4320,
    4321,
    4350,
    7200,
    50_000,
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {kind: _statement(rng, kind) for kind in LAYOUTS}
    return {**tables, **_make_feed(rng), "fx_rates": _make_fx_quotes(rng)}


def _sample_value(
    rng: random.Random,
    typical_values: list,
    edge_cases: list,
    edge_case_rate: float = 0.15,
):
    return rng.choice(edge_cases if rng.random() < edge_case_rate else typical_values)


def _statement(rng: random.Random, kind: str, size: int = 45) -> list[dict]:
    """Generate statement rows. Some kinds skip an extract date, so each job must determine its own dates."""
    days = [
        day
        for day in DAYS
        if (kind, day) not in {("limit", JAN), ("overdue", FEB), ("loan", DAYS[0])}
    ]
    size *= 2 if kind in ("limit", "loan") else 1
    rows = [_make_row(rng, kind, day) for day in days for _ in range(size)]
    redelivered_rows = [
        {**row, "received_at": _random_arrival_time(rng, row["extract_date"])}
        for row in rng.sample(rows, 20)
    ]
    return rows + redelivered_rows + rng.sample(rows, 20)


def _random_arrival_time(rng: random.Random, day: date):
    return after(day, minutes=rng.choice(ARRIVAL_DELAY_MINUTES))


def _make_row(rng: random.Random, kind: str, day: date) -> dict:
    row = (
        _make_balance_row(rng, kind, day)
        if kind in BALANCE_SOURCES
        else _make_limit_row(rng, day)
    )
    if date_column := LAYOUTS[kind].date:
        row[date_column] = _sample_value(rng, [row[date_column]], EDGE_CASE_DATES)
    return {**row, "received_at": _random_arrival_time(rng, day)}


def _make_limit_row(rng: random.Random, day: date) -> dict:
    customer = rng.choice(CUSTOMERS)
    row = limit(
        _sample_value(rng, [customer], EDGE_CASE_KEYS),
        rng.choice(CODES),
        _sample_value(rng, AMOUNTS, EDGE_CASE_AMOUNTS),
        _sample_value(rng, [*AMOUNTS, "-300"], EDGE_CASE_AMOUNTS),
        flag=_sample_value(rng, ["N", "N", "Y"], [None, "", "n", "Y "]),
        serial=rng.choice(["01", "02", "10"]),
        holder=_sample_value(
            rng, [customer], [str(int(customer) + 1), str(int(customer) - 1), "0"], 0.3
        ),
        day=day,
        expiry_date=_sample_value(
            rng,
            ["20301231", "20260501", "20260730", f"{day:%Y%m%d}"],
            [None, "", "null", "20251001", "20270231", "2027-01-01"],
        ),
        date_time=_sample_value(
            rng, ["20260101"], [None, "", "20250830", "20250830 09:00", "20251231"]
        ),
    )
    return {
        **row,
        "limit_id": _sample_value(
            rng, [row["limit_id"]], [None, "", row["limit_id"] + " "], 0.05
        ),
    }


def _make_balance_row(rng: random.Random, kind: str, day: date) -> dict:
    customer = rng.choice(CUSTOMERS[6:])
    sign = rng.choice(["-", "-", ""]) if kind in ("overdraft", "card") else ""
    return balance(
        kind,
        _sample_value(rng, [customer], EDGE_CASE_KEYS),
        _sample_value(rng, [sign + amount for amount in AMOUNTS], EDGE_CASE_AMOUNTS),
        contract=_sample_value(
            rng,
            [f"{customer}-a", f"{customer}-b"],
            [None, "", "null", "joint", "Joint "],
            0.04,
        ),
        reference=_sample_value(rng, REFERENCES, EDGE_CASE_REFERENCES, 0.25),
        branch=_sample_value(
            rng, ["B1", "B2", "007"], [None, "", "null", " B1", "a/b=c%20*"]
        ),
        currency=rng.choice(CURRENCIES),
        vn_full_name=_sample_value(
            rng, [NAMES[int(customer) % len(NAMES)]], NAMES, 0.02
        ),
        day=day,
    )


def _make_fx_quotes(rng: random.Random) -> list[dict]:
    return [
        {
            "rate_date": rng.choice(
                [JAN, date(2026, 2, 27), date(2026, 4, 1), date(2026, 5, 1)]
            ),
            "currency": rng.choice(["USD", "EUR", "JPY", "usd"]),
            "rate": rng.choice(
                [
                    None,
                    Decimal(0),
                    Decimal("26123.4567"),
                    Decimal("170.4999"),
                    Decimal("0.5"),
                ]
            ),
            "published_at": after(APR, hours=rng.choice([1, 2])),
        }
        for _ in range(40)
    ]


def _make_feed(rng: random.Random) -> dict[str, list[dict]]:
    """Generate feed files for every statement, plus one file of an unknown kind and several with invalid headers."""
    files, lines, ids = [], [], count(1)

    def add_file(
        kind: str, day: date, separator: str, header: str | None, body: list[str]
    ) -> None:
        file_id = next(ids)
        columns = (
            "file_id",
            "file_name",
            "statement_kind",
            "extract_date",
            "field_sep",
            "header_line",
        )
        files.append(
            dict(
                zip(
                    columns,
                    (file_id, f"{file_id}.txt", kind, day, separator, header),
                    strict=True,
                )
            )
        )
        lines.extend(
            {"line_id": next(ids), "file_id": file_id, "raw_line": line}
            for line in body
        )

    for kind, layout in LAYOUTS.items():
        rows = _statement(rng, kind, size=15)
        for day in sorted({row["extract_date"] for row in rows}):
            separator = rng.choice("$$|,;\t^\\")
            columns = rng.sample(
                [*layout.required, "", "Ghi chú", "GHI_CHU", "2nd"],
                len(layout.required) + 4,
            )
            header_names = [
                name.upper() if kind == "limit" else name.title().replace("_", " ")
                for name in columns
            ]
            header = _make_line(
                rng, [*header_names, "ghi_chu_2", header_names[0]], separator
            )
            body = [
                _make_line(
                    rng,
                    [*(row.get(name, 'say "hi"') for name in columns), "", "9"],
                    separator,
                )
                for row in rows
                if row["extract_date"] == day
            ]
            malformed_lines = [
                "",
                " ",
                header,
                body[0] + separator,
                body[0][:9],
                'a"b',
                '"a"b',
                '"open',
                '"""',
                separator,
            ]
            add_file(
                kind,
                day,
                separator,
                rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + header,
                body + malformed_lines,
            )
    for kind, header in [
        ("deposit", "a$A$a"),
        ("lc", None),
        ("lc", ""),
        ("lc", 'cif"id'),
        ("limit", "limit_id"),
    ]:
        add_file(kind, DAYS[1], "$", header, ["1$2$3"])
    add_file("lc", MAR, "$", "CifId$OsLcAmount$ContractCcy$CreditLine", [])
    lines.append({"line_id": next(ids), "file_id": -1, "raw_line": "of no file"})
    return {"feed_files": files, "feed_lines": lines}


def _make_line(rng: random.Random, values: list[str | None], separator: str) -> str:
    def format_field(value: str | None) -> str:
        text = "NA" if value is None else value.replace("\n", "")
        should_quote = separator in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return separator.join(map(format_field, values))
