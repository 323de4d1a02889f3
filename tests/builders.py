"""Builders for small test statements. All customers, names and amounts here and in the tests are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from headroom.sources.layouts import LAYOUTS

JAN = date(2026, 1, 31)
FEB = date(2026, 2, 28)
MAR = date(2026, 3, 31)
APR = date(2026, 4, 30)
PARENT = "0100000"
OTHER_PARENT = "0200000"
SUB = "0101000"
STANDALONE = "0001000"
CARD = "0000100"

_TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
_OTHER_TABLES = {
    "feed_files": {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "statement_kind": pa.string(),
        "extract_date": pa.date32(),
        "field_sep": pa.string(),
        "header_line": pa.string(),
    },
    "feed_lines": {
        "line_id": pa.int64(),
        "file_id": pa.int64(),
        "raw_line": pa.string(),
    },
    "fx_rates": {
        "rate_date": pa.date32(),
        "currency": pa.string(),
        "rate": pa.decimal128(12, 4),
        "published_at": _TIMESTAMP_TYPE,
    },
}


def after(day: date, **delay: float) -> datetime:
    """Return midnight UTC on `day` plus `delay`, given as `timedelta` keyword arguments."""
    return datetime.combine(day, time(), UTC) + timedelta(**delay)


def _str_or_none(value: object) -> str | None:
    return None if value is None else str(value)


def limit(
    customer,
    codes,
    granted,
    remaining=0,
    *,
    flag="N",
    serial="01",
    holder=None,
    day=JAN,
    **overrides,
) -> dict:
    return {
        "limit_id": f"{holder or customer or 0:0>10}.{codes}.{serial}",
        "liability_number": _str_or_none(customer),
        "txn_date": f"{day:%m/%d/%Y}",
        "expiry_date": "20301231",
        "date_time": "20260101",
        "reducing_limit": flag,
        "internal_amount": _str_or_none(granted),
        "avail_amt": _str_or_none(remaining),
        "extract_date": day,
        "received_at": after(day, days=1),
        **overrides,
    }


def balance(
    kind,
    customer,
    amount,
    *,
    contract="C1",
    reference="1000.01",
    branch="B1",
    currency="VND",
    day=JAN,
    **overrides,
) -> dict:
    layout = LAYOUTS[kind]
    column_values = {
        layout.customer: _str_or_none(customer),
        layout.amount: _str_or_none(amount),
        layout.date: f"{day:%m/%d/%Y}",
        layout.branch: branch,
        layout.contract: contract,
        layout.reference: reference,
        layout.currency: currency,
    }
    column_values.pop(None, None)
    return {
        **column_values,
        "extract_date": day,
        "received_at": after(day, days=1),
        **overrides,
    }


def loan(customer, amount, **overrides) -> dict:
    return balance("loan", customer, amount, **overrides)


def statement_schema(kind: str) -> pa.Schema:
    column_names = LAYOUTS[kind].required + (
        ("vn_full_name",) if kind in ("loan", "overdue") else ()
    )
    return pa.schema(
        {
            **dict.fromkeys(column_names, pa.string()),
            "extract_date": pa.date32(),
            "received_at": _TIMESTAMP_TYPE,
        }
    )


def write_tables(folder: Path, **rows: list[dict]) -> Path:
    folder.mkdir(exist_ok=True)
    for kind in LAYOUTS:
        table = pa.Table.from_pylist(rows.pop(kind, []), statement_schema(kind))
        pq.write_table(table, folder / f"{kind}_statement.parquet")
    for name, columns in _OTHER_TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(rows.pop(name, []), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return folder
