"""Required columns and column mappings for the seven statement kinds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, input_name: str, columns: Iterable[str]) -> None:
        self.columns = tuple(columns)
        super().__init__(
            f"{input_name} lacks required columns: {', '.join(self.columns)}"
        )


@dataclass(frozen=True)
class Layout:
    """A statement's required columns and the source column for each logical field (None if not available)."""

    required: tuple[str, ...]
    customer: str
    amount: str
    date: str | None = None
    branch: str | None = None
    contract: str | None = None
    reference: str | None = None
    currency: str | None = None


_LOAN_LAYOUT = Layout(
    required=(
        "txn_date",
        "customer",
        "co_code",
        "limit_refference",
        "ld_id",
        "amount_lcy",
    ),
    customer="customer",
    amount="amount_lcy",
    date="txn_date",
    branch="co_code",
    contract="ld_id",
    reference="limit_refference",
)

# Column names match the source systems, including their misspellings.
LAYOUTS = {
    "limit": Layout(
        required=(
            "limit_id",
            "liability_number",
            "txn_date",
            "expiry_date",
            "date_time",
            "reducing_limit",
            "internal_amount",
            "avail_amt",
        ),
        customer="liability_number",
        amount="internal_amount",
        date="txn_date",
    ),
    "loan": _LOAN_LAYOUT,
    "overdraft": Layout(
        required=("mov_date", "customer", "co_code", "so_taikhoan", "working_balance"),
        customer="customer",
        amount="working_balance",
        date="mov_date",
        branch="co_code",
        contract="so_taikhoan",
    ),
    "overdue": _LOAN_LAYOUT,
    "card": Layout(
        required=("txn_date", "cif", "branch_code_t24", "visa_contract", "current_bal"),
        customer="cif",
        amount="current_bal",
        date="txn_date",
        branch="branch_code_t24",
        contract="visa_contract",
    ),
    "guarantee": Layout(
        required=(
            "txn_date",
            "customer",
            "giatri_con_lai_quydoi",
            "currency",
            "limit_reference",
        ),
        customer="customer",
        amount="giatri_con_lai_quydoi",
        date="txn_date",
        reference="limit_reference",
        currency="currency",
    ),
    "lc": Layout(
        required=("cif_id", "os_lc_amount", "contract_ccy", "credit_line"),
        customer="cif_id",
        amount="os_lc_amount",
        reference="credit_line",
        currency="contract_ccy",
    ),
}

STATEMENT_KINDS = tuple(LAYOUTS)
DEBT_SOURCES = ("loan", "overdraft", "overdue", "card")
BALANCE_SOURCES = (*DEBT_SOURCES, "guarantee", "lc")


def require_columns(
    df: DataFrame, input_name: str, columns: Iterable[str]
) -> DataFrame:
    """Return `df` if its lowercased column names include all `columns`; otherwise raise MissingColumnsError."""
    actual_columns = {name.lower() for name in df.columns}
    if missing_columns := [name for name in columns if name not in actual_columns]:
        raise MissingColumnsError(input_name, missing_columns)
    return df


def check_statement(df: DataFrame, kind: str) -> DataFrame:
    """Validate that `df` has `extract_date` and the required columns for `kind`, and return it."""
    return require_columns(
        df, f"the {kind} statement", (*LAYOUTS[kind].required, "extract_date")
    )


def required_columns(df: DataFrame, kind: str) -> DataFrame:
    """Validate a statement and select only `extract_date` and its required columns."""
    return check_statement(df, kind).select("extract_date", *LAYOUTS[kind].required)
