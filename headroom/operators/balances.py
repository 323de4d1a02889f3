"""Convert the six balance statements to positions and aggregate them into customer balances.

A position is a qualifying statement row: classified, in local currency, and with debt as a positive
amount. Every aggregation here uses map-side partial aggregation to handle skew, so even a customer
with a third of the rows reaches the reducer as one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from headroom.functions.codes import classify_product, clean_reference, product_code
from headroom.functions.fields import (
    NULL_STRING,
    ZERO_KEY,
    identifier,
    normalize_key,
    parse_amount,
    statement_date,
)
from headroom.functions.money import MONEY, convert_currency, strict_sum, sum_known
from headroom.operators.limits import CUSTOMER_FIRST_KEY, CUSTOMER_KEY
from headroom.operators.rows import union_by_name, filter_no_pushdown
from headroom.rules import DEFAULT_RULES, NON_REVOLVING, OTHER, REVOLVING, Rules
from headroom.sources.layouts import DEBT_SOURCES, LAYOUTS, check_statement

Deduplicate = Callable[[DataFrame], DataFrame]

SUBTOTAL_KEY = ("extract_date", "source", "customer", "loaiduno")
# Loan rows that match on all of these columns are duplicates.
LOAN_DEDUP_KEY = (
    "extract_date",
    "customer",
    "reference",
    "amount",
    "txn_date",
    "co_code",
    "ld_id",
)

# The ledger category of each source.
CATEGORIES = {
    "loan": "vay",
    "overdraft": "thauchi",
    "overdue": "thauchi",
    "card": "visa",
    "guarantee": "baolanh",
    "lc": "lc",
}
# Sources classified by product, mapped to the default class for unlisted products.
DEFAULT_CLASS_BY_SOURCE = {"loan": OTHER, "guarantee": REVOLVING, "lc": REVOLVING}
# Sources that report debt as a negative account balance.
ACCOUNT_SOURCES = ("overdraft", "card")

# Report balance column (in the bank's spelling) -> the sources and debt class it sums.
BALANCE_COLUMNS = {
    "duno_khongquayvong": (("loan",), NON_REVOLVING),
    "duno_quayvong": (DEBT_SOURCES, REVOLVING),
    "baolanh_khongquayvong": (("guarantee",), NON_REVOLVING),
    "dbaolanh_quayvong": (("guarantee",), REVOLVING),
    "lc_khongquayvong": (("lc",), NON_REVOLVING),
    "lc_quayvong": (("lc",), REVOLVING),
}
_PIVOT_COLUMNS = {**BALANCE_COLUMNS, "duno_khac": (("loan",), OTHER)}


@cache
def _typed_columns(source: str, rules: Rules) -> tuple[Column, ...]:
    """Build a source's typed columns. Cached across jobs because long expressions take hundreds of JVM calls."""
    layout = LAYOUTS[source]

    def parse_optional(
        column: str | None, parser: Callable[[str], Column], data_type: str = "string"
    ) -> Column:
        return parser(column) if column else lit(None).cast(data_type)

    return (
        lit(source).alias("source"),
        lit(CATEGORIES[source]).alias("cate"),
        normalize_key(layout.customer).alias("customer"),
        parse_optional(layout.branch, identifier).alias("branch"),
        parse_optional(layout.contract, identifier).alias("contract"),
        parse_optional(layout.date, statement_date, "date").alias("statement_date"),
        parse_optional(
            layout.reference, col if rules.references_as_written else clean_reference
        ).alias("reference"),
        parse_optional(layout.currency, col).alias("currency"),
        parse_amount(col(layout.amount)).alias("amount"),
    )


def typed_balances(
    statement: DataFrame,
    source: str,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse a balance statement into the schema shared by all six sources, followed by the `keep` columns."""
    return check_statement(statement, source).select(
        "extract_date", *_typed_columns(source, rules), *keep
    )


def _drop_duplicates(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def distinct_loans(
    statement: DataFrame,
    rules: Rules = DEFAULT_RULES,
    distinct: Deduplicate = _drop_duplicates,
) -> DataFrame:
    """Parse and deduplicate loan rows.

    Key, reference and amount are compared after parsing, so 200 equals 200.0; date, branch and contract
    are compared as raw values. Shuffling on all of these columns avoids skew from large borrowers.
    Streaming jobs pass their own deduplication function as `distinct`.
    """
    raw_columns = ("txn_date", "co_code", "ld_id")
    return (
        typed_balances(statement, "loan", rules, keep=raw_columns)
        .select("extract_date", "customer", "reference", "amount", *raw_columns)
        .transform(distinct)
        .withColumns({"branch": identifier("co_code"), "contract": identifier("ld_id")})
    )


def loans_with_duplicates(
    statement: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the `LOAN_DEDUP_KEY` columns of every loan row, for jobs that deduplicate against additional rows."""
    return distinct_loans(statement, rules, distinct=lambda df: df).select(
        *LOAN_DEDUP_KEY
    )


def get_debit_balances(typed_df: DataFrame) -> DataFrame:
    """Return overdrawn accounts with debt as a positive amount. Credit balances never offset another account's debt."""
    return filter_no_pushdown(typed_df, col("amount") < 0).withColumn(
        "amount", -col("amount")
    )


@cache
def _position_columns(source: str, rules: Rules) -> tuple[Column | str, ...]:
    amount = col("amount")
    debt_class = lit(REVOLVING)
    if source == "lc":
        amount = convert_currency(amount, col("currency"), rules.lc_rates)
    if source in DEFAULT_CLASS_BY_SOURCE:
        debt_class = classify_product(
            col("product"), rules, DEFAULT_CLASS_BY_SOURCE[source]
        )
    return (
        "extract_date",
        lit(source).alias("source"),
        "customer",
        "branch",
        "contract",
        "reference",
        debt_class.alias("loaiduno"),
        amount.cast(MONEY).alias("amount"),
        (
            "currency"
            if LAYOUTS[source].currency
            else lit(None).cast("string").alias("currency")
        ),
    )


def build_source_positions(
    statement: DataFrame,
    source: str,
    rules: Rules = DEFAULT_RULES,
    distinct: Deduplicate = _drop_duplicates,
) -> DataFrame:
    """Build positions from one balance statement. `currency` is the issue currency; `amount` is in local currency."""
    rows = (
        distinct_loans(statement, rules, distinct)
        if source == "loan"
        else typed_balances(statement, source, rules)
    )
    if source in ACCOUNT_SOURCES:
        rows = get_debit_balances(rows)
    if source in DEFAULT_CLASS_BY_SOURCE:
        rows = rows.withColumn("product", product_code("reference"))
    return rows.select(*_position_columns(source, rules))


def classify_loans(loans: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the position columns required by `subtotals` to deduplicated loan rows, keeping all other columns."""
    debt_class = classify_product(
        product_code("reference"), rules, DEFAULT_CLASS_BY_SOURCE["loan"]
    )
    return loans.withColumns(
        {
            "source": lit("loan"),
            "loaiduno": debt_class,
            "amount": col("amount").cast(MONEY),
        }
    )


def positions(
    statements: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build and union the positions of balance statements keyed by source."""
    return union_by_name(
        build_source_positions(statement, source, rules)
        for source, statement in statements.items()
    )


def subtotals(
    rows: DataFrame, rules: Rules = DEFAULT_RULES, previous_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate positions into `row_count` and `amount` by source, customer and class.

    Existing subtotals in `previous_df` are merged in. A single unparseable amount makes its subtotal
    null, unless `rules.skip_unreadable_balances` is set.
    """
    partials_df = rows.withColumn("row_count", lit(1))
    return merge_subtotals(
        (
            partials_df
            if previous_df is None
            else union_by_name([partials_df, previous_df])
        ),
        rules,
    )


def merge_subtotals(partials_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge partial subtotals, computed over any partitioning of the positions, into overall subtotals."""
    return partials_df.groupBy(*SUBTOTAL_KEY).agg(
        F.sum("row_count").alias("row_count"), subtotal_amount(rules).alias("amount")
    )


def subtotal_amount(rules: Rules) -> Column:
    """Return the aggregate sum of `amount`: null if any amount is unparseable, unless the rules skip those."""
    return (
        sum_known("amount") if rules.skip_unreadable_balances else strict_sum("amount")
    )


def has_reportable_key() -> Column:
    """Check that the customer key is neither null nor a placeholder (0 for debt sources, the string "null" for LCs)."""
    source = col("source")
    customer = col("customer")
    placeholder = when(source == "lc", NULL_STRING).when(
        source.isin(*DEBT_SOURCES), ZERO_KEY
    )
    return isnotnull(customer) & ~customer.eqNullSafe(placeholder)


def pivot_by_class(
    subtotals_df: DataFrame, columns: Sequence[str] = tuple(BALANCE_COLUMNS)
) -> DataFrame:
    """Pivot subtotals to one row per reportable customer, with `row_count` and the requested balance columns.

    Null subtotals are skipped, so an invalid loan subtotal does not null out the overdrafts. A column is
    null when it has no non-null subtotal. Each customer has at most ten subtotals, so the narrow rows
    are shuffled first and pivoted afterwards.
    """
    balance_exprs = []
    for name in columns:
        sources, debt_class = _PIVOT_COLUMNS[name]
        condition = col("source").isin(*sources) & (col("loaiduno") == debt_class)
        balance_exprs.append(sum_known("amount", condition).alias(name))
    return (
        filter_no_pushdown(subtotals_df, has_reportable_key())
        .repartition(*CUSTOMER_FIRST_KEY)
        .groupBy(*CUSTOMER_KEY)
        .agg(F.sum("row_count").alias("row_count"), *balance_exprs)
    )
