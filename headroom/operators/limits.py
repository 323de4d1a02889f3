"""From the limit statement to each customer's granted and remaining limit.

    typed_limits -> candidate_limits -> latest_limit -> cards_without_parent
                 -> totals_by_kind -> consolidate_limits

The chain is one scan and two shuffles. The first is by limit line, and each task sends only its own
best row per line. The second is by customer and carries one row per line, so what a customer can put
into one task is bounded by the product catalogue, not by the customer's share of the statement.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
    when,
)

from headroom.functions.codes import classify_limit, split_limit_id
from headroom.functions.fields import (
    as_compact_date,
    normalize_key,
    parse_amount,
    statement_date,
)
from headroom.functions.money import MONEY, add, clamp_nonnegative, sum_or_zero
from headroom.operators.rows import filter_no_pushdown
from headroom.rules import DEFAULT_RULES, Rules
from headroom.sources.layouts import check_statement

CUSTOMER_KEY = ("extract_date", "customer")
# The same key for partitioning and sorting. A sort compares its first column by a cheap prefix, so the
# selective one leads.
CUSTOMER_FIRST_KEY = ("customer", "extract_date")
LINE_KEY = (*CUSTOMER_KEY, "parent_code", "product_code")
LINE_COLUMNS = (
    *LINE_KEY,
    "kind",
    "serial",
    "flag",
    "expiry_date",
    "granted",
    "remaining",
)

# The statement flags a limit that reduces as it is repaid, so N is the one that revolves.
REVOLVING_FLAG = "N"
NON_REVOLVING_FLAG = "Y"

# The summary's columns as the bank's reports spell them: hm is limit and conlai is remaining.
GRANTED_REVOLVING = "total_hm_quayvong"
GRANTED_NON_REVOLVING = "total_hm_khong_quayvong"
GRANTED = "total_hm"
REMAINING_REVOLVING = "total_hm_quayvong_conlai"
REMAINING_NON_REVOLVING = "total_hm_khongquayvong_conlai"
REMAINING = "total_hm_conlai"
GRANTED_COLUMNS = (GRANTED_REVOLVING, GRANTED_NON_REVOLVING, GRANTED)
REMAINING_COLUMNS = (REMAINING_REVOLVING, REMAINING_NON_REVOLVING, REMAINING)


@cache
def _parsed_fields() -> dict[str, Column]:
    return {
        "customer": normalize_key("liability_number"),
        **split_limit_id("limit_id"),
        "statement_date": statement_date("txn_date"),
        "flag": col("reducing_limit"),
        "granted": parse_amount(col("internal_amount")),
        "remaining": parse_amount(col("avail_amt")),
    }


@cache
def _status_columns(rules: Rules) -> dict[str, Column]:
    unexpired = col("expiry_date") >= as_compact_date("statement_date")
    return {
        "kind": classify_limit(col("parent_code"), col("product_code"), rules),
        "is_active": coalesce((col("granted") > 0) & unexpired, lit(False)),
    }


def typed_limits(statement: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the parsed fields, the parts of the id, `kind` and `is_active` to every statement row.

    A limit is active if it grants something and has not expired by its own statement date. The expiry
    is compared as text, so that the word null, which marks an open-ended limit, never expires.
    """
    return (
        check_statement(statement, "limit")
        .withColumns(_parsed_fields())
        .withColumns(_status_columns(rules))
    )


def has_excluded_change_date(rules: Rules) -> Column:
    """Whether a typed row is a standalone limit whose last change is undated or on an excluded day."""
    changed_on = coalesce("date_time", lit(""))
    return (col("kind") == "standalone") & changed_on.isin(
        "", *rules.excluded_change_dates
    )


def filter_active_limits(typed: DataFrame) -> DataFrame:
    """The active rows under the columns of a limit line, with amounts wide enough to be summed."""
    amounts = {name: col(name).cast(MONEY) for name in ("granted", "remaining")}
    return (
        filter_no_pushdown(typed, col("is_active"))
        .select(*LINE_COLUMNS)
        .withColumns(amounts)
    )


def candidate_limits(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The active parent, standalone and card rows. Sub-limits only share out their parent."""
    countable = col("kind").isin(
        "parent", "standalone", "card"
    ) & ~has_excluded_change_date(rules)
    return filter_active_limits(filter_no_pushdown(typed, countable))


def get_latest_limits(rows: DataFrame) -> DataFrame:
    """Keep one row per limit line: the highest serial, with ties settled so that row order never matters."""
    best_first = Window.partitionBy(
        *CUSTOMER_FIRST_KEY, "parent_code", "product_code"
    ).orderBy(
        desc_nulls_last("serial"),
        desc_nulls_last("granted"),
        desc_nulls_last("remaining"),
        asc_nulls_last("flag"),
        desc_nulls_last("expiry_date"),
    )
    return (
        rows.withColumn("_rank", row_number().over(best_first))
        .where("_rank = 1")
        .drop("_rank")
    )


def drop_cards_with_parent(lines: DataFrame) -> DataFrame:
    """Drop the card lines of customers who have a parent line, which covers them; keep all other lines."""
    has_parent = bool_or(col("kind") == "parent").over(
        Window.partitionBy(*CUSTOMER_FIRST_KEY)
    )
    covered = (col("kind") == "card") & has_parent
    return lines.withColumn("_covered", covered).where("NOT _covered").drop("_covered")


def counted_limits(statement: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The limit lines that make up the summary."""
    return drop_cards_with_parent(
        get_latest_limits(candidate_limits(typed_limits(statement, rules), rules))
    )


@cache
def kind_totals(rules: Rules) -> Mapping[str, Column]:
    """The aggregates, by name, that total a customer's counted lines of one `kind`.

    parent: remaining sums are floored at 0, and the revolving one is 0 unless every parent revolves
        and states its remaining amount.
    standalone: a missing flag voids both granted sums. Only non-revolving remaining is floored.
    card: every line revolves, whatever its flag. An unreadable remaining amount voids that sum.
    """
    kind, flag = col("kind"), col("flag")
    revolves = (kind == "card") | flag.eqNullSafe(REVOLVING_FLAG)
    reduces = (kind != "card") & (flag == NON_REVOLVING_FLAG)

    def applies(to_kind: str, fault: Column, lifted: bool) -> Column:
        return lit(False) if lifted else (kind == to_kind) & bool_or(fault)

    mixed_parents = applies(
        "parent", ~revolves | isnull("remaining"), rules.sum_mixed_parents
    )
    missing_flag = applies("standalone", isnull(flag), rules.skip_missing_flags)
    unreadable_card = applies(
        "card", isnull("remaining"), rules.skip_unreadable_card_remaining
    )
    revolving_left = sum_or_zero("remaining", revolves)
    return {
        GRANTED_REVOLVING: when(~missing_flag, sum_or_zero("granted", revolves)),
        GRANTED_NON_REVOLVING: when(~missing_flag, sum_or_zero("granted", reduces)),
        REMAINING_REVOLVING: (
            when(mixed_parents, 0)
            .when(kind == "parent", clamp_nonnegative(revolving_left))
            .when(~unreadable_card, revolving_left)
        ),
        REMAINING_NON_REVOLVING: clamp_nonnegative(sum_or_zero("remaining", reduces)),
    }


def aggregate_by_kind(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Total counted lines per customer and kind, each kind under its own rules."""
    totals = kind_totals(rules)
    return lines.groupBy(*CUSTOMER_KEY, "kind").agg(
        *(total.alias(name) for name, total in totals.items())
    )


def consolidate_limits(totals: DataFrame) -> DataFrame:
    """Add up each customer's kinds, taking a voided sum as 0, and add the two classes."""
    by_class = (
        GRANTED_REVOLVING,
        GRANTED_NON_REVOLVING,
        REMAINING_REVOLVING,
        REMAINING_NON_REVOLVING,
    )
    return (
        totals.groupBy(*CUSTOMER_KEY)
        .agg(*(sum_or_zero(name).alias(name) for name in by_class))
        .withColumns(
            {
                GRANTED: add(GRANTED_REVOLVING, GRANTED_NON_REVOLVING),
                REMAINING: add(REMAINING_REVOLVING, REMAINING_NON_REVOLVING),
            }
        )
        .select(*CUSTOMER_KEY, *GRANTED_COLUMNS, *REMAINING_COLUMNS)
    )


def summarize_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The limit summary of counted lines, with the customer under its published name."""
    return consolidate_limits(aggregate_by_kind(lines, rules)).withColumnRenamed(
        "customer", "liability_number"
    )


def limit_summary(statement: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per extract and customer with a counted limit: granted and remaining, by class and in all."""
    return summarize_lines(counted_limits(statement, rules), rules)
