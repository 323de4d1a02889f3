"""Parsers for the text fields of a statement. Unparseable values become null instead of raising errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    lpad,
    ltrim,
    month,
    regexp_replace,
    regexp_substr,
    trim,
    try_to_date,
    unix_date,
    unix_seconds,
    when,
    year,
)

from headroom.functions.money import AMOUNT

# Sentinel values that the source systems use for a missing customer or a missing value.
ZERO_KEY = "0"
NULL_STRING = "null"

GRACE_DAYS = 3
SECONDS_PER_DAY = 86_400

LEADING_ZEROS = r"^0+(?=[0-9])"
_NUMBER = r"^ *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_PLAIN_NUMBER = _NUMBER + r" *\z"
_EXPONENT_NUMBER = _NUMBER + r"[eE][+-]?[0-9]++ *\z"
_MONTH_DAY_YEAR = r"^(?:0?[1-9]|1[0-2])/[0-9]{1,2}/(?!0000)[0-9]{4}"
_YEAR_MONTH_DAY = r"^(?!0000)[0-9]{8}\z"


def normalize_key(text: Column | str) -> Column:
    """Strip surrounding spaces and leading zeros from a customer key. Return null if it is empty."""
    key = trim(text)
    return when(key.startswith("0"), regexp_replace(key, LEADING_ZEROS, "")).when(
        key != "", key
    )


def is_valid_customer_key(key_col: str = "customer") -> Column:
    """Check that a customer key is neither null nor a sentinel value."""
    return isnotnull(key_col) & ~col(key_col).isin(ZERO_KEY, NULL_STRING)


def identifier(column: str) -> Column:
    """Return a branch or contract id unchanged, or null if it is empty or the string `null`."""
    return when(~col(column).isin("", NULL_STRING), col(column))


def parse_amount(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, rounding to four decimal places.

    Invalid input and magnitudes of 10^20 or more become null. Scientific notation is range-checked first,
    because expanding a value like 1E-999999999 to a decimal would stall the task.
    """
    amount = text.try_cast(AMOUNT)
    magnitude = F.abs(text.try_cast("double"))
    return when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_EXPONENT_NUMBER),
        when(magnitude < 1e-5, 0).when(magnitude < 1e21, amount),
    )


def statement_date(text: Column | str) -> Column:
    """Parse a month/day/year date. Padding is optional, and any text after the year is ignored."""
    return try_to_date(regexp_substr(ltrim(text), lit(_MONTH_DAY_YEAR)), "M/d/yyyy")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a yyyyMMdd date of exactly eight digits."""
    return try_to_date(regexp_substr(text, lit(_YEAR_MONTH_DAY)), "yyyyMMdd")


def as_compact_date(day: Column | str) -> Column:
    """Format a date as yyyyMMdd, at a fraction of the cost of `date_format`."""
    return lpad(
        (year(day) * 10_000 + month(day) * 100 + F.day(day)).cast("string"), 8, "0"
    )


def is_late(arrival_time: Column | str = "received_at") -> Column:
    """Check whether an arrival missed its extract's cutoff: midnight UTC at the end of the grace period."""
    return (
        unix_seconds(arrival_time)
        >= (unix_date("extract_date") + GRACE_DAYS).cast("long") * SECONDS_PER_DAY
    )
