"""Exact money arithmetic. Amounts are decimals, so sums do not depend on how the rows are partitioned."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, try_divide, when

AMOUNT = "decimal(24,4)"
MONEY = "decimal(38,4)"
RATE = "decimal(12,4)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY)


def add(*amounts: Column | str) -> Column:
    """Add amounts row-wise, treating null as 0."""
    return reduce(operator.add, (coalesce(amount, lit(0)) for amount in amounts)).cast(
        MONEY
    )


def sum_known(amount: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null amounts over rows matching `where`. Return null if there are none."""
    return F.sum(amount if where is None else when(where, _to_column(amount))).cast(
        MONEY
    )


def sum_or_zero(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate like `sum_known`, but return 0 if there are no non-null amounts."""
    return coalesce(sum_known(amount, where), lit(0))


def strict_sum(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate like `sum_known`, but return null if any matching row has a null amount."""
    is_null = isnull(amount) if where is None else when(where, isnull(amount))
    return when(~bool_or(is_null), sum_known(amount, where))


def clamp_nonnegative(amount: Column) -> Column:
    """Clamp negative amounts to 0. Unlike `greatest`, this preserves nulls."""
    return when(amount < 0, 0).otherwise(amount)


def convert_currency(
    amount: Column, currency: Column, rates: Mapping[str, Decimal]
) -> Column:
    """Convert a statement amount to local currency. Codes must match exactly; unknown codes use a rate of 1."""
    rate_cases = [when(currency == code, lit(rate)) for code, rate in rates.items()]
    return (amount * coalesce(*rate_cases, lit(1)).cast(RATE)).cast(MONEY)


def multiply(amount: Column, factor: Column, plus: Column | None = None) -> Column:
    """Compute `amount * factor + plus`, rounding once, half away from zero. `factor` has at most four decimals.

    A direct product exceeds 38 digits of precision, so Spark would round it to six places first. Multiplying
    the integer and fractional parts of the amount separately keeps both products exact.
    """
    factor = factor.cast(RATE)
    fraction = (amount % 1).cast("decimal(4,4)")
    subtotal = (amount - fraction).cast("decimal(34,0)") * factor
    if plus is not None:
        subtotal += plus
    return (subtotal.cast("decimal(37,8)") + fraction * factor).cast(MONEY)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
