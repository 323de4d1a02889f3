"""Parse and classify the codes embedded in limit ids and limit references.

A limit id has the form `4000012908.0101000.02`: the holder, a three-digit parent code plus a four-digit
product code, and a serial that increments on renewal. A balance links to its limit by a reference, which
is the id without the holder and often without zero padding: `101000.02`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    rpad,
    substring,
    trim,
    when,
)

from headroom.functions.fields import LEADING_ZEROS, normalize_key
from headroom.rules import NON_REVOLVING, REVOLVING, Rules

LIMIT_ID_LENGTH = 21
NO_PARENT = "000"
NO_PRODUCT = "0000"

_REFERENCE_PADDING = LEADING_ZEROS + r"|(\.[0-9]*[1-9])0+\z|\.0*\z"


def split_limit_id(limit_id: Column | str) -> dict[str, Column]:
    """Split a limit id into named components. All are null if the id has the wrong length."""
    has_valid_length = F.length(limit_id) == LIMIT_ID_LENGTH
    return {
        "holder": when(has_valid_length, normalize_key(substring(limit_id, 1, 10))),
        "parent_code": when(has_valid_length, substring(limit_id, 12, 3)),
        "product_code": when(has_valid_length, substring(limit_id, 15, 4)),
        "serial": when(has_valid_length, substring(limit_id, 20, 2)),
    }


def classify_limit(parent_code: Column, product_code: Column, rules: Rules) -> Column:
    """Classify a limit as malformed, parent, sub (a sub-limit of a parent), card, ignored or standalone."""
    return (
        when(isnull(parent_code), "malformed")
        .when(
            parent_code != NO_PARENT,
            when(product_code == NO_PRODUCT, "parent").otherwise("sub"),
        )
        .when(product_code.isin(*rules.card_products), "card")
        .when(product_code.isin(*rules.ignored_products), "ignored")
        .otherwise("standalone")
    )


def clean_reference(text: Column | str) -> Column:
    """Strip the padding from a limit reference: `0001000.01` becomes `1000.01` and `2000.10` becomes `2000.1`."""
    trimmed = trim(text)
    may_be_padded = (
        trimmed.startswith("0") | trimmed.endswith("0") | trimmed.endswith(".")
    )
    cleaned = when(
        may_be_padded, regexp_replace(trimmed, _REFERENCE_PADDING, "$1")
    ).otherwise(trimmed)
    return nullif(cleaned, lit(""))


def product_code(reference: Column | str) -> Column:
    """Extract the product code from a reference of 7 characters (no parent) or 9 (two-digit parent prefix)."""
    length = F.length(reference)
    return when(length == 7, substring(reference, 1, 4)).when(
        length == 9, substring(reference, 3, 4)
    )


def classify_product(
    product: Column, rules: Rules, default: str | None = None
) -> Column:
    """Classify a product as revolving or non-revolving; return `default` if it is null or in neither list."""
    return (
        when(product.isin(*rules.revolving_products), REVOLVING)
        .when(product.isin(*rules.non_revolving_products), NON_REVOLVING)
        .otherwise(default)
    )


def split_reference(reference: Column | str) -> dict[str, Column]:
    """Split a cleaned reference into its codes, restoring their zero padding.

    The codes are null unless the reference is a number with up to seven digits before the decimal point.
    The serial is also null unless one or two digits follow the point.
    """
    codes = lpad(
        regexp_substr(reference, lit(r"^[0-9]{1,7}(?=(?:\.[0-9]+)?\z)")), 7, "0"
    )
    serial = nullif(
        regexp_extract(reference, r"^[0-9]{1,7}\.([0-9]{1,2})\z", 1), lit("")
    )
    return {
        "parent_code": substring(codes, 1, 3),
        "product_code": substring(codes, 4, 4),
        "serial": rpad(serial, 2, "0"),
    }
