"""Normalize column headers and customer names so that formatting variants match."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_prepend,
    btrim,
    concat_ws,
    get,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    transform,
    translate,
)

# This code point range covers every character that decomposes to an ASCII letter.
_COMPOSED_LETTERS = range(
    ord("\N{LATIN CAPITAL LETTER A WITH GRAVE}"), ord("\N{ANGSTROM SIGN}") + 1
)


@cache
def _build_accent_map() -> dict[str, str]:
    """Map accented letters to ASCII. D with stroke is added explicitly because it has no Unicode decomposition."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in _COMPOSED_LETTERS
    }
    accent_map = {
        letter: base
        for letter, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return {**accent_map, "đ": "d", "Đ": "D"}


def strip_accents(text: Column | str) -> Column:
    """Remove accents from Latin letters, handling both precomposed characters and combining marks."""
    accent_map = _build_accent_map()
    return regexp_replace(
        translate(text, "".join(accent_map), "".join(accent_map.values())),
        r"\p{Mn}",
        "",
    )


def fold_name(name: Column | str) -> Column:
    """Normalize a name to lowercase ASCII letters and digits."""
    return lower(regexp_replace(strip_accents(name), "[^A-Za-z0-9]+", ""))


def snake_case(header: Column) -> Column:
    """Convert to snake case: `AmountLcy`, `AMOUNT.LCY` and ` Amount - Lcy ` give `amount_lcy`; `2nd` gives `x2nd`."""
    underscored = regexp_replace(
        strip_accents(header), "(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+", "_"
    )
    return regexp_replace(btrim(lower(underscored), lit("_")), "^(?![a-z])", "x")


def normalize_headers(headers: Column) -> Column:
    """Convert an array of headers to snake case. Duplicates get the first unused suffix, starting at `_2`."""

    def append_unique_name(used_names: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(used_names) + 2)
        candidates = array_prepend(
            transform(suffixes, lambda suffix: concat_ws("_", name, suffix)), name
        )
        return array_append(used_names, get(array_except(candidates, used_names), 0))

    return aggregate(
        transform(headers, snake_case),
        array().cast("array<string>"),
        append_unique_name,
    )
