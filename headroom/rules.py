"""The bank's business rules, defined as configuration so that policy changes need no code changes."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from decimal import Decimal
from pathlib import Path

# Limit and balance class labels, as they appear in the bank's reports.
REVOLVING = "quayvong"
NON_REVOLVING = "khongquayvong"
OTHER = "khac"


def _product_code_range(first: int, last: int) -> tuple[str, ...]:
    """Return product codes from `first` to `last` inclusive, in the catalogue's increments of 100."""
    return tuple(str(code) for code in range(first, last + 1, 100))


# Product codes by class.
REVOLVING_PRODUCTS = (
    *_product_code_range(1000, 1700),
    "3000",
    "3500",
    "4000",
    "4200",
    *_product_code_range(4600, 4800),
    *_product_code_range(6000, 7500),
)
NON_REVOLVING_PRODUCTS = (
    *_product_code_range(2000, 2700),
    "3100",
    "3600",
    *_product_code_range(5000, 5200),
    *_product_code_range(8000, 9500),
    "9700",
)


@dataclass(frozen=True)
class Rules:
    """Configuration for the limit summary and exposure report. The defaults produce the official figures.

    Attributes:
        revolving_products, non_revolving_products: product codes used to classify balances.
        card_products: product codes that identify a limit with no parent as a card limit.
        ignored_products: product codes for which limits with no parent are always excluded.
        excluded_change_dates: exclude standalone limits last modified on one of these dates.
        lc_rates: exchange rates to local currency, matched on exact currency code; other codes default to 1.
        references_as_written: extract the product code from a limit reference without stripping its padding.
        skip_unreadable_balances: skip only the row with an unparseable balance, not its entire subtotal.
        sum_mixed_parents: include a revolving parent's remaining amount even when other parents exist.
        skip_missing_flags: if a standalone limit has no flag, exclude only that limit's granted amount.
        skip_unreadable_card_remaining: if a card limit has no remaining amount, still sum the others.
    """

    revolving_products: tuple[str, ...] = REVOLVING_PRODUCTS
    non_revolving_products: tuple[str, ...] = NON_REVOLVING_PRODUCTS
    card_products: tuple[str, ...] = ("0100", "4200")
    ignored_products: tuple[str, ...] = ("0000", "5900", "5999", "8000", "9700")
    excluded_change_dates: tuple[str, ...] = ("20250830",)
    lc_rates: Mapping[str, Decimal | int] = field(
        default_factory=lambda: {"USD": 26000, "EUR": 31000}, hash=False
    )
    references_as_written: bool = False
    skip_unreadable_balances: bool = False
    sum_mixed_parents: bool = False
    skip_missing_flags: bool = False
    skip_unreadable_card_remaining: bool = False

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            if isinstance(setting.default, tuple):
                object.__setattr__(
                    self, setting.name, _validate_codes(setting.name, value)
                )
            elif isinstance(setting.default, bool) and not isinstance(value, bool):
                raise ValueError(f"{setting.name} must be true or false, not {value!r}")
        rates = {
            currency: _parse_rate(currency, rate)
            for currency, rate in self.lc_rates.items()
        }
        object.__setattr__(self, "lc_rates", rates)
        if overlapping_codes := sorted(
            set(self.revolving_products) & set(self.non_revolving_products)
        ):
            raise ValueError(
                f"products listed in both classes: {', '.join(overlapping_codes)}"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> Rules:
        """Load rules from a TOML file, using defaults for omitted settings."""
        settings = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        if unknown_keys := sorted(
            set(settings) - {setting.name for setting in fields(cls)}
        ):
            raise ValueError(f"unknown settings in {path}: {', '.join(unknown_keys)}")
        return cls(**settings)


def _validate_codes(setting_name: str, codes: object) -> tuple[str, ...]:
    is_collection = isinstance(codes, list | tuple | set | frozenset)
    if not is_collection or not all(isinstance(code, str) for code in codes):
        raise ValueError(
            f"{setting_name} must be a list of texts, because leading zeros matter"
        )
    return tuple(codes)


def _parse_rate(currency: str, value: Decimal | float) -> Decimal:
    rate = Decimal(str(value)) if isinstance(value, int | float | Decimal) else 0
    if not 0 < rate < 10**8 or rate != round(rate, 4):
        raise ValueError(
            f"the {currency} rate must be a number between 0 and 10^8 with at most four decimals"
        )
    return rate


DEFAULT_RULES = Rules()
