"""Exact money arithmetic. Amounts are decimals throughout; only ratios become doubles."""

from __future__ import annotations

from tradehall.schema import MONEY_TOTAL

# Order line totals in the buyer's and the seller's currency, respectively. Tax is never charged.
LINE_SPEND = "quantity * unit_price_customer"
LINE_REVENUE = "quantity * unit_price"


def convert_currency(price: str, rate: str) -> str:
    """Convert a unit price to another currency, rounding half away from zero to cents."""
    return f"round({price} * {rate}, 2)"


def cast_to_total_type(amount: str) -> str:
    """Cast the amount to the decimal type used for all totals."""
    return f"cast({amount} as {MONEY_TOTAL})"


def total(amount: str) -> str:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return cast_to_total_type(f"sum({amount})")


def coalesce_zero(amount: str) -> str:
    """Replace null with zero and cast to the type used for totals."""
    return cast_to_total_type(f"coalesce({amount}, 0)")


def percent(numerator: str, denominator: str) -> str:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is zero."""
    return f"try_divide(double({numerator}), double({denominator})) * 100"
