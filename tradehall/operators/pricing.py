"""Derived monetary columns, which override any values supplied in a request."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.functions.money import LINE_SPEND, convert_currency, cast_to_total_type
from tradehall.functions.text import match_key
from tradehall.operators import related
from tradehall.operators.joins import with_columns
from tradehall.operators.related import ARRIVED, UNTIL, Facts
from tradehall.schema import MONEY


def with_base_currency(facts: Facts, variants: DataFrame) -> DataFrame:
    """Set `base_currency` to the currency of the seller's country. The price is not converted."""
    variants = related.with_product_and_seller(facts, variants.drop("base_currency"))
    join_keys = {"seller_country_key": "country_key"}
    return facts.fetch(variants, "countries", join_keys, base_currency="currency_code")


def price_lines(facts: Facts, lines: DataFrame) -> DataFrame:
    """Set `unit_price` from the variant, and convert it to the currency of the buyer's country.

    Only the direct exchange rate from the source to the target currency is used.
    `unit_price_customer` is null if that rate is missing or the converted price overflows.
    """
    lines = related.with_buyer(
        facts, related.with_order(facts, lines.drop("customer_currency"))
    )
    join_keys = {"buyer_country_key": "country_key"}
    lines = facts.fetch(
        lines, "countries", join_keys, customer_currency="currency_code"
    )
    lines = related.with_variant(facts, lines)
    lines = with_columns(
        lines,
        from_key=match_key("base_currency"),
        to_key=match_key("customer_currency"),
    )
    return with_columns(
        facts.fetch(lines, "fx_rates", ["from_key", "to_key"], rate="rate"),
        unit_price="price",
        unit_price_customer=f"try_cast({convert_currency('price', 'rate')} as {MONEY})",
    ).drop(
        "shopper_key", "buyer_age", "buyer_country_key", "from_key", "to_key", "price"
    )


def charge_payments(facts: Facts, payments: DataFrame) -> DataFrame:
    """Set `amount` to the order total and `currency` to the minimum currency code among its lines."""
    lines = facts["order_items"]
    currency_agg = ("min", "customer_currency")
    payments = payments.drop("amount", "currency")
    with_amounts = facts.fetch(
        payments, "shop_orders", "order_key", amount="total_amount"
    )
    if ARRIVED not in lines.columns or UNTIL in facts["shop_orders"].columns:
        return facts.totals(with_amounts, lines, ["order_key"], currency=currency_agg)

    # New lines change the total, but orders have no version history here, so recompute it from the lines.
    with_amounts = facts.totals(
        with_amounts,
        lines,
        ["order_key"],
        currency=currency_agg,
        billed=("sum", LINE_SPEND),
        newest=("max", ARRIVED),
    )
    return with_columns(
        with_amounts,
        amount=f"if(newest is null, amount, {cast_to_total_type('billed')})",
    )
