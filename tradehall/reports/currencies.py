"""Currency conversion reports.

An FX rate applies only to its exact (from, to) pair: it is never inverted, chained or assumed to be 1.
Unit prices are rounded to cents before they are multiplied by a quantity, as at checkout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tradehall.functions.money import (
    LINE_SPEND,
    convert_currency,
    coalesce_zero,
    total,
    cast_to_total_type,
)
from tradehall.functions.text import matches, required_match_key
from tradehall.functions.times import month_start
from tradehall.operators.joins import aggregate
from tradehall.reports import views
from tradehall.sources.tables import Source, open_marketplace

_BASE_KEY = f"{required_match_key('base_currency')} as from_key"


def category_revenue_usd(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per category in US dollars at current rates.

    Lines whose currency has no rate to USD count towards `units` and `unconverted_lines` only.
    """
    market = open_marketplace(spark, source)
    usd_rates = (
        market["fx_rates"]
        .where(matches("to_currency", "USD"))
        .select("from_key", "rate")
    )
    sales = (
        views.lines(market)
        .selectExpr("*", f"{required_match_key('customer_currency')} as from_key")
        .join(usd_rates, "from_key", "left")
        .selectExpr(
            "*", f"quantity * {convert_currency('unit_price_customer', 'rate')} as usd"
        )
        .join(views.orders(market), "order_key")
        .join(views.catalog(market), "variant_key")
    )
    monthly_sales = aggregate(
        sales,
        ["category_key", f"{month_start('created_at')} as month"],
        units="sum(quantity)",
        revenue_usd=coalesce_zero("sum(usd)"),
        unconverted_lines="count_if(usd is null)",
    )
    return monthly_sales.join(views.categories(market), "category_key").select(
        "category_name", "month", "units", "revenue_usd", "unconverted_lines"
    )


def fx_repricing_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the amount charged with the amount at current rates for each currency pair."""
    market = open_marketplace(spark, source)
    variants = market["product_variants"].selectExpr("variant_key", _BASE_KEY)
    lines = (
        views.lines(market)
        .selectExpr("*", f"{required_match_key('customer_currency')} as to_key")
        .join(variants, "variant_key")
        .join(market["fx_rates"], ["from_key", "to_key"])
    )
    return aggregate(
        lines,
        ["from_currency", "to_currency"],
        order_lines="count(*)",
        charged=total(LINE_SPEND),
        at_current_rate=total(f"quantity * {convert_currency('unit_price', 'rate')}"),
    ).selectExpr(
        "*", f"{cast_to_total_type('at_current_rate - charged')} as difference"
    )


def local_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each variant's price in every currency used by a country, or null if no rate exists."""
    market = open_marketplace(spark, source)
    currencies = aggregate(
        _currencies_in_use(market), "to_key", currency="min(currency_code)"
    )
    variants = market.rows("product_variants").selectExpr(
        "stock_control_unit", "price", _BASE_KEY
    )
    return (
        _cross_join_currencies(variants, currencies)
        .join(market["fx_rates"], ["from_key", "to_key"], "left")
        .selectExpr(
            "stock_control_unit",
            "currency",
            f"{cast_to_total_type(convert_currency('price', 'rate'))} as local_price",
        )
    )


def missing_fx_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return currency pairs that checkout needs but has no rate for, highest impact first.

    None of the pair's `shoppers` can order any of its `variants` until the rate is added.
    """
    market = open_marketplace(spark, source)
    shoppers_by_country = aggregate(
        market["shoppers"], "country_key", shoppers="count(*)"
    )
    customer_currencies = aggregate(
        shoppers_by_country.join(_currencies_in_use(market), "country_key"),
        "to_key",
        to_currency="min(currency_code)",
        shoppers="sum(shoppers)",
    )
    base_currencies = aggregate(
        aggregate(
            market.rows("product_variants"), "base_currency", variants="count(*)"
        ),
        _BASE_KEY,
        from_currency="min(base_currency)",
        variants="sum(variants)",
    )
    return (
        _cross_join_currencies(base_currencies, customer_currencies)
        .join(market["fx_rates"], ["from_key", "to_key"], "left_anti")
        .select("from_currency", "to_currency", "variants", "shoppers")
        .orderBy(
            expr("double(variants) * shoppers").desc(), "from_currency", "to_currency"
        )
    )


def _currencies_in_use(market: Marketplace) -> DataFrame:
    countries = market["countries"].where("currency_code is not null")
    return countries.selectExpr("*", f"{required_match_key('currency_code')} as to_key")


def _cross_join_currencies(rows: DataFrame, currencies: DataFrame) -> DataFrame:
    """Cross join `rows` with `currencies`, whose size is bounded by the number of countries."""
    currency_array = currencies.selectExpr("collect_list(struct(*))").scalar()
    return rows.withColumn("currencies", currency_array).selectExpr(
        *rows.columns, "inline(currencies)"
    )
