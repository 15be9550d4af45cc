"""Reporting views. Each name column comes from its owning table to avoid ambiguous columns in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.functions.money import LINE_SPEND
from tradehall.marketplace import Marketplace
from tradehall.operators.joins import aggregate, with_columns
from tradehall.sources.scratch import scratch_table

_ROUTE = ["seller_key", "destination_key", "shipping_country_name", "category_key"]
_SALE = [*_ROUTE, "shopper_key", "buyer_ids", "seller_countries", "total_sold", "spend"]


class SharedViews(Marketplace):
    """A marketplace that materializes common joins once for reuse across reports."""

    def __init__(self, market: Marketplace):
        super().__init__(market.spark, lambda name, _: market.rows(name))
        self.catalog = scratch_table(catalog(market).drop("description"))
        self.sales = scratch_table(_sales(self, self.catalog).select(_SALE))
        self.routes = scratch_table(_sales_by_route(self).sortWithinPartitions(_ROUTE))


def categories(market: Marketplace) -> DataFrame:
    return market["categories"].selectExpr("category_key", "name as category_name")


def brands(market: Marketplace) -> DataFrame:
    return market["brands"].selectExpr("brand_key", "name as brand_name")


def carriers(market: Marketplace) -> DataFrame:
    return market["carriers"].selectExpr(
        "carrier_key", "name as carrier_name", "delivery_speed_category"
    )


def sellers(market: Marketplace) -> DataFrame:
    return market["sellers"].selectExpr(
        "seller_key", "vendor_name", "country_key", "country_name"
    )


def shoppers(market: Marketplace) -> DataFrame:
    return market["shoppers"].selectExpr(
        "shopper_key", "user_id", "full_name", "email", "country_key", "country_name"
    )


def orders(market: Marketplace) -> DataFrame:
    return market["shop_orders"].withColumnRenamed("country_key", "destination_key")


def lines(market: Marketplace) -> DataFrame:
    return market["order_items"].drop("order_code", "stock_control_unit")


def products(market: Marketplace) -> DataFrame:
    return market["products"].drop(
        "vendor_name", "category_name", "brand_name", "created_at"
    )


def catalog(market: Marketplace) -> DataFrame:
    """Return variants joined to their product."""
    if isinstance(market, SharedViews):
        return market.catalog
    return (
        market["product_variants"]
        .drop("product_sku")
        .join(products(market), "product_key")
    )


def offers(market: Marketplace) -> DataFrame:
    """Return variants joined to their product and seller."""
    return catalog(market).join(sellers(market), "seller_key")


def categorised_catalog(market: Marketplace) -> DataFrame:
    """Return variants joined to their product and category."""
    return catalog(market).join(categories(market), "category_key")


def sales(market: Marketplace, **dimensions: DataFrame) -> DataFrame:
    """Return lines with their `spend`, joined to orders, the catalog and `dimensions` (keyed by join key).

    The catalog and dimension tables are joined first, so the lines are shuffled at most twice.
    """
    is_shared = isinstance(market, SharedViews)
    df = market.sales if is_shared else catalog(market)
    for join_key, dimension in dimensions.items():
        df = df.join(dimension, join_key)
    return df if is_shared else _sales(market, df)


def _sales(market: Marketplace, variants: DataFrame) -> DataFrame:
    # Aggregating makes the join keys unique, so Spark can eliminate either left join when its array is unused.
    buyer_ids = aggregate(
        shoppers(market), "shopper_key", buyer_ids="collect_list(user_id)"
    )
    seller_countries = aggregate(
        sellers(market), "seller_key", seller_countries="collect_list(country_key)"
    )
    enriched_orders = orders(market).join(buyer_ids, "shopper_key", "left")
    variants = variants.join(seller_countries, "seller_key", "left")
    return with_columns(
        lines(market).join(variants, "variant_key").join(enriched_orders, "order_key"),
        spend=LINE_SPEND,
    )


def routes(market: Marketplace) -> DataFrame:
    """Return `order_lines` and `sold_weight` per seller, category and raw destination name."""
    return market.routes if isinstance(market, SharedViews) else _sales_by_route(market)


def _sales_by_route(market: Marketplace) -> DataFrame:
    return aggregate(
        sales(market), _ROUTE, order_lines="count(*)", sold_weight="sum(total_sold)"
    )


def variant_sales(market: Marketplace, **aggregations: str) -> DataFrame:
    """Compute `aggregations` over each sold variant's lines before joining the catalog, to reduce shuffle."""
    return aggregate(lines(market), "variant_key", **aggregations).join(
        catalog(market), "variant_key"
    )


def rated_products(market: Marketplace, **aggregations: str) -> DataFrame:
    """Return reviewed products with review count (`reviews`), rating sum (`stars`) and extra `aggregations`."""
    ratings = aggregate(
        market["reviews"],
        "product_key",
        reviews="count(*)",
        stars="sum(rating)",
        **aggregations,
    )
    return ratings.join(products(market), "product_key")
