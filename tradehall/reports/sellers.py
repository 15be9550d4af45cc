"""Seller performance reports: customer reach, exports and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tradehall.functions.times import TRANSIT_DAYS
from tradehall.operators.joins import aggregate, join_all
from tradehall.reports import views
from tradehall.sources.tables import Source, open_marketplace


def top_export_vendors(spark: SparkSession, source: Source, top: int = 3) -> DataFrame:
    """Return the sellers with the most order lines destined for a country other than their own."""
    market = open_marketplace(spark, source)
    routes = aggregate(
        views.routes(market),
        ["seller_key", "destination_key"],
        lines="sum(order_lines)",
    )
    exports = routes.join(views.sellers(market), "seller_key").where(
        "destination_key != country_key"
    )
    return (
        aggregate(exports, ["vendor_name", "country_name"], export_lines="sum(lines)")
        .orderBy(desc("export_lines"), "vendor_name")
        .limit(top)
    )


def vendor_customer_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct registered customers per seller, largest first."""
    market = open_marketplace(spark, source)
    sales = views.sales(market).selectExpr(
        "seller_key", "explode(buyer_ids) as user_id"
    )
    return (
        aggregate(sales, "seller_key", customers="count(distinct user_id)")
        .join(views.sellers(market), "seller_key")
        .select("vendor_name", "customers")
        .orderBy(desc("customers"), "vendor_name")
    )


def global_vendors(
    spark: SparkSession, source: Source, more_than: int = 3
) -> DataFrame:
    """Return sellers with more than `more_than` destination countries, including their own."""
    market = open_marketplace(spark, source)
    return (
        aggregate(
            views.routes(market),
            "seller_key",
            countries="count(distinct destination_key)",
        )
        .where(col("countries") > more_than)
        .join(views.sellers(market), "seller_key")
        .select("vendor_name", "country_name", "countries")
        .orderBy(desc("countries"), "vendor_name")
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per seller with its catalog size, sales, refunds, delivery time and ratings.

    Each metric is aggregated at its own grain (product, order, review) before the results are
    joined, to avoid double counting.
    """
    market = open_marketplace(spark, source)
    order_facts = (
        market["shop_orders"]
        .select("order_key")
        .join(
            market["payments"].select("order_key", "refund_amount"), "order_key", "left"
        )
        .join(
            market["shipments"].selectExpr("order_key", f"{TRANSIT_DAYS} as days"),
            "order_key",
            "left",
        )
    )
    seller_orders = aggregate(
        views.lines(market).join(views.catalog(market), "variant_key"),
        ["seller_key", "order_key"],
        units="sum(quantity)",
    )
    order_metrics = aggregate(
        join_all(seller_orders, order_facts, "order_key"),
        "seller_key",
        units="sum(units)",
        orders="count(*)",
        refunded_orders="count_if(refund_amount > 0)",
        avg_days="avg(days)",
    )
    ratings = aggregate(
        market["reviews"], "product_key", reviews="count(*)", stars="sum(rating)"
    )
    catalog_metrics = aggregate(
        views.products(market).join(ratings, "product_key", "left"),
        "seller_key",
        products="count(*)",
        reviews="sum(reviews)",
        avg_rating="sum(stars) / sum(reviews)",
    )
    return (
        views.sellers(market)
        .join(order_metrics, "seller_key", "left")
        .join(catalog_metrics, "seller_key", "left")
        .selectExpr(
            "vendor_name",
            "coalesce(products, 0) as products",
            "coalesce(units, 0) as units",
            "coalesce(orders, 0) as orders",
            "coalesce(refunded_orders, 0) as refunded_orders",
            "avg_days",
            "coalesce(reviews, 0) as reviews",
            "avg_rating",
        )
    )
