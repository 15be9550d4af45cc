"""Shipping and fulfilment reports. Transit time is in calendar days from shipping to delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tradehall.functions.text import match_key, matches
from tradehall.functions.times import TRANSIT_DAYS, month_start
from tradehall.operators.joins import aggregate, lookup
from tradehall.reports import views
from tradehall.sources.tables import Source, open_marketplace


def carrier_delivery_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each carrier's average transit time, fastest first.

    Deliveries with a null `shipped_at` are counted but excluded from the average.
    """
    market = open_marketplace(spark, source)
    delivered = market["shipments"].where("delivered_at is not null")
    return (
        aggregate(
            delivered,
            "carrier_key",
            deliveries="count(*)",
            avg_days=f"avg({TRANSIT_DAYS})",
        )
        .join(views.carriers(market), "carrier_key")
        .select("carrier_name", "deliveries", "avg_days", "delivery_speed_category")
        .orderBy("avg_days", "carrier_name")
    )


def slow_carrier_ratings(
    spark: SparkSession, source: Source, more_than_days: int = 5
) -> DataFrame:
    """Return the average rating of the products shipped by each slow carrier, highest first.

    Both averages weight each shipped line by its product's review count, regardless of reviewer.
    This is equivalent to averaging over all (line, review) pairs but avoids the join fan-out.
    """
    market = open_marketplace(spark, source)
    shipments = market["shipments"].selectExpr(
        "order_key", "carrier_key", f"{TRANSIT_DAYS} as days"
    )
    transit_stats = aggregate(
        views.lines(market).join(shipments, "order_key"),
        ["variant_key", "carrier_key"],
        lines="count(*)",
        timed_lines="count(days)",
        days="sum(days)",
    )
    # Cast to double because lines * reviews can overflow a 64-bit integer for a best seller.
    review_weights = lookup(
        market["product_variants"],
        views.rated_products(market),
        "product_key",
        "inner",
        reviews="double(reviews)",
        stars="double(stars)",
    )
    return (
        aggregate(
            transit_stats.join(review_weights, "variant_key"),
            "carrier_key",
            avg_days="try_divide(sum(days * reviews), sum(timed_lines * reviews))",
            avg_rating="sum(lines * stars) / sum(lines * reviews)",
        )
        .where(col("avg_days") > more_than_days)
        .join(views.carriers(market), "carrier_key")
        .select("carrier_name", "avg_days", "avg_rating")
        .orderBy(desc("avg_rating"), "carrier_name")
    )


def carrier_deliveries(
    spark: SparkSession, source: Source, more_than: int = 2
) -> DataFrame:
    """Return carriers with more than `more_than` deliveries, including any missing from `carriers`."""
    delivered = (
        open_marketplace(spark, source)
        .rows("shipments")
        .where("delivered_at is not null")
    )
    return (
        aggregate(
            aggregate(delivered, "carrier_name", deliveries="count(*)"),
            f"{match_key('carrier_name')} as carrier_key",
            carrier_name="min(carrier_name)",
            deliveries="sum(deliveries)",
        )
        .where(col("deliveries") > more_than)
        .drop("carrier_key")
    )


def carrier_backlog(
    spark: SparkSession, source: Source, more_than: int = 2
) -> DataFrame:
    """Return carriers with more than `more_than` undelivered shipments, sorted by name."""
    market = open_marketplace(spark, source)
    undelivered = market["shipments"].where("delivered_at is null")
    return (
        aggregate(undelivered, "carrier_key", undelivered="count(*)")
        .where(col("undelivered") > more_than)
        .join(views.carriers(market), "carrier_key")
        .orderBy("carrier_key")
        .select("carrier_name", "undelivered")
    )


def delivered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order code of every delivered shipment."""
    shipments = open_marketplace(spark, source).rows("shipments")
    return shipments.where("delivered_at is not null").select("order_code")


def order_fulfilment_funnel(
    spark: SparkSession, source: Source, cancelled_status: str = "CANCELED"
) -> DataFrame:
    """Count orders that reached each stage, by destination and month. Stages are independent."""
    market = open_marketplace(spark, source)
    orders_with_lines = (
        views.lines(market).selectExpr("order_key", "true as has_lines").distinct()
    )
    orders = (
        market["shop_orders"]
        .join(orders_with_lines, "order_key", "left")
        .join(market["payments"].drop("created_at"), "order_key", "left")
        .join(market["shipments"], "order_key", "left")
    )
    stages = {
        "orders": "count(*)",
        "with_lines": "count(has_lines)",
        "paid": "count(payment_id)",
        "shipped": "count(shipped_at)",
        "delivered": "count(delivered_at)",
        "refunded": "count_if(refund_amount > 0)",
        "canceled": f"count_if({matches('order_status', cancelled_status)})",
    }
    return (
        aggregate(
            orders, ["country_key", f"{month_start('created_at')} as month"], **stages
        )
        .join(market["countries"], "country_key")
        .selectExpr("name as country_name", "month", *stages)
    )
