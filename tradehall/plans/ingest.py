"""Per-table ingestion jobs that validate and apply insert requests against the stored marketplace.

Each job returns one row per request with its `seq` and rejection `reason`, null if accepted. Accepted
rows also include their stored values. `rules.INSERT_RULES` lists the reasons in order.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradehall.marketplace import Marketplace
from tradehall.operators.inserts import VisibilityOrder, insert
from tradehall.operators.requests import quarantine
from tradehall.plans.job import Result, run_feed_job
from tradehall.rules import Limits
from tradehall.settings import DEFAULT_AS_OF
from tradehall.sources.feed import select_requests

MASTER_DATA = ("sellers", "countries", "brands", "carriers", "fx_rates")


def ingest_master_data(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Insert sellers, countries, brands, carriers and currency pairs.

    Only type, key and foreign key constraints are checked. A seller's country must already be stored.
    """

    def process_batch(market: Marketplace, requests: DataFrame) -> Result:
        requests = select_requests(requests, "insert", MASTER_DATA)
        insertion = insert(market, requests, MASTER_DATA, order=VisibilityOrder.APART)
        verdicts = insertion.verdicts().drop("new_id")
        return Result(verdicts, insertion.changes, quarantine(requests, verdicts))

    return run_feed_job(
        spark, "ingest_master_data", source, output, feed, process_batch
    )


def ingest_shoppers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Insert shoppers who meet the minimum age and have a known country, valid phones and a unique email."""
    return _ingest(spark, source, output, feed, "shoppers", ["email"], limits=limits)


def ingest_categories(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Insert categories. A parent may appear earlier in the feed; rejecting it also rejects its subtree."""
    return _ingest(spark, source, output, feed, "categories", ["name", "parent_name"])


def ingest_products(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Insert products with a unique SKU and an existing seller, category and brand (if set)."""
    shown = ["product_sku", "brand_name", "eco_friendly", "created_at", "total_sold"]
    return _ingest(spark, source, output, feed, "products", shown)


def ingest_variants(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Insert variants with a positive price and non-negative stock, in their seller's currency."""
    shown = ["stock_control_unit", "price", "stock_number", "base_currency"]
    return _ingest(spark, source, output, feed, "product_variants", shown)


def ingest_orders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    limits: Limits = Limits(),
) -> DataFrame:
    """Insert orders dated up to `as_of` from adults shipping to a complete address in their own country."""
    shown = ["order_code", "total_amount", "created_at"]
    return _ingest(spark, source, output, feed, "shop_orders", shown, as_of, limits)


def ingest_order_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Insert order lines, allocating stock in arrival order and pricing them in the buyer's currency.

    Stock, order totals and units sold are updated in the same snapshot as the lines.
    """
    shown = ["unit_price", "customer_currency", "unit_price_customer", "stock_left"]
    return _ingest(spark, source, output, feed, "order_items", shown, limits=limits)


def ingest_payments(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Insert one payment per order, for the order's total. Partial refunds are not allowed."""
    return _ingest(
        spark, source, output, feed, "payments", ["amount", "currency", "refund_amount"]
    )


def ingest_shipments(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Insert one shipment per order and per tracking number, with its dates in chronological order."""
    return _ingest(
        spark, source, output, feed, "shipments", ["order_code", "tracking_number"]
    )


def ingest_reviews(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Insert one review per buyer and product, written after the product's latest delivery to that buyer."""
    return _ingest(
        spark, source, output, feed, "reviews", ["product_sku", "user_email", "rating"]
    )


def _ingest(
    spark: SparkSession,
    source: str,
    output: str | None,
    feed: str | None,
    table: str,
    shown: list[str],
    as_of: datetime = DEFAULT_AS_OF,
    limits: Limits = Limits(),
) -> DataFrame:
    def process_batch(market: Marketplace, requests: DataFrame) -> Result:
        requests = select_requests(requests, "insert", [table])
        insertion = insert(market, requests, [table], as_of, limits=limits)
        outcome = insertion.judged[table].selectExpr(
            "seq",
            "reason",
            *(f"if(reason is null, {column}, null) as {column}" for column in shown),
        )
        return Result(outcome, insertion.changes, quarantine(requests, outcome))

    return run_feed_job(
        spark,
        f"ingest_{table}",
        source,
        output,
        feed,
        process_batch,
        as_of=as_of,
        limits=limits,
    )
