"""Sales reports by order, product, category, seller and destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tradehall.functions.money import LINE_REVENUE, LINE_SPEND, percent, total
from tradehall.functions.text import match_key
from tradehall.functions.times import weekday_name
from tradehall.operators.joins import aggregate, lookup, repeat_rows
from tradehall.operators.pairs import Baskets
from tradehall.reports import views
from tradehall.schema import MONEY
from tradehall.sources.tables import Source, open_marketplace


def order_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return the recomputed and stored totals for every order that has lines.

    A stored total that overflows its declared type is returned as null.
    """
    market = open_marketplace(spark, source)
    return (
        aggregate(views.lines(market), "order_key", calc_total=total(LINE_SPEND))
        .join(views.orders(market), "order_key")
        .orderBy("order_key")
        .selectExpr(
            "order_code",
            "calc_total",
            f"try_cast(total_amount as {MONEY}) as total_amount",
        )
    )


def category_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return units and revenue at seller prices per category, highest revenue first.

    Subcategories are not rolled up, and amounts are summed without currency conversion.
    """
    market = open_marketplace(spark, source)
    variant_sales = views.variant_sales(
        market, units="sum(quantity)", revenue=f"sum({LINE_REVENUE})"
    )
    return (
        aggregate(
            variant_sales, "category_key", units="sum(units)", revenue=total("revenue")
        )
        .join(views.categories(market), "category_key")
        .select("category_name", "units", "revenue")
        .orderBy(desc("revenue"), "category_name")
    )


def category_revenue_share(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's revenue at customer prices and its percentage of total revenue.

    Amounts are summed without currency conversion. Lines with no matching category still count
    towards the total, so the shares can add up to less than 100.
    """
    market = open_marketplace(spark, source)
    variant_revenue = aggregate(
        views.lines(market), "variant_key", revenue=f"sum({LINE_SPEND})"
    )
    total_revenue = variant_revenue.selectExpr("sum(revenue)").scalar()
    return (
        aggregate(
            variant_revenue.join(views.catalog(market), "variant_key"),
            "category_key",
            revenue=total("revenue"),
        )
        .join(views.categories(market), "category_key")
        .withColumn("all_revenue", total_revenue)
        .selectExpr(
            "category_name",
            "revenue",
            f"{percent('revenue', 'all_revenue')} as share_pct",
        )
    )


def line_price_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage by which each line's customer price is below the seller price, largest first.

    Prices are compared without currency conversion, so the gap mostly reflects the exchange rate.
    """
    market = open_marketplace(spark, source)
    return (
        market["order_items"]
        .join(views.offers(market), "variant_key")
        .selectExpr(
            "title",
            "vendor_name",
            f"{percent('unit_price - unit_price_customer', 'unit_price')} as gap_pct",
            "hash(order_code) as spread",
        )
        .orderBy(desc("gap_pct"), "spread")
        .drop("spread")
    )


def orders_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders placed on each day of the week, busiest first."""
    market = open_marketplace(spark, source)
    return (
        aggregate(
            market.rows("shop_orders"),
            "weekday(date(created_at)) as day",
            orders="count(*)",
        )
        .selectExpr(f"{weekday_name('day')} as weekday", "orders")
        .orderBy(desc("orders"), "weekday")
    )


def sold_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product and variant of every order line, sorted by product."""
    market = open_marketplace(spark, source)
    line_counts = aggregate(
        market["order_items"], ["variant_key", "stock_control_unit"], lines="count(*)"
    )
    line_counts = line_counts.join(
        views.catalog(market).select("variant_key", "product_key", "product_sku"),
        "variant_key",
    )
    return (
        repeat_rows(line_counts.drop("variant_key"), "lines", "line")
        .orderBy("product_key", "line")
        .select("product_sku", "stock_control_unit")
    )


def trade_lanes(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines per category, seller and destination country.

    Lanes are ranked by `sold_weight`, which adds the product's `total_sold` once per line.
    """
    market = open_marketplace(spark, source)
    lanes = aggregate(
        views.routes(market).drop("destination_key"),
        [
            "category_key",
            "seller_key",
            f"{match_key('shipping_country_name')} as destination_key",
        ],
        destination_country="min(shipping_country_name)",
        order_lines="sum(order_lines)",
        sold_weight="sum(sold_weight)",
    )
    return (
        lanes.join(views.categories(market), "category_key")
        .join(views.sellers(market), "seller_key")
        .selectExpr(
            "category_name",
            "vendor_name",
            "destination_country",
            "country_name as vendor_country",
            "order_lines",
            "sold_weight",
        )
        .orderBy(desc("sold_weight"), "vendor_name")
    )


def bought_together(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders.

    `lift` is the ratio of observed co-occurrence to that expected if the two products were
    independent. Orders of all sizes are included.
    """
    market = open_marketplace(spark, source)
    lines = market["order_items"].selectExpr("order_key as basket", "variant_key")
    basket_items = lines.join(views.catalog(market), "variant_key")
    baskets = Baskets(basket_items.selectExpr("basket", "product_id as item"), lines)
    products = market.rows("products").withColumnRenamed("product_id", "item")
    item_frequencies = baskets.popularity().join(products, "item")

    pairs = baskets.frequent_pairs(min_baskets)
    product_struct = "struct(product_sku, baskets)"
    pairs = lookup(pairs, item_frequencies, {"one": "item"}, "inner", a=product_struct)
    pairs = lookup(
        pairs, item_frequencies, {"other": "item"}, "inner", b=product_struct
    )
    return pairs.selectExpr(
        "least(a.product_sku, b.product_sku) as product_a",
        "greatest(a.product_sku, b.product_sku) as product_b",
        "baskets",
        f"double(baskets) * {baskets.count()} / (double(a.baskets) * b.baskets) as lift",
    )
