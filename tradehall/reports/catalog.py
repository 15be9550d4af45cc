"""Catalog reports: stock, prices, ratings and unsold inventory."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tradehall.functions.money import total
from tradehall.functions.text import fold_case_and_accents, literal
from tradehall.functions.times import timestamp_literal
from tradehall.operators.joins import aggregate, lookup, union
from tradehall.reports import views
from tradehall.settings import DEFAULT_AS_OF
from tradehall.sources.tables import Source, open_marketplace


def stock_alerts(spark: SparkSession, source: Source, max_stock: int = 10) -> DataFrame:
    """List branded variants with at most `max_stock` units or whose product never sold, highest price first.

    A counter that overflows its declared type is returned as null.
    """
    market = open_marketplace(spark, source)
    counter_exprs = (
        f"try_cast({name} as int) as {name}" for name in ("total_sold", "stock_number")
    )
    return (
        views.catalog(market)
        .where((col("total_sold") == 0) | (col("stock_number") <= max_stock))
        .join(views.brands(market), "brand_key")
        .join(views.sellers(market), "seller_key")
        .selectExpr(
            "stock_control_unit", "brand_name", "price", "vendor_name", *counter_exprs
        )
        .orderBy(desc("price"), "stock_control_unit")
    )


def stock_cover(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    lookback_days: int = 90,
    horizon_days: int = 30,
) -> DataFrame:
    """List variants that will sell out within `horizon_days` at their recent sales rate, soonest first.

    Unlike a fixed stock threshold, this warns early about best sellers and ignores slow ones.
    """
    market = open_marketplace(spark, source)
    lookback_start = as_of - timedelta(days=lookback_days)
    recent_orders = views.orders(market).where(
        f"created_at >= {timestamp_literal(lookback_start)} and created_at < {timestamp_literal(as_of)}"
    )
    return (
        aggregate(
            views.lines(market).join(recent_orders, "order_key"),
            "variant_key",
            recent_units="sum(quantity)",
        )
        .where("recent_units > 0")
        .join(market["product_variants"], "variant_key")
        .selectExpr(
            "stock_control_unit",
            "stock_number",
            "recent_units",
            f"try_divide(greatest(stock_number, 0L) * {lookback_days:d}, recent_units) as days_left",
        )
        .where(col("days_left") < horizon_days)
        .orderBy("days_left", "stock_control_unit")
    )


def dead_stock_brands(
    spark: SparkSession, source: Source, more_than: int = 100
) -> DataFrame:
    """List brands that stock more than `more_than` units of products whose `total_sold` is 0."""
    market = open_marketplace(spark, source)
    unsold = views.catalog(market).where("total_sold = 0")
    return (
        aggregate(unsold, ["brand_key", "total_sold"], idle_stock="sum(stock_number)")
        .where(col("idle_stock") > more_than)
        .join(views.brands(market), "brand_key")
        .selectExpr("brand_name", "int(total_sold) as total_sold", "idle_stock")
        .orderBy(desc("idle_stock"), "brand_name")
    )


def brand_inventory_value(spark: SparkSession, source: Source) -> DataFrame:
    """Sum stock on hand times price per brand, largest first. Currencies are not converted."""
    market = open_marketplace(spark, source)
    return (
        aggregate(
            views.catalog(market),
            "brand_key",
            inventory_value=total("stock_number * price"),
        )
        .join(views.brands(market), "brand_key")
        .select("brand_name", "inventory_value")
        .orderBy(desc("inventory_value"), "brand_name")
    )


def brand_ratings(spark: SparkSession, source: Source, more_than: int = 2) -> DataFrame:
    """Return the mean rating of each brand with more than `more_than` reviews, highest first."""
    market = open_marketplace(spark, source)
    return (
        aggregate(
            views.rated_products(market),
            "brand_key",
            avg_rating="sum(stars) / sum(reviews)",
            reviews="sum(reviews)",
        )
        .where(col("reviews") > more_than)
        .join(views.brands(market), "brand_key")
        .select("brand_name", "avg_rating", "reviews")
        .orderBy(desc("avg_rating"), "brand_name")
    )


def low_rated_categories(
    spark: SparkSession, source: Source, below: int = 3
) -> DataFrame:
    """List categories whose mean rating is under `below`, lowest first, with the count of ratings under it."""
    market = open_marketplace(spark, source)
    return (
        aggregate(
            views.rated_products(market, low_ratings=f"count_if(rating < {below:d})"),
            "category_key",
            avg_rating="sum(stars) / sum(reviews)",
            low_ratings="sum(low_ratings)",
        )
        .where(col("avg_rating") < below)
        .join(views.categories(market), "category_key")
        .select("category_name", "avg_rating", "low_ratings")
        .orderBy("avg_rating", "category_name")
    )


def search_products(
    spark: SparkSession, source: Source, term: str = "Samsung"
) -> DataFrame:
    """List products whose title contains `term`, ignoring case and accents."""
    return (
        open_marketplace(spark, source)
        .rows("products")
        .where(
            f"contains({fold_case_and_accents('title')}, {fold_case_and_accents(literal(term))})"
        )
        .select("title", "vendor_name")
    )


def sold_unreviewed_products(spark: SparkSession, source: Source) -> DataFrame:
    """List products whose `total_sold` is above 0 but that have no review."""
    market = open_marketplace(spark, source)
    return (
        views.products(market)
        .where("total_sold > 0")
        .join(
            market["reviews"].select("product_key").distinct(),
            "product_key",
            "left_anti",
        )
        .join(views.sellers(market), "seller_key")
        .select("title", "vendor_name")
    )


def never_sold_products(spark: SparkSession, source: Source) -> DataFrame:
    """List products that have variants, none of which is on any order line."""
    market = open_marketplace(spark, source)
    sold_variants = (
        views.lines(market).selectExpr("variant_key", "true as sold").distinct()
    )
    variants = market["product_variants"].join(sold_variants, "variant_key", "left")
    return (
        aggregate(variants, "product_key", sold_variants="count(sold)")
        .where("sold_variants = 0")
        .join(views.products(market), "product_key")
        .select("product_sku")
    )


def above_category_average(spark: SparkSession, source: Source) -> DataFrame:
    """List variants priced above their category's mean, highest price first, ignoring currency."""
    market = open_marketplace(spark, source)
    catalog = views.catalog(market)
    category_totals = aggregate(
        catalog, "category_key", price_sum="sum(price)", variants="count(*)"
    )
    catalog_with_totals = lookup(
        catalog,
        category_totals.join(views.categories(market), "category_key"),
        "category_key",
        "inner",
        category_name="category_name",
        price_sum="price_sum",
        variants="variants",
    )
    # Multiplying instead of dividing keeps the comparison exact.
    return (
        catalog_with_totals.where("price * variants > price_sum")
        .orderBy(desc("price"), "variant_id")
        .select("title", "category_name", "price")
    )


def catalog_labels(spark: SparkSession, source: Source) -> DataFrame:
    """List all category and brand names alphabetically, each tagged with its kind."""
    market = open_marketplace(spark, source)
    labels = union(
        market[table].selectExpr(
            "name as label", f"'{kind}' as kind", f"{kind}_key as label_key"
        )
        for table, kind in (("categories", "category"), ("brands", "brand"))
    )
    return labels.orderBy("label_key", "kind").drop("label_key")
