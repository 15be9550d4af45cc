"""Customer spend, activity and retention reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tradehall.functions.money import LINE_SPEND, percent, total
from tradehall.functions.text import match_key, matches
from tradehall.functions.times import month_start, timestamp_literal
from tradehall.marketplace import Marketplace
from tradehall.operators.joins import aggregate, union
from tradehall.operators.sieves import bloom_filter
from tradehall.reports import views
from tradehall.settings import DEFAULT_AS_OF
from tradehall.sources.tables import Source, open_marketplace

_NAME_KEY = f"{match_key('full_name')} as name_key"


def high_spenders(
    spark: SparkSession, source: Source, country: str = "Türkiye", more_than: int = 1000
) -> DataFrame:
    """Return customers in `country` whose total spend exceeds `more_than`, highest spend first."""
    market = open_marketplace(spark, source)
    country_orders = _orders_of_residents(market, country)
    lines = bloom_filter(views.lines(market), country_orders, "order_key")
    order_spend = aggregate(lines, "order_key", spend=f"sum({LINE_SPEND})").join(
        country_orders, "order_key"
    )
    return (
        aggregate(order_spend, ["full_name", "email"], spend=total("spend"))
        .where(col("spend") > more_than)
        .orderBy(desc("spend"), "email")
    )


def customer_category_diversity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's distinct category count and total spend, most order lines first."""
    market = open_marketplace(spark, source)
    # collect_set deduplicates categories, so each customer's set stays small at any order volume.
    by_shopper = aggregate(
        views.sales(market, category_key=views.categories(market)),
        "shopper_key",
        categories="bigint(size(collect_set(category_key)))",
        spend=total("spend"),
        order_lines="count(*)",
    )
    return (
        by_shopper.join(views.shoppers(market), "shopper_key")
        .select("full_name", "email", "categories", "spend", "order_lines")
        .orderBy(desc("order_lines"), "email")
    )


def inactive_customers(
    spark: SparkSession,
    source: Source,
    as_of: datetime = DEFAULT_AS_OF,
    months: int = 1,
) -> DataFrame:
    """Return customers with no orders on or after the date `months` calendar months before `as_of`."""
    market = open_marketplace(spark, source)
    cutoff = f"add_months(date({timestamp_literal(as_of)}), {-months})"
    last_orders = aggregate(
        views.orders(market), "shopper_key", last_order_at="max(created_at)"
    )
    return (
        views.shoppers(market)
        .join(last_orders, "shopper_key", "left")
        .where(f"last_order_at is null or date(last_order_at) < {cutoff}")
        .select("full_name", "email", "last_order_at")
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by the month of the first order."""
    market = open_marketplace(spark, source)
    # collect_set deduplicates months, so each customer's set stays small at any order volume.
    active_months = aggregate(
        views.orders(market),
        "shopper_key",
        months=f"collect_set({month_start('created_at')})",
    ).join(views.shoppers(market), "shopper_key", "left_semi")
    activity = active_months.selectExpr(
        "array_min(months) as cohort", "explode(months) as month"
    )
    cohort_size = "max(customers) over (partition by cohort)"
    return aggregate(activity, ["cohort", "month"], customers="count(*)").selectExpr(
        "cohort",
        "int(months_between(month, cohort)) as months_later",
        "customers",
        f"{percent('customers', cohort_size)} as retained_pct",
    )


def average_basket_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return average units per order, largest first, grouping customers with the same name."""
    market = open_marketplace(spark, source)
    baskets = aggregate(views.lines(market), "order_key", units="sum(quantity)").join(
        views.orders(market), "order_key"
    )
    by_shopper = aggregate(
        baskets, "shopper_key", units="sum(units)", orders="count(*)"
    ).join(views.shoppers(market), "shopper_key")
    return (
        aggregate(
            by_shopper,
            _NAME_KEY,
            full_name="min(full_name)",
            avg_units="sum(units) / sum(orders)",
        )
        .drop("name_key")
        .orderBy(desc("avg_units"), "full_name")
    )


def domestic_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return spend with domestic sellers, grouping customers with the same name and country."""
    market = open_marketplace(spark, source)
    join_keys = ["shopper_key", "country_key"]
    sales = views.sales(market).selectExpr(
        "shopper_key", "explode(seller_countries) as country_key", "spend"
    )
    sales = bloom_filter(sales, views.shoppers(market), join_keys)
    domestic_sales = aggregate(sales, join_keys, spend="sum(spend)").join(
        views.shoppers(market), join_keys
    )
    return aggregate(
        domestic_sales,
        [_NAME_KEY, "country_key"],
        full_name="min(full_name)",
        country_name="min(country_name)",
        spend=total("spend"),
    ).drop("name_key", "country_key")


def orders_in_country(
    spark: SparkSession, source: Source, country: str = "Türkiye"
) -> DataFrame:
    """Return orders from customers in `country` with their timestamps, sorted by order code."""
    orders = _orders_of_residents(open_marketplace(spark, source), country)
    return orders.orderBy("order_key").select(
        "country_name", "order_code", "created_at"
    )


def customer_orders_in_country(
    spark: SparkSession, source: Source, country: str = "Almanya"
) -> DataFrame:
    """Return orders from customers in `country` with the customer name, sorted by order code."""
    orders = _orders_of_residents(open_marketplace(spark, source), country)
    return orders.orderBy("order_key").select("full_name", "country_name", "order_code")


def _orders_of_residents(market: Marketplace, country: str) -> DataFrame:
    country_shoppers = views.shoppers(market).where(matches("country_name", country))
    return bloom_filter(views.orders(market), country_shoppers, "shopper_key").join(
        country_shoppers, "shopper_key"
    )


def shared_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return countries that have both a customer and a seller."""
    market = open_marketplace(spark, source)
    country_names = union(
        market.rows(table).selectExpr("country_name", f"'{table}' as side")
        for table in ("shoppers", "sellers")
    ).distinct()
    return (
        aggregate(
            country_names,
            f"{match_key('country_name')} as country_key",
            shoppers_spelling="min(country_name) filter (where side = 'shoppers')",
            has_seller="bool_or(side = 'sellers')",
        )
        .where("has_seller and shoppers_spelling is not null")
        .selectExpr("shoppers_spelling as country_name")
    )


def party_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of customers, sellers and carriers, deduplicated by name, location and role."""
    market = open_marketplace(spark, source)
    parties = union(
        market.rows(table).selectExpr(
            f"{name_col} as name", f"{location_expr} as location", f"'{role}' as role"
        )
        for table, name_col, location_expr, role in (
            ("shoppers", "full_name", "country_name", "customer"),
            ("sellers", "vendor_name", "country_name", "vendor"),
            ("carriers", "name", "'logistics hub'", "carrier"),
        )
    )
    dedup_keys = [
        f"{match_key('name')} as name_key",
        f"{match_key('location')} as location_key",
        "role",
    ]
    return (
        aggregate(parties, dedup_keys, name="min(name)", location="min(location)")
        .select("name", "location", "role")
        .orderBy(desc("role"), "name")
    )
