"""Payment, refund and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tradehall.functions.money import LINE_SPEND, coalesce_zero, total
from tradehall.functions.text import match_key, matches
from tradehall.operators.joins import aggregate, join_all, repeat_rows
from tradehall.operators.sieves import bloom_filter
from tradehall.reports import views
from tradehall.sources.tables import Source, open_marketplace

_METHOD_KEY = f"{match_key('method_type')} as method_key"


def refunds_by_method(spark: SparkSession, source: Source) -> DataFrame:
    """Sum refunds per payment method without currency conversion, largest first."""
    market = open_marketplace(spark, source)
    by_raw_method = aggregate(
        market.rows("payments"), "method_type", refunded="sum(refund_amount)"
    )
    return (
        aggregate(
            by_raw_method,
            _METHOD_KEY,
            method_type="min(method_type)",
            refunded=total("refunded"),
        )
        .drop("method_key")
        .orderBy(desc("refunded"), "method_type")
    )


def cancellations_by_method(
    spark: SparkSession, source: Source, status: str = "CANCELED"
) -> DataFrame:
    """Count cancelled orders per payment method, highest count first."""
    market = open_marketplace(spark, source)
    cancelled = (
        market["shop_orders"].where(matches("order_status", status)).select("order_key")
    )
    by_raw_method = aggregate(
        market["payments"].join(cancelled, "order_key"),
        "method_type",
        orders="count(*)",
    )
    return (
        aggregate(
            by_raw_method,
            _METHOD_KEY,
            method_type="min(method_type)",
            cancellations="sum(orders)",
        )
        .drop("method_key")
        .orderBy(desc("cancellations"), "method_type")
    )


def payment_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return a ledger of payments, showing the refund amount if refunded and the paid amount otherwise."""
    return (
        open_marketplace(spark, source)
        .rows("payments")
        .where("refund_amount > 0 or (refund_amount = 0 and amount > 0)")
        .selectExpr(
            "order_code",
            "method_type",
            "if(refund_amount > 0, refund_amount, amount) as amount",
            "if(refund_amount > 0, 'refunded', 'paid') as kind",
        )
    )


def refunded_low_rated_orders(
    spark: SparkSession, source: Source, below: int = 3
) -> DataFrame:
    """Return the lines of refunded orders, once for each rating under `below` from the customer.

    The rating may be for any product. Ratings are pre-aggregated to counts before the joins
    and only expanded into repeated rows at the end.
    """
    market = open_marketplace(spark, source)
    low_ratings = aggregate(
        market["reviews"].where(col("rating") < below),
        ["shopper_key", "rating"],
        reviews="count(*)",
    )
    refunds = (
        market["payments"]
        .where("refund_amount > 0")
        .select("order_key", "refund_amount")
    )
    orders, lines = (
        bloom_filter(view(market), refunds, "order_key")
        for view in (views.orders, views.lines)
    )
    orders = join_all(orders.join(refunds, "order_key"), low_ratings, "shopper_key")
    columns = ["order_code", "vendor_name", "refund_amount", "rating"]
    row_counts = aggregate(
        join_all(lines, orders, "order_key").join(views.offers(market), "variant_key"),
        columns,
        copies="sum(reviews)",
    )
    return repeat_rows(row_counts, "copies", "copy").select(columns)


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose payment is missing or does not match their lines, with the first issue found."""
    market = open_marketplace(spark, source)
    # Hash the currency so min/max can use hash aggregation; strings would force a sort aggregate.
    currency_hash_expr = f"xxhash64({match_key('customer_currency')}) as currency"
    amounts_due = aggregate(
        views.lines(market).selectExpr("*", currency_hash_expr),
        "order_key",
        due=f"sum({LINE_SPEND})",
        sole_currency="if(min(currency) = max(currency), min(currency), null)",
    )
    payments = market["payments"].selectExpr(
        "order_key",
        "amount as paid",
        f"xxhash64({match_key('currency')}) as paid_currency",
    )
    issue_expr = """
        case when due is null and paid is null then null
             when paid is null then 'UNPAID'
             when due is null then 'NO_LINES'
             when sole_currency is distinct from paid_currency then 'CURRENCY_DIFFERS'
             when paid < due then 'UNDERPAID'
             when paid > due then 'OVERPAID'
        end"""
    return (
        views.orders(market)
        .join(amounts_due, "order_key", "left")
        .join(payments, "order_key", "left")
        .selectExpr(
            "order_code",
            f"{issue_expr} as issue",
            f"{coalesce_zero('due')} as due",
            "paid",
        )
        .where("issue is not null")
    )
