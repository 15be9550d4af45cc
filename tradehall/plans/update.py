"""Jobs that merge the feed's updates into a single table.

Each job returns one row per stored row targeted by an update, with its final values and the
counts of `applied` and `refused` updates, and publishes the whole merged table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.joins import aggregate
from tradehall.operators.rates import judge_quotes, merge_quotes
from tradehall.operators.requests import quarantine
from tradehall.operators.updates import moved_orders, update
from tradehall.plans.job import Result, run_feed_job
from tradehall.rules import EDITABLE_COLUMNS, Limits
from tradehall.sources.feed import select_requests

_COUNT_COLUMNS = ("applied", "refused")


def update_shoppers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    feed: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Merge profile changes, rejecting minors. A country change propagates to past orders."""

    def build_report(market: Marketplace, shoppers: DataFrame) -> DataFrame:
        moved_order_counts = aggregate(
            moved_orders(market, shoppers), "shopper_key", orders="count(*)"
        )
        return shoppers.join(moved_order_counts, "shopper_key", "left").selectExpr(
            "user_id",
            *EDITABLE_COLUMNS["shoppers"],
            *_COUNT_COLUMNS,
            "coalesce(orders, 0) as orders_moved",
        )

    return _update(spark, source, output, feed, "shoppers", build_report, limits)


def update_order_items(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Merge corrections into order lines. The seller's price is immutable, and counters are not updated."""
    report = _make_report(
        "order_code",
        "stock_control_unit",
        "quantity",
        "unit_price_customer",
        "tax_rate",
    )
    return _update(spark, source, output, feed, "order_items", report)


def update_shipments(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Merge tracking updates. Dates must stay chronological, and the order code is immutable."""
    report = _make_report("shipment_id", *EDITABLE_COLUMNS["shipments"])
    return _update(spark, source, output, feed, "shipments", report)


def update_payments(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Merge refunds and corrected amounts. Partial refunds are not allowed."""
    report = _make_report("payment_id", *EDITABLE_COLUMNS["payments"])
    return _update(spark, source, output, feed, "payments", report)


def update_categories(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Move categories under other existing parents. Only self-references are rejected."""
    return _update(
        spark, source, output, feed, "categories", _make_report("name", "parent_name")
    )


def update_variants(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Merge new prices and stock levels. Existing order lines keep their prices."""
    report = _make_report("variant_id", *EDITABLE_COLUMNS["product_variants"])
    return _update(spark, source, output, feed, "product_variants", report)


def upsert_fx_rates(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Upsert quotes into the exchange rates, timestamping only new pairs and changed rates.

    The outcome is the whole rate table with the number of `changes` to each pair.
    """

    def upsert_quotes(market: Marketplace, requests: DataFrame) -> Result:
        requests = select_requests(requests, "upsert", ["fx_rates"])
        quotes = judge_quotes(requests)
        rates = merge_quotes(market["fx_rates"], quotes)
        changes = Changes(replaced={"fx_rates": rates.drop("changes")})
        return Result(rates, changes, quarantine(requests, quotes))

    return run_feed_job(spark, "upsert_fx_rates", source, output, feed, upsert_quotes)


def _make_report(*columns: str) -> Callable[[Marketplace, DataFrame], DataFrame]:
    return lambda market, df: df.selectExpr(*columns, *_COUNT_COLUMNS)


def _update(
    spark: SparkSession,
    source: str,
    output: str | None,
    feed: str | None,
    table: str,
    report: Callable[[Marketplace, DataFrame], DataFrame],
    limits: Limits = Limits(),
) -> DataFrame:
    def apply_updates(market: Marketplace, requests: DataFrame) -> Result:
        requests = select_requests(requests, "update", [table])
        merge = update(market, requests, table, EDITABLE_COLUMNS[table], limits)
        changes = merge.changes.in_full(market, merge.changes.patched)
        return Result(
            report(market, merge.rows), changes, quarantine(requests, merge.verdicts)
        )

    return run_feed_job(
        spark, f"update_{table}", source, output, feed, apply_updates, limits=limits
    )
