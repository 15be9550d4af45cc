"""Allocate stock atomically per order, as if each order's lines were inserted in one statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.baskets import allocate_baskets
from tradehall.operators.joins import aggregate, lookup
from tradehall.operators.requests import parse_inserts
from tradehall.plans.job import Result, run_feed_job
from tradehall.schema import ORDER_ITEMS
from tradehall.sources.feed import select_requests
from tradehall.sources.scratch import checkpoint


def atomic_order_allocation(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Allocate stock to orders by earliest request, rejecting the whole order if any line lacks stock.

    Only stock is checked, and the marketplace is not modified. The outcome has one row per
    order, and the snapshot's `remaining_stock` shows what each variant would have left.
    """

    def process_batch(market: Marketplace, requests: DataFrame) -> Result:
        parsed = parse_inserts(
            select_requests(requests, "insert", ["order_items"]), ORDER_ITEMS
        )
        requested_lines = checkpoint(
            lookup(
                parsed.where("readable and order_code is not null and quantity > 0"),
                market["product_variants"],
                "variant_key",
                "inner",
                stock="stock_number",
            ).selectExpr(
                "seq", "order_key", "order_code", "variant_key", "quantity", "stock"
            )
        )
        orders = aggregate(
            requested_lines,
            "order_key",
            basket="min(seq)",
            order_code="min_by(order_code, seq)",
            requests="count(*)",
            units="sum(quantity)",
        )
        lines = aggregate(
            lookup(requested_lines, orders, "order_key", "inner", basket="basket"),
            ["basket", "variant_key", "stock"],
            quantity="sum(quantity)",
        )
        verdicts, allocated_stock = allocate_baskets(lines)

        outcome = orders.join(verdicts, "basket").selectExpr(
            "basket as first_seq", "order_code", "requests", "units", "accepted"
        )
        remaining_stock = (
            market["product_variants"]
            .join(allocated_stock, "variant_key", "left")
            .selectExpr(
                "stock_control_unit",
                "stock_number - coalesce(taken, 0) as stock_number",
            )
        )
        return Result(outcome, Changes(replaced={"remaining_stock": remaining_stock}))

    return run_feed_job(
        spark,
        "atomic_order_allocation",
        source,
        output,
        feed,
        process_batch,
        dry_run=True,
    )
