"""Stored counters derived from order lines: order totals, units sold and stock.

Counters are refreshed only when a line is inserted, so updates and deletes can leave them stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.functions.money import LINE_SPEND, total
from tradehall.marketplace import Marketplace
from tradehall.operators.batch import MaterializedBatch
from tradehall.operators.joins import aggregate, lookup, union
from tradehall.operators.related import ARRIVED


def order_totals(lines: DataFrame, **extra_aggs: str) -> DataFrame:
    """Compute `total_amount` for each `order_key` that has lines, ignoring tax and refunds."""
    return aggregate(lines, "order_key", total_amount=total(LINE_SPEND), **extra_aggs)


def units_sold(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Compute `total_sold` across all variants for each `product_key` that has lines."""
    variant_sales = aggregate(lines, "variant_key", units="sum(quantity)").join(
        variants, "variant_key"
    )
    return aggregate(variant_sales, "product_key", total_sold="sum(units)")


def build_counter_patches(
    market: Marketplace, batch: MaterializedBatch, accepted: DataFrame
) -> dict[str, DataFrame]:
    """Build patches, keyed by table name, for the rows affected by a batch's `accepted` lines.

    Totals are recomputed from both existing and new lines, which also corrects stale values.
    """
    columns = ("order_key", "variant_key", "quantity", "unit_price_customer")
    new_lines = accepted.selectExpr(*columns, "true as is_new")

    def get_combined_lines(key_batch: MaterializedBatch, key: str) -> DataFrame:
        existing_lines = key_batch.narrow_tables(market, key, "order_items")[
            "order_items"
        ]
        return union(
            [existing_lines.selectExpr(*columns, "false as is_new"), new_lines]
        )

    totals = order_totals(get_combined_lines(batch, "order_key"), touched="max(is_new)")

    products = aggregate(
        accepted.where("listed_at is not null"), "product_key", last_line="max(seq)"
    )
    catalog = batch.narrow_tables(
        market, "product_key", "product_variants", via=accepted
    )
    variants = lookup(
        catalog["product_variants"],
        products,
        "product_key",
        "inner",
        last_line="last_line",
    )
    if ARRIVED in variants.columns:
        variants = variants.where(f"({ARRIVED} > last_line) is not true")
    affected_variants = MaterializedBatch(variants.select("variant_key", "product_key"))
    return {
        "product_variants": aggregate(
            accepted, "variant_key", stock_number="max_by(stock_left, seq)"
        ),
        "shop_orders": totals.where("touched").drop("touched"),
        "products": units_sold(
            get_combined_lines(affected_variants, "variant_key"), affected_variants.rows
        ),
    }
