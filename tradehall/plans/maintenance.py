"""Jobs that delete rows, rename keys, and repair orphaned rows and stale counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehall.functions.money import coalesce_zero
from tradehall.marketplace import Changes, Marketplace
from tradehall.operators.counters import order_totals, units_sold
from tradehall.operators.deletes import delete, judge_deletes
from tradehall.operators.joins import empty, with_columns, union
from tradehall.operators.orphans import remove_orphans
from tradehall.operators.renames import (
    RENAMEABLE_TABLES,
    validate_renames,
    rename,
    with_child_counts,
)
from tradehall.operators.requests import quarantine
from tradehall.plans.job import Result, run_feed_job, run_job
from tradehall.schema import PRODUCTS, SHOP_ORDERS, TABLES
from tradehall.sources.feed import select_requests
from tradehall.sources.scratch import checkpoint, scratch_table

_REJECTION_REASON = "nullif(status, 'FREE') as reason"
_REMOVED_ROW = {
    "table_name": "string",
    "row_key": "string",
    "row_key2": "string",
    "direct": "boolean",
}


def delete_with_cascade(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Apply the feed's deletes and list every removed row.

    A delete cascades to dependent rows and is blocked if a restricting foreign key references any of
    them, so a seller with a sale cannot be deleted. Stock and stored totals do not change.
    """

    def apply_deletes(market: Marketplace, requests: DataFrame) -> Result:
        requests = select_requests(requests, "delete")
        validated = scratch_table(
            judge_deletes(market, requests).selectExpr("*", _REJECTION_REASON)
        )
        deletion = delete(market, validated, _tables_with_accepted_requests(validated))
        removed = union([empty(spark, _REMOVED_ROW), *deletion.removed.values()])
        return Result(removed, deletion.changes, quarantine(requests, validated))

    return run_feed_job(
        spark, "delete_with_cascade", source, output, feed, apply_deletes
    )


def nullify_references(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Delete brands and categories, and list the products and subcategories whose reference is nulled.

    Deleting a category cascades to its own products, and is blocked if any of them was ever sold.
    """
    tables = ("brands", "categories")

    def apply_deletes(market: Marketplace, requests: DataFrame) -> Result:
        requests = select_requests(requests, "delete", tables)
        validated = scratch_table(
            judge_deletes(market, requests, tables).selectExpr("*", _REJECTION_REASON)
        )
        deletion = delete(market, validated, tables)
        nullified = union(deletion.detached.values()).drop("row_key2")
        return Result(nullified, deletion.changes, quarantine(requests, validated))

    return run_feed_job(
        spark, "nullify_references", source, output, feed, apply_deletes
    )


def rename_keys(
    spark: SparkSession, source: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Rename natural keys and cascade the change to every referencing row.

    The outcome has one row per request, with its `reason` and the number of `children` affected.
    """

    def apply_renames(market: Marketplace, requests: DataFrame) -> Result:
        requests = select_requests(requests, "rename", RENAMEABLE_TABLES)
        validated = scratch_table(validate_renames(market, requests))
        outcome = with_child_counts(market, validated).select(
            "seq", "target_table", "reason", "children"
        )
        changes = rename(market, validated, _tables_with_accepted_requests(validated))
        return Result(outcome, changes, quarantine(requests, validated))

    return run_feed_job(spark, "rename_keys", source, output, feed, apply_renames)


def _tables_with_accepted_requests(validated: DataFrame) -> list[str]:
    """Return which of the 14 tables have an accepted request. The others need not be rewritten."""
    target_tables = validated.where("reason is null").selectExpr(
        "collect_set(target_table)"
    )
    return target_tables.first()[0]


def repair_references(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all 14 tables with referential integrity restored, and list the rows removed or nulled.

    Orphaned rows are quarantined in full, along with their dependents. An unknown brand or parent
    category is only set to null. All other values, including stock and totals, are unchanged.
    """

    def repair_orphans(market: Marketplace) -> Result:
        repair = remove_orphans(market)
        return Result(
            repair.affected, repair.changes.in_full(market, TABLES), repair.removed
        )

    return run_job(spark, "repair_references", source, output, repair_orphans)


def repair_order_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recompute every order's total from its lines, and list the orders that were stale."""

    def recompute_totals(market: Marketplace) -> Result:
        orders = market["shop_orders"].withColumnRenamed("total_amount", "old_total")
        orders_with_totals = orders.join(
            order_totals(market["order_items"]), "order_key", "left"
        )
        orders = checkpoint(
            with_columns(
                orders_with_totals, total_amount=coalesce_zero("total_amount")
            ).selectExpr(*SHOP_ORDERS.columns, "old_total")
        )
        stale_orders = orders.where("old_total != total_amount").selectExpr(
            "order_code", "old_total", "total_amount as new_total"
        )
        return Result(
            stale_orders, Changes(replaced={"shop_orders": orders.drop("old_total")})
        )

    return run_job(spark, "repair_order_totals", source, output, recompute_totals)


def repair_total_sold(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recompute every product's units sold from the order lines, and list the stale counters."""

    def recompute_total_sold(market: Marketplace) -> Result:
        product_sales = units_sold(market["order_items"], market["product_variants"])
        products = market["products"].withColumnRenamed("total_sold", "old_total_sold")
        products_with_sales = products.join(product_sales, "product_key", "left")
        products = checkpoint(
            with_columns(
                products_with_sales, total_sold="coalesce(total_sold, 0)"
            ).selectExpr(*PRODUCTS.columns, "old_total_sold")
        )
        stale_products = products.where(
            "old_total_sold is distinct from total_sold"
        ).selectExpr("product_sku", "old_total_sold", "total_sold as new_total_sold")
        return Result(
            stale_products,
            Changes(replaced={"products": products.drop("old_total_sold")}),
        )

    return run_job(spark, "repair_total_sold", source, output, recompute_total_sold)
