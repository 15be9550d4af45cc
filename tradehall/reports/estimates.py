"""Approximate dashboard metrics computed from sketches, whose size does not grow with the input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tradehall.functions.times import TRANSIT_SECONDS, quarter_label
from tradehall.operators.joins import aggregate
from tradehall.reports import views
from tradehall.sources.tables import Source, open_marketplace

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def approx_vendor_reach(
    spark: SparkSession, source: Source, precision: int = 13
) -> DataFrame:
    """Estimate each seller's distinct customer count per quarter and overall (period `all`).

    The HyperLogLog sketches have 2^`precision` buckets; 13 gives a standard error of about 1%.
    The overall estimate merges the quarterly sketches to avoid rescanning the order lines.
    """
    market = open_marketplace(spark, source)
    orders = market["shop_orders"].selectExpr(
        "order_key",
        "xxhash64(shopper_key) as buyer",
        f"{quarter_label('created_at')} as quarter",
    )
    quarterly_sketches = aggregate(
        views.lines(market)
        .join(orders, "order_key")
        .join(views.catalog(market), "variant_key"),
        ["seller_key", "quarter"],
        buyers=f"hll_sketch_agg(buyer, {precision:d})",
    )
    period_estimates = aggregate(
        quarterly_sketches.selectExpr(
            "seller_key", "buyers", "explode(array(quarter, 'all')) as period"
        ),
        ["seller_key", "period"],
        customers="hll_sketch_estimate(hll_union_agg(buyers))",
    )
    return period_estimates.join(views.sellers(market), "seller_key").select(
        "vendor_name", "period", "customers"
    )


def approx_delivery_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate each carrier's p50, p90 and p99 delivery time in seconds.

    Each estimate is an observed delivery time with a relative rank error of at most 1/`accuracy`.
    """
    market = open_marketplace(spark, source)
    completed_shipments = market["shipments"].where(
        "shipped_at is not null and delivered_at is not null"
    )
    return (
        aggregate(
            completed_shipments,
            "carrier_key",
            deliveries="count(*)",
            seconds=f"percentile_approx({TRANSIT_SECONDS}, array(0.5, 0.9, 0.99), {accuracy:d})",
        )
        .join(views.carriers(market), "carrier_key")
        .selectExpr(
            "carrier_name",
            "deliveries",
            "seconds[0] as p50_seconds",
            "seconds[1] as p90_seconds",
            "seconds[2] as p99_seconds",
        )
    )


def approx_best_selling_variants(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Return variants that appear on at least `share` of all order lines, with estimated counts.

    The frequent-items sketch overcounts by at most 0.3 * `share` of the lines and never undercounts,
    so every variant that reaches `share` is included and none below 0.7 * `share` is.
    """
    market = open_marketplace(spark, source)
    max_items_tracked = math.ceil(10 / share)
    top_k = math.ceil(2 / share)
    sketches = aggregate(
        views.lines(market).selectExpr(
            "variant_key", f"pmod(spark_partition_id(), {_MERGE_GROUPS}) as merge_group"
        ),
        "merge_group",
        sketch=f"approx_top_k_accumulate(variant_key, {max_items_tracked})",
        lines="count(*)",
    )
    # Group by a constant: a global aggregate would also merge empty partitions, which this sketch cannot handle.
    merged = aggregate(
        sketches,
        "true as whole",
        sketch="approx_top_k_combine(sketch)",
        lines="sum(lines)",
    )
    return (
        merged.selectExpr(
            "lines",
            f"inline(approx_top_k_estimate(sketch, {top_k})) as (variant_key, order_lines)",
        )
        .where(f"order_lines >= lines * {share:.12f}")
        .join(market["product_variants"], "variant_key")
        .select("stock_control_unit", "order_lines")
    )
