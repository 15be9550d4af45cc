"""Reports on the category hierarchy, which can have any depth and can contain cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradehall.functions.money import LINE_REVENUE, coalesce_zero
from tradehall.operators.hierarchy import ancestor_paths
from tradehall.operators.joins import aggregate
from tradehall.reports import views
from tradehall.sources.tables import Source, open_marketplace


def category_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's path from its root and whether it is part of a cycle.

    Write validation only rejects a category that is its own parent, so longer cycles can exist.
    A category in or below a cycle has no root, and its path stops before a name would repeat.
    """
    return ancestor_paths(open_marketplace(spark, source)["categories"]).selectExpr(
        "trail[0] as category_name",
        "size(trail) - 1 as depth",
        "if(beyond is null, element_at(trail, -1), null) as root_name",
        "beyond <=> trail[0] as in_loop",
        "array_join(reverse(trail), ' > ') as path",
    )


def category_subtree_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up product counts, units and revenue over each category and its descendants.

    Revenue uses seller prices and is summed without currency conversion. Facts are pre-aggregated
    by category, so exploding the hierarchy only fans out one row per category.
    """
    market = open_marketplace(spark, source)
    variant_sales = views.variant_sales(
        market, units="sum(quantity)", revenue=f"sum({LINE_REVENUE})"
    )
    category_sales = aggregate(
        variant_sales, "category_key", units="sum(units)", revenue="sum(revenue)"
    )
    product_counts = aggregate(market["products"], "category_key", products="count(*)")
    ancestor_metrics = (
        ancestor_paths(market["categories"])
        .join(product_counts, "category_key", "left")
        .join(category_sales, "category_key", "left")
        .selectExpr("explode(trail) as category_name", "products", "units", "revenue")
    )
    return aggregate(
        ancestor_metrics,
        "category_name",
        categories="count(*)",
        products="coalesce(sum(products), 0)",
        units="coalesce(sum(units), 0)",
        revenue=coalesce_zero("sum(revenue)"),
    )
