"""Recommend products from purchase histories.

A product's score for a shopper is the probability that their next purchase is in its category, times
the product's share of that category. The first factor is the shopper's category distribution,
smoothed towards the global distribution, so short histories rely more on overall popularity.

All shoppers therefore have the same product ranking within a category. A shopper's top products
must rank highly either overall or in a category they have bought from, so the exact top-k can be
computed from a candidate set proportional to their purchase count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradehall.functions.times import timestamp_literal
from tradehall.marketplace import Marketplace
from tradehall.models import DEFAULT_CUTOFF
from tradehall.operators.blocks import with_preceding_totals
from tradehall.operators.joins import aggregate, lookup, repeat_rows
from tradehall.reports import views
from tradehall.sources.scratch import checkpoint, scratch_table
from tradehall.sources.tables import Source, open_marketplace

# Sentinel key for the ranking across all categories. It cannot collide: no match key ends in a space.
_OVERALL = "'overall '"


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: datetime = DEFAULT_CUTOFF,
    top: int = 5,
    smoothing: int = 50,
) -> DataFrame:
    """Return the `top` products not yet purchased by each shopper who bought before `cutoff`.

    `smoothing` is the weight of the global category distribution, as a pseudocount of purchases.
    """
    market = open_marketplace(spark, source)
    purchases_df = checkpoint(_purchases(market, cutoff))
    rankings_df = _product_rankings(purchases_df)
    affinities_df = _shopper_affinities(purchases_df, rankings_df, top, smoothing)

    # At most `bought` products per ranking are already purchased, so that many extra candidates suffice.
    positions_df = repeat_rows(affinities_df, f"bought + {top:d}", "place")
    candidates_df = (
        lookup(
            positions_df,
            rankings_df,
            ["chart", "place"],
            "inner",
            product_id="product_id",
            buyers="buyers",
        )
        .where("buyers * affinity >= bar")
        .join(purchases_df, ["user_id", "product_id"], "left_anti")
    )
    scores_df = aggregate(
        candidates_df,
        ["user_id", "product_id"],
        score=f"max(buyers * affinity / (history + {smoothing:d}))",
    )
    rank_expr = "row_number() over (partition by user_id order by score desc, product_id) as rank"
    top_products_df = scores_df.selectExpr("*", rank_expr).where(f"rank <= {top}")
    result_df = lookup(
        top_products_df,
        market.rows("products"),
        "product_id",
        "inner",
        product_sku="product_sku",
    )
    return result_df.select("user_id", "rank", "product_sku", "score")


def _product_rankings(purchases_df: DataFrame) -> DataFrame:
    """Return each product's `buyers` count and its rank (`place`), both within its category and overall."""
    demand_df = aggregate(
        purchases_df, ["product_id", "category_key"], buyers="count(*)"
    )
    exploded_df = demand_df.selectExpr(
        "*", f"explode(array(category_key, {_OVERALL})) as chart", "-buyers as lack"
    )
    ranked_df = with_preceding_totals(
        exploded_df, ["chart"], ["lack", "product_id"], ahead=("sum", "1")
    )
    rankings_df = ranked_df.selectExpr(
        "chart", "coalesce(ahead, 0) + 1 as place", "product_id", "buyers"
    )
    return scratch_table(rankings_df)


def _shopper_affinities(
    purchases_df: DataFrame, rankings_df: DataFrame, top: int, smoothing: int
) -> DataFrame:
    """Select each shopper's candidate rankings. A product's unnormalized score is `buyers * affinity`.

    The overall ranking alone supplies `top` products that meet the score threshold `bar`, so
    categories whose best product falls below it are pruned.
    """
    overall_df = rankings_df.where(f"chart = {_OVERALL}")
    prior = f"{smoothing / max(purchases_df.count(), 1)!r}d"
    user_categories_df = aggregate(
        purchases_df, ["user_id", "category_key as chart"], bought="count(*)"
    )
    user_totals_df = aggregate(
        user_categories_df,
        "user_id",
        history="sum(bought)",
        place=f"sum(bought) + {top}",
    )
    shoppers_df = lookup(
        user_totals_df, overall_df, "place", buyers="buyers"
    ).selectExpr("user_id", "history", f"coalesce(buyers, 0) * {prior} as bar")
    category_stats_df = aggregate(
        rankings_df, "chart", sales="sum(buyers)", leader="max(buyers)"
    )
    personalized_df = (
        lookup(
            user_categories_df,
            category_stats_df,
            "chart",
            "inner",
            sales="sales",
            leader="leader",
        )
        .selectExpr("*", f"bought / sales + {prior} as affinity")
        .join(shoppers_df, "user_id")
        .where("leader * affinity >= bar")
    )
    baseline_df = shoppers_df.selectExpr(
        "*", f"{_OVERALL} as chart", "history as bought", f"{prior} as affinity"
    )
    return baseline_df.unionByName(personalized_df.drop("sales", "leader"))


def _purchases(market: Marketplace, cutoff: datetime) -> DataFrame:
    orders_df = views.orders(market).where(f"created_at < {timestamp_literal(cutoff)}")
    return (
        views.lines(market)
        .join(orders_df.join(views.shoppers(market), "shopper_key"), "order_key")
        .join(views.catalog(market), "variant_key")
        .select("user_id", "product_id", "category_key")
        .distinct()
    )
