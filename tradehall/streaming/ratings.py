"""Incrementally maintain product ratings from a stream of reviews.

Reviews are deduplicated by customer and product, keeping the lowest id even if it arrives last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradehall.marketplace import Changes, RowFilter, everything, with_match_keys
from tradehall.operators.batch import MaterializedBatch
from tradehall.operators.joins import aggregate, empty, lookup, union
from tradehall.rules import RATING_OUT_OF_RANGE
from tradehall.schema import REVIEWS, TIME
from tradehall.sources.scratch import new_folder, scratch_table
from tradehall.sources.snapshots import Snapshot
from tradehall.sources.tables import open_marketplace
from tradehall.streaming.runner import (
    DEFAULT_BATCHES,
    Trigger,
    load_current_snapshot,
    read_inbox,
    replay,
    start_query,
)

TABLE = "product_ratings"
LOW_RATING_THRESHOLD = 3

# Append-only history of counted reviews. The lowest id per customer and product is the current one.
_COUNTED_REVIEWS_TABLE = "counted_reviews"
_REVIEW_KEY_COLUMNS = ["product_sku", "shopper_key"]
_REVIEW_SCHEMA = {
    "product_sku": "string",
    "shopper_key": "string",
    "review_id": "bigint",
    "rating": "int",
    "created_at": TIME,
}
_RATINGS_SCHEMA = {
    "product_sku": "string",
    "reviews": "bigint",
    "stars": "bigint",
    "low_ratings": "bigint",
    "last_review_at": TIME,
}


def start_product_ratings(
    spark: SparkSession, source: str, inbox: str, output: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start a query that aggregates reviews from `inbox` into the `product_ratings` table.

    A customer's first review of a product is added incrementally. When a review supersedes
    another, the product's ratings are recomputed, because a max timestamp cannot be retracted.
    Each batch upserts only the rows of the affected products.
    """
    products = open_marketplace(spark, source)["products"]

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> tuple[Changes, dict]:
        batch = MaterializedBatch(
            with_match_keys(
                batch_df.where(f"not ({RATING_OUT_OF_RANGE.sql})"), REVIEWS
            ).drop("comment")
        )
        batch_products = batch.narrow(products, "product_key")
        reviews = lookup(
            batch.rows.drop("product_sku"),
            batch_products,
            "product_key",
            "inner",
            product_sku="product_sku",
        )
        history = snapshot.read_or(_COUNTED_REVIEWS_TABLE, empty(spark, _REVIEW_SCHEMA))
        existing_ids = aggregate(
            batch.narrow(history, "shopper_key"),
            _REVIEW_KEY_COLUMNS,
            rival="min(review_id)",
        )
        new_reviews = _deduplicate_reviews(reviews).join(
            existing_ids, _REVIEW_KEY_COLUMNS, "left"
        )
        new_reviews = scratch_table(
            new_reviews.where("rival is null or review_id < rival")
        )

        def filter_affected_products(df: DataFrame) -> DataFrame:
            prefiltered = batch.narrow(df, "product_sku", new_reviews)
            return prefiltered.join(
                new_reviews.select("product_sku").distinct(), "product_sku", "left_semi"
            )

        stale_skus = (
            new_reviews.where("rival is not null").select("product_sku").distinct()
        )
        new_reviews = new_reviews.drop("rival")
        candidates = batch.narrow(history, "product_sku", stale_skus).unionByName(
            new_reviews
        )
        reviews_to_recount = _deduplicate_reviews(
            lookup(candidates, stale_skus, "product_sku", "inner")
        )
        incremental_ratings = _read_product_ratings(
            snapshot, filter_affected_products
        ).unionByName(_reviews_to_ratings(new_reviews))
        ratings = aggregate(
            union(
                [
                    incremental_ratings.join(stale_skus, "product_sku", "left_anti"),
                    _reviews_to_ratings(reviews_to_recount),
                ]
            ),
            "product_sku",
            reviews="sum(reviews)",
            stars="sum(stars)",
            low_ratings="sum(low_ratings)",
            last_review_at="max(last_review_at)",
        )
        return (
            Changes(
                upserted={TABLE: ratings},
                appended={_COUNTED_REVIEWS_TABLE: new_reviews},
            ),
            {},
        )

    stream = read_inbox(spark, inbox, REVIEWS.ddl)
    return start_query(
        stream,
        source,
        output,
        process_batch,
        "review_id",
        trigger,
        scanned=["products", _COUNTED_REVIEWS_TABLE],
    )


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    return aggregate(
        reviews,
        _REVIEW_KEY_COLUMNS,
        review_id="min(review_id)",
        rating="min_by(rating, review_id)",
        created_at="min_by(created_at, review_id)",
    )


def _reviews_to_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr(
        "product_sku",
        "1L as reviews",
        "bigint(rating) as stars",
        f"bigint(rating < {LOW_RATING_THRESHOLD}) as low_ratings",
        "created_at as last_review_at",
    )


def _read_product_ratings(
    snapshot: Snapshot, row_filter: RowFilter = everything
) -> DataFrame:
    return (
        snapshot.read(TABLE, row_filter)
        if TABLE in snapshot.tables
        else empty(snapshot.spark, _RATINGS_SCHEMA)
    )


def stream_product_ratings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay the stored reviews as a stream in date order, and return each product's ratings."""
    output = output or new_folder(spark, "stream_product_ratings")
    reviews = open_marketplace(spark, source).rows("reviews")

    def start_stream(inbox: str) -> StreamingQuery:
        return start_product_ratings(spark, source, inbox, output)

    replay(reviews, "unix_date(date(created_at))", output, start_stream, batches)
    return _read_product_ratings(
        load_current_snapshot(spark, source, output)
    ).selectExpr(
        "product_sku",
        "reviews",
        "stars / reviews as avg_rating",
        "low_ratings",
        "last_review_at",
    )
