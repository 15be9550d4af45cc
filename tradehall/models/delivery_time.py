"""Predict shipment delivery times."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradehall.functions.times import TRANSIT_SECONDS, timestamp_literal
from tradehall.models import DEFAULT_CUTOFF
from tradehall.models.effects import with_baseline, with_effect
from tradehall.operators.joins import lookup
from tradehall.sources.scratch import checkpoint
from tradehall.sources.tables import Source, open_marketplace

SECONDS_PER_DAY = 86_400

# Round to 15-minute buckets so the exact median needs one counter per bucket, not per shipment.
_MEDIAN = "percentile(round(({}) * 96), 0.5) / 96"
_SWEEP_ORDER = ("carrier", "destination", "weekday", "carrier", "destination")


def delivery_time_model(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return `predicted_days` for every shipment shipped at or after `cutoff`, delivered or not.

    Uses median polish to fit additive carrier, destination and weekday effects on shipments before
    the cutoff. Medians capture consistently slow shipping lanes while staying robust to outliers
    such as mistyped dates and lost parcels.
    """
    market = open_marketplace(spark, source)
    before_cutoff = f"shipped_at < {timestamp_literal(cutoff)}"
    shipments_df = lookup(
        market["shipments"],
        market["shop_orders"],
        "order_key",
        destination="country_key",
    )
    shipments_df = shipments_df.where("shipped_at is not null").selectExpr(
        "shipment_id",
        f"{before_cutoff} as is_past",
        f"if({before_cutoff}, {TRANSIT_SECONDS} / {SECONDS_PER_DAY}, null) as label",
        "carrier_key as carrier",
        "coalesce(destination, ' ') as destination",
        "weekday(date(shipped_at)) as weekday",
    )

    shipments_df = with_baseline(checkpoint(shipments_df), _MEDIAN.format("label"))
    for feature_col in _SWEEP_ORDER:
        shipments_df = with_effect(
            shipments_df,
            feature_col,
            f"{_MEDIAN.format('label - score')} / (1 + 1 / count(*))",
        )
    prediction_expr = "round(greatest(score, 0), 4) as predicted_days"
    return shipments_df.where("not is_past").selectExpr("shipment_id", prediction_expr)
