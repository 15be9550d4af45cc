"""Predict the probability that a payment is refunded."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradehall.concurrency import run_concurrently
from tradehall.functions.text import match_key
from tradehall.functions.times import timestamp_literal
from tradehall.models import DEFAULT_CUTOFF
from tradehall.models.effects import with_baseline, with_effect, with_mean_effect
from tradehall.operators.joins import lookup
from tradehall.reports import views
from tradehall.sources.scratch import checkpoint
from tradehall.sources.tables import Source, open_marketplace

_RISK = "1 / (1 + exp(-score))"
_BASE_LOG_ODDS = (
    "ln(greatest(avg(label), 1e-9) / greatest(1 - coalesce(avg(label), 0), 1e-9))"
)
# One Newton step on the log loss. The constant regularizes towards zero and matters less with more data.
_EFFECT = f"sum(label - {_RISK}) / (sum({_RISK} * (1 - {_RISK})) + 10)"


def refund_risk_model(
    spark: SparkSession, source: Source, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return `refund_risk`, from 0 to 1, for every payment made at or after `cutoff`.

    Fits an additive logistic model on earlier payments with a known refund outcome. Uses only
    features available at payment time: payment method, destination and ordered categories.
    """
    market = open_marketplace(spark, source)
    before_cutoff = f"created_at < {timestamp_literal(cutoff)}"
    features_df = lookup(
        market["payments"],
        market["shop_orders"],
        "order_key",
        destination="country_key",
    )
    features_df = features_df.selectExpr(
        "payment_id",
        "order_key",
        f"{before_cutoff} as is_past",
        f"if({before_cutoff}, double(refund_amount > 0), null) as label",
        f"{match_key('method_type')} as method",
        "coalesce(destination, ' ') as destination",
    )
    order_lines_df = lookup(
        views.lines(market),
        views.catalog(market),
        "variant_key",
        "inner",
        value="category_key",
    )
    payments_df, categories_df = run_concurrently(
        spark,
        lambda: with_baseline(checkpoint(features_df), _BASE_LOG_ODDS),
        lambda: checkpoint(order_lines_df.select("order_key", "value").distinct()),
    )

    payments_df = with_effect(
        with_effect(payments_df, "method", _EFFECT), "destination", _EFFECT
    )
    payments_df = with_mean_effect(payments_df, categories_df, "order_key", _EFFECT)
    return payments_df.where("not is_past").selectExpr(
        "payment_id", f"round({_RISK}, 6) as refund_risk"
    )
