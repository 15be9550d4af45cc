"""Additive models, fitted one categorical feature at a time.

Every row has a `score`, and training rows also have a `label`. Each step estimates an effect per
feature value by aggregating its training rows, then adds that effect to the scores. Effects are
stored in DataFrames, so feature cardinality is unbounded. The aggregate shrinks the effects of rare
values instead of dropping them, and unseen values have no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradehall.operators.joins import aggregate, with_columns, lookup
from tradehall.sources.scratch import scratch_table


def with_baseline(df: DataFrame, baseline_expr: str) -> DataFrame:
    """Initialize `score` to `baseline_expr` aggregated over all training rows, or 0 if that is null."""
    baseline = df.where("label is not null").selectExpr(baseline_expr).first()[0]
    return with_columns(df, score=f"{baseline or 0.0!r}D")


def with_effect(df: DataFrame, feature_col: str, effect_expr: str) -> DataFrame:
    """Aggregate `effect_expr` per value of `feature_col` and add the result to each row's `score`."""
    return _add_effects(df, _compute_effects(df, feature_col, effect_expr), feature_col)


def with_mean_effect(
    df: DataFrame, features_df: DataFrame, on: str, effect_expr: str
) -> DataFrame:
    """Like `with_effect`, but average over a multi-valued feature, given as (`on`, `value`) rows in `features_df`."""
    effects_df = _compute_effects(
        lookup(features_df, df, on, "inner", label="label", score="score"),
        "value",
        effect_expr,
    )
    means_df = aggregate(
        lookup(features_df, effects_df, "value", effect="effect"),
        on,
        effect="avg(coalesce(effect, 0))",
    )
    return _add_effects(df, scratch_table(means_df), on)


def _compute_effects(df: DataFrame, feature_col: str, effect_expr: str) -> DataFrame:
    return scratch_table(
        aggregate(df.where("label is not null"), feature_col, effect=effect_expr)
    )


def _add_effects(df: DataFrame, effects_df: DataFrame, on: str) -> DataFrame:
    joined_df = lookup(df, effects_df, on, effect="effect")
    return with_columns(joined_df, score="score + coalesce(effect, 0)").drop("effect")
