"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier on text style features gives each document a likelihood ratio. The prior is the
fraction of high-quality documents on its site: the path-level rate, shrunk toward the host-level rate,
which is in turn shrunk toward the corpus rate. Each level's shrinkage strength is estimated from the
whole corpus as the ratio of within-site to between-site variance. Sites with few documents therefore
have little influence, and when sites do not differ the classifier alone determines the score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from tradehall.llm.corpus import map_column, deduplicate_by_id, filter_by_ids
from tradehall.llm.ragged import Ragged, matrix_to_ragged
from tradehall.llm.words import (
    distinct,
    hash_spans,
    shingles,
    sort_within_rows,
    word_spans,
)
from tradehall.operators.joins import aggregate, with_columns, lookup
from tradehall.sources.scratch import scratch_table

# Site hierarchy for documents with a `url`: the host, then the first directory of the path.
URL_LEVELS = (
    "lower(try_parse_url(url, 'HOST'))",
    "regexp_extract(try_parse_url(url, 'PATH'), '^/([^/]*)/')",
)

MAX_EXAMPLES = 50_000

# Byte classes whose ratios are used as features. Other bytes, mostly lowercase letters and spaces, are unclassified.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 4


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: Sequence[str] = URL_LEVELS,
    threshold: float = 0.5,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the classifier's `text_quality`, the `site_prior`, the posterior `quality` and `keep` per `doc_id`.

    `labels` has `doc_id` and a `quality` of 0 or 1. The classifier is trained on at most
    `max_examples` labelled documents, sampled by hash; site statistics cover all documents.
    `levels` are SQL expressions over `docs` that identify a document's site, from coarse to fine.
    Priors are leave-one-out, so a document's text is never counted twice.

    A null level is treated as a regular site, null labels are ignored, and null texts are scored as
    empty. Long texts are not truncated. The threshold is inclusive, and all documents are kept if there
    are no labels. Duplicate rows count once, rows without a `doc_id` are dropped, and other columns
    are ignored. Empty input produces an empty result.
    """
    key_exprs = ["0L"]
    for level in levels:
        key_exprs.append(f"xxhash64({key_exprs[-1]}, isnull({level}), {level})")
    site_keys = [f"site_{depth}" for depth in range(len(key_exprs))]
    keyed_docs = deduplicate_by_id(docs).selectExpr(
        "doc_id", "text", *map("{} as {}".format, key_exprs, site_keys)
    )
    doc_features = scratch_table(
        map_column(keyed_docs, _compute_style_column, "style array<float>")
    )

    classifier = _fit_classifier(doc_features, labels, max_examples)
    scored = doc_features.selectExpr(
        "doc_id", *site_keys, f"{classifier.log_odds('style')} as log_odds"
    )
    scored = with_columns(scored, text_quality="1 / (1 + exp(-log_odds))")

    site_stats, weights = _site_statistics(scored, site_keys)
    stat_columns = {name: name for name in site_stats.columns if name not in site_keys}
    prior = f"{classifier.base_rate!r}D"
    for depth, weight in enumerate(weights):
        peer_score_sum = f"greatest(good_{depth} - text_quality, 0)"
        peer_count = f"(size_{depth} - 1)"
        prior = f"({weight!r}D * {peer_score_sum} + {prior}) / ({weight!r}D * {peer_count} + 1)"
    scored = with_columns(
        lookup(scored, site_stats, site_keys[-1], **stat_columns), site_prior=prior
    )

    log_likelihood_ratio = (
        f"log_odds - {math.log(classifier.base_rate / (1 - classifier.base_rate))!r}D"
    )
    prior_odds = "greatest(site_prior, 1e-9) / greatest(1 - site_prior, 1e-9)"
    scored = with_columns(
        scored, quality=f"1 / (1 + exp(-({log_likelihood_ratio}) - ln({prior_odds})))"
    )
    return scored.selectExpr(
        "doc_id",
        "text_quality",
        "site_prior",
        "quality",
        f"quality >= {threshold} as keep",
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, levels: Sequence[str] = URL_LEVELS
) -> DataFrame:
    """Return the documents that `score_quality` flags as `keep`, preserving all columns."""
    return filter_by_ids(docs, score_quality(docs, labels, levels).where("keep"))


def _site_statistics(
    scored: DataFrame, site_keys: list[str]
) -> tuple[DataFrame, list[float]]:
    """Return one row per leaf site with `size_N` and `good_N` at each depth N, where depth 0 is the corpus.

    Also return, for each depth, the weight of one document relative to the parent level's prior.
    """
    leaf_stats = scratch_table(
        aggregate(
            scored,
            site_keys,
            size="count(*)",
            good="sum(text_quality)",
            squares="sum(pow(text_quality, 2))",
        )
    )
    site_stats, weights = None, [1.0]
    for depth in range(len(site_keys)):
        agg_exprs = {
            f"{name}_{depth}": f"sum({name})" for name in ("size", "good", "squares")
        }
        level_stats = aggregate(leaf_stats, site_keys[: depth + 1], **agg_exprs)
        if site_stats is not None:
            parent_columns = {
                name: name for name in site_stats.columns if name not in site_keys
            }
            level_stats = scratch_table(
                lookup(level_stats, site_stats, site_keys[depth - 1], **parent_columns)
            )
            weights.append(_document_weight(level_stats, depth))
        site_stats = level_stats
    return site_stats, weights


def _document_weight(site_stats: DataFrame, depth: int) -> float:
    """Estimate the ratio of between-site to within-site variance among sibling sites by the method of moments.

    Its inverse is the strength of the Beta prior, which is clamped to at least one document.
    """
    size, score_sum, parent_size, parent_score_sum = (
        f"{name}_{d}" for d in (depth, depth - 1) for name in ("size", "good")
    )
    within_variance, between_sum_squares, degrees_of_freedom, effective_size = (
        site_stats.selectExpr(
            f"try_divide(sum(squares_{depth} - {score_sum} * {score_sum} / {size}), sum({size} - 1))",
            f"sum({size} * pow({score_sum} / {size} - {parent_score_sum} / {parent_size}, 2))",
            f"sum(1 - {size} / {parent_size})",
            f"sum({size} * (1 - {size} / {parent_size}))",
        ).first()
    )
    if within_variance is None or not effective_size:
        return 0.0
    within_variance = max(within_variance, 1e-9)
    return min(
        max(
            (between_sum_squares - degrees_of_freedom * within_variance)
            / effective_size
            / within_variance,
            0.0,
        ),
        1.0,
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression model on style features, with the positive rate of its training set."""

    weights: list[float]
    intercept: float
    base_rate: float

    def log_odds(self, features_col: str) -> str:
        terms = (
            f"{weight!r}D * {features_col}[{i}]"
            for i, weight in enumerate(self.weights)
        )
        return " + ".join([f"{self.intercept!r}D", *terms])

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> QualityClassifier:
        """Fit the model with Newton's method on standardized features, using a unit ridge penalty."""
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        coefficients = np.zeros(design.shape[1])
        for _ in range(50):
            probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + np.eye(len(coefficients))
            coefficients += (
                step := np.linalg.solve(
                    hessian, design.T @ (labels - probabilities) - coefficients
                )
            )
            if np.abs(step).max() < 1e-8:
                break
        weights = coefficients[:-1] / scale
        return cls(
            weights.tolist(),
            float(coefficients[-1] - weights @ mean),
            float(labels.sum() + 1) / (len(labels) + 2),
        )


def _fit_classifier(
    doc_features: DataFrame, labels: DataFrame, max_examples: int
) -> QualityClassifier:
    valid_labels = (
        labels.select("doc_id", "quality")
        .where("quality is not null")
        .join(doc_features, "doc_id", "left_semi")
    )
    ordered_labels = aggregate(
        valid_labels, "doc_id", good="avg(double(quality))"
    ).orderBy(xxhash64("doc_id"), "doc_id")
    examples = doc_features.join(
        broadcast(ordered_labels.limit(max_examples)), "doc_id"
    ).select("doc_id", "style", "good")
    table = examples.toArrow().sort_by("doc_id")
    if not len(table):
        return QualityClassifier([], 0.0, 0.5)
    features = Ragged.of_lists(table["style"].combine_chunks()).values.reshape(
        len(table), -1
    )
    return QualityClassifier.fit(features.astype(float), table["good"].to_numpy())


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return a feature vector per text that separates prose from low-quality text in any space-delimited language."""
    data = Ragged.of_texts(texts)
    starts, sizes = word_spans(data)
    words = Ragged(hash_spans(data.values, starts.values, sizes), starts.offsets)
    num_words = np.maximum(words.lengths, 1)

    is_first = sort_within_rows(words)[1]
    group_starts = Ragged(np.arange(len(is_first)), words.offsets).where(is_first)
    max_word_frequency = np.ones(len(words), np.int64)
    np.maximum.at(
        max_word_frequency,
        group_starts.rows,
        np.diff(group_starts.values, append=len(is_first)),
    )
    ngrams = shingles(words, _PHRASE_WORDS)

    word_counts = (
        words.where(sizes <= _SHORT_WORD_BYTES).lengths,
        words.lengths - group_starts.lengths,
        max_word_frequency - 1,
        ngrams.lengths - distinct(ngrams).lengths,
    )
    ratios = np.column_stack(
        [_byte_class_ratios(data), *(count / num_words for count in word_counts)]
    )
    return np.column_stack(
        [ratios, np.sqrt(ratios), np.log1p(data.lengths / num_words), num_words**-0.5]
    )


def _byte_class_ratios(data: Ragged) -> np.ndarray:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES, 1):
        class_by_byte[list(chars.encode())] = class_id
    class_ids = np.frombuffer(data.values.tobytes().translate(class_by_byte), np.uint8)
    classified = Ragged(class_ids, data.offsets).where(class_ids > 0)
    num_classes = len(_BYTE_CLASSES)
    counts = np.bincount(
        classified.rows * num_classes + classified.values - 1,
        minlength=len(data) * num_classes,
    )
    return counts.reshape(-1, num_classes) / np.maximum(data.lengths, 1)[:, None]


def _compute_style_column(texts: pa.Array) -> list[pa.Array]:
    return [
        matrix_to_ragged(extract_style_features(texts).astype(np.float32)).to_lists()
    ]
