from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    create_df,
    generate_words,
    rows_by_id,
    text,
)
from tradehall.llm.corpus import read_table
from tradehall.llm.quality import _document_weight, score_quality
from tradehall.llm.queries import SITE_LEVELS


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_predicts_held_out_labels(spark, sample):
    labels = read_table(spark, sample, "labels")
    scores = score_quality(
        read_table(spark, sample),
        labels.where("doc_id % 3 > 0"),
        SITE_LEVELS,
        max_examples=250,
    )
    held_out = scores.drop("quality").join(labels.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out.selectExpr("quality", "int(keep) as keep")
        .groupBy("quality")
        .avg("keep")
        .collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_site_prior_scales_with_evidence_and_resolves_ambiguous_text(spark):
    # (good, spam) page counts per site. Each site also gets one page whose text has conflicting labels elsewhere.
    sites = {
        "good.test/a": (30, 0),
        "good.test/b": (30, 0),
        "spam.test/a": (0, 40),
        "small.test/a": (0, 1),
    }
    sites |= {
        "mixed.test/news": (20, 0),
        "mixed.test/ads": (0, 20),
        "spam.test/new": (0, 0),
        "new.test/a": (0, 0),
    }
    ambiguous_text = " ".join(
        word.upper() if n % 2 else word
        for n, word in enumerate(generate_words("doubt", 80))
    )
    pages = [(f"https://{site}/page", ambiguous_text, None) for site in sites]
    for site, (num_good, num_spam) in sites.items():
        pages += [
            (f"https://{site}/{n}", text((site, n), 80), 1) for n in range(num_good)
        ]
        pages += [
            (
                f"https://{site}/{n}",
                "!! ".join(generate_words((site, n), 80)).upper(),
                0,
            )
            for n in range(num_spam)
        ]
    pages += [
        (None if n % 3 else "not a url", ambiguous_text, n % 2) for n in range(30)
    ]
    rows = [(n, *page) for n, page in enumerate(pages)]
    docs = create_df(spark, rows, doc_id=pa.int64(), url=pa.string(), text=pa.string())

    scores = collect_by_id(
        score_quality(
            docs,
            create_labels_df(spark, [(n, page[2]) for n, page in enumerate(pages)]),
        )
    )
    prior = {site: scores[n].site_prior for n, site in enumerate(sites)}
    assert (
        prior["spam.test/a"]
        < prior["small.test/a"]
        < prior["new.test/a"]
        < prior["good.test/a"]
    )
    assert prior["spam.test/a"] < prior["spam.test/new"] < 0.2
    assert prior["new.test/a"] == pytest.approx(
        np.mean([row.text_quality for row in scores.values()]), abs=0.01
    )
    keep = {site: scores[n].keep for n, site in enumerate(sites)}
    assert (
        keep["good.test/a"]
        and keep["mixed.test/news"]
        and not keep["spam.test/a"]
        and not keep["mixed.test/ads"]
    )
    assert all(
        scores[n].keep == bool(page[2])
        for n, page in enumerate(pages)
        if page[1] != ambiguous_text
    )


@pytest.mark.parametrize("strength", [10, 10**9])
def test_estimates_prior_strength_from_site_statistics(spark, strength):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 3000)
    good_counts = rng.binomial(
        sizes, rng.beta(0.7 * strength, 0.3 * strength, len(sizes))
    )
    site_stats = spark.createDataFrame(
        pa.table({"size_1": sizes, "good_1": good_counts, "squares_1": good_counts})
    )
    site_stats = site_stats.selectExpr(
        "*", f"{sizes.sum()} as size_0", f"{good_counts.sum()} as good_0"
    )
    assert _document_weight(site_stats, 1) == pytest.approx(1 / strength, abs=0.01)


@pytest.mark.parametrize(
    "labels", [[], [(9006, 1), (9006, 1), (9007, 0), (9001, None), (None, 1), (5, 0)]]
)
def test_scores_edge_case_rows_and_keeps_all_when_no_labels_exist(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS, "quality", "keep", "style", "site_1")
    scores = collect_by_id(
        score_quality(docs, create_labels_df(spark, labels), SITE_LEVELS)
    )
    assert scores.keys() == rows_by_id(EDGE_CASE_ROWS).keys()
    assert all(0 <= row.quality <= 1 for row in scores.values())
    assert scores[9001].text_quality == scores[9002].text_quality
    assert (
        (scores[9006].keep and not scores[9007].keep)
        if labels
        else all(row.keep for row in scores.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            documents(spark, []), create_labels_df(spark, [(1, 1)]), SITE_LEVELS
        ).collect()
        == []
    )
