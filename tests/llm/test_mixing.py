from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    rows_by_id,
    text,
    words_of,
)
from tradehall.llm import queries
from tradehall.llm.mixing import (
    SplittingTree,
    compute_capped_targets,
    sample_mix,
    feistel_permute,
    assign_cyclic_weights,
    sample_multivariate_hypergeometric,
)

ROWS = [
    (n, text(n, n % 90), "en", ["hot", "hot", "a", "Z", None, "unweighted"][n % 6])
    for n in range(300)
] + EDGE_CASE_ROWS


def reference_capped_targets(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = total - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), max_size=8),
    st.integers(0, 9000),
)
@settings(deadline=None, database=None)
def test_capped_targets_match_iterative_redistribution(sources, total):
    sizes, weights = (
        {str(n): source[column] for n, source in enumerate(sources)}
        for column in (0, 1)
    )
    targets = {
        source: float(target)
        for source, target in compute_capped_targets(sizes, weights, total, 3).items()
    }
    assert targets == pytest.approx(reference_capped_targets(sizes, weights, total))


@pytest.mark.parametrize("limit", [1, 2, 3, 16, 17, 1000])
def test_feistel_permute_returns_valid_permutation(limit):
    permuted = feistel_permute(
        np.arange(limit), np.full(limit, limit), np.full(limit, 7, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(limit))
    assert limit < 16 or permuted != sorted(permuted)


@pytest.mark.parametrize("unit", [100, 10**9])
def test_hypergeometric_samples_have_expected_mean_and_variance_for_any_population_size(
    unit,
):
    counts = np.array([3, 0, 1]) * unit
    num_draws = min(unit, 10**5)
    rng = np.random.default_rng(1)
    samples = np.array(
        [
            sample_multivariate_hypergeometric(rng, counts, num_draws)
            for _ in range(1000)
        ]
    )
    variance = num_draws * 3 / 16 * (4 * unit - num_draws) / (4 * unit - 1)
    assert (samples.sum(axis=1) == num_draws).all() and not samples[:, 1].any()
    assert samples[:, 0].mean() == pytest.approx(
        0.75 * num_draws, abs=0.15 * math.sqrt(variance)
    )
    assert samples[:, 0].var() == pytest.approx(variance, rel=0.15)


def test_shards_are_balanced_and_sample_each_block_once_per_epoch():
    tree = SplittingTree(
        np.array([1000, 95, 0]),
        np.array([400, 220, 0]),
        block_words=10,
        shard_blocks=9,
        seed=3,
    )
    shards = [tree.draw(shard).to_pylist() for shard in range(tree.shards)]
    assert {len(shard) for shard in shards} == {9}
    expected = [(0, 0, 40), (1, 0, 10), (1, 1, 10), (1, 2, 3)]
    assert sorted(
        (row["source_no"], row["epoch"], row["block"])
        for shard in shards
        for row in shard
    ) == [
        (source, epoch, block)
        for source, epoch, num_blocks in expected
        for block in range(num_blocks)
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    weights = assign_cyclic_weights(documents(spark, ROWS), (5, 2, 1))
    assert list(weights.items()) == [
        ("Z", 5),
        ("a", 2),
        ("b", 1),
        ("hot", 5),
        ("unweighted", 2),
        ("é", 1),
        (None, 5),
    ]


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, configure
):
    weights = {"hot": 1, "a": 9, "b": 2, "Z": 1, None: 3, "é": 5, "absent": 4}
    options = {"block_words": 200, "shard_blocks": 40}
    mix = sample_mix(
        documents(spark, ROWS, "size", "target", "block", "listed"), weights, **options
    )
    draws = sorted(mix.draws.collect())
    doc_stats = collect_by_id(mix.documents)

    rows = rows_by_id(ROWS)
    doc_sizes = {doc_id: len(words_of(row[1])) for doc_id, row in rows.items()}
    source_sizes = Counter()
    sampled_words = Counter()
    positions = defaultdict(list)
    for doc_id, row in rows.items():
        source_sizes[row[3]] += doc_sizes[doc_id]
    for draw in draws:
        sampled_words[rows[draw.doc_id][3]] += draw.words
        positions[draw.shard].append(draw.position)
    targets = reference_capped_targets(source_sizes, weights, source_sizes.total())

    assert {doc_id: (row.size, row.target) for doc_id, row in doc_stats.items()} == {
        doc_id: (doc_sizes[doc_id], pytest.approx(targets.get(row[3], 0)))
        for doc_id, row in rows.items()
    }
    assert sampled_words == Counter(
        {source: math.floor(target) for source, target in targets.items()}
    )
    assert len({(draw.doc_id, draw.epoch) for draw in draws}) == len(draws)
    assert {draw.epoch for draw in draws} == {0, 1, 2}
    assert sum(draw.words != doc_sizes[draw.doc_id] for draw in draws) <= len(weights)
    assert len(positions) > 3 and all(
        shard == list(range(len(shard))) for shard in positions.values()
    )

    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        sorted(
            sample_mix(documents(spark, ROWS[::-1]), weights, **options).draws.collect()
        )
        == draws
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_empty_corpus_returns_no_samples(spark, rows):
    docs = documents(spark, rows)
    mix = sample_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert mix.draws.collect() == [] and sorted(mix.documents.collect()) == [
        (row[0], 0, 0, 0.0) for row in rows
    ]


def test_corpus_mix_meets_targets_within_three_epochs(spark, data_dir):
    sampled_words = Counter()
    for row in collect_by_id(
        queries.source_mix(spark, str(data_dir / "sf0.001"))
    ).values():
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source_size, row.target] += row.taken
    assert len(sampled_words) > 3 and all(
        count == math.floor(target) for (_, target), count in sampled_words.items()
    )
