from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    create_df,
    generate_words,
    text,
    texts_by_id,
    words_of,
)
from tradehall.llm import links
from tradehall.llm.lsh_forest import LSHForest, drop_near_duplicates, jaccard_join
from tradehall.llm.minhash import (
    minhash_signature,
    estimate_jaccard,
    find_near_duplicates,
    compute_signatures,
)
from tradehall.llm.words import shingles, word_hashes


def shingle_set(content: str | None) -> set[tuple]:
    words = words_of(content)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(left: set, right: set) -> float:
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(rows: list[tuple]) -> dict[int, tuple]:
    shingle_sets = {
        doc_id: shingle_set(content) for doc_id, content in texts_by_id(rows).items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    match_counts = dict.fromkeys(shingle_sets, 0)
    for left_id, right_id in combinations(shingle_sets, 2):
        if jaccard(shingle_sets[left_id], shingle_sets[right_id]) >= 0.8:
            match_counts[left_id] += 1
            match_counts[right_id] += 1
            clusters.update(
                dict.fromkeys(merged := clusters[left_id] | clusters[right_id], merged)
            )
    return {
        doc_id: (doc_id, min(clusters[doc_id]), match_counts[doc_id])
        for doc_id in shingle_sets
    }


def apply_random_edits(
    words: list[str], rng: random.Random, num_edits: int, spellings: int = 10**9
) -> str:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(spellings)}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build exact duplicates, near-duplicates around the threshold, a transitive chain, templates and boilerplate."""
    rng = random.Random(5)
    chain_words = generate_words("chain", 500)
    texts = [
        apply_random_edits(generate_words(n % 20, 150), rng, rng.randrange(5))
        for n in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 15)]
    texts += [
        apply_random_edits(
            generate_words("crowd", 100), rng, rng.randrange(3), spellings=2
        )
        for _ in range(70)
    ]
    texts += [
        f"{text('template', 60)} number{n} {'and more ' * (n % 3)}" for n in range(60)
    ]
    texts += [f"{text('hub', 44)} {text(('tail', n), 8)}" for n in range(40)] + [
        text("hub", 44)
    ]
    texts += [f"{text('boilerplate', 80)} {text(('page', n), 30)}" for n in range(40)]
    texts += ["again " * (5 + n) for n in range(40)] + [text("copied", 50)] * 100
    texts += [text("just at the threshold", 32), text("just at the threshold", 39)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_lsh_forest_join_matches_brute_force_with_large_groups(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 20_000)
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    assert collect_by_id(
        jaccard_join(documents(spark, rows, "class_id", "size", "content"))
    ) == brute_force_clusters(rows)


def test_banded_lsh_join_matches_brute_force(spark):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    assert collect_by_id(
        find_near_duplicates(documents(spark, rows, "n_links", "buckets"))
    ) == brute_force_clusters(rows)


def test_empty_input_returns_no_clusters(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_leader_assignment_prunes_template_and_boilerplate_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 20_000)
    shared_expr = "sequence(-100L, -1)"
    unique_expr = "sequence(id * 99, id * 99 + id % 2 * 50)"
    members_df = spark.range(900).selectExpr(
        "id as doc_id",
        "1 as group_id",
        "1 as copies",
        f"concat({shared_expr}, {unique_expr}) as shingles",
    )
    sets_df = members_df.selectExpr(
        "*",
        "size(shingles) as size",
        "aggregate(shingles, 0L, (a, b) -> a ^ b) as digest",
    )
    leaders_df = (
        links._assign_leaders(sets_df, 0.8)
        .where("doc_id = leader")
        .select("doc_id", "weight", "alike")
    )
    assert leaders_df.collect() == [(0, 450, True)]


def chained_families() -> list[str]:
    """Return near-duplicate pairs that all share the same long prefix."""
    pages = [f"{text('terms of use', 120)} {text(('page', n), 50)}" for n in range(150)]
    return pages + [f"{page} and more" for page in pages]


def one_large_family() -> list[str]:
    """Return lightly edited copies of one text with recurring edits, plus a few more heavily edited copies."""
    rng = random.Random(8)
    words = generate_words("much copied", 300)
    return [
        apply_random_edits(words, rng, num_edits, spellings=2)
        for num_edits in [2] * 290 + [5] * 10
    ]


@pytest.fixture
def paired(monkeypatch) -> list:
    """Capture the DataFrames sent for verification, using blocks of about 15 documents."""
    monkeypatch.setattr(links, "BLOCK_SHINGLES", 20_000)
    original_fn, captured = links._in_block_pairs, []
    monkeypatch.setattr(
        links,
        "_in_block_pairs",
        lambda *dfs: captured.append(original_fn(*dfs)) or captured[-1],
    )
    return captured


@pytest.mark.parametrize("texts", [chained_families, one_large_family])
def test_large_group_avoids_comparing_all_block_pairs(spark, paired, texts):
    rows = list(enumerate(texts()))
    assert collect_by_id(jaccard_join(documents(spark, rows))) == brute_force_clusters(
        rows
    )
    assert 0 < paired[0].count() <= 2 * len(rows)


def test_deduplicating_sparse_cluster_avoids_comparing_all_block_pairs(spark, paired):
    rng = random.Random(9)
    words = generate_words("loosely copied", 176)
    sparse_cluster = [
        apply_random_edits(words, rng, num_edits, spellings=2)
        for num_edits in [2] * 290 + [3] * 10
    ]
    rows = list(enumerate(sparse_cluster + chained_families()))
    representative_ids = {
        cluster_id for _, cluster_id, _ in brute_force_clusters(rows).values()
    }
    assert (
        set(collect_by_id(drop_near_duplicates(documents(spark, rows))))
        == representative_ids
    )
    assert len(paired) == 2 and sum(df.count() for df in paired) <= 4 * len(rows)


def test_prefixes_shorten_until_target_recall_is_reached():
    forest = LSHForest()
    min_prefix = forest.prefixes()[-1]
    assert (
        forest.recall_at(min_prefix) >= forest.recall > forest.recall_at(min_prefix + 1)
    )
    assert (
        LSHForest(threshold=0.6).prefixes()[-1]
        < min_prefix
        < LSHForest(recall=0.95).prefixes()[-1]
    )
    with pytest.raises(ValueError):
        LSHForest(threshold=0.1).prefixes()


def test_trie_nodes_group_labels_by_common_prefix():
    rng, forest = random.Random(1), LSHForest()
    sets = shingles(
        word_hashes(
            pa.array(
                [apply_random_edits(generate_words(0, 100), rng, 2) for _ in range(20)]
            )
        ),
        5,
    )
    labels = compute_signatures(sets, forest.depth * forest.trees).reshape(
        len(sets), forest.depth, forest.trees
    )
    for prefix, nodes in zip(forest.prefixes(), forest.probes(sets), strict=True):
        assert (
            (nodes[:, None] == nodes)
            == (labels[:, None, :prefix] == labels[:, :prefix]).all(axis=2)
        ).all()
    buckets = forest.buckets(sets)
    assert ((nodes[:, None] == nodes) == (buckets[:, None] == buckets)).all()


def test_collision_rate_at_threshold_matches_expected_recall():
    forest = LSHForest(recall=0.95)
    word_lists = [generate_words(seed, 54) for seed in range(2000)]
    text_arrays = (
        pa.array([" ".join(words[:count]) for words in word_lists])
        for count in (44, 54)
    )
    left, right = (
        forest.buckets(shingles(word_hashes(texts), 5)) for texts in text_arrays
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        forest.recall_at(forest.prefixes()[-1]), abs=0.015
    )


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    rng = random.Random(2)
    pairs = [
        (text(n, 400), apply_random_edits(generate_words(n, 400), rng, 2 * n))
        for n in range(50)
    ]
    pairs += [(row[1], row[1]) for row in EDGE_CASE_ROWS] + [
        (None, ""),
        ("", "word"),
        ("a  b\nc", "a b c"),
    ]
    pairs_df = create_df(spark, pairs, one=pa.string(), other=pa.string()).coalesce(1)
    estimate = estimate_jaccard(
        minhash_signature(col("one")), minhash_signature(col("other"))
    )
    errors = [
        row[2] - jaccard(*map(shingle_set, row[:2]))
        for row in pairs_df.select("*", estimate).collect()
    ]
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors)) / len(errors) < 0.02
    assert not any(errors[50:])
    assert pairs_df.limit(0).select(estimate).collect() == []
