from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    generate_words,
    text,
    texts_by_id,
    words_of,
)
from tests.support.task_log import logged_tasks
from tradehall.llm.chaining import (
    align_chain,
    find_collinear_chains,
    find_longest_alignments,
)
from tradehall.llm.passages import (
    PassageMatcher,
    _bundle_requests,
    remove_repeated_passages,
    find_repeated_passages,
)


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_word != right_word),
                )
            )
    return row[-1]


def find_repeated_word_positions(
    words_by_doc: dict[int, list[str]], ngram_size: int
) -> set[tuple[int, int]]:
    """Return (doc_id, position) for every word in an n-gram that also occurs in an earlier document."""
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                != doc_id
            ):
                repeated.update(
                    (doc_id, pos) for pos in range(start, start + ngram_size)
                )
    return repeated


def collect_and_verify_passages(
    spark, rows: list[tuple], matcher: PassageMatcher
) -> dict[int, list]:
    """Return passage matches by doc_id, asserting that they are valid and cover all exact repeats."""
    words_by_doc = {
        doc_id: words_of(content) for doc_id, content in texts_by_id(rows).items()
    }
    matches, covered = defaultdict(list), set()
    for row in find_repeated_passages(
        documents(spark, rows, "seed", "start", "identity"), matcher
    ).collect():
        passage = words_by_doc[row.doc_id][row.start_word : row.end_word]
        source = words_by_doc[row.source_doc_id][
            row.source_start_word : row.source_end_word
        ]
        assert (
            row.source_doc_id < row.doc_id
            and len(passage) >= matcher.min_words
            and row.identity >= 0.8
        )
        in_source = len(
            find_repeated_word_positions({0: source, 1: passage}, matcher.min_words)
        ) == len(passage)
        assert (
            in_source
            or edit_distance(passage, source)
            <= len(passage) * (1 / row.identity - 1) + 1e-6
        )
        covered.update((row.doc_id, pos) for pos in range(row.start_word, row.end_word))
        matches[row.doc_id].append(row)
    assert find_repeated_word_positions(words_by_doc, matcher.min_words) <= covered
    return matches


@given(
    st.lists(
        st.tuples(*[st.integers(0, 300)] * 2),
        min_size=1,
        unique_by=(lambda a: a[0], lambda a: a[1]),
    )
)
@settings(deadline=None, database=None)
def test_first_chain_is_optimal_and_chains_cover_all_anchors(anchors):
    scores = {}
    for x, y in sorted(anchors):
        scores[x, y] = 10 + max(
            [
                0,
                *(
                    score - 0.25 * (x - a + y - b)
                    for (a, b), score in scores.items()
                    if b < y
                ),
            ]
        )
    chains = find_collinear_chains(anchors, 10, 0.25)
    assert 10 * len(chains[0]) - 0.25 * (sum(chains[0][-1]) - sum(chains[0][0])) == max(
        scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(
        a[0] < b[0] and a[1] < b[1]
        for chain in chains
        for a, b in zip(chain, chain[1:])
    )


def test_alignment_spans_edits_and_gaps_but_stops_where_texts_diverge():
    source = list(range(200))
    copy = [
        *source[20:40],
        -1,
        *source[41:70],
        *source[71:100],
        *range(-20, -10),
        *source[100:170],
    ]
    [alignment], _ = align_chain(
        [-2] * 30 + copy + [-3] * 30, source, [(55, 45), (139, 120)], 4
    )
    assert (alignment.start, alignment.end) == (30, 30 + len(copy))
    assert (alignment.source_start, alignment.source_end, alignment.edits) == (
        20,
        170,
        12,
    )


def test_finds_exact_fuzzy_and_composite_passages_without_false_positives(spark):
    shared = generate_words("shared", 120)
    composite = generate_words("pieced", 60)
    fuzzy = [
        *shared[:30],
        "changed",
        *shared[31:60],
        *shared[61:90],
        "added",
        *shared[90:],
    ]
    bodies = {
        1: composite[:42],
        2: composite[18:],
        3: composite,
        4: composite,
        5: shared,
        6: fuzzy,
    }
    bodies |= {
        7: shared[:49],
        8: shared[:50],
        9: shared + shared,
        10: ["la"] * 300,
        11: ["la"] * 500,
    }
    bodies |= dict.fromkeys(range(20, 60), shared)
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_words(n, 60),
                    f"<{n}",
                    *body,
                    f"{n}>",
                    *generate_words(-n, 60),
                ]
            ),
        )
        for n, body in bodies.items()
    ]
    rows += [*EDGE_CASE_ROWS, (9500, texts_by_id(EDGE_CASE_ROWS)[9006])]

    matches = collect_and_verify_passages(spark, rows, PassageMatcher())
    assert matches.keys() == {4, 6, 8, 9, 11, *range(20, 60), 9500}
    assert [tuple(row) for row in matches[4]] == [(4, 61, 121, 3, 61, 121, 1.0)]
    assert [tuple(row) for row in matches[6]] == [(6, 61, 181, 5, 61, 181, 118 / 121)]
    assert [tuple(row) for row in matches[9500]] == [
        (9500, 0, 30_000, 9006, 0, 30_000, 1.0)
    ]


def test_finds_edited_copy_among_many_partial_matches(spark):
    # The edits are synthetic.
    original = generate_words("pieced", 60)
    edited = [*original[:30], "changed", *original[31:]]
    bodies = {n: original[:42] if n % 2 else original[18:] for n in range(1, 41)}
    bodies |= {
        41: [*original[18:], "and", *original[:42]],
        50: original,
        51: [*original[:42], *generate_words("gap", 70), *edited],
    }
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_words(n, 60),
                    f"<{n}",
                    *body,
                    f"{n}>",
                    *generate_words(-n, 60),
                ]
            ),
        )
        for n, body in bodies.items()
    ]

    matches = collect_and_verify_passages(spark, rows, PassageMatcher())
    assert [tuple(row) for passages in matches.values() for row in passages] == [
        (51, 173, 233, 50, 61, 121, 59 / 60)
    ]


def test_finds_short_passages_down_to_identity_threshold(spark):
    # The edits are synthetic.
    rng, bodies, copy_ids_by_case = random.Random(5), [], defaultdict(set)
    for size, num_edits, edit_margin in [
        (50, 3, 5),
        (50, 10, 5),
        (100, 20, 5),
        (60, 3, 0),
        (60, 9, 0),
        (100, 20, 0),
    ] * 50:
        original = generate_words(f"short {len(bodies)}", size)
        edit_positions = rng.sample(range(edit_margin, size - edit_margin), num_edits)
        bodies += [
            original,
            [
                "changed" if pos in edit_positions else word
                for pos, word in enumerate(original)
            ],
        ]
        copy_ids_by_case[size, num_edits, edit_margin].add(len(bodies))
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_words(n, 20),
                    f"<{n}",
                    *body,
                    f"{n}>",
                    *generate_words(-n, 20),
                ]
            ),
        )
        for n, body in enumerate(bodies, 1)
    ]

    matches = collect_and_verify_passages(spark, rows, PassageMatcher())
    assert all(
        row.source_doc_id == doc_id - 1
        for doc_id, passages in matches.items()
        for row in passages
    )
    for (_, _, edit_margin), copy_ids in copy_ids_by_case.items():
        assert len(copy_ids & matches.keys()) / len(copy_ids) >= (
            1 if edit_margin else 0.95
        )


def test_finds_all_exact_repeats_in_spliced_texts(spark):
    rng, texts = random.Random(4), []
    for _ in range(150):
        words = rng.choices("abcdef", k=rng.randint(1, 20))
        for _ in range(4):
            source = rng.choice([*texts, words])
            start = rng.randrange(len(source))
            words = (
                words
                + source[start : start + rng.randint(3, 25)]
                + rng.choices("abcdef", k=rng.randrange(3))
            )
        texts.append(words)
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(999), len(texts)), texts)
    ]
    assert collect_and_verify_passages(
        spark, rows, PassageMatcher(min_words=12, seed_words=4, window=3)
    )


@pytest.mark.parametrize("copies", [5_000, 50_000])
def test_bundle_size_is_bounded_regardless_of_copy_count(spark, configure, copies):
    configure({"spark.sql.shuffle.partitions": 2})
    seeds = spark.range(copies + 1).selectExpr(
        "7L as seed", "id as doc_id", "0 as start", "false as recurs"
    )
    total, max_size = (
        _bundle_requests(seeds)
        .selectExpr("sum(size(requests))", "max(size(requests))")
        .first()
    )
    assert total == copies and max_size < 350


def test_unique_text_has_low_shuffle_and_write_volume(spark, tmp_path):
    docs = documents(spark, [(n, text(n, 1000)) for n in range(200)])
    num_words = 200_000
    original_settings = spark.conf.getAll
    with logged_tasks(spark, tmp_path) as tasks:
        assert find_repeated_passages(docs).collect() == []
    assert sum(task.shuffled + task.written for task in tasks) < num_words / 10
    assert sum(task.shuffled_bytes for task in tasks) < 25 * num_words
    assert spark.conf.getAll == original_settings


def test_finds_edited_copy_with_fragments_in_multiple_buckets(spark, monkeypatch):
    # The edit is synthetic.
    monkeypatch.setattr("tradehall.llm.repeats._BUCKET_TEXT_BYTES", 20_000)
    original = generate_words("pieced", 60)
    bodies = {n: original[:42] if n % 2 else original[18:] for n in range(1, 201)}
    bodies |= {250: original, 251: [*original[:30], "changed", *original[31:]]}
    rows = [
        (n, " ".join([*generate_words(n, 9), f"<{n}", *body, f"{n}>"]))
        for n, body in bodies.items()
    ]

    matches = find_repeated_passages(documents(spark, rows).coalesce(1)).collect()
    assert [tuple(row) for row in matches] == [(251, 10, 70, 250, 10, 70, 59 / 60)]


def test_shared_boilerplate_does_not_cause_pairwise_row_explosion(spark, tmp_path):
    header = text("header", 8)
    footer = text("footer", 8)
    num_docs = 800
    docs = documents(
        spark,
        [(n, f"{header} <{n} {text(n, 40)} {n}> {footer}") for n in range(num_docs)],
    )
    with logged_tasks(spark, tmp_path) as tasks:
        assert find_repeated_passages(docs).collect() == []
    assert (
        sum(task.shuffled + task.written for task in tasks)
        < num_docs * (num_docs - 1) / 2
    )


def test_finds_source_across_blocks_and_slices_when_only_boilerplate_runs_match(
    spark, monkeypatch
):
    # The edits are synthetic.
    monkeypatch.setattr("tradehall.llm.stretches._BLOCK_WORDS", 20_000)
    monkeypatch.setattr("tradehall.llm.stretches._SLICE_BYTES", 15_000)
    bodies = {n: [f"{n}.{pos}" for pos in range(41)] for n in range(100)}
    bodies |= {
        n + 100: [word if pos % 5 else f"~{n}" for pos, word in enumerate(bodies[n])]
        for n in range(40, 100)
    }
    rows = [
        (
            n,
            " ".join(
                [*generate_words("header", 8), *body, *generate_words("footer", 8)]
            ),
        )
        for n, body in bodies.items()
    ]

    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert sorted(map(tuple, matches)) == [
        (n + 100, 0, 57, n, 0, 57, 48 / 57) for n in range(40, 100)
    ]


def test_shuffle_bytes_are_bounded_when_documents_share_single_lines(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Generate the corpus so that each line occurs in 17 documents and any two documents share at most one line.
    rows, num_variants = [], 17
    for n in range(num_variants * num_variants):
        shared_lines = [
            text(f"line {pos} {(n + n // num_variants * pos) % num_variants}", 8)
            for pos in range(10)
        ]
        rows.append(
            (
                n,
                " ".join(
                    f"{line} <{n} {text((n, line), 30)} {n}>" for line in shared_lines
                ),
            )
        )
    with logged_tasks(spark, tmp_path) as tasks:
        assert find_repeated_passages(documents(spark, rows)).collect() == []
    num_words = sum(len(content.split()) for _, content in rows)
    assert sum(task.shuffled_bytes for task in tasks) < 130 * num_words


@pytest.mark.parametrize("sent_bytes", [0, 6, 1 << 10])
def test_finds_source_whether_or_not_outlines_and_tags_are_sent_to_doc_sets(
    spark, monkeypatch, sent_bytes
):
    # The edits are synthetic.
    monkeypatch.setattr("tradehall.llm.stretches._SENT_BYTES", sent_bytes)
    header = generate_words("header", 8)
    footer = generate_words("footer", 8)
    body = generate_words("middle", 41)
    edited = [word if pos % 5 else "changed" for pos, word in enumerate(body)]
    texts = [
        header + generate_words(1, 41) + footer,
        header + generate_words(2, 50),
        header + body + footer,
        header + edited + footer,
    ]

    matches = find_repeated_passages(
        documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    ).collect()
    assert [tuple(row) for row in matches] == [(3, 0, 57, 2, 0, 57, 48 / 57)]


def test_alignment_exits_early_when_repeated_words_cannot_form_passage():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    words = ReadCountingList([0] * 38 + [1] * 38)
    source = [0] * 138 + [2] * 138 + [1] * 138
    assert (
        list(find_longest_alignments(words, source, list(range(72)), 50, 0.8, 5)) == []
    )
    assert words.reads < len(words) + len(source)


def test_removal_keeps_first_occurrence_and_surrounding_text(spark):
    passage = text("passage", 60)
    rows = [
        (1, f"first {passage}"),
        (2, f" before\n{passage}  after\tall"),
        (3, None),
        (4, " "),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows, "spans", "doc"))
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "spans", "doc"]
    assert {doc_id: row.text for doc_id, row in collect_by_id(cleaned).items()} == dict(
        rows
    ) | {2: " before\nafter\tall"}


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_window_span_longer_than_min_passage_length():
    with pytest.raises(ValueError):
        PassageMatcher(min_words=20, seed_words=10, window=16)
