from __future__ import annotations

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, collect_by_id, documents, text
from tradehall.llm import pieces, queries
from tradehall.llm.bpe import (
    MergeTable,
    Tokenizer,
    decode_ids,
    encode_texts,
    round_trip,
)
from tradehall.llm.pieces import tokenizer_path
from tradehall.llm.ragged import Ragged, lengths_to_offsets

_EDGE_CASE_STRINGS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "aaaaa",
    "!!!",
    "ΟΣ",
    "İ",
    "é",
    "é",
]
_TEXT_FRAGMENTS = st.sampled_from(
    [
        *_EDGE_CASE_STRINGS,
        *" \n\t\x1c\x85  .,$1²the",
        *"\u058b\u0898\u0323\u1c89",
        "😀",
        "한",
        "가",
    ]
)
TEXTS = st.lists(
    st.lists(_TEXT_FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map("".join),
    max_size=5,
)


@pytest.fixture(
    scope="module", params=[queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
def both(request) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Tokenizer(tokenizer_json), tokenizers.Tokenizer.from_str(tokenizer_json)


@given(texts=TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference.encode(content, add_special_tokens=False).ids for content in texts
    ]
    assert ids.to_lists().to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == [
        reference.decode(seq, skip_special_tokens=False) for seq in expected
    ]


@given(
    st.permutations(range(6)),
    st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=14), max_size=6),
)
@settings(deadline=None, database=None)
def test_batched_merges_match_sequential_merges_for_any_rank_order(rank_order, words):
    merges = [
        [(0, 0, 2), (0, 1, 3), (2, 2, 4), (3, 0, 5), (2, 0, 6), (1, 3, 7)][rank]
        for rank in rank_order
    ]

    def apply_merges(word: list[int]) -> list[int]:
        for left, right, merged_id in merges:
            for i in range(len(word) - 1):
                if word[i : i + 2] == [left, right]:
                    return apply_merges([*word[:i], merged_id, *word[i + 2 :]])
        return word

    symbols = Ragged(
        np.array([symbol for word in words for symbol in word], int),
        lengths_to_offsets(list(map(len, words))),
    )
    assert MergeTable(np.array(merges)).apply(symbols).to_lists().to_pylist() == list(
        map(apply_merges, words)
    )


def test_cache_eviction_does_not_change_token_ids(both, monkeypatch):
    monkeypatch.setattr(pieces, "_MEMORY_BYTES", 2000)
    tokenizer, reference = both
    for content in (text(seed, 300) for seed in range(4)):
        assert (
            tokenizer.encode(pa.array([content]))[0].tolist()
            == reference.encode(content).ids
        )


def test_unsupported_tokenizer_is_rejected_and_not_splittable():
    definition = json.loads(
        Path(tokenizer_path(queries.BYTE_VOCABULARY)).read_text(encoding="utf-8")
    )
    assert pieces.is_splittable(definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert not pieces.is_splittable(definition)
    with pytest.raises(ValueError, match="unsupported tokenizer"):
        Tokenizer(json.dumps(definition))


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(queries.BYTE_VOCABULARY)
    decoded = decode_ids(
        encode_texts(
            documents(spark, EDGE_CASE_ROWS, "token_ids", "n_tokens", "other"), path
        ),
        path,
    )
    assert decoded.columns == ["doc_id", "lang", "source", "other", "n_tokens", "text"]
    assert [(row.doc_id, row.text) for row in decoded.collect()] == [
        (row[0], row[1] or "") for row in EDGE_CASE_ROWS
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    ids = spark.sql(
        "values (null), (array()), (array(31373, null, -1, 999999)) as ids(token_ids)"
    ).coalesce(1)
    assert [
        row.text
        for row in decode_ids(ids, tokenizer_path(queries.BYTE_VOCABULARY)).collect()
    ] == ["", "", "hello"]


def test_empty_input_returns_no_rows(spark):
    assert (
        round_trip(
            documents(spark, []), tokenizer_path(queries.WORD_VOCABULARY)
        ).collect()
        == []
    )


def test_corpus_digests_match_reference_tokenizer(spark, data_dir):
    reference = tokenizers.Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))
    expected = {}
    for doc in pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist():
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[doc["doc_id"]] = (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )
    assert (
        collect_by_id(queries.bpe_round_trip(spark, str(data_dir / "sf0.001")))
        == expected
    )
