from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from tradehall.llm.ragged import chunk_ranges
from tradehall.llm.words import distinct, shingles, word_hashes

_TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "é", "abcdefgh", "\0", " ", " ", "\n", "\x0b", "\x1c", " "]
)
TEXTS = st.lists(
    st.none() | st.lists(_TEXT_FRAGMENTS, max_size=30).map("".join),
    min_size=2,
    max_size=6,
)


def is_one_to_one(pairs: set[tuple]) -> bool:
    return (
        len(pairs)
        == len({left for left, _ in pairs})
        == len({right for _, right in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_shingles_map_one_to_one_to_hashes(texts):
    hashed_words = word_hashes(pa.array(texts, pa.string())[1:])
    hashed_shingles = shingles(hashed_words, 3)
    seen_words, seen_shingles = set(), set()
    for row_index, words in enumerate(map(words_of, texts[1:])):
        trigrams = [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        seen_words.update(zip(words, hashed_words[row_index].tolist(), strict=True))
        seen_shingles.update(
            zip(trigrams, hashed_shingles[row_index].tolist(), strict=True)
        )
        assert distinct(hashed_shingles)[row_index].tolist() == sorted(
            set(hashed_shingles[row_index].tolist())
        )
    assert is_one_to_one(seen_words) and is_one_to_one(seen_shingles)


def test_chunks_stay_within_limit_unless_single_row_exceeds_it():
    assert list(chunk_ranges(np.array([4, 4, 0, 30, 1, 9, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
