from __future__ import annotations

from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradehall.llm.outlines import OutlineMatcher, compute_tags
from tradehall.llm.ragged import Ragged, lengths_to_offsets

MIN_WORDS, RUN_WORDS = 8, 3
DOC_SET_IDS = st.integers(-3, 3)
# Each run is (offset from the previous run, document set ID, is_open).
RUNS = st.lists(
    st.tuples(st.integers(1, 14), DOC_SET_IDS, st.booleans()), min_size=1, max_size=9
)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.array([value for row in rows for value in row], np.int64),
        lengths_to_offsets(list(map(len, rows))),
    )


def covers_long_segment(
    starts: list[int], runs: list[tuple], source_set_ids: set[int]
) -> bool:
    segment = []
    for start, (_, doc_set_id, is_open) in zip(starts, runs):
        if doc_set_id in source_set_ids or not source_set_ids:
            segment = (
                segment
                if segment and start - segment[-1][0] <= MIN_WORDS + RUN_WORDS
                else []
            )
            segment.append((start, is_open))
            if start + RUN_WORDS - segment[0][0] >= MIN_WORDS and any(
                is_open for _, is_open in segment
            ):
                return True
    return False


@given(
    st.lists(st.tuples(RUNS, DOC_SET_IDS, st.integers(0, 6)), min_size=1),
    st.lists(st.sets(DOC_SET_IDS), max_size=6),
)
@settings(deadline=None, database=None, max_examples=300)
def test_outline_matches_source_iff_its_doc_sets_cover_long_segment_with_open_run(
    queries, sources
):
    runs, query_set_ids, source_limits = zip(*queries)
    starts = [list(accumulate(gap for gap, _, _ in query_runs)) for query_runs in runs]
    _, doc_set_ids, is_open = map(
        np.array, zip(*(run for query_runs in runs for run in query_runs))
    )
    matcher = OutlineMatcher(MIN_WORDS, RUN_WORDS)
    ends = np.minimum(source_limits, len(sources))
    outlines = matcher.draw(make_ragged(starts), doc_set_ids, is_open)
    tags = compute_tags(make_ragged(sources))

    matches = matcher.pairs(outlines, np.array(query_set_ids), tags, ends // 3, ends)
    assert list(zip(*matches)) == [
        (row, source)
        for row, end in enumerate(ends)
        for source in range(end // 3, end)
        if covers_long_segment(starts[row], runs[row], sources[source])
    ]
