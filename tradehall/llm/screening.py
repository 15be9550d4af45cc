"""Vectorized prefilter that prunes text pairs that cannot share a passage.

An edit changes at most two word bigrams (Ukkonen, 1992), so a matching passage must share a minimum
number of bigrams with its source. Pairs below that threshold can be skipped with no false negatives.
A text that fails against the union of several sources fails against each, so one test can prune a whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradehall.llm.ragged import Ragged, lengths_to_offsets, chunk_ranges, concat_ranges
from tradehall.llm.repeats import is_group_start

_NGRAM_HASH_BASE = np.uint32(0x9E3779B1)
_GROUP_STEP = np.uint32(0x85EBCA6B)
_SLOTS_PER_NGRAM = 8
_SPARE_SLOTS = 1 << 16
_CHUNK_WORDS = 1 << 17
# A source group that cannot be pruned is split into this many subgroups.
_BRANCHING_FACTOR = 16


def unpack_words(packed: pa.Array) -> Ragged:
    """Decode a binary column into a ragged array of uint32 values."""
    data = Ragged.of_texts(packed)
    return Ragged(data.values.view(np.uint32), data.offsets // 4)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each 32-bit word. N-grams are truncated at the end of the array."""
    hashes = words * _NGRAM_HASH_BASE
    for _ in range(n - 1):
        hashes[:-1] = (words[:-1] + hashes[1:]) * _NGRAM_HASH_BASE
    return hashes


def min_bigram_overlap(min_identity: float) -> float:
    """Return the ratio r such that an n-word passage shares at least `n * r - 1` bigrams with its source."""
    return max(2 * min_identity - 1, 0)


def find_long_segments(
    rows: np.ndarray, starts: np.ndarray, max_gap: int, run_words: int, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each row's runs, sorted by start, into segments at gaps larger than `max_gap`.

    Return the first run index, run count and word count of each segment spanning at least `min_words`.
    """
    first_runs = np.flatnonzero(
        is_group_start(rows) | (np.diff(starts, prepend=0) > max_gap + run_words)
    )
    run_counts = np.diff(first_runs, append=len(starts))
    word_counts = starts[first_runs + run_counts - 1] + run_words - starts[first_runs]
    is_long = word_counts >= min_words
    return first_runs[is_long], run_counts[is_long], word_counts[is_long]


class NgramFilter:
    """Single-hash Bloom filter over the n-grams of text groups. Allows false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray, groups: np.ndarray | int = 0):
        self._bits = min(
            (_SLOTS_PER_NGRAM * len(hashes) + _SPARE_SLOTS).bit_length(), 32
        )
        self._is_held = np.zeros(1 << self._bits, bool)
        self._is_held[self._slots(hashes, groups)] = True

    def has(self, hashes: np.ndarray, groups: np.ndarray | int = 0) -> np.ndarray:
        """Return whether each hash may be present in its group."""
        return self._is_held.take(self._slots(hashes, groups))

    def _slots(self, hashes: np.ndarray, groups: np.ndarray | int) -> np.ndarray:
        return ((hashes + np.uint32(groups) * _GROUP_STEP) >> (32 - self._bits)).astype(
            np.intp
        )


@dataclass
class CandidateFilter:
    """Find candidate sources for a batch of query spans.

    Each query has a row in `words` and a row in `runs`. A run is an n-gram of `run_words` words,
    stored as a (start, hash, is_open) triple. A matching passage must contain an open run.
    """

    words: Ragged
    runs: Ragged
    min_words: int
    min_identity: float
    run_words: int

    def __post_init__(self):
        self._bigrams = ngram_hashes(self.words.values, 2)
        self._starts, self._hashes, self._openness = self.runs.values.reshape(-1, 3).T

    def pairs(
        self, sources: Ragged, source_limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and source row indices of candidate pairs that may share a passage.

        Query `i` is paired only with the first `source_limits[i]` sources.
        """
        rows = np.flatnonzero(source_limits)
        group_size = 1
        groups = np.zeros_like(rows)
        source_ngrams = self._sought(sources)
        while group_size < len(sources):
            group_size *= _BRANCHING_FACTOR
        while len(rows):
            source_rows = np.flatnonzero(
                np.bincount(groups).repeat(group_size)[: len(sources)]
            )
            is_candidate = self._kept(
                rows,
                groups,
                [ngrams.take(source_rows) for ngrams in source_ngrams],
                source_rows // group_size,
            )
            rows = rows[is_candidate]
            groups = groups[is_candidate]
            group_size = group_size // _BRANCHING_FACTOR
            if not group_size:
                break
            subgroup_counts = np.minimum(
                -(-source_limits[rows] // group_size) - groups * _BRANCHING_FACTOR,
                _BRANCHING_FACTOR,
            )
            rows = np.repeat(rows, subgroup_counts)
            groups = concat_ranges(groups * _BRANCHING_FACTOR, subgroup_counts)
        return rows, groups

    def may_match(self, sources: Ragged, source_rows: np.ndarray) -> np.ndarray:
        """Return whether each query may share a passage containing an open run with its paired source."""
        return self._kept(
            np.arange(len(self.words)),
            source_rows,
            self._sought(sources),
            np.arange(len(sources)),
        )

    def _sought(self, sources: Ragged) -> list[Ragged]:
        """Return each source's run and bigram hashes, filtered to those that may occur in any query."""
        source_ngrams = []
        for query_hashes, n in ((self._hashes, self.run_words), (self._bigrams, 2)):
            source_hashes = Ragged(ngram_hashes(sources.values, n), sources.offsets)
            source_ngrams.append(
                source_hashes.where(NgramFilter(query_hashes).has(source_hashes.values))
            )
        return source_ngrams

    def _kept(
        self,
        rows: np.ndarray,
        groups: np.ndarray,
        source_ngrams: list[Ragged],
        source_groups: np.ndarray,
    ) -> np.ndarray:
        """Return whether each query in `rows` may share a passage containing an open run with a source in its group."""
        run_filter, bigram_filter = (
            NgramFilter(ngrams.values, np.repeat(source_groups, ngrams.lengths))
            for ngrams in source_ngrams
        )
        is_candidate = np.zeros(len(rows), bool)
        for start, end in chunk_ranges(self.words.lengths[rows], _CHUNK_WORDS):
            is_candidate[
                start
                + self._matching(
                    rows[start:end], groups[start:end], run_filter, bigram_filter
                )
            ] = True
        return is_candidate

    def _matching(
        self,
        rows: np.ndarray,
        groups: np.ndarray,
        run_filter: NgramFilter,
        bigram_filter: NgramFilter,
    ) -> np.ndarray:
        runs_per_row = self.runs.lengths[rows] // 3
        query_runs = concat_ranges(self.runs.offsets[rows] // 3, runs_per_row)
        shared_runs = Ragged(query_runs, lengths_to_offsets(runs_per_row)).where(
            run_filter.has(self._hashes[query_runs], np.repeat(groups, runs_per_row))
        )
        starts = self._starts[shared_runs.values].astype(np.int64)
        pair_ids = shared_runs.rows

        # Concatenate the long segments of all pairs.
        first_runs, run_counts, word_counts = find_long_segments(
            pair_ids, starts, self.min_words, self.run_words, self.min_words
        )
        pair_ids = pair_ids[first_runs]
        first_positions = starts[first_runs]
        offsets = lengths_to_offsets(word_counts)[:-1]
        run_indices = concat_ranges(first_runs, run_counts)
        starts = starts[run_indices] + np.repeat(offsets - first_positions, run_counts)
        is_open = self._openness[shared_runs.values[run_indices]]
        positions = concat_ranges(
            self.words.offsets[rows[pair_ids]] + first_positions, word_counts
        )
        min_overlap = min_bigram_overlap(self.min_identity)
        cumulative_hits = lengths_to_offsets(
            bigram_filter.has(
                self._bigrams[positions], np.repeat(groups[pair_ids], word_counts)
            )
        )

        # A passage ending with a given run must start at or before `latest_start_run`. Subtracting the
        # segment offset keeps earlier segments out of the running minimum.
        ends = starts + self.run_words
        segment_offsets = np.repeat(offsets, run_counts)
        latest_start_run = np.searchsorted(starts, ends - self.min_words, "right") - 1
        latest_start_run = np.minimum(
            latest_start_run,
            np.maximum.accumulate(np.where(is_open, np.arange(len(starts)), -1)),
        )
        running_min = (
            np.minimum.accumulate(
                cumulative_hits[starts] - min_overlap * starts - segment_offsets
            )
            + segment_offsets
        )
        meets_threshold = (
            cumulative_hits[ends - 1] + 1 - min_overlap * ends
            > running_min[latest_start_run] - 1e-3
        )
        return np.repeat(pair_ids, run_counts)[
            meets_threshold
            & (latest_start_run >= 0)
            & (segment_offsets[latest_start_run] == segment_offsets)
        ]
