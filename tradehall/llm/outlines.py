"""Prune candidate span pairs using only their document groups, before shuffling any of their words.

A source can contain an n-gram only if it belongs to that n-gram's document group (see `stretches`).
Each span therefore sends only its *outline*, the positions of each group's n-grams, and each source
only a 16-bit *tag* per group. A pair can share a passage only if the tags cover a long enough region
of the outline.

Tag collisions cause false positives but no false negatives. The same holds for an empty outline or
tag list, which acts as a wildcard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tradehall.llm.ragged import Ragged, lengths_to_offsets, chunk_ranges, concat_ranges
from tradehall.llm.repeats import isin_sorted, is_group_start

# Sentinel tags outside the 16-bit range: one for every source, and one for sources with an empty tag list.
_ANY, _UNLISTED = 1 << 16, 1 << 17
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1
_CHUNK_SIZE = 1 << 17


def compute_tags(group_ids: Ragged) -> pa.BinaryArray:
    """Truncate each row's group IDs to 16-bit tags and pack them as binary."""
    return Ragged(group_ids.values.astype(np.uint16), group_ids.offsets).to_binary()


@dataclass(frozen=True)
class OutlineMatcher:
    """Builds outlines and matches them against tags. Consecutive n-grams of one group form an outline *segment*."""

    min_words: int
    run_words: int

    def draw(
        self, starts: Ragged, group_ids: np.ndarray, is_open: np.ndarray
    ) -> pa.BinaryArray:
        """Encode each row of n-grams as segment triples: (preceding gap, 2 * length + open flag, tag)."""
        rows = starts.rows
        gaps = np.diff(starts.values, prepend=0).clip(0, self._wide)
        first_idx = np.flatnonzero(
            is_group_start(rows, group_ids) | (gaps == self._wide)
        )
        lengths = np.minimum(
            np.add.reduceat(gaps, first_idx) - gaps[first_idx], self._wide
        )
        columns = (
            gaps[first_idx],
            2 * lengths + np.logical_or.reduceat(is_open, first_idx),
            group_ids[first_idx].astype(np.uint16),
        )
        segments = np.column_stack(columns).astype(self._type).ravel()
        return Ragged(
            segments, 3 * np.searchsorted(first_idx, starts.offsets)
        ).to_binary()

    def pairs(
        self,
        outlines: pa.Array,
        group_ids: np.ndarray,
        tags: pa.Array,
        source_starts: np.ndarray,
        source_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of matching outlines and tag lists.

        Each outline is compared with one group's sources, in the range [`source_starts`, `source_ends`).
        """
        outlines = _unpack_ragged(outlines, self._type)
        tags = _unpack_ragged(tags, np.dtype(np.uint16))
        gaps, packed_lengths, segment_tags = (
            outlines.values.astype(np.int64).reshape(-1, 3).T
        )
        segment_tags, lasts, is_open = (
            Ragged(segment_tags, outlines.offsets // 3),
            np.cumsum(gaps + packed_lengths // 2),
            packed_lengths % 2 > 0,
        )
        starts = lasts - packed_lengths // 2
        is_wildcard = tags.lengths == 0
        counts = segment_tags.lengths
        postings = (
            (tags.values, tags.rows),
            (_ANY, np.arange(len(tags))),
            (_UNLISTED, np.flatnonzero(is_wildcard)),
        )
        tag_index = np.sort(np.concatenate([_keys(*posting) for posting in postings]))

        def filter_candidates(pairs: np.ndarray) -> np.ndarray:
            rows = pairs >> _ROW_BITS
            sources = pairs & _ROW_MASK
            segments = concat_ranges(segment_tags.offsets[rows], counts[rows])
            pair_idx = np.arange(len(pairs)).repeat(counts[rows])
            in_source = is_wildcard[sources][pair_idx] | isin_sorted(
                _keys(segment_tags.values[segments], sources[pair_idx]), tag_index
            )
            segments = segments[in_source]
            pair_idx = pair_idx[in_source]
            is_region_start = is_group_start(pair_idx) | (
                starts[segments] - np.roll(lasts[segments], 1) >= self._wide
            )
            first_idx = np.flatnonzero(is_region_start)
            last_idx = np.flatnonzero(np.roll(is_region_start, -1))
            is_long = (
                lasts[segments[last_idx]] + self.run_words - starts[segments[first_idx]]
                >= self.min_words
            )
            is_match = counts[rows] == 0
            is_match[
                pair_idx[
                    first_idx[
                        is_long & np.logical_or.reduceat(is_open[segments], first_idx)
                    ]
                ]
            ] = True
            return pairs[is_match]

        matches = [np.zeros(0, np.int64)]
        for pairs in _find_matching_sources(
            self._sought(segment_tags, starts, lasts, group_ids),
            tag_index,
            source_starts,
            source_ends,
        ):
            matches += (
                filter_candidates(pairs[start:end])
                for start, end in chunk_ranges(counts[pairs >> _ROW_BITS], _CHUNK_SIZE)
            )
        matches = np.concatenate(matches)
        return matches >> _ROW_BITS, matches & _ROW_MASK

    def _sought(
        self, tags: Ragged, starts: np.ndarray, lasts: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Return the (outline, tag) probe keys, at least one of which a candidate source must match.

        The words next to the queried group are too few to form a passage, so their tags are skipped.
        Sources that share a common line become candidates only if they also match further away.
        """
        rows, all_rows = tags.rows, np.arange(len(tags))
        is_queried = tags.values == group_ids.astype(np.uint16)[rows]
        midpoints = np.zeros(len(tags), np.int64)
        np.maximum.at(midpoints, rows[is_queried], (starts + lasts)[is_queried] // 2)
        is_far = (
            2 * np.maximum(midpoints[rows] - starts, lasts - midpoints[rows])
            + self.run_words
            >= self.min_words
        )
        wildcard_keys = _keys(all_rows, np.where(tags.lengths, _UNLISTED, _ANY))
        return _distinct_keys(
            np.concatenate([_keys(rows[is_far], tags.values[is_far]), wildcard_keys])
        )

    @property
    def _wide(self) -> int:
        """The cap on encoded distances: a gap this long always splits a region, and a segment this long fills one."""
        return self.min_words + self.run_words + 1

    @property
    def _type(self) -> np.dtype:
        return np.promote_types(np.uint16, np.min_scalar_type(2 * self._wide + 1))


def _find_matching_sources(
    probe_keys: np.ndarray,
    tag_index: np.ndarray,
    source_starts: np.ndarray,
    source_ends: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield chunks of (outline, source) keys for the sources in each outline's range that have a probed tag."""
    rows = probe_keys >> _ROW_BITS
    tags = probe_keys & _ROW_MASK
    lows, highs = (
        tag_index.searchsorted(_keys(tags, bound[rows]))
        for bound in (source_starts, source_ends)
    )
    counts = highs - lows
    offsets = rows.searchsorted(np.arange(len(source_starts) + 1))
    for start, end in chunk_ranges(
        np.diff(lengths_to_offsets(counts)[offsets]), _CHUNK_SIZE
    ):
        chunk = slice(offsets[start], offsets[end])
        yield _distinct_keys(
            _keys(
                rows[chunk].repeat(counts[chunk]),
                tag_index[concat_ranges(lows[chunk], counts[chunk])] & _ROW_MASK,
            )
        )


def _keys(high: np.ndarray | int, low: np.ndarray) -> np.ndarray:
    return np.asarray(high, np.int64) << _ROW_BITS | low


def _distinct_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[is_group_start(keys)]


def _unpack_ragged(packed: pa.Array, dtype: np.dtype) -> Ragged:
    data = Ragged.of_texts(packed)
    return Ragged(data.values.view(dtype), data.offsets // dtype.itemsize)
