"""Collinear chaining and alignment of the seeds that one text shares with one source text."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

# A seed's start offsets in the text and in the source, followed by any extra fields.
Anchor = Sequence[int]

# X-drop threshold: stop extending once a path falls this many edits behind the best score.
_X_DROP = 4
# Tolerance for bounds that are slightly negative because of floating-point rounding.
_ROUNDING_TOLERANCE = 1e-3
_MAX_CACHED_BOUNDS = 16


class MaxFenwickTree:
    """A Fenwick tree supporting point increases and exclusive prefix-maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._nodes = [min_value] * (size + 1)

    def raise_to(self, index: int, value: tuple) -> None:
        nodes, index = self._nodes, index + 1
        while index < len(nodes) and nodes[index] < value:
            nodes[index] = value
            index += index & -index

    def below(self, index: int) -> tuple:
        best = self._nodes[0]
        while index:
            if self._nodes[index] > best:
                best = self._nodes[index]
            index &= index - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], anchor_score: float, gap_cost: float
) -> list[list[Anchor]]:
    """Partition anchors with distinct starts into chains that ascend in both texts, best chain first.

    A chain scores `anchor_score` per anchor, minus `gap_cost` per word advanced in either text. The
    gap cost separates into one term for each of the two adjacent anchors, so the best predecessor
    is a prefix maximum over source positions and chaining takes O(n log n).
    """
    anchors = sorted(anchors)
    if anchors and all(
        a[1] < b[1] and gap_cost * (b[0] - a[0] + b[1] - a[1]) < anchor_score
        for a, b in pairwise(anchors)
    ):
        return [anchors]
    source_starts = sorted(anchor[1] for anchor in anchors)
    tree = MaxFenwickTree(len(anchors), (float("-inf"), None))
    scores, predecessors = [], []
    for index, (start, source_start, *_) in enumerate(anchors):
        rank = bisect_left(source_starts, source_start)
        position_cost = gap_cost * (start + source_start)
        prefix_max, predecessor = tree.below(rank)
        scores.append(anchor_score + max(prefix_max - position_cost, 0))
        predecessors.append(predecessor if prefix_max > position_cost else None)
        tree.raise_to(rank, (scores[-1] + position_cost, index))

    chains, used = [], {None}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in used:
            used.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


@dataclass(frozen=True)
class Alignment:
    """An alignment of the word span [`start`, `end`) to a source span, with match and edit counts."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int

    @property
    def identity(self) -> float:
        return self.matches / (self.matches + self.edits)

    def bridged_to(self, later: Alignment, penalty: float) -> Alignment | None:
        """Merge with `later`, counting the gap as edits. Return None on overlap or if either scores below the gap cost."""
        gaps = later.start - self.end, later.source_start - self.source_end
        if min(gaps) < 0 or any(
            part.matches < penalty * (part.edits + max(gaps)) for part in (self, later)
        ):
            return None
        matches = self.matches + later.matches
        edits = self.edits + max(gaps) + later.edits
        return Alignment(
            self.start, later.end, self.source_start, later.source_end, matches, edits
        )


def align_chain(
    text: list[int], source: list[int], chain: Sequence[Anchor], penalty: float
) -> tuple[list[Alignment], list[range]]:
    """Compute local alignments through all anchors, scoring 1 per matching word and `-penalty` per edit.

    Also returns the spans of `text` that were found verbatim in `source`.
    """
    alignments = []
    verbatim_spans = []
    covered_by_diagonal = defaultdict(set)
    for start, source_start, *_ in chain:
        if start in covered_by_diagonal[source_start - start]:
            continue
        while start and source_start and text[start - 1] == source[source_start - 1]:
            start, source_start = start - 1, source_start - 1
        backward = _extend_alignment(
            text, source, start - 1, source_start - 1, -1, penalty
        )
        forward = _extend_alignment(text, source, start, source_start, 1, penalty)
        for diagonal, run in forward.runs():
            covered_by_diagonal[diagonal].update(run)
            verbatim_spans.append(run)

        alignment = Alignment(
            *(backward.at + 1, forward.at, backward.source_at + 1, forward.source_at),
            *(backward.matches + forward.matches, backward.edits + forward.edits),
        )
        while alignments and (merged := alignments[-1].bridged_to(alignment, penalty)):
            alignments.pop()
            alignment = merged
        alignments.append(alignment)
    return alignments, verbatim_spans


@dataclass(slots=True)
class _AlignmentPath:
    """A partial alignment, with the next positions to compare and the parent path before its last edit."""

    at: int
    source_at: int
    matches: int = 0
    edits: int = 0
    parent: _AlignmentPath | None = None

    def runs(self) -> list[tuple[int, range]]:
        """Return the diagonal and word range of each run of matches. Only valid for forward paths."""
        path, runs = self, []
        while path:
            length = path.matches - (path.parent.matches if path.parent else 0)
            runs.append((path.source_at - path.at, range(path.at - length, path.at)))
            path = path.parent
        return runs


def _extend_alignment(
    text: list[int],
    source: list[int],
    pos: int,
    source_pos: int,
    step: int,
    penalty: float,
) -> _AlignmentPath:
    """Return the best path in one direction. Each wavefront keeps the furthest path per diagonal (Ukkonen, 1985)."""
    stop, source_stop = (len(text), len(source)) if step > 0 else (-1, -1)
    best = _AlignmentPath(pos, source_pos)
    best_score = 0.0
    wavefront = [best]
    while wavefront:
        next_wavefront: dict[int, _AlignmentPath] = {}
        for path in wavefront:
            i, j = path.at, path.source_at
            if i == stop or j == source_stop or text[i] != source[j]:
                continue
            while i != stop and j != source_stop and text[i] == source[j]:
                i += step
                j += step
            path.matches += abs(i - path.at)
            path.at, path.source_at = i, j
            if (score := path.matches - penalty * path.edits) > best_score:
                best, best_score = path, score
        if not path.edits and set(_get_reachable_words(text, path.at, step)).isdisjoint(
            _get_reachable_words(source, path.source_at, step)
        ):
            break
        for path in wavefront:
            within_x_drop = path.matches - penalty * (path.edits - _X_DROP) > best_score
            if within_x_drop and path.at != stop and path.source_at != source_stop:
                for delta, source_delta in ((step, step), (step, 0), (0, step)):
                    i = path.at + delta
                    j = path.source_at + source_delta
                    if (existing := next_wavefront.get(j - i)) is None or (
                        i - existing.at
                    ) * step > 0:
                        next_wavefront[j - i] = _AlignmentPath(
                            i, j, path.matches, path.edits + 1, path
                        )
        wavefront = next_wavefront.values()
    return best


def _get_reachable_words(words: list[int], pos: int, step: int) -> list[int]:
    """Return the words that the best path can reach before the X-drop cutoff."""
    return (
        words[pos : pos + _X_DROP + 1]
        if step > 0
        else words[max(pos - _X_DROP, 0) : pos + 1]
    )


class _ScoreUpperBounds:
    """Upper bounds on an alignment's remaining score in one text, assuming every word present in the other matches.

    The score is `matches - min_identity * (matches + edits)`, and a valid alignment scores at least zero.
    """

    def __init__(
        self,
        words: list[int],
        other: list[int],
        run_ends: list[int],
        min_identity: float,
    ):
        scores = np.concatenate(
            [
                [0],
                np.cumsum(
                    np.fromiter(map(set(other).__contains__, words), bool)
                    - min_identity
                ),
            ]
        )
        peaks = np.full(len(scores), -np.inf)
        peaks[run_ends] = scores[run_ends] + _ROUNDING_TOLERANCE
        self._scores = scores.tolist()
        self._peaks = np.maximum.accumulate(peaks[::-1])[::-1].tolist()

    def gain(self, pos: int, min_end: int) -> float:
        """Return the maximum score gain from `pos` to the end of a shared run at or after `min_end`."""
        end = pos if pos > min_end else min_end
        return (
            self._peaks[end] - self._scores[pos] if end < len(self._peaks) else -np.inf
        )


def find_longest_alignments(
    text: list[int],
    source: list[int],
    target_starts: list[int],
    min_words: int,
    min_identity: float,
    run_words: int,
) -> Iterator[Alignment]:
    """Yield alignments covering the runs at `target_starts`, which must be in ascending order.

    Each starts and ends with `run_words` matching words, spans at least `min_words`, and extends as far as `min_identity` allows.
    """
    runs, source_runs = (
        list(zip(*(words[offset:] for offset in range(run_words))))
        for words in (text, source)
    )
    shared_runs = set(runs).intersection(source_runs)
    runs, source_runs = (
        {pos: run for pos, run in enumerate(all_runs) if run in shared_runs}
        for all_runs in (runs, source_runs)
    )
    source_bounds = _ScoreUpperBounds(
        source, text, [pos + run_words for pos in source_runs], min_identity
    )
    repeat_ranges = _find_repeated_run_ranges(source_runs, min_words, run_words)

    @lru_cache(_MAX_CACHED_BOUNDS)
    def get_text_bounds(source_range: range) -> _ScoreUpperBounds:
        runs_in_range = set(map(source_runs.get, source_range))
        run_ends = [
            pos + run_words for pos, run in runs.items() if run in runs_in_range
        ]
        return _ScoreUpperBounds(
            text, source[source_range.start : source_range.stop], run_ends, min_identity
        )

    visited_starts: set[tuple[int, int]] = set()
    for start, source_start in _find_match_starts(text, source, runs, source_runs):
        if not target_starts or start > min(target_starts[-1], len(text) - min_words):
            return
        if (start, source_start) in visited_starts:
            continue
        target_index = bisect_left(target_starts, start)
        min_end = max(start + min_words, target_starts[target_index] + run_words)
        limits = min_end, min_words, min_identity, run_words
        bounds = (
            get_text_bounds(repeat_ranges.get(source_start, range(len(source)))),
            source_bounds,
        )
        alignment = _find_longest_alignment_from(
            text, source, start, source_start, *limits, bounds, visited_starts
        )
        if alignment.end >= min_end:
            target_starts = (
                target_starts[:target_index]
                + target_starts[
                    bisect_left(target_starts, alignment.end - run_words + 1) :
                ]
            )
            yield alignment


def _find_repeated_run_ranges(
    runs: dict[int, tuple], max_gap: int, run_words: int
) -> dict[int, range]:
    """Map each consecutively repeated run to the word range from the start of the repetition to the next large gap.

    A word repeated many times starts an alignment at every position, and all of them stay within this range.
    """
    ends, end, next_pos = {}, None, None
    for pos in reversed(runs):
        if next_pos is None or next_pos - pos > run_words + max_gap + 1:
            end = pos + run_words
        ends[pos], next_pos = end, pos
    repeat_ranges = {}
    for pos, run in runs.items():
        if runs.get(pos - 1) == run:
            repeat_ranges[pos] = repeat_ranges.setdefault(
                pos - 1, range(pos - 1, ends[pos])
            )
    return repeat_ranges


def _find_match_starts(
    text: list[int],
    source: list[int],
    runs: dict[int, tuple],
    source_runs: dict[int, tuple],
) -> Iterator[tuple[int, int]]:
    """Yield the position pairs of left-maximal matches: the runs are equal but the preceding words differ."""
    positions_by_run: dict[tuple, dict[int | None, list[int]]] = {}
    for pos, run in source_runs.items():
        positions_by_run.setdefault(run, {}).setdefault(
            source[pos - 1] if pos else None, []
        ).append(pos)
    for pos, run in runs.items():
        for prev_word, source_starts in positions_by_run[run].items():
            if not pos or prev_word != text[pos - 1]:
                yield from ((pos, source_start) for source_start in source_starts)


def _find_longest_alignment_from(
    text: list[int],
    source: list[int],
    start: int,
    source_start: int,
    min_end: int,
    max_gap: int,
    min_identity: float,
    run_words: int,
    bounds: tuple[_ScoreUpperBounds, _ScoreUpperBounds],
    visited_starts: set[tuple[int, int]],
) -> Alignment:
    """Return the longest run-to-run alignment, adding runs reached at `min_identity` to `visited_starts`.

    The search stops as soon as no path can both reach `min_end` and extend past the best alignment so far.
    """
    (text_bounds, source_bounds), size, source_size = bounds, len(text), len(source)
    best = Alignment(start, start, source_start, source_start, 0, 0)
    # Diagonal -> (next position, match count, end of the last run in the text, and in the source).
    wavefront = {source_start - start: (start, 0, start, source_start)}
    edits = 0
    while True:
        target_end = max(min_end, best.end + 1)
        source_target_end = source_start + int((target_end - start) * min_identity)
        for diagonal, (pos, matches, _, _) in wavefront.items():
            required_gain = min_identity * (matches + edits) - matches
            if (
                text_bounds.gain(pos, target_end) >= required_gain
                and source_bounds.gain(pos + diagonal, source_target_end)
                >= required_gain
            ):
                break
        else:
            return best
        next_wavefront: dict[int, tuple] = {}
        for diagonal, (pos, prev_matches, run_end, source_run_end) in wavefront.items():
            i, j = pos, pos + diagonal
            while i < size and j < source_size and text[i] == source[j]:
                i += 1
                j += 1
            matches = prev_matches + i - pos
            ends_equal = matches >= run_words and text[i - 1] == source[j - 1]
            if ends_equal and text[i - run_words : i] == source[j - run_words : j]:
                run_end, source_run_end = i, j
                if edits and prev_matches / (prev_matches + edits) >= min_identity:
                    visited_starts.add((pos, pos + diagonal))
                if i > best.end and matches / (matches + edits) >= min_identity:
                    best = Alignment(start, i, source_start, j, matches, edits)
            max_matches = matches + (
                size - i if size - i < source_size - j else source_size - j
            )
            if (
                max_matches == matches
                or max_matches / (max_matches + edits + 1) < min_identity
            ):
                continue
            if i - run_end <= max_gap and j - source_run_end <= max_gap:
                advanced_state = (i + 1, matches, run_end, source_run_end)
                current_state = (i, matches, run_end, source_run_end)
                if advanced_state > next_wavefront.get(diagonal, ()):
                    next_wavefront[diagonal] = advanced_state
                if advanced_state > next_wavefront.get(diagonal - 1, ()):
                    next_wavefront[diagonal - 1] = advanced_state
                if current_state > next_wavefront.get(diagonal + 1, ()):
                    next_wavefront[diagonal + 1] = current_state
        wavefront, edits = next_wavefront, edits + 1
