"""Search all earlier documents for passages that matching against first occurrences does not cover.

An *n-gram* (`run` in column names) is any `run_words` consecutive words, and its *doc set* (`circle`) is
the set of documents that contain it. A *span* or segment (`stretches`) is a part of a text in which
consecutive shared n-grams are at most `min_words` apart. A passage from one n-gram to another, with no
wider gap, lies within a single span of each text.

An n-gram is *open* if an earlier document contains it and no passage covers it yet. A span with open
n-grams is a *query span*, and is compared with every earlier span in the doc sets that it queries. Only
the rarest n-gram of each possible passage needs to be queried, so a common line that is too short to be
a passage generates no pairs.

Common lines that are close together do generate pairs, whatever is between them. The members of a doc
set are therefore first matched without their words (see `outlines`). A source that still matches many
spans is screened against them in blocks (see `screening`), and only the pairs that may share a passage
are materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradehall.llm.chaining import find_longest_alignments
from tradehall.llm.corpus import split_batches
from tradehall.llm.outlines import OutlineMatcher, compute_tags
from tradehall.llm.ragged import Ragged, lengths_to_offsets, chunk_ranges, concat_ranges
from tradehall.llm.repeats import (
    Occurrences,
    isin_sorted,
    is_group_start,
    map_repeats,
    delta_encode,
    unpacked_steps,
)
from tradehall.llm.screening import (
    CandidateFilter,
    ngram_hashes,
    find_long_segments,
    unpack_words,
)
from tradehall.llm.words import distinct, mix64, shingles, word_hashes
from tradehall.operators.joins import (
    aggregate,
    with_columns,
    join_all,
    lookup,
    shuffle_partitions,
    repartition_for_fanout,
    union,
)
from tradehall.sources.scratch import scratch_result, scratch_table

Batches = Iterator[pa.RecordBatch]

# Outlines and tags are replicated to every doc set of their span, so they are only inlined up to this size.
_SENT_BYTES = 1 << 10
# Word-level screening of a block costs about as much as shuffling this many words.
_SCREENING_WORDS = 1 << 12
# A doc set is screened in blocks of about this many words. Each span counts as its length plus
# `_SPAN_OVERHEAD` words, which also bounds the number of pairs between two blocks.
_BLOCK_WORDS = 1 << 20
_SPAN_OVERHEAD = 512
# Most blocks are tiny, so they are shuffled in groups and matched in chunks with a bounded number of pairs.
_GROUPS_PER_BUCKET = 3
_PAIRS_PER_CHUNK = 1 << 20
# Shared n-grams are shuffled back to their documents in packed rows, one per document shard (`shelf`).
_SHARDS_PER_BUCKET = 2
# Maximum positions per row for an n-gram scattered across buckets, whose doc set is computed later.
_SCATTERED_POSITIONS = 1 << 12
# Words are joined to their pairs in slices of this size per bucket, so shuffle files grow only with the corpus.
_SLICE_BYTES = 12 << 20
_ROW_BYTES = 64
# A streak is a sequence of n-grams that have the same doc set and start at consecutive words.
_STREAK_DTYPE = np.dtype(
    [
        ("start", np.int32),
        ("runs", np.int32),
        ("holders", np.int64),
        ("circle", np.int64),
    ]
)
# State of the n-gram starting at a word of a query span, if an earlier document contains that n-gram.
_COVERED, _OPEN = 1, 2
_SPAN_KEYS = ["doc_id", "offset"]
_SOURCE_ALIASES = {"source_id": "doc_id", "source_offset": "offset"}
_PAIR_KEYS = [*_SPAN_KEYS, *_SOURCE_ALIASES]
_MATCH_SCHEMA = (
    "doc_id bigint, start_word bigint, end_word bigint, "
    "source_doc_id bigint, source_start_word bigint, source_end_word bigint, identity double"
)
_SPAN_SCHEMA = "offset bigint, size bigint, runs binary, circles array<bigint>"
_WORD_RANGES_DDL = "array<struct<start_word bigint, end_word bigint>>"
_QUERY_SPAN_SCHEMA = "doc_id bigint, offset bigint, size bigint, words binary, runs binary, outline binary, circles array<bigint>"
_DOC_SET_AGGREGATES = {
    "holders": "count(*)",
    "circle": "bit_xor(mark)",
    "first_id": "min(doc_id)",
}
_COLLECT_PASSAGES_EXPR = "collect_list(struct(start_word, end_word, source_doc_id, source_start_word, source_end_word, identity))"


@dataclass(frozen=True)
class SpanSearch:
    """Executor-side steps that extract spans, select the doc sets to query and compare span pairs."""

    min_words: int
    min_identity: float
    run_words: int

    def runs(self, batch: pa.RecordBatch) -> Occurrences:
        """Return every n-gram occurrence in the texts that are long enough to be a source."""
        words = word_hashes(batch["text"])
        ngrams = shingles(words, self.run_words)
        rows = ngrams.rows
        starts = np.arange(len(rows)) - ngrams.offsets[rows]
        occurrences = Occurrences(
            ngrams.values.view(np.int64), batch["doc_id"].to_numpy()[rows], starts
        )
        return occurrences.take((words.lengths >= self._min_source_words)[rows])

    def gather(self, shard: pa.Table) -> pa.Table:
        """Build each text's spans, with all their doc sets and the n-grams seen in earlier texts as `_STREAK_DTYPE`."""
        scattered = (
            Ragged.of_lists(shard["runs"].combine_chunks()).values.reshape(-1, 4).T
        )
        packed_sets = Ragged.of_texts(shard["circles"].drop_null().combine_chunks())
        decoded = map(
            unpacked_steps,
            shard["pack"].drop_null().to_pylist(),
            (packed_sets.lengths // 8 * 3).tolist(),
        )
        doc_ids, starts, doc_freqs = np.concatenate(
            [scattered[:3], *(values.reshape(3, -1) for values in decoded)], axis=1
        )
        group_starts = np.flatnonzero(is_group_start(doc_ids))
        ranks = np.unique(doc_ids[group_starts], return_inverse=True)[1]
        order = np.argsort(
            np.repeat(ranks << 32, np.diff(group_starts, append=len(starts))) | starts
        )
        starts, doc_ids = starts[order], doc_ids[order]
        doc_sets = np.concatenate([scattered[3], packed_sets.values.view(np.int64)])[
            order
        ]
        span_starts, sizes, word_counts = find_long_segments(
            doc_ids, starts, self.min_words, self.run_words, self._min_source_words
        )

        group_starts = np.flatnonzero(
            is_group_start(doc_ids, doc_sets, starts - np.arange(len(starts)))
        )
        lows, highs = group_starts.searchsorted([span_starts, span_starts + sizes])
        selected = concat_ranges(lows, highs - lows)
        bounds = lengths_to_offsets(highs - lows)
        streaks = np.empty(len(selected), _STREAK_DTYPE)
        counts = np.diff(group_starts, append=len(starts))
        group_starts = group_starts[selected]
        streaks["start"], streaks["runs"] = (
            starts[group_starts] - starts[span_starts].repeat(highs - lows),
            counts[selected],
        )
        streaks["holders"], streaks["circle"] = (
            doc_freqs[order[group_starts]],
            doc_sets[group_starts],
        )
        seen_streaks = Ragged(streaks, bounds).where(streaks["holders"] > 0)
        columns = (
            starts[span_starts],
            word_counts,
            seen_streaks.to_binary(),
            distinct(Ragged(doc_sets[group_starts], bounds)).to_lists(),
        )
        spans = pa.StructArray.from_arrays(
            columns, ["offset", "size", "runs", "circles"]
        )
        group_starts = np.flatnonzero(is_group_start(doc_ids[span_starts]))
        spans = pa.ListArray.from_arrays(
            pa.array(np.append(group_starts, len(span_starts)), pa.int32()), spans
        )
        return pa.table(
            {"doc_id": doc_ids[span_starts[group_starts]], "stretches": spans}
        )

    def cut(self, batches: Batches) -> Batches:
        """Emit one row per span with its words, its tags and a mask (`bare`) of the words outside known passages."""
        for batch in split_batches(batches):
            words, spans = word_hashes(batch["text"]), batch["stretches"].flatten()
            rows = np.repeat(
                np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
            )
            offsets, sizes = (
                spans.field(name).to_numpy() for name in ("offset", "size")
            )
            positions = concat_ranges(words.offsets[rows] + offsets, sizes)
            bounds = lengths_to_offsets(sizes)
            is_uncovered = _uncovered_word_mask(
                batch["passages"], np.zeros(len(batch), np.int64), words
            )
            new_columns = {
                "words": Ragged(
                    words.values[positions].astype(np.uint32), bounds
                ).to_binary(),
                "bare": Ragged(
                    is_uncovered[positions].view(np.uint8), bounds
                ).to_binary(),
                "tags": compute_tags(Ragged.of_lists(spans.field("circles"))),
            }
            columns = [
                batch["doc_id"].take(rows),
                *spans.flatten(),
                *new_columns.values(),
            ]
            yield pa.record_batch(
                columns, ["doc_id", *(field.name for field in spans.type), *new_columns]
            )

    def ask(self, batches: Batches) -> Batches:
        """Emit the spans with doc sets to query, each with its outline and one n-gram state byte per word (`runs`)."""
        for batch in split_batches(batches, "words"):
            uncovered = Ragged.of_texts(batch["bare"])
            packed = Ragged.of_texts(batch["runs"])
            streaks = packed.values.view(_STREAK_DTYPE)
            rows = np.repeat(
                np.arange(len(batch)), packed.lengths // _STREAK_DTYPE.itemsize
            ).repeat(streaks["runs"])
            starts = concat_ranges(streaks["start"], streaks["runs"])
            doc_freqs, doc_sets = (
                streaks[name].repeat(streaks["runs"]) for name in ("holders", "circle")
            )
            uncovered_cumsum = lengths_to_offsets(
                uncovered.values
                & _uncovered_word_mask(
                    batch["passages"], batch["offset"].to_numpy(), uncovered
                )
            )
            positions = uncovered.offsets[rows] + starts
            is_open = (
                uncovered_cumsum[positions + self.run_words]
                > uncovered_cumsum[positions]
            )
            states = np.zeros(len(uncovered.values), np.uint8)
            states[positions] = np.where(is_open, _OPEN, _COVERED)

            queried = self._asked(rows, starts, doc_freqs, is_open)
            bounds = np.arange(len(batch) + 1)
            queried = distinct(
                Ragged(doc_sets[queried], rows[queried].searchsorted(bounds))
            )
            columns = {name: batch[name] for name in (*_SPAN_KEYS, "size", "words")} | {
                "runs": Ragged(states, uncovered.offsets).to_binary(),
                "outline": self._outliner.draw(
                    Ragged(starts, rows.searchsorted(bounds)), doc_sets, is_open
                ),
                "circles": queried.to_lists(),
            }
            yield pa.record_batch(columns).filter(queried.lengths > 0)

    def match(self, group: pa.Table) -> pa.Table:
        """Return the pairs in each `block` whose outline and tags match, flagging omitted tags as `left_out`.

        A source is *hot* if screening it against all its matches within the block shuffles fewer words.
        Hot sources and their matches are returned as unpaired rows with their `block` and `size`.
        """
        queries = group.filter(group["outline"].is_valid()).sort_by("block")
        sources = group.filter(group["tags"].is_valid()).sort_by(
            [("block", "ascending"), ("doc_id", "ascending")]
        )
        block_ranks, doc_ranks = (
            np.unique(
                np.concatenate([queries[name], sources[name]]), return_inverse=True
            )[1]
            for name in ("block", "doc_id")
        )
        query_keys, source_keys = np.split(
            block_ranks << 32 | doc_ranks, [len(queries)]
        )
        bounds = np.arange(block_ranks.max() + 2) << 32
        query_bounds = query_keys.searchsorted(bounds)
        source_bounds = source_keys.searchsorted(bounds)
        source_ranges = np.stack(
            [source_bounds[query_keys >> 32], source_keys.searchsorted(query_keys)]
        )

        tables = []
        for start, end in chunk_ranges(
            np.diff(query_bounds) * np.diff(source_bounds), _PAIRS_PER_CHUNK
        ):
            query_slice = slice(query_bounds[start], query_bounds[end])
            source_start = source_bounds[start]
            tables += self._matched(
                queries[query_slice],
                sources[source_start : source_bounds[end]],
                *source_ranges[:, query_slice] - source_start,
            )
        return pa.concat_tables(tables, promote_options="default")

    def fit(self, batches: Batches) -> Batches:
        """Keep the pairs whose `outline` and `tags` match."""
        for pairs in split_batches(
            split_batches(batches, "outline"), "tags", _SLICE_BYTES
        ):
            is_new_source = is_group_start(
                *(pairs[name].to_numpy() for name in _SOURCE_ALIASES)
            )
            tags = pairs["tags"].filter(is_new_source)
            ends = np.cumsum(is_new_source)
            rows, _ = self._outliner.pairs(
                pairs["outline"], np.zeros_like(ends), tags, ends - 1, ends
            )
            yield pairs.select(_PAIR_KEYS).take(rows)

    def screen(self, block: pa.Table) -> pa.Table:
        """Return the pairs of a query span and an earlier source (null `runs`) that may share a passage."""
        is_source = block["runs"].is_null()
        queries = block.filter(block["runs"].is_valid())
        sources = block.filter(is_source).sort_by("doc_id")
        source_ends = np.searchsorted(
            sources["doc_id"].to_numpy(), queries["doc_id"].to_numpy()
        )
        candidate_filter = self._screen(
            queries["words"].combine_chunks(), queries["runs"].combine_chunks()
        )
        return _build_pair_table(
            queries,
            sources,
            *candidate_filter.pairs(
                unpack_words(sources["words"].combine_chunks()), source_ends
            ),
        )

    def compare(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield the passages that each span shares with its source and that contain an open n-gram."""
        source_key = None
        for pair, ngrams in self._promising(batch):
            if source_key != (source_key := (pair["source_id"], pair["source_offset"])):
                source = np.frombuffer(pair["source_words"], np.uint32)
                source_ngrams = np.sort(self._run_hashes(source))
                vocabulary = np.sort(source)
            words = np.frombuffer(pair["words"], np.uint32)
            for segment in self._parts(
                ngrams[isin_sorted(ngrams[:, 1], source_ngrams)], self.min_words
            ):
                segment_start = int(segment[0, 0])
                query_words = words[segment_start : segment[-1, 0] + self.run_words]
                starts = segment[:, 0] - segment_start
                is_open = segment[:, 2] > 0
                open_starts = starts[is_open].tolist()
                if not open_starts or not self._may_match(
                    isin_sorted(query_words, vocabulary), starts, is_open
                ):
                    continue
                offset, (source_id, source_offset) = (
                    pair["offset"] + segment_start,
                    source_key,
                )
                thresholds = self.min_words, self.min_identity, self.run_words
                for alignment in find_longest_alignments(
                    query_words.tolist(), source.tolist(), open_starts, *thresholds
                ):
                    yield (
                        *(
                            pair["doc_id"],
                            offset + alignment.start,
                            offset + alignment.end,
                        ),
                        *(
                            source_id,
                            source_offset + alignment.source_start,
                            source_offset + alignment.source_end,
                        ),
                        alignment.identity,
                    )

    def _asked(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        doc_freqs: np.ndarray,
        is_open: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of rare n-grams such that every long segment with an open n-gram contains one."""
        is_queried = np.zeros(len(rows), bool)
        pending = np.arange(len(rows))
        while len(pending):
            segment_starts, sizes, _ = find_long_segments(
                rows[pending],
                starts[pending],
                self.min_words,
                self.run_words,
                self.min_words,
            )
            pending = pending[concat_ranges(segment_starts, sizes)]
            segment_starts = lengths_to_offsets(sizes)[:-1]
            is_rare = doc_freqs[pending] < 2 * np.minimum.reduceat(
                doc_freqs[pending], segment_starts
            ).repeat(sizes)
            is_unresolved = np.logical_or.reduceat(
                is_open[pending] & ~is_rare, segment_starts
            ).repeat(sizes)
            is_queried[pending[np.where(is_unresolved, is_rare, is_open[pending])]] = (
                True
            )
            pending = pending[is_unresolved & ~is_rare]
        return np.flatnonzero(is_queried)

    def _matched(
        self,
        queries: pa.Table,
        sources: pa.Table,
        source_starts: np.ndarray,
        source_ends: np.ndarray,
    ) -> list[pa.Table]:
        outlines = queries["outline"].combine_chunks()
        tags = sources["tags"].combine_chunks()
        query_rows, source_rows = self._outliner.pairs(
            outlines, queries["circle"].to_numpy(), tags, source_starts, source_ends
        )
        is_hot = _should_group_by_block(queries, sources, query_rows, source_rows)
        is_direct = ~is_hot[source_rows]
        needs_screening = (
            np.bincount(query_rows[~is_direct], minlength=len(queries)) > 0
        )
        tags_omitted = pa.array(
            Ragged.of_texts(tags).lengths[source_rows[is_direct]] == 0
        )
        return [
            _build_pair_table(
                queries, sources, query_rows[is_direct], source_rows[is_direct]
            ).append_column("left_out", tags_omitted),
            queries.select(["block", "size", *_SPAN_KEYS]).filter(needs_screening),
            sources.select(["block", "size", *_SPAN_KEYS])
            .filter(is_hot)
            .rename_columns(["block", "size", *_SOURCE_ALIASES]),
        ]

    def _promising(self, pairs: pa.RecordBatch) -> Iterator[tuple[dict, np.ndarray]]:
        """Return the pairs that may share a passage, each with its n-grams as (start, hash, is_open) rows."""
        is_new_source = is_group_start(
            *(pairs[name].to_numpy() for name in _SOURCE_ALIASES)
        )
        sources = unpack_words(pairs["source_words"].filter(is_new_source))
        candidate_filter = self._screen(pairs["words"], pairs["runs"])
        candidate_rows = np.flatnonzero(
            candidate_filter.may_match(sources, np.cumsum(is_new_source) - 1)
        )
        return zip(
            pairs.take(candidate_rows).to_pylist(),
            (
                candidate_filter.runs[row].view(np.int32).reshape(-1, 3)
                for row in candidate_rows
            ),
        )

    def _screen(self, words: pa.Array, runs: pa.Array) -> CandidateFilter:
        words = unpack_words(words)
        states = Ragged.of_texts(runs).values
        positions = Ragged(np.arange(len(states)), words.offsets).where(states)
        starts = positions.values - words.offsets[positions.rows]
        hashes = ngram_hashes(words.values, self.run_words)
        triples = np.column_stack(
            [
                starts.astype(np.uint32),
                hashes[positions.values],
                states[positions.values] == _OPEN,
            ]
        )
        runs = Ragged(triples.ravel(), 3 * positions.offsets)
        return CandidateFilter(
            words, runs, self.min_words, self.min_identity, self.run_words
        )

    @property
    def _outliner(self) -> OutlineMatcher:
        return OutlineMatcher(self.min_words, self.run_words)

    @property
    def _min_source_words(self) -> int:
        return max(int(self.min_words * self.min_identity), self.run_words)

    def _run_hashes(self, words: np.ndarray) -> np.ndarray:
        """Hash the n-gram at each position of a span. The hashes are cheaper to recompute than to store."""
        return ngram_hashes(words, self.run_words)[
            : len(words) - self.run_words + 1
        ].view(np.int32)

    def _parts(self, runs: np.ndarray, min_words: int) -> list[np.ndarray]:
        """Split position-sorted n-grams at wide gaps and keep the segments that span at least `min_words`."""
        starts = runs[:, 0]
        min_distance = min_words - self.run_words
        if not len(runs) or starts[-1] - starts[0] < min_distance:
            return []
        is_wide_gap = starts[1:] - starts[:-1] > self.min_words + self.run_words
        bounds = [0, *(is_wide_gap.nonzero()[0] + 1).tolist(), len(runs)]
        return [
            runs[first:end]
            for first, end in zip(bounds, bounds[1:])
            if starts[end - 1] - starts[first] >= min_distance
        ]

    def _may_match(
        self, in_source: np.ndarray, starts: np.ndarray, is_open: np.ndarray
    ) -> bool:
        """Check whether a passage would contain an open n-gram if every word found anywhere in the source matched."""
        scores = np.concatenate([[0], np.cumsum(in_source - self.min_identity)])
        ends = starts + self.run_words
        latest = np.searchsorted(starts, ends - self.min_words, "right") - 1
        latest = np.minimum(
            latest, np.maximum.accumulate(np.where(is_open, np.arange(len(starts)), -1))
        )
        return bool(
            (
                (scores[ends] > np.minimum.accumulate(scores[starts])[latest] - 1e-3)
                & (latest >= 0)
            ).any()
        )


def with_additional_passages(
    passages: DataFrame, texts: DataFrame, num_buckets: int, search: SpanSearch
) -> DataFrame:
    """Extend the `passages` found in `texts` with passages that cover the remaining open n-grams.

    The earliest long span of each doc set is compared first, because it resolves many duplicates at once.
    """
    spark = texts.sparkSession
    spans = scratch_result(
        spark, lambda: _extract_segments(texts, passages, num_buckets, search)
    )
    queries = scratch_result(
        spark,
        lambda: _query_segments(
            with_columns(spans, passages=f"cast(null as {_WORD_RANGES_DDL})"), search
        ),
    )
    members = spans.selectExpr(
        "explode(circles) as circle", "struct(doc_id, offset) as source", "size"
    )
    earliest_sources = aggregate(
        members.where(f"size >= {search.min_words}"), "circle", source="min(source)"
    )
    earliest_matches = scratch_result(
        spark,
        lambda: _compare_pairs(
            _all_pairs(queries, earliest_sources), queries, spans, search
        ),
    )
    known_passages = passages.unionByName(earliest_matches)
    updated_docs = scratch_table(_collect_passage_spans(earliest_matches))

    def refresh_queries() -> DataFrame:
        updated_queries = _query_segments(
            join_all(spans, updated_docs, "doc_id"), search
        )
        return lookup(queries, updated_docs, "doc_id", "left_anti").unionByName(
            updated_queries
        )

    remaining_queries = scratch_result(spark, refresh_queries)
    pairs = scratch_result(
        spark,
        lambda: _candidate_pairs(
            remaining_queries, members, spans, num_buckets, search
        ),
    )
    passages = known_passages.unionByName(
        _compare_in_slices(pairs, remaining_queries, spans, num_buckets, search)
    )
    is_contained = """q.source_doc_id = p.source_doc_id and q.start_word <= p.start_word and p.end_word <= q.end_word
        and q.end_word - q.start_word > p.end_word - p.start_word"""
    outermost = f"filter(passages, p -> not exists(passages, q -> {is_contained}))"
    return aggregate(passages, "doc_id", passages=_COLLECT_PASSAGES_EXPR).selectExpr(
        "doc_id", f"inline({outermost})"
    )


def _with_doc_sets(runs: Occurrences, scattered: np.ndarray, shelves: int) -> pa.Table:
    """Return a bucket's shared n-grams by shard, and the positions of scattered n-grams, whose doc sets are not yet known.

    `pack` encodes the doc ID, start and document frequency of each n-gram. The frequency is 0 in its earliest document.
    """
    frequent = runs.take(scattered)
    runs = runs.take(~scattered)
    is_first_in_doc = is_group_start(runs.hashes, runs.doc_ids)
    group_starts = np.flatnonzero(is_group_start(runs.hashes))
    doc_hashes = _hash_doc_ids(runs.doc_ids)
    group_ids = np.arange(len(group_starts)).repeat(
        np.diff(group_starts, append=len(is_first_in_doc))
    )
    doc_freqs = np.add.reduceat(is_first_in_doc.astype(np.int64), group_starts)[
        group_ids
    ]
    doc_sets = np.bitwise_xor.reduceat(doc_hashes * is_first_in_doc, group_starts)
    first_ids = np.minimum.reduceat(runs.doc_ids, group_starts)

    # Sorting within a shard only improves compression.
    shared = np.flatnonzero(doc_freqs > 1)
    shared = shared[np.argsort(((runs.doc_ids << 24) + runs.places)[shared])]
    shard_ids = (doc_hashes % shelves).astype(np.min_scalar_type(shelves))[shared]
    shared = shared[np.argsort(shard_ids, kind="stable")]
    sizes = np.bincount(shard_ids)
    values = np.stack(
        [runs.doc_ids, runs.places, doc_freqs * (first_ids[group_ids] < runs.doc_ids)]
    ).take(shared, axis=1)
    bounds = lengths_to_offsets(sizes[sizes > 0])
    resolved = {
        "shelf": np.flatnonzero(sizes),
        "pack": pa.array(
            [
                delta_encode(values[:, start:end].ravel())
                for start, end in pairwise(bounds)
            ],
            pa.binary(),
        ),
        "circles": Ragged(doc_sets[group_ids[shared]], bounds).to_binary(),
    }

    row_starts = np.flatnonzero(
        is_group_start(
            frequent.hashes, np.arange(len(frequent.hashes)) // _SCATTERED_POSITIONS
        )
    )
    positions = {
        "start": frequent.places,
        "doc_id": frequent.doc_ids,
        "mark": _hash_doc_ids(frequent.doc_ids),
    }
    pending = {
        name: Ragged(column, np.append(row_starts, len(column))).to_lists()
        for name, column in positions.items()
    }
    pending["run"] = frequent.hashes[row_starts]
    return pa.concat_tables(
        [pa.table(resolved), pa.table(pending)], promote_options="default"
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document IDs. A doc set is identified by the XOR of its documents' hashes."""
    return mix64(doc_ids.view(np.uint64)).view(np.int64)


def _collect_shared_segments(
    texts: DataFrame, num_buckets: int, search: SpanSearch
) -> DataFrame:
    """Collect each document's spans (`stretches`) of n-grams that also occur in another document."""
    num_shards = _SHARDS_PER_BUCKET * num_buckets
    pending_schema = (
        "start array<bigint>, doc_id array<bigint>, mark array<bigint>, run bigint"
    )
    schema = f"shelf bigint, pack binary, circles binary, {pending_schema}"
    ngrams = scratch_table(
        map_repeats(
            texts,
            num_buckets,
            search.runs,
            partial(_with_doc_sets, shelves=num_shards),
            schema,
        )
    )
    frequent = ngrams.where("run is not null")
    explode_positions = "inline(arrays_zip(start, doc_id, mark))"
    ngram_docs = frequent.selectExpr("run", explode_positions).drop("start").distinct()
    frequent = join_all(
        frequent,
        aggregate(ngram_docs, "run", **_DOC_SET_AGGREGATES).where("holders > 1"),
        "run",
    )
    frequent = frequent.selectExpr(*_DOC_SET_AGGREGATES, explode_positions).selectExpr(
        f"pmod(mark, {num_shards}) as shelf",
        "array(doc_id, start, if(first_id < doc_id, holders, 0), circle) as runs",
    )

    def build_spans(shard):
        return search.gather(shard)

    sharded = union(
        [ngrams.where("run is null").select("shelf", "pack", "circles"), frequent]
    ).repartition(num_buckets, "shelf")
    return sharded.groupBy("shelf").applyInArrow(
        build_spans, f"doc_id bigint, stretches array<struct<{_SPAN_SCHEMA}>>"
    )


def _extract_segments(
    texts: DataFrame, passages: DataFrame, num_buckets: int, search: SpanSearch
) -> DataFrame:
    shared_spans = scratch_result(
        texts.sparkSession, lambda: _collect_shared_segments(texts, num_buckets, search)
    )
    docs = shared_spans.join(_collect_passage_spans(passages), "doc_id", "left").join(
        texts, "doc_id"
    )
    return docs.mapInArrow(
        search.cut,
        f"doc_id bigint, {_SPAN_SCHEMA}, words binary, bare binary, tags binary",
    )


def _collect_passage_spans(passages: DataFrame) -> DataFrame:
    return aggregate(
        passages, "doc_id", passages="collect_list(struct(start_word, end_word))"
    )


def _uncovered_word_mask(
    passages: pa.ListArray, offsets: np.ndarray, words: Ragged
) -> np.ndarray:
    """Return a mask of the words outside their row's `passages`. Each row starts `offsets` words into its text."""
    rows = np.repeat(
        np.arange(len(words)), passages.value_lengths().fill_null(0).to_numpy()
    )
    size = len(words.values)
    starts, ends = (
        np.sort(
            words.offsets[rows]
            + (bound.to_numpy() - offsets[rows]).clip(0, words.lengths[rows])
        )
        for bound in passages.flatten().flatten()
    )
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)


def _query_segments(spans: DataFrame, search: SpanSearch) -> DataFrame:
    """Select the query spans, treating their `passages` as covered in addition to those known at extraction."""
    uncovered_spans = spans.where("contains(bare, x'01')").drop("circles", "tags")
    return uncovered_spans.mapInArrow(search.ask, _QUERY_SPAN_SCHEMA)


def _should_group_by_block(
    queries: pa.Table,
    sources: pa.Table,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
) -> np.ndarray:
    """Return a mask of the sources for which block screening shuffles fewer words than pairwise comparison.

    A pair is shuffled once, though up to `asked` doc sets find it. Using the square root minimizes the worst-case error.
    """
    weights = queries["asked"].to_numpy() ** -0.5 - 1 / np.bincount(
        query_rows, minlength=len(queries)
    ).clip(1)
    savings = np.bincount(
        source_rows, (weights * queries["size"].to_numpy())[query_rows], len(sources)
    )
    savings = (savings - sources["size"].to_numpy()).clip(0)
    blocks = np.cumsum(is_group_start(sources["block"].to_numpy()))
    return (savings > 0) & (np.bincount(blocks, savings)[blocks] > _SCREENING_WORDS)


def _build_pair_table(
    queries: pa.Table,
    sources: pa.Table,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
) -> pa.Table:
    query_columns = {name: queries[name].take(query_rows) for name in _SPAN_KEYS}
    return pa.table(
        query_columns
        | {
            alias: sources[name].take(source_rows)
            for alias, name in _SOURCE_ALIASES.items()
        }
    )


def _all_pairs(queries: DataFrame, sources: DataFrame) -> DataFrame:
    """Pair each span in `queries` with the earlier `sources` in its doc sets."""
    pairs = join_all(
        queries.selectExpr(*_SPAN_KEYS, "explode(circles) as circle"), sources, "circle"
    )
    pairs = pairs.selectExpr(
        *_SPAN_KEYS,
        *(f"source.{name} as {alias}" for alias, name in _SOURCE_ALIASES.items()),
    )
    return pairs.where("source_id < doc_id")


def _candidate_pairs(
    queries: DataFrame,
    members: DataFrame,
    spans: DataFrame,
    num_buckets: int,
    search: SpanSearch,
) -> DataFrame:
    """Return the subset of `_all_pairs` that may share a passage."""
    matched = _match_blocks(queries, members, spans, num_buckets, search)
    pending_queries = matched.where("source_id is null").select("block", *_SPAN_KEYS)
    hot_sources = (
        matched.where("doc_id is null")
        .select("block", *_SOURCE_ALIASES)
        .toDF("block", *_SPAN_KEYS)
    )

    def screen_block(block):
        return search.screen(block)

    def screen_slice(predicate: str) -> DataFrame:
        query_words = lookup(
            pending_queries.where(predicate),
            queries,
            _SPAN_KEYS,
            "inner",
            words="words",
            runs="runs",
        )
        source_words = lookup(
            hot_sources.where(predicate),
            spans,
            _SPAN_KEYS,
            "inner",
            words="words",
            runs="binary(null)",
        )
        return (
            query_words.unionByName(source_words)
            .groupBy("block")
            .applyInArrow(screen_block, _bigint_ddl(*_PAIR_KEYS))
        )

    screened_pairs = _run_in_slices(
        screen_slice, "block", matched.selectExpr("4 * size as bytes"), num_buckets
    )
    unchecked_pairs = lookup(
        matched.where("left_out").select(_PAIR_KEYS).distinct(),
        queries,
        _SPAN_KEYS,
        "inner",
        outline="outline",
    )
    tag_matches = lookup(
        unchecked_pairs, spans, _SOURCE_ALIASES, "inner", tags="tags"
    ).mapInArrow(search.fit, _bigint_ddl(*_PAIR_KEYS))
    return union(
        [matched.where("not left_out").select(_PAIR_KEYS), tag_matches, screened_pairs]
    ).distinct()


def _match_blocks(
    queries: DataFrame,
    members: DataFrame,
    spans: DataFrame,
    num_buckets: int,
    search: SpanSearch,
) -> DataFrame:
    """Apply `search.match` to each `block`, which pairs a subset of a doc set's queries with a subset of its members."""
    num_blocks_expr = f"ceil(sum(size + {_SPAN_OVERHEAD}) / {_BLOCK_WORDS})"
    probes = with_columns(
        queries, asked="size(circles)", outline=_inline_if_short("outline")
    )
    probes = probes.selectExpr(
        *_SPAN_KEYS, "size", "asked", "outline", "explode(circles) as circle"
    )
    queried_sets = aggregate(
        probes, "circle", last_id="max(doc_id)", asking_blocks=num_blocks_expr
    )
    sources = join_all(members, queried_sets, "circle").where("source.doc_id < last_id")
    sources = scratch_table(
        sources.select("circle", "source.*", "size", "asking_blocks")
    )
    large_sets = aggregate(
        sources,
        "circle",
        asking_blocks="max(asking_blocks)",
        source_blocks=num_blocks_expr,
    )
    large_sets = scratch_table(
        large_sets.where("asking_blocks > 1 or source_blocks > 1")
    )

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salted = lookup(
            df, large_sets, "circle", own=f"{side}_blocks", other=f"{other_side}_blocks"
        ).selectExpr(
            *df.columns,
            f"pmod(xxhash64(doc_id, offset), coalesce(own, 1)) as {side}_block",
            f"explode(sequence(0L, coalesce(other, 1) - 1)) as {other_side}_block",
        )
        return salted.selectExpr(
            *df.columns, "xxhash64(circle, asking_block, source_block) as block"
        )

    def match_group(group):
        return search.match(group)

    def match_slice(predicate: str) -> DataFrame:
        df = union(
            [
                query_blocks.where(predicate),
                lookup(
                    source_blocks.where(predicate),
                    spans,
                    _SPAN_KEYS,
                    tags=_inline_if_short("tags"),
                ),
            ]
        )
        df = repartition_for_fanout(
            with_columns(df, group=f"pmod(block, {num_groups})"), "group"
        )
        return df.groupBy("group").applyInArrow(
            match_group,
            _bigint_ddl(*_PAIR_KEYS, "block", "size") + ", left_out boolean",
        )

    query_blocks = assign_blocks(probes, "asking", "source")
    source_blocks = assign_blocks(sources.drop("asking_blocks"), "source", "asking")
    num_groups = _GROUPS_PER_BUCKET * max(num_buckets, shuffle_partitions(queries))
    row_bytes_expr = f"{_ROW_BYTES} + coalesce(length(outline), least(2 * size, {_SENT_BYTES})) as bytes"
    return _run_in_slices(
        match_slice,
        "block",
        union([query_blocks, source_blocks]).selectExpr(row_bytes_expr),
        num_buckets,
    )


def _inline_if_short(column: str) -> str:
    return f"if(length({column}) <= {_SENT_BYTES}, {column}, x'')"


def _bigint_ddl(*names: str) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _run_in_slices(
    step: Callable[[str], DataFrame], key: str, row_sizes: DataFrame, num_buckets: int
) -> DataFrame:
    """Union the results of `step` over hash slices of `key`, using `row_sizes` to bound the `bytes` shuffled at once."""
    num_slices = (row_sizes.selectExpr("sum(bytes)").first()[0] or 0) // (
        num_buckets * _SLICE_BYTES
    ) + 1
    predicates = (
        f"pmod(xxhash64({key}), {num_slices}) = {index}" for index in range(num_slices)
    )
    return union(
        scratch_result(row_sizes.sparkSession, partial(step, predicate))
        for predicate in predicates
    )


def _compare_in_slices(
    pairs: DataFrame,
    queries: DataFrame,
    spans: DataFrame,
    num_buckets: int,
    search: SpanSearch,
) -> DataFrame:
    def compare_slice(predicate: str) -> DataFrame:
        return _compare_pairs(
            pairs.where(predicate), queries.where(predicate), spans, search
        )

    row_sizes = lookup(
        pairs, queries, _SPAN_KEYS, "inner", bytes="length(words) + length(runs)"
    )
    return _run_in_slices(compare_slice, "doc_id", row_sizes, num_buckets)


def _compare_pairs(
    pairs: DataFrame, queries: DataFrame, spans: DataFrame, search: SpanSearch
) -> DataFrame:
    """Find the passages that `queries` share with their sources in `pairs`, keeping the earliest source of each."""
    pairs = repartition_for_fanout(pairs, *_SPAN_KEYS, *_SOURCE_ALIASES).distinct()
    pairs = lookup(pairs, queries, _SPAN_KEYS, "inner", words="words", runs="runs")
    pairs = lookup(pairs, spans, _SOURCE_ALIASES, "inner", source_words="words")
    passage_keys = ["doc_id", "start_word", "end_word"]
    earliest_source = (
        "min(struct(source_doc_id, source_start_word, source_end_word, identity))"
    )
    return aggregate(
        _flat_map(pairs, search.compare, _MATCH_SCHEMA),
        passage_keys,
        source=earliest_source,
    ).select(*passage_keys, "source.*")


def _flat_map(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each batch of `df` and return the tuples it yields as rows with the DDL `schema`."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "words"):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(func(batch)), row_type)
            )

    return df.mapInArrow(map_batches, schema)
