"""Substring deduplication: find passages that duplicate an earlier document exactly or approximately.

1. **Seed.** The minimizer (smallest hash) of each window of word k-mers is a seed. Each seed is joined
   to the first document containing it, so the number of matches grows linearly with the number of copies.
2. **Chain.** Group the seeds shared by two documents into collinear chains (see `chaining`).
3. **Align.** Fetch a source excerpt for each chain and align the document against it.
4. **Exact match.** A passage's seeds may all point to documents that contain only part of it. To handle this,
   spans that have only unresolved seeds and no verbatim match yet are joined on their hash.
5. **Search.** The exact join misses near-duplicates, so shared words not yet covered by a passage are
   matched, at every occurrence, against all earlier documents containing them (see `stretches`).

Step 4 guarantees full recall for exact duplicates: the first document containing a passage either has a seed
in it that links every copy to that document, or enters the exact join along with all unmatched copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tradehall.llm.chaining import align_chain, find_collinear_chains
from tradehall.llm.corpus import prepare_texts, split_batches, deduplicate_by_id
from tradehall.llm.ragged import Ragged, lengths_to_offsets
from tradehall.llm.repeats import (
    Occurrences,
    estimate_bucket_count,
    is_group_start,
    map_repeats,
)
from tradehall.llm.screening import (
    NgramFilter,
    min_bigram_overlap,
    ngram_hashes,
    unpack_words,
)
from tradehall.llm.stretches import SpanSearch, with_additional_passages
from tradehall.llm.words import shingles, word_hashes
from tradehall.operators.joins import aggregate, with_columns, lookup, union
from tradehall.sources.scratch import scratch_result, scratch_table

Batches = Iterator[pa.RecordBatch]

_GAP_COST = 0.1
# With this edit penalty, an alignment keeps extending as long as most words match.
_MILD_PENALTY = 1
# Requests for the same source are grouped into bundles of roughly this many anchors. Each copy adds
# a fixed cost of `_COPY_OVERHEAD` anchors, which also limits the number of copies per bundle.
_ANCHORS_PER_BUNDLE = 1 << 16
_COPY_OVERHEAD = 256
_SEED_SCHEMA = "seed bigint, doc_id bigint, start int, recurs boolean, source_id bigint, source_start int, holders bigint"
_SPAN_COLUMNS = (
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
)
_PASSAGE_ARROW_TYPE = pa.struct(
    [*((name, pa.int64()) for name in _SPAN_COLUMNS), ("identity", pa.float64())]
)
_PASSAGE_DDL = (
    f"struct<{', '.join(f'{name} bigint' for name in _SPAN_COLUMNS)}, identity double>"
)


@dataclass(frozen=True)
class PassageMatcher:
    """Matching thresholds and executor-side steps for detecting repeated passages.

    A passage has at least `min_words` words and an `identity`, matches / (matches + edits), of at
    least `min_identity`. An edited passage is guaranteed to be compared with its source if it has
    runs of `seed_words` unchanged words at both ends and at most `min_words` apart in between. A more
    heavily edited passage needs an intact seed that first occurs in its source.

    An identity of 0.8 allows one edit per five words, so edits would often break longer seeds.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 8

    def __post_init__(self):
        if not 0 < self.min_identity < 1 or self._window_words > self.min_words:
            raise ValueError(
                "min_identity must lie between 0 and 1, and a window must fit min_words"
            )

    @property
    def _window_words(self) -> int:
        return self.seed_words + self.window - 1

    def _windows(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-mer hash and window minimizer at each word; the minimizer is 0 if the window overruns the text."""
        kmers = _hash_ngrams(words, self.seed_words)
        minimizers = _reduce_forward_window(kmers, self.window, np.minimum)
        minimizers[
            np.repeat(words.offsets[1:], words.lengths) - np.arange(len(minimizers))
            < self._window_words
        ] = 0
        return kmers, minimizers

    def seed(self, batch: pa.RecordBatch) -> Occurrences:
        """Return each text's distinct seeds, with positions encoded as 2 * first start, plus 1 if it recurs in the text."""
        words = word_hashes(batch["text"])
        kmers, minimizers = self._windows(words)
        positions = np.flatnonzero(
            kmers
            == _reduce_forward_window(minimizers[::-1], self.window, np.maximum)[::-1]
        )
        positions = positions[np.argsort(kmers[positions], kind="stable")]
        seeds = kmers[positions].view(np.int64)
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        is_repeat = np.zeros(len(positions) + 1, bool)
        is_repeat[1:-1] = (seeds[1:] == seeds[:-1]) & (rows[1:] == rows[:-1])
        starts = positions - words.offsets[rows]
        return Occurrences(
            seeds, batch["doc_id"].to_numpy()[rows], 2 * starts + is_repeat[1:]
        ).take(~is_repeat[:-1])

    def chain(self, batches: Batches) -> Batches:
        """Chain the anchors for each source text and extract an excerpt around each chain.

        Anchors are (start, source start, seed) rows. Anchors from a document to itself
        only flag an unresolved seed (see `align`) and get an empty excerpt.
        """
        for batch in split_batches(batches):
            words = word_hashes(batch["text"])
            requests = batch["requests"].flatten()
            anchors = Ragged.of_lists(requests.field("anchors"))
            source_ids = batch["source_id"].to_pylist()
            rows = np.repeat(
                np.arange(len(batch)), batch["requests"].value_lengths().to_numpy()
            )
            chains, buffered_bytes = [], 0
            for request_idx, (row, doc_id) in enumerate(
                zip(rows, requests.field("doc_id").to_pylist())
            ):
                request_anchors = anchors[request_idx].reshape(-1, 3).tolist()
                is_self_match = doc_id == source_ids[row]
                for chain in (
                    [request_anchors]
                    if is_self_match
                    else find_collinear_chains(
                        request_anchors, self.seed_words, _GAP_COST
                    )
                ):
                    start = max(chain[0][1] - self.min_words, 0)
                    end = (
                        start
                        if is_self_match
                        else chain[-1][1] + self.seed_words + self.min_words
                    )
                    excerpt = words[row][start:end].astype(np.uint32).tobytes()
                    chains.append(
                        (
                            doc_id,
                            source_ids[row],
                            np.array(chain, np.int64).tobytes(),
                            start,
                            excerpt,
                        )
                    )
                    buffered_bytes += len(excerpt)
                if buffered_bytes > 1 << 22 or request_idx == len(rows) - 1:
                    names = [
                        "doc_id",
                        "source_id",
                        "anchors",
                        "excerpt_start",
                        "excerpt",
                    ]
                    yield pa.record_batch(list(map(list, zip(*chains))), names)
                    chains, buffered_bytes = [], 0

    def align(self, batches: Batches) -> Batches:
        """Yield each text's aligned `passages` and the spans of `min_words` words left for the exact join.

        A shared seed is *unresolved* unless it first occurs in this text and no text contains it twice,
        in which case every other occurrence is anchored to this exact position.
        """
        for batch in split_batches(batches):
            words = word_hashes(batch["text"])
            minimizers = Ragged(self._windows(words)[1].view(np.int64), words.offsets)
            # Adjacent windows usually share a seed, so look it up once per run.
            is_run_start = is_group_start(minimizers.values, minimizers.rows)
            minimizers = minimizers.where(is_run_start)
            is_unresolved, is_verbatim = (
                Ragged(np.zeros(len(arr.values), bool), arr.offsets)
                for arr in (minimizers, words)
            )
            chains = batch["chains"].flatten()
            chain_counts = batch["chains"].value_lengths().to_numpy()
            anchors = Ragged.of_texts(chains.field("anchors"))
            seeds = Ragged(
                anchors.values.view(np.int64)[2::3],
                anchors.offsets[lengths_to_offsets(chain_counts)] // 24,
            )
            is_candidate = self._promising(
                words, unpack_words(chains.field("excerpt")), chain_counts
            )
            candidates = iter(chains.filter(is_candidate).to_pylist())
            passages = []
            for row, count in enumerate(
                np.diff(
                    lengths_to_offsets(is_candidate)[lengths_to_offsets(chain_counts)]
                ).tolist()
            ):
                doc_seeds = np.sort(seeds[row])
                is_unresolved[row][:] = (
                    doc_seeds.take(doc_seeds.searchsorted(minimizers[row]), mode="clip")
                    == minimizers[row]
                )
                passages.append(
                    self._passages(
                        words[row], islice(candidates, count), is_verbatim[row]
                    )
                    if count
                    else []
                )

            is_unresolved = is_unresolved.values[np.cumsum(is_run_start) - 1]
            is_unresolved_span = _reduce_forward_window(
                is_unresolved, self.min_words - self._window_words + 1, np.logical_and
            )
            positions = Ragged(np.arange(len(is_unresolved_span)), words.offsets).where(
                is_unresolved_span & ~is_verbatim.values
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "passages": pa.array(passages, pa.list_(_PASSAGE_ARROW_TYPE)),
                    "starts": Ragged(
                        positions.values - words.offsets[positions.rows],
                        positions.offsets,
                    ).to_lists(),
                    "stretches": Ragged(
                        _hash_ngrams(words, self.min_words)[positions.values],
                        positions.offsets,
                    ).to_lists(),
                }
            )

    def _promising(
        self, words: Ragged, excerpts: Ragged, counts: np.ndarray
    ) -> np.ndarray:
        """Flag excerpts (`counts` per text) that share enough bigrams with their text to form a passage (see `screening`)."""
        bigrams = NgramFilter(
            ngram_hashes(words.values.astype(np.uint32), 2), words.rows
        )
        rows = np.arange(len(words)).repeat(counts).repeat(excerpts.lengths)
        overlap = np.diff(
            lengths_to_offsets(bigrams.has(ngram_hashes(excerpts.values, 2), rows))[
                excerpts.offsets
            ]
        )
        return (
            overlap >= int(self.min_words * min_bigram_overlap(self.min_identity)) - 1
        ) & (excerpts.lengths > 0)

    def _passages(
        self, words: np.ndarray, chains: Iterator[dict], is_verbatim: np.ndarray
    ) -> list[tuple]:
        """Align one text's chains into passages, marking in `is_verbatim` where exact matches of `min_words` words start."""
        text = words.astype(np.uint32).tolist()
        passages = set()
        penalty = self.min_identity / (1 - self.min_identity)
        for chain in chains:
            offset, source = (
                chain["excerpt_start"],
                np.frombuffer(chain["excerpt"], np.uint32).tolist(),
            )
            anchors = (
                np.frombuffer(chain["anchors"], np.int64).reshape(-1, 3)[:, :2]
                - [0, offset]
            ).tolist()
            alignments, runs = align_chain(text, source, anchors, penalty)
            # The best-scoring alignment may be too short even though a longer one meets `min_identity`.
            if any(aln.end - aln.start < self.min_words for aln in alignments):
                alignments += align_chain(text, source, anchors, _MILD_PENALTY)[0]
            for run in runs:
                is_verbatim[
                    run.start : max(run.start, run.stop - self.min_words + 1)
                ] = True
            passages.update(
                (
                    *(
                        aln.start,
                        aln.end,
                        chain["source_id"],
                        offset + aln.source_start,
                        offset + aln.source_end,
                    ),
                    aln.identity,
                )
                for aln in alignments
                if aln.end - aln.start >= self.min_words
                and aln.identity >= self.min_identity
            )
        return _drop_nested_passages(passages)


def find_repeated_passages(
    docs: DataFrame, matcher: PassageMatcher = PassageMatcher()
) -> DataFrame:
    """Return one row per passage that duplicates a passage in a document with a smaller `doc_id`.

    The passage spans the zero-based word range [`start_word`, `end_word`) of `doc_id`. It
    matches [`source_start_word`, `source_end_word`) of `source_doc_id` with the reported
    `identity`. Passages from different sources may overlap. Repeats within one text are ignored.

    Null, empty and short texts yield no passages, and very long texts are not truncated. Duplicate
    rows count once, rows without a `doc_id` are dropped, and other columns are ignored. Empty
    input produces an empty result.
    """
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    num_buckets = estimate_bucket_count(texts)

    def match_first_occurrences() -> DataFrame:
        requests = scratch_result(
            spark,
            lambda: _bundle_requests(*_find_shared_seeds(texts, num_buckets, matcher)),
        )
        aligned = scratch_table(_align_requests(requests, texts, matcher))
        return aligned.selectExpr("doc_id", "inline(passages)").unionByName(
            _find_uncovered_passages(aligned, matcher.min_words)
        )

    search = SpanSearch(matcher.min_words, matcher.min_identity, matcher.seed_words)
    return with_additional_passages(
        scratch_result(spark, match_first_occurrences), texts, num_buckets, search
    )


def remove_repeated_passages(
    docs: DataFrame, matcher: PassageMatcher = PassageMatcher()
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from `text`, preserving all other columns.

    Each word is removed with its trailing whitespace. Texts without repeated passages are unchanged.
    """
    spans = aggregate(
        find_repeated_passages(docs, matcher),
        "doc_id",
        spans="collect_list(struct(start_word, end_word))",
    )
    words_sql = r"regexp_extract_all(doc.text, r'\s*\S+\s*', 0)"
    retained_words_sql = f"filter({words_sql}, (word, i) -> not exists(spans, span -> i between span.start_word and span.end_word - 1))"
    text = expr(f"if(spans is null, doc.text, array_join({retained_words_sql}, ''))")
    joined = (
        deduplicate_by_id(docs)
        .selectExpr("doc_id", "struct(*) as doc")
        .join(spans, "doc_id", "left")
    )
    return joined.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _find_shared_seeds(
    texts: DataFrame, num_buckets: int, matcher: PassageMatcher
) -> tuple[DataFrame, DataFrame]:
    """Find seeds shared by multiple texts. Return the occurrences of those split across buckets, and anchors for the rest."""
    seeds = scratch_table(
        map_repeats(
            texts, num_buckets, matcher.seed, _with_first_occurrences, _SEED_SCHEMA
        )
    )
    scattered = seeds.where("holders is null").select(
        "seed", "doc_id", "start", "recurs"
    )
    return scattered, seeds.where("holders is not null")


def _with_first_occurrences(seeds: Occurrences, scattered: np.ndarray) -> pa.Table:
    """Decode each seed's `start` and `recurs`, and add its first occurrence and document count (null if split across buckets)."""
    group_starts = np.flatnonzero(is_group_start(seeds.hashes))
    doc_counts = np.diff(group_starts, append=len(scattered))
    starts = (seeds.places // 2).astype(np.int32)
    recurs = seeds.places % 2 > 0
    source_ids = np.repeat(np.minimum.reduceat(seeds.doc_ids, group_starts), doc_counts)
    is_source = seeds.doc_ids == source_ids
    seed_columns = {
        "seed": seeds.hashes,
        "doc_id": seeds.doc_ids,
        "start": starts,
        "recurs": recurs,
    }
    source_columns = {
        "source_id": source_ids,
        "source_start": np.repeat(starts[is_source], doc_counts),
        "holders": pa.array(np.repeat(doc_counts, doc_counts), mask=scattered),
    }
    is_ambiguous = np.repeat(np.logical_or.reduceat(recurs, group_starts), doc_counts)
    return pa.table(seed_columns | source_columns).filter(
        scattered | is_ambiguous | ~is_source
    )


def _align_requests(
    requests: DataFrame, texts: DataFrame, matcher: PassageMatcher
) -> DataFrame:
    """Join requests to their source texts to build chains, then align the chains with the requesting texts."""
    sources = requests.join(texts, expr("source_id = doc_id")).select(
        "source_id", "requests", "text"
    )
    chains = sources.mapInArrow(
        matcher.chain,
        "doc_id bigint, source_id bigint, anchors binary, excerpt_start bigint, excerpt binary",
    )
    chains = aggregate(
        chains,
        "doc_id",
        chains="collect_list(struct(source_id, anchors, excerpt_start, excerpt))",
    )
    return chains.join(texts, "doc_id").mapInArrow(
        matcher.align,
        f"doc_id bigint, passages array<{_PASSAGE_DDL}>, starts array<bigint>, stretches array<bigint>",
    )


def _bundle_requests(seeds: DataFrame, *known_anchors: DataFrame) -> DataFrame:
    """Group `requests` into bundles per `source_id`. Each request holds a `doc_id` and its anchors in that source.

    Seeds that occur in more documents are salted across more bundles, so bundle size depends only
    on the source text, regardless of the number of copies or partitions.
    Anchors for `seeds` are looked up; `known_anchors` are precomputed for the other seeds.
    """
    anchors = _join_first_occurrence(
        seeds, "seed", ambiguous="any(recurs)", holders="count(*)"
    )
    pairs = aggregate(
        union(
            [anchors.where("doc_id != source_id or ambiguous"), *known_anchors]
        ).repartition("doc_id", "source_id"),
        ["doc_id", "source_id"],
        anchors="flatten(collect_list(array(start, source_start, seed)))",
        bundles=f"ceil(max(holders) / {_ANCHORS_PER_BUNDLE} * (count(*) + {_COPY_OVERHEAD}))",
    )
    bundle_sql = "pmod(xxhash64(doc_id), bundles) as bundle"
    return aggregate(
        pairs,
        ["source_id", bundle_sql],
        requests="collect_list(struct(doc_id, anchors))",
    )


def _join_first_occurrence(
    occurrences: DataFrame, key: str, **extra_aggs: str
) -> DataFrame:
    """Keep occurrences of keys shared by multiple documents, adding the first one's `source_id` and `source_start`.

    `extra_aggs` are additional aggregates over all occurrences of the key.
    """
    key_stats = aggregate(
        occurrences,
        key,
        first="min(struct(doc_id, start))",
        last="max(doc_id)",
        **extra_aggs,
    )
    lookup_columns = {"source_id": "first.doc_id", "source_start": "first.start"} | {
        name: name for name in extra_aggs
    }
    return lookup(
        occurrences,
        key_stats.where("first.doc_id != last"),
        key,
        "inner",
        **lookup_columns,
    )


def _find_uncovered_passages(aligned: DataFrame, min_words: int) -> DataFrame:
    """Build passages from unresolved spans that occur in an earlier document and are not covered by an alignment."""
    unresolved_spans = with_columns(
        aligned.selectExpr(
            "doc_id",
            "passages",
            "inline(arrays_zip(starts, stretches)) as (start, stretch)",
        ),
        covered=f"exists(passages, p -> p.start_word <= start and start + {min_words} <= p.end_word)",
    )
    repeats = _join_first_occurrence(unresolved_spans, "stretch").where(
        "doc_id != source_id and not covered"
    )
    islands = with_columns(
        repeats,
        island="start - row_number() over (partition by doc_id, source_id order by start)",
    )
    return aggregate(
        islands,
        ["doc_id", "source_id as source_doc_id", "island"],
        start_word="min(start)",
        end_word=f"max(start) + {min_words}",
        source_start_word="min(source_start)",
        source_end_word=f"max(source_start) + {min_words}",
        identity="1D",
    ).drop("island")


def _hash_ngrams(words: Ragged, size: int) -> np.ndarray:
    """Hash the n-gram of `size` words starting at each position, ignoring text boundaries."""
    padded = np.concatenate([words.values, np.zeros(size, np.uint64)])
    return shingles(Ragged(padded, np.array([0, len(padded)])), size).values[:-1]


def _reduce_forward_window(
    values: np.ndarray, width: int, combine: np.ufunc
) -> np.ndarray:
    """Reduce each value with the next `width - 1` values, zero-padding past the end."""
    values = np.concatenate([values, np.zeros(width - 1, values.dtype)])
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _drop_nested_passages(passages: set[tuple]) -> list[tuple]:
    """Drop passages contained in another passage from the same source."""
    outermost, max_end_by_source = [], {}
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage)
    ):
        _, end, source_id, *_ = passage
        if end > max_end_by_source.get(source_id, 0):
            max_end_by_source[source_id] = end
            outermost.append(passage)
    return outermost
