"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are sorted in a seeded random order and grouped into blocks of roughly equal
size, so its target becomes an exact block quota. A binary tree over the output shards splits the
quota vector at each node, using the distribution a global shuffle would produce. This assigns each
shard a range of every source's draws. A keyed permutation maps those draws to blocks that no other
shard uses in the same epoch, and each shard then shuffles its sample locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tradehall.llm.corpus import map_column, deduplicate_by_id
from tradehall.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tradehall.llm.words import mix64, word_spans
from tradehall.operators.blocks import preceding_window
from tradehall.operators.joins import (
    aggregate,
    with_columns,
    shuffle_partitions,
    repartition_for_fanout,
)
from tradehall.sources.scratch import scratch_table

Weights = Mapping[str | None, float]

# Capped because every tree node splits a vector with one entry per source.
MAX_SOURCES = 100_000

# Approximate total number of buckets used to order documents. Larger sources get more buckets.
_NUM_RANGE_BUCKETS = 20_000
# NumPy's hypergeometric samplers reject larger populations.
_NUMPY_HYPERGEOMETRIC_LIMIT = 10**9


@dataclass(frozen=True)
class Mix:
    """The input documents and sampled draws of a data mix.

    `documents` has `doc_id`, plus `size`, `source_size` and the source's `target` as word counts.
    `draws` has one row each time a document is sampled: `shard`, `position` within the shard,
    `doc_id`, `epoch`, and the number of `words` counted toward the target.
    """

    documents: DataFrame
    draws: DataFrame


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling through `pattern`, with sources in code point order and nulls last."""
    source_rows = docs.select("source").distinct().limit(MAX_SOURCES + 1).collect()
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    sources = sorted(
        (row.source for row in source_rows), key=lambda source: (source is None, source)
    )
    return dict(zip(sources, cycle(pattern)))


def compute_capped_targets(
    sizes: Mapping[str | None, int], weights: Weights, total: float, max_epochs: float
) -> dict[str | None, Fraction]:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    # In this order, once one source is below its cap, all later sources are too.
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def sample_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    whole_documents: bool = False,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample a fraction `share` of all words, allocated to each `source` by `compute_capped_targets`.

    No document is repeated until every document in its source has been sampled. Word targets are met
    exactly by counting only part of each source's last draw; with `whole_documents`, that draw is
    either kept in full or dropped. The result is deterministic for the same rows and seed,
    regardless of row order or partitioning.

    Null is treated as a regular source, and sources without a weight are not sampled. Null and empty
    texts have size 0 and are never sampled. A document spanning several blocks belongs to the one it
    starts in. Duplicate rows are counted once, rows with a null `doc_id` are dropped, and extra
    columns are ignored. Empty input returns an empty mix.
    """
    texts = deduplicate_by_id(docs).selectExpr(
        "doc_id", "string(source) as source", "text"
    )
    doc_sizes = scratch_table(map_column(texts, _count_words, "size bigint"))
    source_lookup = broadcast(
        _create_sources_df(docs, source=pa.array(list(weights), pa.string()))
    )
    doc_sizes = doc_sizes.join(
        source_lookup.withColumnRenamed("source", "listed"),
        expr("source <=> listed"),
        "left",
    )
    words_by_source = dict(
        aggregate(doc_sizes, "source_no", words="sum(size)").collect()
    )

    source_sizes = np.array(
        [words_by_source.get(source_no, 0) for source_no in range(len(weights))],
        np.int64,
    )
    total_words = sum(words_by_source.values())
    targets = compute_capped_targets(
        dict(zip(weights, source_sizes.tolist())),
        weights,
        share * total_words,
        max_epochs,
    )
    target_words = np.array(
        [math.floor(target) for target in targets.values()], np.int64
    )
    sources = _create_sources_df(
        docs,
        source_size=source_sizes,
        target=np.array(list(targets.values()), float),
        goal=target_words,
        stretches=1
        + (_NUM_RANGE_BUCKETS * (source_sizes / max(total_words, 1))).astype(np.int64),
    )
    documents = doc_sizes.join(broadcast(sources), "source_no", "left")

    tree = SplittingTree(source_sizes, target_words, block_words, shard_blocks, seed)
    shards = docs.sparkSession.range(
        tree.shards, numPartitions=min(tree.shards, shuffle_partitions(docs))
    )
    blocks = shards.mapInArrow(
        tree.draw_shards, "shard bigint, source_no bigint, epoch bigint, block bigint"
    )
    block_assignments = with_columns(
        _with_word_offsets(documents, seed), block=f"before div {block_words}"
    )
    sampled = with_columns(
        block_assignments.join(blocks, ["source_no", "block"]),
        words="least(size, goal - epoch * source_size - before)",
    )
    sampled = (
        with_columns(sampled.where("2 * words >= size"), words="size")
        if whole_documents
        else sampled.where("words > 0")
    )
    shard_window = f"over (partition by shard order by xxhash64({seed}, epoch, doc_id), epoch, doc_id)"
    return Mix(
        documents.selectExpr(
            "doc_id", "size", "source_size", "coalesce(target, 0D) as target"
        ),
        sampled.selectExpr(
            "shard",
            f"row_number() {shard_window} - 1 as position",
            "doc_id",
            "epoch",
            "words",
        ),
    )


def sample_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the full documents sampled by `sample_mix`, one row per draw, ordered by position within each shard."""
    draws = sample_mix(docs, weights, whole_documents=True, **options).draws
    sampled = (
        deduplicate_by_id(docs)
        .selectExpr("doc_id", "struct(*) as doc")
        .join(draws, "doc_id")
    )
    return (
        repartition_for_fanout(sampled, "shard")
        .sortWithinPartitions("shard", "position")
        .select("doc.*")
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [word_spans(Ragged.of_texts(texts))[0].lengths]


def _create_sources_df(docs: DataFrame, **columns: Sequence) -> DataFrame:
    table = pa.table(columns)
    return docs.sparkSession.createDataFrame(
        table.append_column("source_no", [np.arange(len(table))])
    )


def _with_word_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add `before`, each document's word offset in the random ordering of its source.

    A running sum is computed within each hash bucket (`stretch`). The bucket totals, whose number
    is bounded, give each bucket's starting offset.
    """
    hash_expr = f"xxhash64({seed}, doc_id)"
    keys = ["source_no", "stretch"]
    documents = with_columns(
        documents.where("size > 0 and goal > 0"),
        stretch=f"pmod({hash_expr}, stretches)",
    )
    bucket_totals = (
        aggregate(documents, keys, words="sum(size)")
        .toArrow()
        .sort_by([(key, "ascending") for key in keys])
    )
    source_ids = bucket_totals["source_no"].to_numpy()
    starts = lengths_to_offsets(bucket_totals["words"].to_numpy())[:-1]
    bucket_offsets = bucket_totals.select(keys).append_column(
        "start", [starts - starts[np.searchsorted(source_ids, source_ids)]]
    )
    bucketed_docs = documents.join(
        broadcast(documents.sparkSession.createDataFrame(bucket_offsets)), keys
    )
    return with_columns(
        bucketed_docs,
        before=f"start + coalesce(sum(size) {preceding_window(keys, [hash_expr, 'doc_id'])}, 0)",
    )


class SplittingTree:
    """Assigns blocks to shards. Each shard can be computed independently by descending from the root."""

    def __init__(
        self,
        sizes: np.ndarray,
        target_words: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ):
        self.epoch_blocks = -(-sizes // block_words)
        self.whole_epochs, remaining_words = np.divmod(
            target_words, np.maximum(sizes, 1)
        )
        self.last_epoch_blocks = -(-remaining_words // block_words)
        self.quotas = self.whole_epochs * self.epoch_blocks + self.last_epoch_blocks
        self.shards = max(1, -(-int(self.quotas.sum()) // shard_blocks))
        self.seed = seed

    def share_of(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting offset and number of draws assigned to `shard` for each source."""
        starts = np.zeros_like(self.quotas)
        quotas = self.quotas
        total = int(self.quotas.sum())
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = total * middle // self.shards - total * low // self.shards
            left_quotas = sample_multivariate_hypergeometric(
                np.random.default_rng([self.seed, low, high]), quotas, left_capacity
            )
            if shard < middle:
                high, quotas = middle, left_quotas
            else:
                low = middle
                starts = starts + left_quotas
                quotas = quotas - left_quotas
        return starts, quotas

    def draw(self, shard: int) -> pa.RecordBatch:
        starts, quotas = self.share_of(shard)
        source_ids = np.repeat(np.arange(len(quotas)), quotas)
        epoch, index_in_epoch = np.divmod(
            concat_ranges(starts, quotas), self.epoch_blocks[source_ids]
        )
        is_full_epoch = epoch < self.whole_epochs[source_ids]
        num_blocks = np.where(
            is_full_epoch,
            self.epoch_blocks[source_ids],
            self.last_epoch_blocks[source_ids],
        )
        keys = mix64(
            mix64((source_ids << 32 | epoch).view(np.uint64)) + np.uint64(self.seed)
        )
        columns = [
            np.full(len(source_ids), shard),
            source_ids,
            epoch,
            feistel_permute(index_in_epoch, num_blocks, keys),
        ]
        return pa.record_batch(columns, ["shard", "source_no", "epoch", "block"])

    def draw_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self.draw, batch["id"].to_pylist())


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, num_draws: int
) -> np.ndarray:
    """Sample `num_draws` items without replacement and return the count drawn from each category."""
    population = int(counts.sum())
    if population < _NUMPY_HYPERGEOMETRIC_LIMIT:
        return rng.multivariate_hypergeometric(counts, num_draws)
    sampled_counts = np.zeros_like(counts)
    for category, count in enumerate(counts.tolist()):
        population -= count
        sampled_counts[category] = _sample_hypergeometric(
            rng, count, population, num_draws
        )
        num_draws -= int(sampled_counts[category])
    return sampled_counts


def _sample_hypergeometric(
    rng: np.random.Generator, num_good: int, num_bad: int, num_draws: int
) -> int:
    """Use inverse transform sampling over all outcomes with non-negligible probability in double precision."""
    mean = num_draws * num_good // max(num_good + num_bad, 1)
    half_width = 10 * math.isqrt(mean) + 40
    outcomes = np.arange(
        max(0, num_draws - num_bad, mean - half_width),
        min(num_good, num_draws, mean + half_width) + 1,
    )
    k = outcomes[:-1].astype(float)
    log_ratios = np.log(
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(outcomes, p=weights / weights.sum()))


def feistel_permute(
    indices: np.ndarray, limits: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of `range(limit)` selected by its key.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                mix64(keys[pending] + np.uint64(round_index << 32) + right) & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending].view(np.int64) >= limits[pending]]
    return permuted.view(np.int64)
