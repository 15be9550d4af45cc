"""MinHash document signatures (Broder, 1997).

A signature stores the minimum hash of a text's word shingles under each of many random
permutations. The probability that two signatures match at a given position equals the Jaccard
similarity of their shingle sets. Documents that match on an entire band are near-duplicate
candidates, which are then verified with their exact similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_remove, arrow_udf, size, zip_with

from tradehall.llm.corpus import split_batches
from tradehall.llm.links import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    cluster_similar_documents,
)
from tradehall.llm.ragged import Ragged, matrix_to_ragged
from tradehall.llm.words import mix64, shingles, word_hashes

NUM_PERMUTATIONS = 128

_HASHES_PER_CHUNK = 1 << 17


def compute_signatures(sets: Ragged, num_permutations: int) -> np.ndarray:
    """Compute one row of uint32 MinHash values per set. All sets must be non-empty.

    The permutations are `a * x + b` modulo 2 ** 32 for odd `a`: the universal multiply-add family.
    Increasing `num_permutations` leaves the earlier permutations unchanged.
    """
    multipliers, addends = (
        mix64(np.arange(num_permutations, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
        .T
    )
    values = sets.values.astype(np.uint32)
    signatures = np.empty((num_permutations, len(sets)), np.uint32)
    chunk_size = max(1, _HASHES_PER_CHUNK // len(values))
    for start in range(0, num_permutations, chunk_size):
        chunk = slice(start, start + chunk_size)
        hashes = (multipliers[chunk, None] | 1) * values
        hashes += addends[chunk, None]
        signatures[chunk] = np.minimum.reduceat(hashes, sets.offsets[:-1], axis=1)
    return signatures.T


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band of each signature to a 64-bit key. Band `i` covers positions `i::num_bands`."""
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for start in range(0, signatures.shape[1], num_bands):
        keys = mix64(keys + signatures[:, start : start + num_bands])
    return keys


def minhash_signature(
    text: Column, num_permutations: int = NUM_PERMUTATIONS, words: int = SHINGLE_WORDS
) -> Column:
    """Compute the MinHash signature of the full, untruncated text as an array of integers.

    The signature depends only on the words, so identical texts and duplicate rows get the same one.
    A text with fewer than `words` words is a single shingle. Null and empty texts share a signature.
    """

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        signatures = [
            compute_signatures(
                shingles(word_hashes(batch["text"]), words), num_permutations
            )
            for batch in batches
        ]
        return matrix_to_ragged(np.concatenate(signatures)).to_lists()

    return arrow_udf(compute_batch_signatures, "array<int>")(text)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of positions at which two signatures match."""
    return size(array_remove(zip_with(left, right, lambda a, b: a == b), False)) / size(
        left
    )


@dataclass(frozen=True)
class MinHashLSH:
    """Banded MinHash LSH index. The default false negative rate is 1 in 20,000 at a similarity of 0.8."""

    bands: int = 25
    rows: int = 5

    def buckets(self, sets: Ragged) -> np.ndarray:
        return band_keys(compute_signatures(sets, self.bands * self.rows), self.bands)

    def probes(self, sets: Ragged) -> Iterator[np.ndarray]:
        yield self.buckets(sets)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    words: int = SHINGLE_WORDS,
    index: MinHashLSH = MinHashLSH(),
) -> DataFrame:
    """Find near duplicates by joining on signature bands and verifying each candidate pair's Jaccard similarity.

    See `links.cluster_similar_documents` for the output schema and edge case handling.
    """
    return cluster_similar_documents(docs, index, threshold, words)
