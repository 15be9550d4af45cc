"""Jaccard self-join on word n-grams using an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a document with a sequence of MinHash values. The sorted labels form an implicit
trie, where a node is a run of labels with a common prefix. More similar documents share deeper
nodes. A search starts at the leaves of all trees and shortens the prefix one value at a time. It
stops when all pairs are candidates, or when the target recall is reached for pairs exactly at the
threshold. Every candidate pair is then verified with its exact Jaccard similarity.

Searches never go above the depth that achieves the target recall, so the tries are split at that
depth, and only subtrees that share documents are grouped together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tradehall.llm.corpus import filter_by_ids
from tradehall.llm.links import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    cluster_similar_documents,
)
from tradehall.llm.minhash import band_keys, compute_signatures
from tradehall.llm.ragged import Ragged


@dataclass(frozen=True)
class LSHForest:
    """LSH forest index over MinHash signatures.

    `recall` is the probability of finding a pair at `threshold`. It is higher for more similar pairs.
    """

    threshold: float = SIMILARITY_THRESHOLD
    recall: float = 0.9999
    trees: int = 24
    depth: int = 10

    def recall_at(self, prefix_len: int) -> float:
        return 1 - (1 - self.threshold**prefix_len) ** self.trees

    def prefixes(self) -> list[int]:
        """Return the prefix lengths a search may need, longest first."""
        for min_prefix_len in range(self.depth, 0, -1):
            if self.recall_at(min_prefix_len) >= self.recall:
                return list(range(self.depth, min_prefix_len - 1, -1))
        raise ValueError(
            f"{self.trees} trees are too few for a recall of {self.recall}"
        )

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return the key of the shallowest node that each set's search can reach in each tree."""
        return band_keys(
            compute_signatures(sets, self.prefixes()[-1] * self.trees), self.trees
        )

    def probes(self, sets: Ragged) -> Iterator[np.ndarray]:
        """Yield each set's node ID in each tree for progressively shorter prefixes."""
        signatures = compute_signatures(sets, self.depth * self.trees).reshape(
            len(sets), self.depth, self.trees
        )
        tree_ids = np.tile(np.arange(self.trees, dtype=np.uint32), len(sets))
        labels = np.vstack(
            [tree_ids, signatures.transpose(1, 0, 2).reshape(self.depth, -1)]
        )
        order = np.lexsort(labels[::-1])
        labels = labels[:, order]
        # The length is -1 between the last label of one tree and the first label of the next.
        common_prefix_len = (
            np.logical_and.accumulate(labels[:, 1:] == labels[:, :-1]).sum(axis=0) - 1
        )
        for prefix_len in self.prefixes():
            node_ids = np.zeros(len(order), np.int32)
            node_ids[order[1:]] = np.cumsum(common_prefix_len < prefix_len)
            yield node_ids.reshape(len(sets), self.trees)


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the cluster ID (`class_id`) and link count (`n_links`) for each `doc_id`.

    Two documents are linked if the Jaccard similarity of their sets of `words`-grams is at least
    the forest's threshold. A cluster is a connected component, identified by its smallest `doc_id`.
    A text with fewer than `words` words is a single n-gram, so null and empty texts link only to
    each other. Long texts are not truncated. Duplicate rows are counted once, rows with a null
    `doc_id` are dropped, and extra columns are ignored. Empty input returns an empty result.
    """
    return cluster_similar_documents(docs, forest, forest.threshold, words)


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each `jaccard_join` cluster, preserving all columns."""
    clusters = cluster_similar_documents(
        docs, forest, forest.threshold, SHINGLE_WORDS, count_links=False
    )
    return filter_by_ids(docs, clusters.where("doc_id = class_id"))
