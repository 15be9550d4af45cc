"""Find repeated hashes in a corpus without creating Spark rows for hashes that occur only once.

A text has about one hash per word, so a row per hash would be many times larger than the text.
Instead, hashes are packed into binary rows by bucket for the shuffle, and each bucket emits only
its repeats. The bucket count scales with the corpus, so bucket size stays constant.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradehall.llm.corpus import split_batches
from tradehall.llm.ragged import lengths_to_offsets

_BUCKET_TEXT_BYTES = 1 << 23
# A task packs this many occurrences at a time. A hash with more than `_HOT_KEY_THRESHOLD` of them is salted.
_HASHES_PER_BUCKET = 1 << 19
_HOT_KEY_THRESHOLD = 128


class Occurrences(NamedTuple):
    """Parallel int64 arrays of hashes, document IDs and positions within each document."""

    hashes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray

    def take(self, indices: np.ndarray) -> Occurrences:
        return Occurrences(*(column[indices] for column in self))


def estimate_bucket_count(texts_df: DataFrame) -> int:
    """Estimate how many buckets are needed for each to fit in one task, even with one hash per word."""
    return (
        texts_df.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) // _BUCKET_TEXT_BYTES + 1


def map_repeats(
    texts_df: DataFrame,
    num_buckets: int,
    extract_fn: Callable[[pa.RecordBatch], Occurrences],
    transform_fn: Callable[[Occurrences, np.ndarray], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Apply `transform_fn` to the occurrences of every hash that `extract_fn` emits more than once.

    `transform_fn` is called once per bucket with occurrences sorted by hash, and must return a table
    matching the DDL `output_schema`. Occurrences of a hash from the same `extract_fn` call stay
    contiguous and in their original order. A bucket holds all occurrences of a hash unless the second
    argument to `transform_fn` flags it as salted: hot keys are spread across all buckets to avoid skew.
    """

    def pack_partition(batches):
        buffered = []
        for batch in split_batches(batches):
            buffered.append(extract_fn(batch))
            if sum(len(part.hashes) for part in buffered) >= _HASHES_PER_BUCKET:
                yield _pack_by_bucket(buffered, num_buckets)
                buffered = []
        if buffered:
            yield _pack_by_bucket(buffered, num_buckets)

    def process_bucket(bucket_table):
        return transform_fn(*_find_repeats(bucket_table))

    packed_df = texts_df.mapInArrow(
        pack_partition, "bucket bigint, hashes binary, places binary"
    )
    return (
        packed_df.repartition(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, output_schema)
    )


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in `sorted_values`, which must be in ascending order."""
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def delta_encode(values: np.ndarray) -> bytes:
    """Delta- and zigzag-encode int64 values, then compress them with zstd.

    To improve compression, the deltas are split into as many byte streams as the largest one needs.
    """
    deltas = values.copy()
    deltas[1:] -= values[:-1]
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    byte_width = min(int(zigzag.max()).bit_length() // 8 + 1, 8)
    byte_streams = np.concatenate(
        [zigzag.view(np.uint8)[byte::8] for byte in range(byte_width)]
    )
    return bytes([byte_width]) + pa.compress(byte_streams, "zstd", asbytes=True)


def unpacked_steps(packed: bytes, count: int) -> np.ndarray:
    """Decode the `count` int64 values encoded by `delta_encode`."""
    byte_streams = np.frombuffer(
        pa.decompress(packed[1:], packed[0] * count, "zstd"), np.uint8
    ).reshape(-1, count)
    zigzag = np.zeros(count, np.uint64)
    for byte, stream in enumerate(byte_streams):
        zigzag.view(np.uint8)[byte::8] = stream
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).cumsum()


def _pack_by_bucket(occurrences: list[Occurrences], num_buckets: int) -> pa.RecordBatch:
    """Serialize occurrences into one row per non-empty bucket."""
    hashes, doc_ids, positions = map(np.concatenate, zip(*occurrences))
    bucket_ids, is_salted = _assign_buckets(hashes, num_buckets)
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes)
    positions = 2 * positions + is_salted
    packed_hashes, packed_positions = [], []
    for bucket in nonempty_buckets:
        indices = order[offsets[bucket] : offsets[bucket + 1]]
        packed_hashes.append(hashes[indices].tobytes())
        packed_positions.append(
            delta_encode(np.concatenate([doc_ids[indices], positions[indices]]))
        )
    columns = [
        nonempty_buckets,
        pa.array(packed_hashes, pa.binary()),
        pa.array(packed_positions, pa.binary()),
    ]
    return pa.record_batch(columns, ["bucket", "hashes", "places"])


def _assign_buckets(
    hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each occurrence's bucket ID and whether its hash is salted (spread across buckets).

    One occurrence of each salted hash stays in its original bucket to signal that the data there is partial.
    """
    bucket_ids = hashes - hashes // num_buckets * num_buckets
    sorted_hashes = np.sort(hashes)
    hot_keys = np.unique(
        sorted_hashes[_HOT_KEY_THRESHOLD:][
            sorted_hashes[_HOT_KEY_THRESHOLD:] == sorted_hashes[:-_HOT_KEY_THRESHOLD]
        ]
    )
    if not len(hot_keys):
        return bucket_ids, np.zeros(len(hashes), bool)
    is_hot_suffix = np.zeros(1 << 16, bool)
    is_hot_suffix[hot_keys & 0xFFFF] = True
    is_salted = is_hot_suffix[hashes & 0xFFFF]
    is_salted[is_salted] = isin_sorted(hashes[is_salted], hot_keys)
    reassigned = np.delete(
        np.flatnonzero(is_salted), np.unique(hashes[is_salted], return_index=True)[1]
    )
    bucket_ids[reassigned] = reassigned * num_buckets // len(hashes)
    return bucket_ids, is_salted


def _find_repeats(bucket_table: pa.Table) -> tuple[Occurrences, np.ndarray]:
    parts = map(
        _unpack_occurrences,
        bucket_table["hashes"].to_pylist(),
        bucket_table["places"].to_pylist(),
    )
    occurrences = Occurrences(*map(np.concatenate, zip(*parts)))
    is_salted = (occurrences.places & 1).astype(bool)
    order = _find_repeat_candidates(occurrences.hashes, is_salted)
    order = order[np.argsort(occurrences.hashes[order], kind="stable")]
    is_first = is_group_start(occurrences.hashes[order])
    is_singleton = is_first & np.append(is_first[1:], True)
    occurrences = occurrences.take(order[~is_singleton | is_salted[order]])
    group_ids = np.cumsum(is_group_start(occurrences.hashes))
    is_group_salted = np.bincount(group_ids, occurrences.places & 1)[group_ids] > 0
    return occurrences._replace(places=occurrences.places >> 1), is_group_salted


def _find_repeat_candidates(hashes: np.ndarray, is_salted: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that are salted or share their high bits with another, sorted by those bits.

    Storing the index in the low bits allows a plain sort instead of an argsort.
    """
    index_bits = len(hashes).bit_length()
    sort_keys = hashes >> index_bits << index_bits | np.arange(len(hashes))
    salted_keys = np.sort(sort_keys[is_salted])
    sort_keys.sort()
    is_candidate = ~is_group_start(sort_keys >> index_bits)
    is_candidate[:-1] |= is_candidate[1:]
    is_candidate[sort_keys.searchsorted(salted_keys)] = True
    return sort_keys[is_candidate] & (1 << index_bits) - 1


def _unpack_occurrences(hashes: bytes, places: bytes) -> Occurrences:
    return Occurrences(
        np.frombuffer(hashes, np.int64),
        *unpacked_steps(places, len(hashes) // 4).reshape(2, -1),
    )
