"""Vectorized 64-bit hashing of words and word n-grams, without creating a Python object for each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tradehall.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a uint64 bijection where every output bit depends on every input bit."""
    mixed = values + np.uint64(_GOLDEN_GAMMA)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split texts on ASCII whitespace and return each word's offset in `texts.values` and byte length."""
    is_word_byte = (texts.values != 0x20) & (
        texts.values - np.uint8(0x09) > 0x0D - 0x09
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_reads = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, extra_reads)
        offsets = 8 * concat_ranges(1, extra_reads)
        chunks = (
            uint64_view[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        chunks += offsets.view(np.uint64) * np.uint64(_GOLDEN_GAMMA)
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks), lengths_to_offsets(extra_reads)[:-1]
        )
    return mix64(hashes)


def word_hashes(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text, in order."""
    text_bytes = Ragged.of_texts(texts)
    starts, lengths = word_spans(text_bytes)
    return Ragged(hash_spans(text_bytes.values, starts.values, lengths), starts.offsets)


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash every n-gram of `size` words, in order. Shorter texts, even empty ones, yield one shingle."""
    num_words = len(words.values)
    powers, inverse_powers = (
        np.cumprod(np.full(num_words + 1, base, np.uint64))
        for base in (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 1 << 64))
    )
    prefix_sums = np.zeros(num_words + 1, np.uint64)
    np.cumsum(words.values * powers[:-1], out=prefix_sums[1:])

    counts = np.maximum(words.lengths - size + 1, 1)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.lengths, size), counts)
    return Ragged(
        mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]),
        lengths_to_offsets(counts),
    )


def sort_within_rows(hashes: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row sorted ascending, plus a mask of each value's first occurrence in its row."""
    sorted_hashes = Ragged(hashes.values.copy(), hashes.offsets)
    for row in range(len(sorted_hashes)):
        sorted_hashes[row].sort()
    is_first = np.ones(len(sorted_hashes.values) + 1, bool)
    is_first[1:-1] = sorted_hashes.values[1:] != sorted_hashes.values[:-1]
    is_first[sorted_hashes.offsets] = True
    return sorted_hashes, is_first[:-1]


def distinct(hashes: Ragged) -> Ragged:
    """Sort and deduplicate the hashes within each row."""
    sorted_hashes, is_first = sort_within_rows(hashes)
    return sorted_hashes.where(is_first)
