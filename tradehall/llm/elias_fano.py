"""Elias-Fano encoding of a non-decreasing sequence, with constant-time random access.

Each value is split in two. The low bits are packed contiguously. The high part of the i-th value
sets bit `high + i` of a bit vector, so it is recovered by *selecting* the i-th set bit. This
takes at most `2 + log2(largest / count)` bits per value, rounded up, plus a quarter of a bit for
the 32-bit samples that select queries start from.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

SAMPLE_STEP = 128
MAX_VALUES = 1 << 30

_HEADER_FORMAT = "<IIII"
_ONE = np.uint64(1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, adding a padding word so that reads can cross the last word boundary."""
    data = np.packbits(bits, bitorder="little")
    return np.pad(data, (0, 16 - len(data) % 8)).view("<u8")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of unsigned 64-bit values."""
        values = values.astype("<u8")
        if not 0 < len(values) <= MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(f"expected 1 to {MAX_VALUES} values in ascending order")
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")

        set_bit_positions = (values >> np.uint64(low_bits)).astype(
            np.int64
        ) + np.arange(len(values))
        highs = np.zeros(set_bit_positions[-1] + 1, bool)
        highs[set_bit_positions] = True
        return cls(
            len(values),
            low_bits,
            _pack_bits(lows),
            _pack_bits(highs),
            set_bit_positions[::SAMPLE_STEP].astype("<u4"),
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at `positions` as uint64."""
        positions = np.asarray(positions).astype(np.uint64)
        if (positions >= self.count).any():
            raise IndexError(f"the sequence has only {self.count} values")
        width = np.uint64(self.low_bits)
        word_index, shift = np.divmod(positions * width, np.uint64(64))
        low = self.lows[word_index] >> shift | self.lows[word_index + _ONE] << _ONE << (
            np.uint64(63) - shift
        )
        return (self._select(positions) - positions) << width | low & (
            (_ONE << width) - _ONE
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bits with the given ranks: scan words from a sample, then binary search within the word."""
        sample_index, to_skip = np.divmod(ranks, np.uint64(SAMPLE_STEP))
        word_index, shift = np.divmod(
            self.samples[sample_index].astype(np.uint64), np.uint64(64)
        )
        bits = self.highs[word_index] >> shift << shift
        while (advance_mask := to_skip >= np.bitwise_count(bits)).any():
            to_skip[advance_mask] -= np.bitwise_count(bits[advance_mask])
            word_index[advance_mask] += _ONE
            bits[advance_mask] = self.highs[word_index[advance_mask]]

        bit_offset = np.zeros_like(word_index)
        for width in map(np.uint64, (32, 16, 8, 4, 2, 1)):
            popcount = np.bitwise_count(bits >> bit_offset & ((_ONE << width) - _ONE))
            advance_mask = to_skip >= popcount
            to_skip[advance_mask] -= popcount[advance_mask]
            bit_offset[advance_mask] += width
        return word_index * np.uint64(64) + bit_offset

    def write(self, file: BinaryIO) -> None:
        file.write(
            struct.pack(
                _HEADER_FORMAT,
                self.count,
                self.low_bits,
                len(self.lows),
                len(self.highs),
            )
        )
        for part in (self.lows, self.highs, self.samples):
            file.write(part.tobytes())

    @classmethod
    def read(cls, file: BinaryIO) -> EliasFano:
        count, low_bits, low_words, high_words = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        lows, highs = (
            np.frombuffer(file.read(8 * num_words), "<u8")
            for num_words in (low_words, high_words)
        )
        return cls(
            count,
            low_bits,
            lows,
            highs,
            np.frombuffer(file.read(4 * -(-count // SAMPLE_STEP)), "<u4"),
        )
