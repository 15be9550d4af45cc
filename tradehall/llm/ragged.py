"""Ragged arrays: variable-length rows stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_ranges(lengths: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges with a total length of at most `limit`. A longer row gets its own range."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Ragged:
        """Build a ragged array from the UTF-8 bytes of each text. Nulls become empty rows."""
        _, offsets, data = (
            texts := texts.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        """Build a ragged array from an Arrow list array. Nulls become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> Ragged:
        """Select rows by index, in the given order."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned integers, so they are reinterpreted as signed."""
        values = self.values.view(self.values.dtype.str.replace("u", "i"))
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array without copying the values."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    num_rows, num_columns = matrix.shape
    return Ragged(
        np.ascontiguousarray(matrix).ravel(), np.arange(num_rows + 1) * num_columns
    )
