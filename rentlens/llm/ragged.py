"""Ragged arrays stored as flat values and offsets, for vectorised processing of text batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Ragged:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Nulls become empty sequences."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buf, data_buf = filled.buffers()
        offsets = np.frombuffer(offsets_buf, np.int64)[
            filled.offset : filled.offset + len(filled) + 1
        ]
        values = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_code_points(cls, strings: pa.Array) -> "Ragged":
        utf32_bytes = (
            cls.of_bytes(strings).values.tobytes().decode().encode("utf-32-le")
        )
        lengths = pc.utf8_length(strings).fill_null(0).to_numpy()
        return cls(np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(lengths))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_sequences(cls, sequences: Sequence[Sequence[int]], dtype: type) -> "Ragged":
        values = np.fromiter(chain.from_iterable(sequences), dtype)
        return cls(values, lengths_to_offsets(list(map(len, sequences))))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each sequence of integers or booleans."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each sequence by a boolean ``mask``."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at ``indices``, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        offsets = lengths_to_offsets(lengths)
        positions = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        return Ragged(self.values[positions], offsets)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate sequences ``bounds[i]:bounds[i + 1]`` into output sequence ``i``."""
        return Ragged(self.values, self.offsets[bounds])

    def followed_by(self, other: "Ragged") -> "Ragged":
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        offsets_buf = pa.array(
            self.offsets * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data_buf = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets_buf, data_buf]
        )


def matrix_to_binaries(matrix: np.ndarray) -> pa.Array:
    """Convert each row of ``matrix`` to an Arrow binary value."""
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binaries()


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return Ragged.of_lists(lists).values.reshape(len(lists), -1)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate. Hash-based ``np.unique`` is several times slower on random 64-bit data."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
