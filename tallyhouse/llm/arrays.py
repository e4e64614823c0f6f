"""NumPy-backed ragged arrays of strings or lists, with vectorized word splitting and hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets: the start of each list, followed by the end of the last."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values in a sorted array."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 1 / (1 + np.exp(-np.clip(logits, -60, 60)))


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> RaggedArray:
        """View an Arrow string or binary column as lists of ``dtype``. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def joined(cls, arrays: list[RaggedArray]) -> RaggedArray:
        """Concatenate one or more ragged arrays in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_bounds(lengths),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values with a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per list, given one number or boolean per value."""
        sums = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            weights, self.bounds[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each list."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


@dataclass(frozen=True)
class Spans:
    """Index ranges into the values of a `RaggedArray`, grouped by list via ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def runs(
        cls, texts: RaggedArray, mask: np.ndarray, split_mask: np.ndarray | None = None
    ) -> Spans:
        """Find maximal runs of ``mask`` in each text, splitting before ``split_mask`` positions."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[texts.bounds] = False
        if split_mask is not None:
            continues_run[:-1] &= ~split_mask
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, texts.bounds))

    def hashes(self, texts: RaggedArray) -> RaggedArray:
        """Return the hash of each span, grouped by text."""
        return RaggedArray(
            span_hashes(texts.values, self.starts, self.ends), self.bounds
        )


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


def find_words(texts: RaggedArray) -> Spans:
    """Return the word spans in UTF-8 texts, splitting on ASCII whitespace."""
    return Spans.runs(texts, ~is_ascii_whitespace(texts.values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Combine ``hashes`` and ``other`` element-wise into order-sensitive hashes."""
    return mix64(hashes * _GOLDEN_GAMMA + np.asarray(other).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``values[start:end]``, in 8-byte chunks."""
    if values.itemsize > 1:
        return span_hashes(
            values.view(np.uint8), starts * values.itemsize, ends * values.itemsize
        )
    padded = np.concatenate([values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(values) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * _GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) >> 3
    chunk_indices = concat_ranges(1, num_extra_chunks)
    offsets = np.repeat(starts[long_spans], num_extra_chunks) + 8 * chunk_indices
    chunks = uint64_view[offsets] & _LOW_BYTE_MASKS.take(
        np.repeat(ends[long_spans], num_extra_chunks) - offsets, mode="clip"
    )
    chunks += chunk_indices.view(np.uint64) * _GOLDEN_GAMMA
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks), lengths_to_bounds(num_extra_chunks)[:-1]
    )
    return hashes


def ngram_hashes(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash the word n-grams of each text. Texts with fewer than ``n`` words yield empty lists."""
    num_windows = max(len(word_hashes.values) - n + 1, 0)
    hashes = word_hashes.values[:num_windows].copy()
    for offset in range(1, n):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes.values[offset : offset + num_windows]
    ngram_counts = np.maximum(word_hashes.lengths - n + 1, 0)
    return RaggedArray(
        mix64(hashes[concat_ranges(word_hashes.bounds[:-1], ngram_counts)]),
        lengths_to_bounds(ngram_counts),
    )
