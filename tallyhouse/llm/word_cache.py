"""Encode texts word by word, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from tallyhouse.llm.arrays import RaggedArray, Spans, lengths_to_bounds, concat_ranges
from tallyhouse.sources import files


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or any URI that Spark can access."""
    if "://" not in path:
        path = f"file://{os.path.abspath(path)}"
    if not (content := files.read_bytes(spark, path)):
        raise FileNotFoundError(f"There is no tokenizer at {path}.")
    return content


class WordCache:
    """Direct-mapped cache of token ids, keyed by 64-bit word hash, with a fixed number of slots.

    A slot collision evicts the previous word. The whole cache is cleared when the id buffer fills.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], RaggedArray], slots: int = 1 << 22
    ) -> None:
        self._encode_words = encode_words
        # Each slot holds a word hash and the location of its ids, packed as start << 32 | length.
        self._slots = np.zeros((slots, 2), np.uint64)
        self._ids = np.empty(2 * slots, np.int32)
        self._used = 0

    def encode(self, texts: RaggedArray, words: Spans) -> RaggedArray:
        """Return each text's token ids by concatenating the ids of its ``words``."""
        self._make_room(len(texts.values) + 2 * len(words.starts))
        hashes = words.hashes(texts).values
        slots = (hashes % len(self._slots)).view(np.int64)
        cached_hashes, locations = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        new_locations = self._learn(
            texts, words.starts[unique_misses], words.ends[unique_misses]
        )
        self._slots[slots[unique_misses]] = np.column_stack(
            [hashes[unique_misses], new_locations]
        )
        locations[misses] = new_locations[inverse]

        lengths = (locations & 0xFFFFFFFF).view(np.int64)
        ids = self._ids[concat_ranges((locations >> 32).view(np.int64), lengths)]
        return RaggedArray(ids, lengths_to_bounds(lengths)[words.bounds])

    def _learn(
        self, texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        data = texts.values.tobytes()
        words = [
            data[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        encoded = self._encode_words(words)
        start, self._used = self._used, self._used + len(encoded.values)
        self._ids[start : self._used] = encoded.values
        return ((start + encoded.bounds[:-1]) << 32 | encoded.lengths).view(np.uint64)

    def _make_room(self, num_ids: int) -> None:
        if self._used + num_ids > len(self._ids) // 4 * 3:
            self._slots[:], self._used = 0, 0
        # Normalization can triple the length of a text.
        if self._used + 3 * num_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._used + 3 * num_ids)
