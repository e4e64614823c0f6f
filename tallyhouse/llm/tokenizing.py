"""Encode whole documents as token ids, using a vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import RaggedArray, Spans
from tallyhouse.llm.batches import with_batch_columns, broadcast_per_worker
from tallyhouse.llm.word_cache import WordCache, read_vocabulary

# Used to detect whether a tokenizer drops whitespace and splits words from punctuation.
_PROBE_TEXT = " It's  one\ttrial, of the\n\nwords... e.g., été 3.14,x. New York \r\n"


def tokenize(documents: DataFrame, vocabulary_path: str, eos_id: int) -> DataFrame:
    """Add ``ids``: the tokens of ``text`` followed by ``eos_id``, as little-endian 32-bit integers.

    No other special token is added. Null or empty text yields only ``eos_id``. An existing ``ids``
    column is replaced; all other columns and all rows are preserved.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_per_worker(
        spark, read_vocabulary(spark, vocabulary_path).decode(), _CachingEncoder
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_encoder().encode(texts)
        ids_with_eos = np.insert(ids.values, ids.bounds[1:], eos_id).astype("<u4")
        return [
            RaggedArray(
                ids_with_eos, arrays.lengths_to_bounds(ids.lengths + 1)
            ).to_binary()
        ]

    return with_batch_columns(documents, ["text"], encode_batch, "ids binary")


class _CachingEncoder:
    """Encoder that caches token ids per word if the tokenizer is context-independent."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words)
        probe = pa.array([_PROBE_TEXT])
        is_cacheable = np.array_equal(
            self._by_word(probe).values, self._by_text(probe).values
        )
        self.encode = self._by_word if is_cacheable else self._by_text

    def _by_text(self, texts: pa.Array) -> RaggedArray:
        strings = texts.fill_null("").to_pylist()
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]
        return RaggedArray(
            np.fromiter(chain(*ids), np.int32),
            arrays.lengths_to_bounds(list(map(len, ids))),
        )

    def _by_word(self, column: pa.Array) -> RaggedArray:
        texts = RaggedArray.of(column)
        data = texts.values
        split_mask = (data == ord(".")) | (data == ord(","))
        split_mask[1:] &= arrays.in_ascii_range(data[:-1], "a", "z")
        return self._cache.encode(
            texts, Spans.runs(texts, ~arrays.is_ascii_whitespace(data), split_mask)
        )

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode each batch of words as one string for speed, then split the ids by offset."""
        chunks = [RaggedArray(np.empty(0, np.int32), np.zeros(1, np.int64))]
        for batch in batched(words, 512):
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_starts = np.fromiter(chain.from_iterable(encoded.offsets), np.int64)[
                ::2
            ]
            word_starts = arrays.lengths_to_bounds(
                np.fromiter(map(len, batch), np.int64) + 1
            )
            ids = np.array(encoded.ids, np.int32)
            chunks.append(RaggedArray(ids, np.searchsorted(token_starts, word_starts)))
        return RaggedArray.joined(chunks)
