"""Best-fit decreasing bin packing of tokenized documents into training sequences.

Documents are hash-partitioned into pools of a few thousand, which are packed in parallel. At that
pool size, padding overhead is well under 1% of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges
from tallyhouse.llm.batches import hash_block_id, estimate_block_count
from tallyhouse.llm.tokenizing import tokenize

POOL_BYTES = 8 << 20
# Pools with more bytes of token ids than this, e.g. from many duplicate rows, are packed in parts.
_MAX_POOL_BYTES = 64 << 20
_PIECES_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    vocabulary: str,
    eos_id: int,
    seq_len: int,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """`tokenize` documents and `pack` them, in pools of about ``pool_bytes`` of text."""
    n_pools = estimate_block_count(documents, "text", pool_bytes)
    return pack(
        tokenize(documents.select("doc_id", "text"), vocabulary, eos_id),
        seq_len,
        n_pools,
    )


def pack(tokenized: DataFrame, seq_len: int, n_pools: int) -> DataFrame:
    """Pack the ``ids`` of each ``doc_id`` into sequences of at most ``seq_len`` tokens.

    Only documents longer than ``seq_len`` are split, into full-length chunks and a remainder. Each
    chunk is a row with its ``start`` in the document, its ``length`` and ``ids``, the document's
    ``doc_tokens``, and its ``sequence_id`` and ``offset``. Sequence ids are unique but not
    consecutive. Duplicate rows and rows with a null id are packed too; null or empty ``ids``
    produce no chunks. Chunks of equal length are ordered by ``doc_id``. Other columns are ignored.
    """
    if seq_len < 1 or n_pools < 1:
        raise ValueError(
            "Packing needs a window of at least one token, and at least one pool."
        )

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for table in _coalesce_batches(batches):
            table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
            ids = RaggedArray.of(table["ids"], np.uint32)
            n_chunks = -(-ids.lengths // seq_len)
            rows = np.repeat(np.arange(len(ids)), n_chunks)
            starts = concat_ranges(0, n_chunks) * seq_len
            lengths = np.minimum(ids.lengths[rows] - starts, seq_len)
            sequence_ids, offsets = best_fit_decreasing(lengths.tolist(), seq_len)
            columns = {
                "doc_id": table["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "ids": RaggedArray(ids.values, lengths_to_bounds(lengths)).to_binary(),
                "doc_tokens": ids.lengths[rows],
                "sequence_id": (n_sequences + sequence_ids) * n_pools
                + table["pool"][0].as_py(),
                "offset": offsets,
            }
            n_sequences += sequence_ids.max() + 1
            yield from pa.table(columns).to_batches(max_chunksize=512)

    pooled = tokenized.select(
        "doc_id", "ids", hash_block_id(n_pools, "doc_id", "ids").alias("pool")
    )
    schema = StructType([pooled.schema["doc_id"], *StructType.fromDDL(_PIECES_SCHEMA)])
    return (
        pooled.filter(F.length("ids") > 0)
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(chunks: DataFrame, seq_len: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``n_tokens`` and ``ids``.

    Each sequence is padded to ``seq_len`` unless its length is already a power of two.
    """
    ordered = array_sort(collect_list(struct("offset", F.hex("ids").alias("digits"))))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_join(ordered["digits"], "").alias("digits"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        seq_len - col("n_tokens")
    )
    padding = repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    return sequences.withColumn("ids", unhex(concat("digits", padding))).drop("digits")


def best_fit_decreasing(
    lengths: Sequence[int], seq_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence id and offset, packing longest first into the tightest fit."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins = _CapacitySegmentTree(seq_len)
    n_sequences = 0
    for chunk in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        if best_fit := open_bins.take_tightest(lengths[chunk]):
            sequence_id, capacity = best_fit
        else:
            sequence_id = n_sequences
            capacity = seq_len
            n_sequences = n_sequences + 1
        sequence_ids[chunk], offsets[chunk] = sequence_id, seq_len - capacity
        if capacity > lengths[chunk]:
            open_bins.put(sequence_id, capacity - lengths[chunk])
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """A segment tree over remaining capacities. Each node stores the maximum in its subtree."""

    def __init__(self, seq_len: int) -> None:
        self._leaves = 1 << (seq_len - 1).bit_length()
        self._most = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def put(self, sequence_id: int, capacity: int) -> None:
        self._with_room.setdefault(capacity, []).append(sequence_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence and return its id and capacity, or None if nothing fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return sequence_id, capacity

    def _set(self, capacity: int, value: int) -> None:
        node = self._leaves + capacity
        while node and self._most[node] != value:
            self._most[node] = value
            node, value = node // 2, max(value, self._most[node ^ 1])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= _MAX_POOL_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
