"""Compute word shingles and their document frequencies over the distinct texts of a corpus.

Counts are pre-aggregated per block of texts before the shuffle, so even a passage shared by a third
of the corpus does not cause skew. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, unhex

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.batches import hash_block_id, slice_by_size

_MAX_CACHED_TEXTS = 200_000

# Takes per-text shingle sets and each shingle's document frequency. Returns columns by name.
SignatureFunction = Callable[[RaggedArray, np.ndarray], dict[str, pa.Array]]


def text_digest() -> Column:
    """Return a 128-bit hash of ``text`` as the column ``digest``, treating null as empty."""
    return unhex(sha2(coalesce("text", lit("")), 256).substr(1, 32)).alias("digest")


def compute_set_signatures(
    documents: DataFrame,
    shingle_size: int,
    num_blocks: int,
    signature_fn: SignatureFunction,
    schema: str,
) -> DataFrame:
    """Return each distinct text's ``digest`` and the ``schema`` columns from ``signature_fn``.

    Shingles are counted by hash prefix: the leading bits select a range and the next 32 are
    shuffled as the key. A prefix collision only overestimates a shingle's frequency.
    """
    shift = 32 - (num_blocks - 1).bit_length()
    texts = documents.select(text_digest(), col("text").cast("binary"))
    # Both consumers of this shuffle read the same columns, so Spark reuses the exchange.
    texts = (
        texts.mapInArrow(_deduplicate_within_partition, texts.schema)
        .withColumn("block", hash_block_id(num_blocks, "digest"))
        .repartition("block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )

    def shingle_block(block: pa.Table) -> RaggedArray:
        chunks = (
            block["text"][row_slice] for row_slice in slice_by_size(block["text"])
        )
        return RaggedArray.joined(
            [shingle_sets(RaggedArray.of(chunk), shingle_size) for chunk in chunks]
        )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        keys = np.sort(shingle_block(block).values >> shift)
        key_bounds = arrays.run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        counts = np.diff(key_bounds).astype(np.uint32)
        range_bounds = arrays.run_bounds(keys >> 32)
        return pa.table(
            {
                "block": np.full(len(range_bounds) - 1, block["block"][0].as_py()),
                "range": (keys[range_bounds[:-1]] >> 32).astype(np.int64),
                "keys": RaggedArray(keys.astype(np.uint32), range_bounds).to_binary(),
                "counts": RaggedArray(counts, range_bounds).to_binary(),
            }
        )

    def compute_block_signatures(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        shingles = shingle_block(block)
        counts = _lookup_counts(
            shared_counts.sort_by("range"), shingles.values >> shift
        )
        return pa.table({"digest": block["digest"], **signature_fn(shingles, counts)})

    counts_schema = "block long, range long, keys binary, counts binary"
    by_range = texts.applyInArrow(count_block_shingles, counts_schema).groupBy("range")
    shared_counts = by_range.applyInArrow(
        _count_shared_shingles, counts_schema
    ).groupBy("block")
    return texts.cogroup(shared_counts).applyInArrow(
        compute_block_signatures, f"digest binary, {schema}"
    )


def shingle_sets(texts: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text, in ascending order."""
    is_upper = arrays.in_ascii_range(texts.values, "A", "Z")
    lowercased = RaggedArray(texts.values + is_upper * np.uint8(32), texts.bounds)
    words = arrays.find_words(lowercased).hashes(lowercased)
    # Pad short, non-empty texts with a sentinel hash so that each yields exactly one shingle.
    padding = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 1)
    shingles = arrays.ngram_hashes(
        RaggedArray(padded, words.bounds + arrays.lengths_to_bounds(padding)),
        shingle_size,
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.bounds] = True
    return shingles.keep(is_first[:-1])


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop duplicates before the shuffle, avoiding Spark's sort-based aggregation of texts."""
    seen: set[bytes] = set()
    for batch in batches:
        if len(seen) > _MAX_CACHED_TEXTS:
            seen.clear()
        digests = enumerate(batch["digest"].to_pylist())
        unseen_rows = {digest: row for row, digest in digests if digest not in seen}
        seen.update(unseen_rows)
        yield batch.take(pa.array(unseen_rows.values(), pa.int64()))


def _count_shared_shingles(sent: pa.Table) -> pa.Table:
    """Return, for each block, the global counts of its shingles that occur in multiple texts."""
    keys = RaggedArray.of(sent["keys"], np.uint32)
    counts = RaggedArray.of(sent["counts"], np.uint32)
    indices = np.arange(len(keys.values), dtype=np.uint64)
    packed = np.sort(keys.values.astype(np.uint64) << 32 | indices)
    order = packed.astype(np.uint32)
    key_bounds = arrays.run_bounds(packed >> 32)
    sums = np.add.reduceat(counts.values[order], key_bounds[:-1], dtype=np.int64)
    totals = np.empty(len(order), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sums, np.iinfo(np.uint32).max), np.diff(key_bounds)
    )
    shared_keys = keys.keep(totals > 1)
    columns = {
        "block": sent["block"],
        "range": sent["range"],
        "keys": shared_keys.to_binary(),
        "counts": RaggedArray(totals, keys.bounds).keep(totals > 1).to_binary(),
    }
    return pa.table(columns).filter(shared_keys.lengths > 0)


def _lookup_counts(shared_counts: pa.Table, query_keys: np.ndarray) -> np.ndarray:
    """Look up each key in a block's shared shingle counts, defaulting to 1."""
    if not len(shared_counts):
        return np.ones(len(query_keys), np.uint32)
    low_bits = RaggedArray.of(shared_counts["keys"], np.uint32)
    counts = RaggedArray.of(shared_counts["counts"], np.uint32)
    keys = (
        np.repeat(
            shared_counts["range"].to_numpy().astype(np.uint64) << 32, low_bits.lengths
        )
        | low_bits.values
    )
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, counts.values[indices], 1)
