"""Incremental, reversible removal of lines that are repeated across many documents.

A table tracks the exact document frequency of every line. When an insert or delete moves a count
across the threshold, the line is added to or removed from its shard's cuckoo filter. Lookups check
the filter first and verify each hit against the shard's exact keys to rule out false positives.
"""

from __future__ import annotations

import json
import math
import zlib
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, explode, length, lit, sequence
from xxhash import xxh3_128_digest

from tallyhouse.llm import batches
from tallyhouse.llm.cuckoo import CuckooFilter
from tallyhouse.sources import files

KEY_BYTES = 16
_COUNTS_SCHEMA = "key binary, documents long"
_FILTERS_SCHEMA = "shard long, filter binary, keys binary"
_STRIPPED_SCHEMA = """
    text string, n_lines long, n_dropped long,
    dropped array<struct<position: long, line: string>>"""


@dataclass(frozen=True)
class LineIndex:
    """Tracks lines that occur in at least ``min_documents`` documents. Updates return a new index.

    Text is split on ``\\n``. A line's key is its 128-bit digest after trimming ASCII whitespace and
    lowercasing A to Z. Blank lines have no key and are never removed. Every row, including a
    duplicate, counts as one document, regardless of how often a line occurs in it. A null or empty
    text is treated as one empty line.
    """

    min_documents: int
    shards: int
    counts: DataFrame
    filters: DataFrame
    filter_bytes: int = 0

    @classmethod
    def empty(
        cls, spark: SparkSession, min_documents: int = 10, shards: int | None = None
    ) -> LineIndex:
        """Create an empty index, with one shard per shuffle partition by default.

        The shard count is fixed. A task loads one shard, at about 20 bytes per repeated line.
        """
        if min_documents < 1:
            raise ValueError("A line must lie in at least one document to be removed.")
        shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in (_COUNTS_SCHEMA, _FILTERS_SCHEMA)
        )
        return cls(min_documents, shards, *tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        """Load an index that was fully written by `save`."""
        if not (settings := files.read_bytes(spark, f"{path}/settings.json")):
            raise FileNotFoundError(f"No line index was finished in {path}.")
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{path}/counts")
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
        return cls(counts=counts, filters=filters, **json.loads(settings))

    def save(self, path: str) -> None:
        """Write this version of the index to a new directory."""
        self.counts.write.parquet(f"{path}/counts")
        self.filters.write.parquet(f"{path}/filters")
        names = "min_documents", "shards", "filter_bytes"
        settings = json.dumps({name: getattr(self, name) for name in names})
        files.write_bytes(
            self.counts.sparkSession, f"{path}/settings.json", settings.encode()
        )

    def insert(self, documents: DataFrame) -> LineIndex:
        """Return a new index with these documents added."""
        return self._changed_by(documents, 1)

    def delete(self, documents: DataFrame) -> LineIndex:
        """Return a new index without these documents, whose texts must match those inserted."""
        return self._changed_by(documents, -1)

    def strip(
        self,
        documents: DataFrame,
        broadcast_bytes: int = batches.BROADCAST_BYTES,
        block_bytes: int = batches.BLOCK_BYTES,
    ) -> DataFrame:
        """Remove repeated lines from ``text`` and add ``n_lines``, ``n_dropped`` and ``dropped``.

        `restore_lines` reverses this. Nulls are preserved, and a text with all lines removed
        becomes empty. Existing columns with the output names are overwritten; others are kept. If
        the shards total at most ``broadcast_bytes``, they are broadcast and no text is shuffled.
        Otherwise, documents are partitioned into blocks whose lines are looked up in the shards.
        """
        if self.filter_bytes > broadcast_bytes:
            return self._strip_in_blocks(documents, block_bytes)
        n_shards = self.shards
        get_shards = batches.broadcast_per_worker(
            documents.sparkSession,
            self.filters.toArrow().to_pylist(),
            lambda rows: {
                row["shard"]: _Shard(row["filter"], row["keys"]) for row in rows
            },
        )

        def is_repeated(key: bytes) -> bool:
            return key in get_shards().get(zlib.crc32(key) % n_shards, ())

        return batches.with_batch_columns(
            documents, ["text"], _make_line_stripper(is_repeated), _STRIPPED_SCHEMA
        )

    def _strip_in_blocks(self, documents: DataFrame, block_bytes: int) -> DataFrame:
        n_blocks = batches.estimate_block_count(documents, "text", block_bytes)
        block = batches.hash_block_id(n_blocks, "doc_id", "text")
        # Deduplicate lookups per block, and salt shards so each replica gets about a block's lines.
        n_salts = math.ceil(n_blocks / self.shards)
        lookups = _explode_line_keys(
            documents.select(block.alias("block"), "text")
        ).distinct()
        lookups = lookups.withColumns(
            {"shard": self._shard(), "lane": F.col("block") % n_salts}
        )
        salts = explode(sequence(lit(0).cast("long"), lit(n_salts - 1)))
        replicas = self.filters.withColumn("lane", salts).groupBy("shard", "lane")

        def find_repeated_keys(stored: pa.Table, queries: pa.Table) -> pa.Table:
            shard = _Shard.of(stored)
            repeated = pa.array(
                [key in shard for key in queries["key"].to_pylist()], pa.bool_()
            )
            return queries.select(["block", "key"]).filter(repeated)

        def make_stripper(matches: pa.Table) -> batches.BatchFunction:
            return _make_line_stripper(set(matches["key"].to_pylist()).__contains__)

        cogrouped = replicas.cogroup(lookups.groupBy("shard", "lane"))
        matches = cogrouped.applyInArrow(find_repeated_keys, "block long, key binary")
        return batches.with_cogrouped_columns(
            documents, ["text"], block, matches, make_stripper, _STRIPPED_SCHEMA
        )

    def _changed_by(self, documents: DataFrame, delta: int) -> LineIndex:
        changes = _explode_line_keys(documents.select("text")).select(
            "key", lit(delta), lit(0)
        )
        existing = self.counts.withColumn("before", F.col("documents"))
        sums = (F.sum(name).alias(name) for name in ("documents", "before"))
        min_count = F.min("documents").alias("lowest")
        totals = existing.union(changes).groupBy("key").agg(*sums)
        merged, metrics = batches.materialize_with_metrics(totals, "lines", min_count)
        if (metrics.lowest or 0) < 0:
            raise ValueError("A document to delete has a line that was never inserted.")

        is_repeated = F.col("documents") >= self.min_documents
        crossed = merged.filter(is_repeated != (F.col("before") >= self.min_documents))
        crossed = crossed.select(
            self._shard().alias("shard"), "key", is_repeated.alias("enters")
        )
        cogrouped = self.filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
        size = F.sum(length("filter") + length("keys")).alias("size")
        filters, metrics = batches.materialize_with_metrics(
            cogrouped.applyInArrow(_update_shard, _FILTERS_SCHEMA), "filters", size
        )
        counts = merged.filter("documents > 0").drop("before")
        return replace(
            self, counts=counts, filters=filters, filter_bytes=metrics.size or 0
        )

    def _shard(self) -> Column:
        return crc32("key") % self.shards


def drop_repeated_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Index a corpus and remove its repeated lines with `LineIndex.strip`."""
    index = LineIndex.empty(documents.sparkSession, min_documents)
    return index.insert(documents).strip(documents)


def restore_lines(stripped: DataFrame) -> DataFrame:
    """Restore the lines removed by `LineIndex.strip` and drop the columns it added."""

    def restore_batch(
        texts: pa.Array, dropped: pa.Array, line_counts: pa.Array
    ) -> list[list]:
        restored = []
        for text, entries, n_lines in zip(
            *(col.to_pylist() for col in (texts, dropped, line_counts))
        ):
            if entries:
                retained, removed = iter(text.split("\n")), {
                    x["position"]: x["line"] for x in entries
                }
                text = "\n".join(
                    removed[i] if i in removed else next(retained)
                    for i in range(n_lines)
                )
            restored.append(text)
        return [restored]

    restored = batches.with_batch_columns(
        stripped, ["text", "dropped", "n_lines"], restore_batch, "text string"
    )
    return restored.drop("n_lines", "n_dropped", "dropped")


class _Shard:
    """One shard's repeated lines: a cuckoo filter backed by sorted keys for exact lookups."""

    def __init__(self, table: bytes, keys: bytes) -> None:
        self.filter = CuckooFilter(table)
        self._keys = keys
        self._places = range(0, len(keys), KEY_BYTES)

    @classmethod
    def of(cls, stored: pa.Table) -> _Shard:
        if not len(stored):
            return cls(CuckooFilter().to_bytes(), b"")
        return cls(stored["filter"][0].as_py(), stored["keys"][0].as_py())

    def __contains__(self, key: bytes) -> bool:
        if key not in self.filter:
            return False
        return (
            self._key_at(KEY_BYTES * bisect_left(self._places, key, key=self._key_at))
            == key
        )

    def keys(self) -> set[bytes]:
        return set(map(self._key_at, self._places))

    def _key_at(self, offset: int) -> bytes:
        return self._keys[offset : offset + KEY_BYTES]


def _update_shard(
    number: tuple[pa.Scalar], stored: pa.Table, crossed: pa.Table
) -> pa.Table:
    """Return the shard after adding or removing the keys whose counts crossed the threshold."""
    shard = _Shard.of(stored)
    changes = sorted(zip(crossed["key"].to_pylist(), crossed["enters"].to_pylist()))
    keys = sorted(shard.keys() ^ {key for key, _ in changes})
    for key, is_insert in changes:
        if not is_insert:
            shard.filter.remove(key)
    all_inserted = all(shard.filter.add(key) for key, is_insert in changes if is_insert)
    table = (shard.filter if all_inserted else CuckooFilter.holding(keys)).to_bytes()
    return pa.table(
        {"shard": [number[0].as_py()], "filter": [table], "keys": [b"".join(keys)]}
    )


def _hash_line(line: bytes) -> bytes | None:
    return xxh3_128_digest(trimmed.lower()) if (trimmed := line.strip()) else None


def _explode_line_keys(df: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per distinct line ``key``, dropping the text."""

    def compute_keys(texts: pa.Array) -> list[list]:
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return [
            [
                list(set(map(_hash_line, text.split(b"\n"))) - {None})
                for text in raw_texts
            ]
        ]

    keyed = batches.with_batch_columns(df, ["text"], compute_keys, "keys array<binary>")
    return keyed.withColumn("key", explode("keys")).drop("text", "keys")


def _make_line_stripper(is_repeated: Callable[[bytes], bool]) -> batches.BatchFunction:
    def strip_lines(text: bytes | None) -> tuple:
        retained, dropped = [], []
        for position, line in enumerate((text or b"").split(b"\n")):
            if (key := _hash_line(line)) and is_repeated(key):
                dropped.append((position, line))
            else:
                retained.append(line)
        return (
            b"\n".join(retained) if dropped else text,
            position + 1,
            len(dropped),
            dropped,
        )

    return lambda texts: list(
        zip(*map(strip_lines, texts.cast(pa.binary()).to_pylist()))
    )
