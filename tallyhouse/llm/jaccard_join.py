"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and count shingle frequencies across the distinct texts.
2. Apply a prefix filter: two sets can reach the threshold only if they share one of their rarest
   shingles. For most documents these shingles are all unique, so they are pruned here.
3. Partition the candidates into blocks by size band. Two blocks form a tile if their set sizes are
   compatible and they share a rare shingle, so every possible match falls in exactly one tile.
4. Within a tile, use the Hamming distance between hashed bitmaps to bound each pair's overlap from
   above. Verify the remaining pairs by intersecting their sorted arrays.

Pairs are never emitted. Pairs within the core of a dense cluster, such as form letters that differ
only by a name or a date, are guaranteed to match and need no tile; see `crowds`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.batches import (
    BLOCK_BYTES,
    limit_arrow_batch_size,
    materialize_with_metrics,
)
from tallyhouse.llm.crowds import NO_CORE, link_cores, assign_cores, with_default_core
from tallyhouse.llm.links import assign_components, link_tiles
from tallyhouse.llm.shingles import compute_set_signatures, text_digest
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import materialize

_MAX_BITMAP_BITS = 1 << 13
_SIGNATURE_SCHEMA = "n_shingles long, shared binary, rarest array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have a similarity of ``threshold`` or more.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than ``width`` words
    is a single shingle. A null or blank text has an empty set and matches nothing, not even its
    duplicates. Each row is a separate document, so duplicate rows link to each other. Only the
    ``doc_id`` and ``text`` columns are read. The four size settings never affect the result.
    """

    threshold: float = 0.75
    width: int = 5
    block_bytes: int = BLOCK_BYTES
    # Soft limits on the number of documents and shingles on each side of a tile.
    tile_documents: int = 256
    tile_shingles: int = 1 << 18
    # A group of related texts is a dense cluster if it spans more blocks than this.
    crowd_blocks: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold lies in (0, 1], and a shingle has at least one word."
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

        The component id is the smallest id in the row's connected component, including its own.
        Null ids are ignored, so it is null only if every id in the component is null.
        """
        members, texts = self._classify(documents)
        component = when(col("n_shingles") > 0, col("component_id")).otherwise(
            members.doc_id
        )
        return members.join(texts, "digest").select(
            "doc_id", "n_shingles", component.alias("component_id"), "n_links"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row with the smallest id per connected component, preserving all columns."""
        linked = self._classify(documents)[1].filter("n_links > 0")
        # An id can map to several texts in a component, so break ties by digest.
        sort_key = struct(isnull("first_id"), "first_id", "digest")
        canonical = linked.groupBy("label").agg(
            F.min(sort_key)["digest"].alias("digest")
        )
        keep_flags = linked.select("digest", "first_id").join(
            canonical.withColumn("keeps", lit(True)), "digest", "left"
        )
        rows = documents.select(struct("*").alias("row"), text_digest())
        flagged = lookup_join(
            rows, keep_flags.fillna(False, ["keeps"]), ["digest"], "left"
        )
        deduped = flagged.filter("keeps AND row.doc_id <=> first_id").dropDuplicates(
            ["digest"]
        )
        return flagged.filter("keeps IS NULL").union(deduped).select("row.*")

    def _classify(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the digest of each row and the connected component of each distinct text."""
        limit_arrow_batch_size(documents.sparkSession)
        size = (coalesce(octet_length("text"), lit(0)) + 64).alias("size")
        members = materialize(
            documents.select("doc_id", text_digest(), size), "members"
        )
        distinct_texts = members.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            F.max("size").alias("size"),
        )
        indexed = distinct_texts.withColumn("node", monotonically_increasing_id())
        nodes, metrics = materialize_with_metrics(
            indexed, "texts", F.sum("size").alias("size")
        )

        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil((metrics.size or 0) / self.block_bytes), parallelism)
        signatures = compute_set_signatures(
            documents, self.width, n_blocks, self._describe, _SIGNATURE_SCHEMA
        )
        sets = materialize(signatures, "sets")
        candidates = sets.filter("size(rarest) > 0")
        assigned = self._place(candidates, nodes)
        block_rows = assigned.select("digest", "block", "node", "copies").join(
            candidates, "digest"
        )
        links = link_tiles(
            block_rows.drop("digest", "rarest"), self._tiles(assigned), self._find_links
        )
        links = links.union(link_cores(assigned))

        texts = nodes.join(sets, "digest").join(
            assign_components(nodes, links), "node", "left"
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        texts = texts.select(
            "digest",
            "first_id",
            "n_shingles",
            coalesce("label", "node").alias("label"),
            coalesce("component_id", "first_id").alias("component_id"),
            when(col("n_shingles") > 0, n_links).otherwise(0).alias("n_links"),
        )
        return members, materialize(texts, "classified")

    def _describe(self, sets: RaggedArray, counts: np.ndarray) -> dict[str, pa.Array]:
        """Return each text's set size, its non-unique shingles and the ``rarest`` of those."""
        num, denom = self._ratio
        shared = sets.keep(counts > 1)
        counts = RaggedArray(counts, sets.bounds).keep(counts > 1)
        # A match contains at least ``min_overlap`` shared shingles, so one must be in the prefix.
        min_overlap = np.maximum(-(-sets.lengths * num // denom), 1)
        prefix_sizes = np.maximum(shared.lengths - min_overlap + 1, 0)
        rarest = RaggedArray(
            np.empty(prefix_sizes.sum(), np.int64),
            arrays.lengths_to_bounds(prefix_sizes),
        )
        for row in np.flatnonzero(prefix_sizes):
            order = np.argsort(counts[row], kind="stable")[: prefix_sizes[row]]
            rarest[row][:] = shared[row][order].view(np.int64)
        return {
            "n_shingles": pa.array(sets.lengths),
            "shared": shared.keep(
                np.repeat(prefix_sizes > 0, shared.lengths)
            ).to_binary(),
            "rarest": rarest.to_lists(),
        }

    def _place(self, candidates: DataFrame, nodes: DataFrame) -> DataFrame:
        """Assign each candidate text a ``node``, a ``core`` and exactly one ``block``."""
        keyed = self._homed(candidates).join(
            nodes.select("digest", "node", "copies"), "digest"
        )
        keyed = materialize(keyed, "homed")
        max_salts = F.max("lanes").alias("lanes")
        assigned, metrics = materialize_with_metrics(
            self._in_blocks(with_default_core(keyed)), "placed", max_salts
        )
        if (metrics.lanes or 0) <= self.crowd_blocks:
            return assigned

        samples = assigned.filter(
            (assigned.lanes > self.crowd_blocks) & (assigned.lane == 0)
        )
        sets = candidates.select("digest", "shared")
        lookups = samples.select("digest", "crowd", "lanes"), _find_candidate_clusters(
            keyed, samples
        )
        samples, cluster_candidates = (
            lookup_join(sets, df, ["digest"]) for df in lookups
        )
        input_cols = ["shared", "n_shingles"]
        with_cores = assign_cores(
            keyed, samples, cluster_candidates, input_cols, _centre, self._are_close
        )
        return materialize(self._in_blocks(with_cores), "placed")

    def _homed(self, candidates: DataFrame) -> DataFrame:
        """Assign each text a size ``band`` and a blocking key, ``home``.

        The key is the most frequent of its rarest shingles, so near-duplicates likely share it.
        """
        postings = candidates.select(
            "digest", "n_shingles", explode("rarest").alias("shingle")
        )
        counts = materialize(
            postings.groupBy("shingle").count().filter("count > 1"), "popular"
        )
        base = max(1 / self.threshold, 1.1)
        return (
            postings.join(counts, "shingle")
            .groupBy("digest", "n_shingles")
            .agg(collect_list(struct("count", "shingle")).alias("posts"))
            .withColumn("home", array_max("posts")["shingle"])
            .withColumn("band", floor(log(base, "n_shingles")))
            .withColumn("rarest", col("posts.shingle"))
            .drop("posts")
        )

    def _in_blocks(self, keyed: DataFrame) -> DataFrame:
        """Group texts into blocks by band and core (or ``home`` if none), salting large groups."""
        fallback_key = when(col("core") == NO_CORE, col("home"))
        grouped = keyed.withColumn("crowd", xxhash64("core", "band", fallback_key))
        load_factors = (
            count("*") / self.tile_documents,
            F.sum("n_shingles") / self.tile_shingles,
        )
        salt_counts = grouped.groupBy("crowd").agg(
            ceil(greatest(*load_factors)).alias("lanes")
        )
        joined = lookup_join(
            grouped, salt_counts.filter("lanes > 1"), ["crowd"], "left"
        )
        salt = pmod(xxhash64("digest"), coalesce("lanes", lit(1)))
        return joined.withColumns({"lane": salt, "block": xxhash64("crowd", salt)})

    def _tiles(self, assigned: DataFrame) -> DataFrame:
        """Return the block pairs whose texts share a rare shingle and have compatible sizes."""
        postings = assigned.select(
            "core", "block", "n_shingles", explode("rarest").alias("shingle")
        )
        size_bounds = F.min("n_shingles").alias("least"), F.max("n_shingles").alias(
            "most"
        )
        index = postings.groupBy("shingle", "core", "block").agg(*size_bounds)
        non_core = index.filter(index.core == NO_CORE)
        in_core = index.filter(index.core != NO_CORE)
        non_core_pairs = non_core.alias("a").join(index.alias("b"), "shingle")
        non_core_pairs = non_core_pairs.filter("a.core != b.core OR a.block <= b.block")
        # Include the other core in the join key so blocks of the same core are never paired.
        right = in_core.withColumnRenamed("core", "other")
        left = in_core.join(right.select("shingle", "other").distinct(), "shingle")
        left = left.filter("core < other")
        cross_core_pairs = left.alias("a").join(right.alias("b"), ["shingle", "other"])

        num, denom = self._ratio
        size_filter = f"a.least * {num} <= b.most * {denom} AND b.least * {num} <= a.most * {denom}"
        tiles = (
            df.filter(size_filter).select("a.block", "b.block")
            for df in (non_core_pairs, cross_core_pairs)
        )
        return DataFrame.union(*(df.toDF("left", "right") for df in tiles)).distinct()

    def _are_close(
        self, centres: pa.Array, shared: pa.Array, sizes: pa.Array
    ) -> list[np.ndarray]:
        """Check whether each set differs from its centre by at most half of what a match allows.

        The intersection of two sets contains the centre minus the shingles either is missing, and
        their union is at most the centre plus their extra shingles.
        """
        num, denom = self._ratio
        centre_sets = RaggedArray.of(centres, np.uint64)
        sets = RaggedArray.of(shared, np.uint64)
        common = (
            np.intersect1d(centre_sets[row], sets[row], True)
            for row in range(len(sets))
        )
        overlaps = np.fromiter(map(len, common), np.int64)
        n_missing = centre_sets.lengths - overlaps
        n_extra = sizes.to_numpy() - overlaps
        return [
            2 * (denom * n_missing + num * n_extra)
            <= (denom - num) * centre_sets.lengths
        ]

    def _find_links(
        self, left: pa.StructArray, right: pa.StructArray, pair_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        num, denom = self._ratio
        size_sums = np.add.outer(
            *(side.field("n_shingles").to_numpy() for side in (left, right))
        )
        min_overlap = -(-size_sums * num // (num + denom))
        left_sets, right_sets = (
            RaggedArray.of(side.field("shared"), np.uint64) for side in (left, right)
        )
        linked = pair_mask & (
            overlap_upper_bounds(left_sets, right_sets) >= min_overlap
        )
        for row in np.flatnonzero(linked.any(axis=1)):
            cols = np.flatnonzero(linked[row])
            linked[row, cols] = (
                _count_overlaps(left_sets[row], right_sets, cols)
                >= min_overlap[row, cols]
            )
        return np.nonzero(linked)

    @property
    def _ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def overlap_upper_bounds(left_sets: RaggedArray, right_sets: RaggedArray) -> np.ndarray:
    """Return an upper bound on the overlap of every left set with every right set.

    Each bit that differs between two bitmaps implies an element present in only one of the sets.
    """
    max_size = int(max(left_sets.lengths.max(), right_sets.lengths.max(), 16))
    n_bits = min(2 << max_size.bit_length(), _MAX_BITMAP_BITS)
    left_bitmaps = _build_bitmaps(left_sets, n_bits)
    right_bitmaps = _build_bitmaps(right_sets, n_bits)
    distances = [
        np.bitwise_count(right_bitmaps ^ row).sum(1, dtype=np.int64)
        for row in left_bitmaps
    ]
    bound = (np.add.outer(left_sets.lengths, right_sets.lengths) - distances) // 2
    return np.minimum(bound, np.minimum.outer(left_sets.lengths, right_sets.lengths))


def _build_bitmaps(sets: RaggedArray, n_bits: int) -> np.ndarray:
    flags = np.zeros((len(sets), n_bits), bool)
    flags[sets.rows(), sets.values.view(np.int64) & (n_bits - 1)] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def _count_overlaps(
    query: np.ndarray, sets: RaggedArray, rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the sorted array ``query`` with each set at ``rows``."""
    lengths = sets.lengths[rows]
    elements = sets.values[arrays.concat_ranges(sets.bounds[rows], lengths)]
    present = query.take(np.searchsorted(query, elements), mode="clip") == elements
    return np.add.reduceat(
        present, arrays.lengths_to_bounds(lengths)[:-1], dtype=np.int64
    )


def _find_candidate_clusters(keyed: DataFrame, samples: DataFrame) -> DataFrame:
    """Pair each text with the largest cluster for each of its rare shingles and nearby bands."""
    shingle = explode("rarest").alias("shingle")
    largest_cluster = F.max(struct("lanes", "crowd"))["crowd"].alias("crowd")
    cluster_index = samples.select(
        "crowd", "lanes", col("band").alias("crowd_band"), shingle
    )
    cluster_index = cluster_index.groupBy("shingle", "crowd_band").agg(largest_cluster)
    text_cols = ["digest", "node", "n_shingles"]
    joined = lookup_join(
        keyed.select(*text_cols, "band", shingle), cluster_index, ["shingle"]
    )
    return (
        joined.filter("abs(band - crowd_band) <= 1")
        .select(*text_cols, "crowd")
        .distinct()
    )


def _centre(shared: pa.Array) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    shingles, counts = np.unique(
        RaggedArray.of(shared, np.uint64).values, return_counts=True
    )
    return shingles[2 * counts > len(shared)]
