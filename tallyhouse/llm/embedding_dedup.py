"""Find near-duplicate embeddings with an inverted multi-index.

Each distinct vector is assigned to its nearest cell and probes the next nearest ones, computing its
exact cosine similarity with the vectors assigned there. For vectors in different cells, only the
one in the lower-numbered cell probes the other's, so each pair is compared at most once. Large
cells are split into blocks, and pairs in a cluster's core link without comparison; see `crowds`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.batches import (
    with_batch_columns,
    collect_sample,
    materialize_with_metrics,
)
from tallyhouse.llm.crowds import NO_CORE, link_cores, assign_cores, with_default_core
from tallyhouse.llm.links import assign_components, link_tiles
from tallyhouse.llm.multi_index import MultiIndex
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.files import materialize

_CALIBRATION_PAIRS = 4096
_ROWS_PER_CHUNK = 256
# Well above the rounding error of a cosine, so rounding can never put a vector in a core.
_MARGIN = 1e-9


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links only rows whose ``embedding`` values have a cosine similarity of ``threshold`` or more.

    Enough cells are probed to reach ``target_recall`` for pairs exactly at the threshold; recall is
    higher for closer pairs. Recall is then measured by brute force, comparing ``audit_queries``
    vectors against all others, and the probe count is increased while it is below the target.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never link.
    Neither do vectors of different dimensions; the recall applies to the most common dimension.
    Each row counts as a separate vector, so duplicate rows link with each other. Only the columns
    ``vec_id`` and ``embedding`` are read.
    """

    threshold: float = 0.95
    target_recall: float = 0.99
    # The maximum number of vectors used to fit the codebooks, and the target mean cell size.
    sample_size: int = 16_384
    cell_size: int = 128
    audit_queries: int = 256
    # Vectors per side of a tile. Cells with more than ``crowd_blocks`` blocks are checked for cores.
    block_size: int = 1024
    crowd_blocks: int = 2

    def classes(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall`` for each row.

        The component id is the smallest non-null id in the row's connected component, and the row
        with that id is kept. The measured recall is null if the audit queries had no links.
        """
        vector = col("embedding")
        key = struct(
            xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")
        )
        keyed_df = vectors.select(
            "vec_id", vector, when(_is_valid_vector(vector), key).alias("key")
        )
        valid_df = keyed_df.filter("key IS NOT NULL")
        distinct_df = valid_df.groupBy("key").agg(
            F.min("vec_id").alias("first_id"),
            count("*").alias("copies"),
            first(vector).alias("embedding"),
        )
        nodes, metrics = materialize_with_metrics(
            distinct_df.withColumn("node", monotonically_increasing_id()), "vectors"
        )
        visits, recall = self._search(nodes, metrics.rows)
        visits = self._with_cores(materialize(visits, "visits"))
        links = link_tiles(*self._tiles(visits), self._find_links).union(
            link_cores(visits)
        )

        components = nodes.join(assign_components(nodes, links), "node", "left").select(
            "key",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component_id", "first_id").alias("component_id"),
        )
        classified_df = valid_df.join(materialize(components, "classified"), "key")
        invalid_df = keyed_df.filter("key IS NULL").select("vec_id", lit(0), "vec_id")
        is_canonical = col("vec_id").eqNullSafe(col("component_id"))
        result_df = classified_df.select("vec_id", "n_links", "component_id").union(
            invalid_df
        )
        return result_df.withColumns(
            {"kept": is_canonical, "recall": lit(recall).cast("double")}
        )

    def _search(
        self, nodes: DataFrame, num_nodes: int
    ) -> tuple[DataFrame, float | None]:
        """Return the nodes with the ``cells`` that each one probes, and the measured recall."""
        sample = collect_sample(
            nodes.select("embedding"), num_nodes, self.sample_size, "embedding"
        )[0]
        width = (
            pc.mode(pc.list_value_length(sample))[0]["mode"].as_py() if num_nodes else 1
        )
        points = (
            _to_unit_vectors(sample.combine_chunks(), width)
            if num_nodes
            else np.ones((1, 1))
        )
        # A large near-duplicate cluster would attract many centroids, forcing every vector to
        # probe that many cells.
        deduped = self._without_near_copies(points)
        index = MultiIndex.fit(
            deduped, min(math.isqrt(num_nodes // self.cell_size) + 1, len(deduped))
        )

        num_probes, queries = (
            self._calibrate(index, deduped),
            points[: self.audit_queries],
        )
        recall = self._measure(nodes, index, num_probes, queries)
        while (
            recall is not None
            and recall < self.target_recall
            and num_probes < index.cells
        ):
            num_probes *= 2
            recall = self._measure(nodes, index, num_probes, queries)

        def find_probe_cells(embeddings: pa.Array) -> list[list]:
            return [
                list(index.traverse(_to_unit_vectors(embeddings, width), num_probes))
            ]

        visits = with_batch_columns(
            nodes, ["embedding"], find_probe_cells, "cells array<long>"
        )
        return visits.withColumn("width", size("embedding")), recall

    def _without_near_copies(self, points: np.ndarray) -> np.ndarray:
        """Drop points that are near-duplicates of any earlier point."""
        points_f32 = points.astype(np.float32)
        keep_masks = []
        for start in range(0, len(points_f32), _ROWS_PER_CHUNK):
            end = start + _ROWS_PER_CHUNK
            is_match = points_f32[start:end] @ points_f32[:end].T >= self.threshold
            keep_masks.append(~np.tril(is_match, start - 1).any(axis=1))
        return points[np.concatenate(keep_masks)]

    def _calibrate(self, index: MultiIndex, points: np.ndarray) -> int:
        """Find the probe count that meets the target recall on synthetic pairs at the threshold."""
        rng = np.random.default_rng(0)
        anchors = points[rng.integers(len(points), size=_CALIBRATION_PAIRS)]
        noise = rng.normal(size=anchors.shape)
        noise = _l2_normalize(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        neighbors = self.threshold * anchors + math.sqrt(1 - self.threshold**2) * noise

        primary_cells = np.hstack(
            [index.traverse(anchors, 1), index.traverse(neighbors, 1)]
        )
        queries = np.where(
            primary_cells[:, :1] <= primary_cells[:, 1:], anchors, neighbors
        )
        max_probes = 32
        while True:
            hits = index.traverse(queries, max_probes) == primary_cells.max(
                axis=1, keepdims=True
            )
            meets_target = np.cumsum(hits.sum(axis=0)) >= self.target_recall * len(
                anchors
            )
            if meets_target.any() or max_probes >= index.cells:
                return 1 + int((~meets_target).sum())
            max_probes *= 2

    def _measure(
        self, nodes: DataFrame, index: MultiIndex, num_probes: int, queries: np.ndarray
    ) -> float | None:
        """Measure search recall on the queries' links to other vectors; None if there are none."""
        query_probes = index.traverse(queries, num_probes)
        width = queries.shape[1]

        def count_links(embeddings: pa.Array) -> np.ndarray:
            vectors = _to_unit_vectors(embeddings, width)
            is_match = queries @ vectors.T >= self.threshold
            counts = np.zeros((2, len(vectors)), np.int64)
            matches = np.flatnonzero(is_match.any(axis=0))
            match_probes = index.traverse(vectors[matches], num_probes)
            for query in np.flatnonzero(is_match.any(axis=1)):
                mask = is_match[query, matches] & (
                    vectors[matches] != queries[query]
                ).any(axis=1)
                neighbors = matches[mask]
                cells = query_probes[query]
                neighbor_cells = match_probes[mask]
                forward_hit = np.isin(neighbor_cells[:, 0], cells)
                reverse_hit = (neighbor_cells == cells[0]).any(axis=1)
                counts[0, neighbors] += 1
                counts[1, neighbors] += np.where(
                    cells[0] <= neighbor_cells[:, 0], forward_hit, reverse_hit
                )
            return counts

        same_width_df = nodes.filter(size("embedding") == width)
        counts_df = with_batch_columns(
            same_width_df, ["embedding"], count_links, "links long, met long"
        )
        total_links, found_links = counts_df.agg(F.sum("links"), F.sum("met")).first()
        return found_links / total_links if total_links else None

    def _with_cores(self, visits: DataFrame) -> DataFrame:
        """Add each vector's ``core``, chosen from the oversized cells that it probes."""
        assigned = visits.withColumn("crowd", xxhash64("width", col("cells")[0]))
        block_counts = assigned.groupBy("crowd").agg(self._lanes())
        large_cells, metrics = materialize_with_metrics(
            block_counts.filter(col("lanes") > self.crowd_blocks), "crowds"
        )
        if not metrics.rows:
            return with_default_core(visits)

        samples = lookup_join(assigned, large_cells, ["crowd"]).filter(
            "pmod(xxhash64(key), lanes) = 0"
        )
        candidates = visits.withColumn("cell", explode("cells"))
        candidates = candidates.withColumn("crowd", xxhash64("width", "cell"))
        return assign_cores(
            visits, samples, candidates, ["embedding"], self._centre, self._are_close
        )

    def _centre(self, embeddings: pa.Array) -> np.ndarray:
        """Return the unnormalized centroid of the vector with the most links and its neighbors."""
        vectors = _to_unit_vectors(embeddings, len(embeddings[0]))
        adjacency = vectors @ vectors.T >= self.threshold
        return vectors[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0)

    def _are_close(
        self, centroid_bytes: pa.Array, embeddings: pa.Array
    ) -> list[np.ndarray]:
        """Check whether each vector is within half the threshold angle of its centroid."""
        centroids = RaggedArray.of(centroid_bytes, np.float64)
        width = int(centroids.lengths.max())
        products = _to_unit_vectors(centroids.to_lists(), width) * _to_unit_vectors(
            embeddings, width
        )
        return [products.sum(axis=1) >= math.sqrt((1 + self.threshold) / 2) + _MARGIN]

    def _tiles(self, visits: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return blocks of each cell's assigned and probing vectors, and block pairs to compare."""
        primary_cell = col("cells")[0]
        probes = visits.withColumn("cell", explode("cells")).filter(
            col("cell") >= primary_cell
        )
        probes = probes.withColumn("resident", col("cell") == primary_cell)

        group_cols = ["width", "cell", "resident", "core"]
        block_counts = materialize(
            probes.groupBy(*group_cols).agg(self._lanes()), "lanes"
        )
        joined = lookup_join(
            probes.drop("cells"), block_counts.filter("lanes > 1"), group_cols, "left"
        )
        salt = pmod(xxhash64("key"), coalesce("lanes", lit(1)))
        members = joined.withColumn("block", xxhash64(*group_cols, salt))

        all_salts = sequence(lit(0), col("lanes") - 1)
        block_ids = transform(all_salts, lambda x: xxhash64(*group_cols, x))
        groups = block_counts.withColumn("blocks", block_ids)
        group_pairs = (
            groups.filter("resident")
            .alias("a")
            .join(groups.alias("b"), ["width", "cell"])
        )
        tiles = (
            group_pairs.filter(f"a.core = {NO_CORE} OR a.core != b.core")
            .select("b.resident", "b.blocks", explode("a.blocks").alias("left"))
            .withColumn("right", explode("blocks"))
            .filter(~col("resident") | (col("left") <= col("right")))
        )
        return members.select("block", "node", "copies", "embedding"), tiles.select(
            "left", "right"
        )

    def _lanes(self) -> Column:
        return ceil(count("*") / self.block_size).alias("lanes")

    def _find_links(
        self, left: pa.StructArray, right: pa.StructArray, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        width = len(left.field("embedding")[0])
        left_vectors, right_vectors = (
            _to_unit_vectors(side.field("embedding"), width) for side in (left, right)
        )
        return np.nonzero(
            candidate_mask & (left_vectors @ right_vectors.T >= self.threshold)
        )


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity.
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Truncate or zero-pad embeddings to ``width`` dimensions and L2-normalize them as float64."""
    if (pc.list_value_length(embeddings).to_numpy() != width).any():
        embeddings = pc.list_slice(embeddings, 0, width, return_fixed_size_list=True)
    values = embeddings.flatten().fill_null(0).to_numpy()
    return _l2_normalize(values.astype(np.float64).reshape(-1, width))


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 0.5)
