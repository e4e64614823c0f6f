"""Link large clusters of near-duplicates ("crowds") without pairwise comparisons.

The number of tiles is quadratic in cluster size. By the triangle inequality, however, two nodes
within half the distance threshold of one centroid must link. Such nodes form a core: links within
it are derived from counts, and only pairs with other nodes are compared in tiles. Each centroid is
estimated from one block of its cluster. A poor estimate shrinks the core but never changes results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.llm.batches import BatchFunction, with_batch_columns
from tallyhouse.operators.joins import lookup_join

NO_CORE = 0


def with_default_core(nodes: DataFrame) -> DataFrame:
    """Add a ``core`` column set to `NO_CORE`."""
    return nodes.withColumn("core", lit(NO_CORE).cast("long"))


def assign_cores(
    nodes: DataFrame,
    samples: DataFrame,
    candidates: DataFrame,
    input_cols: Sequence[str],
    centroid_fn: Callable[[pa.Array], np.ndarray],
    is_close_fn: BatchFunction,
) -> DataFrame:
    """Add each ``node``'s ``core``: the largest cluster with a centroid close to it, or `NO_CORE`.

    ``samples`` holds one block per cluster (``crowd``), with the cluster's block count in
    ``lanes``. ``centroid_fn`` receives each sample's first input column. ``candidates`` pairs each
    node with the clusters to check. ``is_close_fn`` receives the serialized centroids, followed by
    all ``input_cols``.
    """

    def estimate_centroid(sample: pa.Table) -> pa.Table:
        centroid = centroid_fn(sample[input_cols[0]].combine_chunks()).tobytes()
        return sample.select(["crowd", "lanes"])[:1].append_column(
            "centre", pa.array([centroid])
        )

    grouped_samples = samples.select("crowd", "lanes", input_cols[0]).groupBy("crowd")
    centroids = grouped_samples.applyInArrow(
        estimate_centroid, "crowd long, lanes long, centre binary"
    )
    pairs = lookup_join(
        candidates.select("node", "crowd", *input_cols), centroids, ["crowd"]
    )
    matches = with_batch_columns(
        pairs, ["centre", *input_cols], is_close_fn, "is_close boolean"
    ).filter("is_close")
    cores = matches.groupBy("node").agg(
        F.max(struct("lanes", "crowd"))["crowd"].alias("core")
    )
    joined = lookup_join(nodes, cores, ["node"], "left")
    return joined.withColumn("core", coalesce("core", lit(NO_CORE)))


def link_cores(nodes: DataFrame) -> DataFrame:
    """Return the roots and link counts that tile comparisons would produce within each ``core``."""
    core_nodes = nodes.filter(col("core") != NO_CORE).select("core", "node", "copies")
    totals = core_nodes.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return lookup_join(core_nodes, totals, ["core"]).selectExpr(
        "node", "root", "total - copies links"
    )
