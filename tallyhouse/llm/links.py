"""Connected components from tiles of candidate pairs, without materializing the pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.batches import materialize_with_metrics
from tallyhouse.sources.files import materialize

# Takes the members of two blocks and a mask of candidate pairs. Returns the linked pairs' indices.
FindLinks = Callable[
    [pa.StructArray, pa.StructArray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def link_tiles(
    members: DataFrame, tiles: DataFrame, find_links: FindLinks
) -> DataFrame:
    """Compare the ``left`` and ``right`` blocks of each tile and summarize the links found.

    ``members`` has the columns ``block``, ``node`` and ``copies``, plus any that ``find_links``
    reads. Blocks must be bounded in size, and each pair of nodes may appear in at most one tile.
    Each tile yields one row per linked ``node``, with the ``root`` of its component within the
    tile and ``links``, the number of rows it matches there, including duplicates.
    """
    payload = struct(*(name for name in members.columns if name != "block"))
    blocks = members.groupBy("block").agg(collect_list(payload))
    joined = tiles.join(blocks.toDF("left", "lefts"), "left")
    joined = joined.join(blocks.toDF("right", "rights"), "right")

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _summarize_links(
                    left.values,
                    (left if same_block else right).values,
                    same_block,
                    find_links,
                )
                for left, right, same_block in zip(
                    batch[0], batch[1], batch[2].to_pylist()
                )
            ]
            columns = [np.concatenate(parts) for parts in zip(*summaries)]
            yield pa.record_batch(columns, ["node", "root", "links"])

    block_pairs = joined.select(
        "lefts", "rights", (col("left") == col("right")).alias("same")
    )
    return materialize(
        block_pairs.mapInArrow(compare_blocks, "node long, root long, links long"),
        "links",
    )


def _summarize_links(
    left: pa.StructArray, right: pa.StructArray, same_block: bool, find_links: FindLinks
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shape = len(left), len(right)
    pair_mask = np.tri(*shape, k=-1, dtype=bool) if same_block else np.ones(shape, bool)
    left_idx, right_idx = find_links(left, right, pair_mask)

    def concat_field(name: str) -> np.ndarray:
        return np.concatenate([left.field(name), right.field(name)])

    nodes, first_idx, inverse = np.unique(
        concat_field("node"), return_index=True, return_inverse=True
    )
    copies = concat_field("copies")[first_idx]
    a = inverse[left_idx]
    b = inverse[len(left) + right_idx]
    n_links = np.bincount(a, copies[b], len(nodes)) + np.bincount(
        b, copies[a], len(nodes)
    )
    linked = n_links > 0
    return (
        nodes[linked],
        nodes[_find_component_roots(len(nodes), a, b)[linked]],
        n_links[linked].astype(np.int64),
    )


def _find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given the edges ``(a, b)``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (parents := roots[roots])).any():
            roots = parents
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` in the edges ``(a, b)``.

    Each iteration labels every node with the highest-priority node among itself and its neighbours,
    then contracts nodes with the same label. A star converges in two iterations and any graph in a
    logarithmic number. Each iteration is materialized to shared storage, and adaptive query
    execution splits the skewed joins caused by large stars.
    """
    levels = []
    for level in count():
        a_precedes_b = _node_priority(col("a"), level) < _node_priority(col("b"), level)
        preferred = when(a_precedes_b, col("a")).otherwise(col("b")).alias("first")
        endpoints = edges.select(preferred, explode(array("a", "b")).alias("node"))
        label = min_by("first", _node_priority(col("first"), level)).alias("label")
        levels.append(
            labels := materialize(endpoints.groupBy("node").agg(label), "labels")
        )

        relabelled = edges.join(labels.toDF("a", "x"), "a").join(
            labels.toDF("b", "y"), "b"
        )
        contracted = relabelled.filter("x != y").select(
            least("x", "y"), greatest("x", "y")
        )
        edges, metrics = materialize_with_metrics(
            contracted.toDF("a", "b").distinct(), "edges"
        )
        if not metrics.rows:
            break

    components = levels.pop()
    for level_labels in reversed(levels):
        joined = level_labels.join(components.toDF("label", "above"), "label", "left")
        components = joined.select("node", coalesce("above", "label").alias("label"))
    return components


def _node_priority(node: Column, level: int) -> Column:
    """Return a sort key: the node id at early levels, matching tile root order, then a hash."""
    return node if level < 4 else xxhash64(node, lit(level // 2))


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``label``, ``component_id`` and ``links`` per ``node`` in the `link_tiles` output.

    The component id is the smallest ``first_id`` among the ``nodes`` in the connected component.
    """
    labels = connected_components(
        links.filter("node != root").selectExpr("node a", "root b")
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked = labels.join(link_counts, "node").join(
        nodes.select("node", "first_id"), "node"
    )
    linked = materialize(linked, "linked")
    component_ids = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    # Materialize first: adaptive query execution does not split a skewed join with an aggregate.
    joined = linked.join(materialize(component_ids, "classes"), "label")
    return joined.select("node", "label", "component_id", "links")
