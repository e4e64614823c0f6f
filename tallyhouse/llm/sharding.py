"""Range partitioning of an ordered corpus into shards, minimizing the largest shard size."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import lengths_to_bounds
from tallyhouse.llm.batches import materialize_with_metrics, temp_column_name
from tallyhouse.operators.ranking import number_rows


def shard_documents(
    documents: DataFrame, num_shards: int, keep_columns: Sequence[str | Column] = ("*",)
) -> DataFrame:
    """Assign documents to shards, returning ``keep_columns``, ``size``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 byte length of the text plus 1, with null text treated as empty. Identical
    texts, including duplicate rows, form a group that is never split. Groups are ordered by hash,
    and rows within a group by ``doc_id``. Each shard is a contiguous range of that order, with
    slots numbered from 0, and the boundaries minimize the largest shard. A group that exceeds the
    other shards' capacity gets its own shard. Shards are empty only if there are too few groups.
    Only ``keep_columns`` are carried through the shuffle, and any that share a name with a new
    column are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text = coalesce("text", lit(""))
    size = octet_length(text).cast("long") + 1
    keyed = documents.select(struct(*keep_columns), size, xxhash64(text), "doc_id")
    keyed = keyed.toDF("row", "size", "group", "doc_id")
    numbered = number_rows(
        keyed, ["group", "doc_id"], ["row", "size", "group"], "position"
    )
    groups = (
        numbered.groupBy("group").agg(F.min("position"), F.sum("size")).drop("group")
    )
    shard_starts = lit(
        np.array(minimax_cuts(groups.toDF("position", "size"), num_shards), np.int64)
    )

    position = col("position")
    shard = F.size(F.filter(shard_starts, lambda start: start <= position)) - 1
    assignment = struct(
        "size", shard.alias("shard"), (position - shard_starts[shard]).alias("slot")
    )
    temp_column = temp_column_name()
    columns = {name: col(temp_column)[name] for name in ("size", "shard", "slot")}
    return (
        numbered.select("row.*", assignment.alias(temp_column))
        .withColumns(columns)
        .drop(temp_column)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the `shard_documents` output to a new directory as Parquet, partitioned by shard.

    Multiple tasks can write to the same shard. Each file is sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def minimax_cuts(groups: DataFrame, num_shards: int) -> list[int]:
    """Return each shard's start position, given each group's start ``position`` and ``size``.

    Binary search finds the smallest capacity at which greedy packing fits all groups. It runs on a
    coarse index of group sizes, which is refined until the greedy split points, at that capacity
    and the next smaller one, are known to fall on group boundaries.
    """
    groups, metrics = materialize_with_metrics(
        groups, "groups", F.max("position").alias("last")
    )
    if not metrics.rows:
        return [1]
    size_index = _RangeSizeIndex(groups, math.isqrt(metrics.last))

    def is_feasible(capacity: int) -> bool:
        return size_index.fill(num_shards, capacity)[0][-1] == size_index.total

    while True:
        capacity = bisect_left(range(size_index.total), True, key=is_feasible)
        ends, unresolved = size_index.fill(num_shards, capacity)
        unresolved |= size_index.fill(num_shards, max(capacity - 1, 0))[1]
        if not unresolved:
            break
        size_index.open(unresolved)

    starts = {
        size_index.position_at(offset)
        for offset in [0, *ends]
        if offset < size_index.total
    }
    if len(starts) < num_shards:
        # Extra splits cannot make a shard larger, so move the last groups into the unused shards.
        tail_starts = (
            groups.orderBy(desc("position"))
            .limit(num_shards)
            .toArrow()["position"]
            .to_pylist()
        )
        starts.update(
            [start for start in tail_starts if start not in starts][
                : num_shards - len(starts)
            ]
        )
    return sorted(starts)


class _RangeSizeIndex:
    """An index of total size per position range, with per-group detail loaded on demand.

    With a range length of sqrt(row count), it holds a few hundred thousand values per shard for a
    hundred billion documents.
    """

    def __init__(self, groups: DataFrame, range_length: int) -> None:
        self._groups = groups.withColumn(
            "stretch", expr(f"position div {range_length}")
        )
        totals = self._groups.groupBy("stretch").agg(F.sum("size").alias("size"))
        totals = totals.toArrow().sort_by("stretch")
        self._names = totals["stretch"].to_numpy()
        self._bounds = lengths_to_bounds(totals["size"].to_numpy())
        # Maps each loaded range to its groups' byte offsets and start positions.
        self._opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.total = int(self._bounds[-1])

    def open(self, range_indices: set[int]) -> None:
        """Load the groups in these ranges and in adjacent ones, where split points may move."""
        candidates = {index + step for index in range_indices for step in (-1, 0, 1)}
        to_load = [
            idx
            for idx in candidates - self._opened.keys()
            if 0 <= idx < len(self._names)
        ]
        groups = self._groups.filter(col("stretch").isin(self._names[to_load].tolist()))
        positions, sizes, range_ids = (
            column.to_numpy() for column in groups.toArrow().sort_by("position")
        )
        for index in to_load:
            rows = slice(*np.searchsorted(range_ids, self._names[index] + np.arange(2)))
            self._opened[index] = (
                self._bounds[index] + lengths_to_bounds(sizes[rows]),
                positions[rows],
            )

    def fill(self, num_shards: int, capacity: int) -> tuple[list[int], set[int]]:
        """Pack shards greedily. Return their end offsets and the ranges to load for exact ones."""
        ends = []
        unresolved = {0} - self._opened.keys()
        offset = 0
        while len(ends) < num_shards and offset < self.total:
            end = min(offset + capacity, self.total)
            index = self._stretch_at(end)
            if index in self._opened:
                bounds = self._opened[index][0]
                next_index = np.searchsorted(bounds, end, "right")
                end = int(
                    bounds[next_index - 1]
                    if bounds[next_index - 1] > offset
                    else bounds[next_index]
                )
            elif end < self.total:
                unresolved.add(index)
            ends.append(offset := end)
        return ends, unresolved

    def position_at(self, offset: int) -> int:
        """Return the start position of the group that begins at ``offset`` in a loaded range."""
        bounds, positions = self._opened[self._stretch_at(offset)]
        return int(positions[np.searchsorted(bounds, offset)])

    def _stretch_at(self, offset: int) -> int:
        return int(np.searchsorted(self._bounds, offset, "right")) - 1
