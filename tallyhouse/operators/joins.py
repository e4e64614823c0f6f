"""Skew-resistant equi-joins, for when a few hot keys account for most input or output rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.sizing import materialize_and_measure


@dataclass(frozen=True)
class JoinLimits:
    """Limits on the work per join task. They affect performance only, not the result."""

    # Maximum uncompressed size for broadcasting a lookup table or key list.
    broadcast_bytes: int = 64 << 20
    # A key that exceeds either limit (input rows per side, output pairs) is split across tasks.
    rows_per_task: int = 250_000
    pairs_per_task: int = 1_000_000
    sample_fraction: float = 0.01


DEFAULT_LIMITS = JoinLimits()


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named key columns, keeping the left side's. With ``null_safe``, nulls match."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    limits: JoinLimits = DEFAULT_LIMITS,
    *,
    unique_other: bool = False,
    always_shuffle: bool = False,
) -> DataFrame:
    """Run a salted inner or left join of two large inputs, either of which may be skewed.

    Both sides are sampled to find hot keys with too many rows or output pairs for one task. Each
    hot key is split into a grid: each side is salted along one axis and replicated along the other.
    All other keys are joined as usual. Set ``unique_other`` to skip sampling ``other`` if it has
    only one or a few rows per key. Without hot keys, Spark may broadcast a side whose files are
    small, unless ``always_shuffle`` is set.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is 'inner' or 'left', not {how!r}.")
    if not null_safe:
        other = other.filter(~array_contains(array(*map(isnull, keys)), True))
    salt_grids = _compute_salt_grids(
        facts, other.limit(0) if unique_other else other, keys, limits
    )
    salt_grids, size_bytes = materialize_and_measure(salt_grids, "grids")
    if not size_bytes:
        other = other.hint("merge") if always_shuffle else other
        return join_on(facts, other, keys, how, null_safe)

    facts, other = (
        join_on(
            side,
            _with_join_hint(salt_grids, size_bytes, limits),
            keys,
            "left",
            null_safe=True,
        )
        for side in (facts, other.withColumn("_met", lit(True)))
    )
    facts = facts.withColumn("_repeated", col("_columns") > 1)
    facts = _repartition_with_salt(facts, salt_grids.schema, "_rows", "_columns")
    other = _repartition_with_salt(other, salt_grids.schema, "_columns", "_rows").drop(
        *keys
    )
    joined = facts.join(other.hint("merge"), ["_cell", "_task"], how)
    # A replicated fact row is known to have matches, so drop any of its replicas that found none.
    result = joined.filter(col("_met") | ~col("_repeated").eqNullSafe(True))
    result = result.drop("_cell", "_task", "_met", "_repeated")
    return result if null_safe else result.select(*keys, *result.drop(*keys).columns)


def _compute_salt_grids(
    facts: DataFrame, other: DataFrame, keys: Sequence[str], limits: JoinLimits
) -> DataFrame:
    """Return the hot keys with their salt grid dimensions, ``_rows`` and ``_columns``."""
    samples = (
        side.select(*keys, lit(is_fact).alias("_fact")).sample(
            limits.sample_fraction, seed=0
        )
        for side, is_fact in ((facts, True), (other, False))
    )
    fact_count = count_if("_fact")
    other_count = count_if(~col("_fact"))

    def estimate_salt_buckets(
        sample_count: Column, opposite_sample_count: Column
    ) -> Column:
        # Smooth the estimate: rows missed by the sample can still fan out against a large side.
        opposite_rows = (opposite_sample_count + 0.5) / limits.sample_fraction
        balanced_rows = lit(math.sqrt(limits.pairs_per_task))
        bucket_rows = greatest(limits.pairs_per_task / opposite_rows, balanced_rows)
        num_buckets = (
            sample_count
            / limits.sample_fraction
            / least(bucket_rows, lit(limits.rows_per_task))
        )
        return greatest(ceil(num_buckets), lit(1))

    return (
        DataFrame.unionByName(*samples)
        .groupBy(*keys)
        .agg(
            estimate_salt_buckets(fact_count, other_count).alias("_rows"),
            estimate_salt_buckets(other_count, fact_count).alias("_columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )


def _repartition_with_salt(
    df: DataFrame, cell_schema: StructType, salt_axis: str, replica_axis: str
) -> DataFrame:
    """Shuffle rows by grid ``_cell``, salting along one axis and replicating along the other.

    Salts are assigned round-robin, which spreads out even identical rows. Sorting hot-key rows
    first keeps the assignment deterministic across task retries. The partition count is fixed,
    since adaptive query execution would coalesce by input size rather than join output size. A
    grid's cells go to consecutive partitions, since hashing so few would spread them unevenly.
    """
    df = df.withColumns(
        {axis: coalesce(axis, lit(1)) for axis in (salt_axis, replica_axis)}
    )
    row_index = monotonically_increasing_id() + spark_partition_id()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = (
        col("_cell")[name]
        for name in cell_schema.names
        if name not in (salt_axis, replica_axis)
    )
    cell_position = F.hash(*keys) + col("_rows") * col("_width") + col("_columns")
    return (
        df.sortWithinPartitions(when(col(salt_axis) > 1, to_json(struct(*df.columns))))
        .withColumn("_width", col("_columns"))
        .withColumn(salt_axis, row_index % col(salt_axis))
        .withColumn(replica_axis, explode(sequence(lit(0), col(replica_axis) - 1)))
        .withColumn("_cell", struct(*cell_schema.names).cast(cell_schema))
        .withColumn("_task", pmod(cell_position, lit(num_partitions)).cast("int"))
        .drop(salt_axis, replica_axis, "_width")
        .repartitionById(num_partitions, "_task")
    )


def _with_join_hint(df: DataFrame, size_bytes: int, limits: JoinLimits) -> DataFrame:
    return broadcast(df) if size_bytes <= limits.broadcast_bytes else df.hint("merge")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    limits: JoinLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run an inner or left join with a derived table that is likely, but not certain, to be small.

    Spark cannot tell that an aggregate of a large table is small until it has already shuffled the
    facts, so the lookup is materialized and measured first. A small lookup is broadcast to avoid
    shuffling the facts; otherwise this falls back to `skew_join`.
    """
    materialized, size_bytes = materialize_and_measure(lookup, "lookup")
    if size_bytes <= limits.broadcast_bytes:
        return join_on(facts, broadcast(materialized), keys, how, null_safe)
    return skew_join(
        facts, materialized, keys, how, null_safe, limits, always_shuffle=True
    )


def rebalance_partitions(df: DataFrame, run_length: int = 256) -> DataFrame:
    """Distribute rows evenly across partitions ahead of a fan-out join.

    Rows are assigned in sorted runs, so similar rows stay adjacent and the output compresses well.
    Sorting also keeps the assignment deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    run_index = (
        expr(f"monotonically_increasing_id() DIV {run_length}") + spark_partition_id()
    )
    return (
        df.sortWithinPartitions(*df.columns)
        .withColumn("_task", (run_index % num_partitions).cast("int"))
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )


def get_distinct_keys(
    df: DataFrame, key: str, limits: JoinLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return distinct keys for `prefilter_by_keys`, broadcast only if their measured size is small."""
    distinct_keys = df.select(col(key).alias("_wanted")).distinct()
    return _with_join_hint(*materialize_and_measure(distinct_keys, "keys"), limits)


def prefilter_by_keys(df: DataFrame, key: str, distinct_keys: DataFrame) -> DataFrame:
    """Keep the rows whose key is in ``distinct_keys``, as returned by `get_distinct_keys`.

    Spark does not push join keys down through an aggregation. This semi-join avoids aggregating
    groups that the later join would drop.
    """
    return df.join(distinct_keys, col(key) == col("_wanted"), "left_semi")
