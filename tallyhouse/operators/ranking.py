"""Row numbering and ranking without shuffling an entire table or group into a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyhouse.operators.joins import join_on
from tallyhouse.sources.files import materialize


def sort_with_salted_ties(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort globally, salting with the input partition ID to spread ties across tasks."""
    salted_df = df.withColumn("_input", spark_partition_id())
    return salted_df.orderBy(*order_by, "_input").drop("_input")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    keep: Sequence[str | Column] | None = None,
    name: str = "row_num",
) -> DataFrame:
    """Return consecutive global row numbers, starting at 1, along with the ``keep`` columns.

    An unpartitioned window would run in a single task. Instead, rows are range partitioned and
    numbered in parallel, and each partition is offset by the row count of the preceding ones.
    Ties are salted with the input partition ID, so duplicates cannot skew a partition. The
    partitions are materialized before counting, because range boundaries are sampled and would
    change on recomputation.
    """
    partitioned_df = materialize(
        df.withColumn("_input", spark_partition_id())
        .repartitionByRange(*order_by, "_input")
        .sortWithinPartitions(*order_by)
        .select(
            *(keep or df.columns),
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_serial"),
        ),
        "ranges",
    )
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = (
        partitioned_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count

    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
    return partitioned_df.select(
        (col("_serial") + offset).alias(name), *partitioned_df.columns[:-2]
    )


def rank_by_count(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Rank all rows by descending count. Ties share a rank and leave a gap, as in SQL ``RANK``.

    Only the distinct counts are ranked, then broadcast. Counts that sum to n have fewer than
    sqrt(2n) distinct values: under 1.5 million for a trillion events.
    """
    count_frequencies = df.groupBy(count_col).agg(count("*").alias("_tied"))
    rank = F.sum("_tied").over(Window.orderBy(desc(count_col))) - col("_tied") + 1
    ranks = broadcast(count_frequencies.select(count_col, rank.alias(name)))
    return df.join(ranks, count_col).select(*df.columns, name)


def top_n(
    df: DataFrame, score_col: str, tiebreaker: Column, n: int, name: str
) -> DataFrame:
    """Return the top n rows by score with their ranks. ``tiebreaker`` resolves ties at the cutoff.

    Ranking runs after the limit, because the top rows' ranks do not depend on the remaining rows.
    """
    order_by = [desc(score_col), tiebreaker]
    rank = F.rank().over(Window.orderBy(desc(score_col))).cast("bigint")
    return df.orderBy(*order_by).limit(n).withColumn(name, rank).orderBy(*order_by)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    k: int,
    name: str = "rank",
    weight: str | None = None,
) -> DataFrame:
    """Rank each group by descending score and return the rows with rank <= k, including the rank.

    Ties are kept and null scores sort last. ``weight`` names an optional frequency weight column.

    Ties can make up most of a group, so the window runs only over its distinct scores, and each
    task emits at most k of them. A join then selects the matching rows. The input is read twice,
    so its scores must be deterministic.
    """
    ranks = top_scores(df, keys, score_col, k, name, weight)
    return join_on(df, ranks, [*keys, score_col], "inner", null_safe=True)


def top_scores(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    k: int,
    name: str = "rank",
    weight: str | None = None,
) -> DataFrame:
    """Return the distinct scores that `top_k_per_group` keeps, with their group keys and rank."""
    tie_count = F.sum(weight) if weight else count("*")
    score_window = Window.partitionBy(*keys).orderBy(desc_nulls_last(score_col))
    return (
        df.groupBy(*keys, score_col)
        .agg(tie_count.alias("_tied"))
        .withColumn("_level", row_number().over(score_window))
        .filter(col("_level") <= k)
        .select(
            *keys,
            score_col,
            (F.sum("_tied").over(score_window) - col("_tied") + 1).alias(name),
        )
        .filter(col(name) <= k)
    )
