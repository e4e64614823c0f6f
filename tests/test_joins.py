from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from tallyhouse.operators.joins import (
    JoinLimits,
    join_on,
    get_distinct_keys,
    lookup_join,
    prefilter_by_keys,
    skew_join,
)
from tallyhouse.operators.sizing import materialize_and_measure
from tests.compare import assert_same_rows, to_tuples
from tests.helpers import get_query_plan, rows_per_task, settings

LOW_JOIN_LIMITS = JoinLimits(rows_per_task=200, sample_fraction=0.5)
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def facts(spark):
    """Skewed fact table in which half the rows are identical and a quarter have a null join key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 101)
    return spark.range(4000, numPartitions=16).select(
        key.alias("key"), (key * 2).alias("fact")
    )


@pytest.fixture
def other(spark):
    rows = [
        (0, "hot"),
        (0, "hot again"),
        (1, "cold"),
        (None, "no key"),
        (999, "unused"),
    ]
    return spark.createDataFrame(rows, "key int, label string")


def nested_loop_join(left_df, right_df, how, null_safe):
    right_rows = to_tuples(right_df)
    for key, fact in to_tuples(left_df):
        labels = [
            label
            for k, label in right_rows
            if k == key and (null_safe or key is not None)
        ]
        yield from ((key, fact, label) for label in labels or [None] * (how == "left"))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_strategies_match_nested_loop_join(facts, other, how, null_safe):
    expected = list(nested_loop_join(facts, other, how, null_safe))
    join_args = facts, other, ["key"], how, null_safe
    assert_same_rows(join_on(*join_args), expected)
    assert_same_rows(skew_join(*join_args, LOW_JOIN_LIMITS), expected)
    assert_same_rows(
        skew_join(*join_args, LOW_JOIN_LIMITS, unique_other=True), expected
    )
    assert_same_rows(lookup_join(*join_args), expected)
    assert_same_rows(
        lookup_join(*join_args, replace(LOW_JOIN_LIMITS, broadcast_bytes=0)), expected
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, facts, other):
    def count_hot_key_partitions(joined_df):
        partition_ids_df = joined_df.withColumn("task", spark_partition_id())
        return partition_ids_df.filter("key = 0").select("task").distinct().count()

    with settings(spark, SHUFFLE_JOIN_CONF):
        assert count_hot_key_partitions(facts.join(other, "key")) == 1
        assert (
            count_hot_key_partitions(
                skew_join(facts, other, ["key"], limits=LOW_JOIN_LIMITS)
            )
            >= 4
        )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_both_sides_preserves_join_result(spark, facts, how, null_safe):
    right_df = facts.withColumnRenamed("fact", "partner").coalesce(3)
    keys = [0] * 30 + [None, 1, 1, 999]
    left_df = spark.createDataFrame(
        list(zip(keys, range(len(keys)))), "key long, fact long"
    )
    limits = replace(LOW_JOIN_LIMITS, rows_per_task=12)
    joined_df = skew_join(left_df, right_df, ["key"], how, null_safe, limits)
    assert "_cell" in get_query_plan(joined_df)
    assert_same_rows(
        joined_df, list(nested_loop_join(left_df, right_df, how, null_safe))
    )


def test_left_join_spreads_skewed_right_side_across_partitions(spark, facts):
    with settings(spark, SHUFFLE_JOIN_CONF):
        single_row_df = spark.range(1).toDF("key")
        joined_df = skew_join(
            single_row_df, facts, ["key"], "left", limits=LOW_JOIN_LIMITS
        )
        assert joined_df.select(spark_partition_id()).distinct().count() >= 4


def test_lookup_is_broadcast_only_within_size_limit(spark, facts, other):
    low_broadcast_limits = replace(LOW_JOIN_LIMITS, broadcast_bytes=10)
    assert "Broadcast" not in get_query_plan(
        lookup_join(facts, other, ["key"], limits=low_broadcast_limits)
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert "BroadcastHashJoin" in get_query_plan(lookup_join(facts, other, ["key"]))


def test_large_salted_lookup_is_not_broadcast(facts, other):
    hot_keys_only_limits = replace(LOW_JOIN_LIMITS, broadcast_bytes=100)
    plan = get_query_plan(
        lookup_join(facts, other, ["key"], limits=hot_keys_only_limits)
    )
    assert "BroadcastHashJoin LeftOuter" in plan and "SortMergeJoin Inner" in plan


def test_size_is_measured_before_compression(spark):
    compressible_df = spark.range(1000).select(repeat(lit("x"), 1000).alias("text"))
    materialized_df, size_bytes = materialize_and_measure(compressible_df, "test")
    assert materialized_df.count() == 1000
    assert size_bytes >= 1_000_000


def test_skew_join_rejects_full_outer_join(facts, other):
    with pytest.raises(ValueError):
        skew_join(facts, other, ["key"], "full")


@pytest.mark.parametrize(
    "room, method", [(20_000, "BroadcastHashJoin"), (9000, "SortMergeJoin")]
)
def test_prefilter_keeps_exact_matches_with_either_join_strategy(spark, room, method):
    keys_df = spark.createDataFrame(
        [("a",), ("a",), ("",), ("x" * 9000,)], "key string"
    )
    df = spark.createDataFrame(
        [("a",), ("A",), ("",), ("x" * 9000,), (None,)], "it string"
    )
    filtered_df = prefilter_by_keys(
        df, "it", get_distinct_keys(keys_df, "key", JoinLimits(broadcast_bytes=room))
    )
    assert method in get_query_plan(filtered_df)
    assert_same_rows(filtered_df, keys_df.distinct())
    assert prefilter_by_keys(
        df, "it", get_distinct_keys(keys_df.limit(0), "key")
    ).isEmpty()


def test_skew_join_salts_all_hot_keys(spark):
    facts_df = spark.range(300 * 400, numPartitions=1).select(
        (col("id") % 300).alias("key")
    )
    limits = replace(LOW_JOIN_LIMITS, rows_per_task=20)
    joined_df = skew_join(
        facts_df, spark.range(300).toDF("key"), ["key"], limits=limits
    )
    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partition_counts_df.filter("count > 3").count() == 300


@pytest.mark.parametrize("sizes", [(60, 100_000), (100_000, 60)])
def test_high_fanout_key_is_split_by_output_row_count(spark, sizes):
    input_dfs = (
        spark.range(size, numPartitions=1).selectExpr("id < 0 AS key") for size in sizes
    )
    task_row_counts = rows_per_task(skew_join(*input_dfs, ["key"], "left"))
    assert sum(task_row_counts) == 6_000_000 and len(task_row_counts) >= 3
