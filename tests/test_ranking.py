import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc, spark_partition_id

from tallyhouse.operators import ranking
from tests.compare import assert_same_rows, to_tuples
from tests.helpers import get_query_plan, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_in_sort_order(spark, partitions):
    rng = random.Random(1)
    values = [rng.choice([None, 5, 5, rng.randrange(100)]) for _ in range(600)]
    df = spark.createDataFrame([(value,) for value in values], "value int").repartition(
        partitions
    )
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            ranking.number_rows(df, ["value"]), enumerate(sorted_values, start=1)
        )


def test_duplicate_rows_are_numbered_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=16).select(
        (col("id") < 0).alias("value")
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ranking.number_rows(duplicates_df, ["value"])
    assert sorted(row_num for row_num, _ in to_tuples(numbered_df)) == list(
        range(1, 8001)
    )
    assert len(numbered_df.inputFiles()) >= 4


def test_salted_sort_spreads_ties_across_partitions(spark):
    df = spark.range(8000, numPartitions=16).select(
        (col("id") % 100 == 0).alias("value")
    )
    with settings(spark, NO_COALESCE_CONF):
        sorted_df = ranking.sort_with_salted_ties(df, desc("value"))
        rows = to_tuples(sorted_df.withColumn("task", spark_partition_id()))
    assert [value for value, _ in rows] == [True] * 80 + [False] * 7920
    assert len({partition_id for value, partition_id in rows if not value}) >= 4


def test_tied_counts_share_a_rank_and_leave_a_gap(spark):
    counts_df = spark.createDataFrame(
        [("a", 9), ("b", 9), (None, 4), ("c", 1)], "user string, n long"
    )
    ranked_df = ranking.rank_by_count(counts_df, "n", "rank")
    assert_same_rows(ranked_df, [("a", 9, 1), ("b", 9, 1), (None, 4, 3), ("c", 1, 4)])


def test_top_n_applies_tiebreaker_at_cutoff(spark):
    counts_df = spark.createDataFrame(
        [(None, 1), ("c", 1), ("a", 1), ("b", 0)], "user string, n long"
    )
    top_n_df = ranking.top_n(counts_df, "n", asc_nulls_last("user"), 2, "rank")
    assert to_tuples(top_n_df) == [("a", 1, 1), ("c", 1, 1)]
    assert "TakeOrderedAndProject" in get_query_plan(top_n_df)


@pytest.mark.parametrize("weight", [None, "weight"])
def test_top_k_per_group_matches_brute_force_ranking(spark, weight):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice([None, *range(12)]),
            rng.randint(1, 3),
        )
        for _ in range(60)
    ] + [("unscored", None, 1)] * 7

    def compute_rank(group, score):
        scored_rows = (row for row in rows if row[0] == group and row[1] is not None)
        return 1 + sum(
            row[2] if weight else 1
            for row in scored_rows
            if score is None or row[1] > score
        )

    df = spark.createDataFrame(rows, "group string, score int, weight int")
    top_k_df = ranking.top_k_per_group(df, ["group"], "score", 5, weight=weight)
    assert_same_rows(
        top_k_df,
        [(*row, compute_rank(*row[:2])) for row in rows if compute_rank(*row[:2]) <= 5],
    )
    assert "WindowGroupLimit" in get_query_plan(top_k_df)
