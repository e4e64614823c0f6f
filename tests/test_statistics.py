import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.correlation import pairwise_corr, weighted_pairwise_corr
from tallyhouse.operators.counting import pivot_counts, repeat_rows, aggregate_shares
from tallyhouse.operators.privacy import redact_where
from tallyhouse.operators.scaling import impute_and_scale
from tallyhouse.operators.splitting import keyed_uniform, split_by_position
from tests.compare import assert_same_rows, to_tuples


@pytest.mark.parametrize(
    "scores, scaled",
    [
        ([1, 2, 100, None], [0.0, 0.01, 1.0, 0.336]),
        ([0, 1001, 2000], [0.0, 0.501, 1.0]),
        ([-(2**63), 2**63 - 1], [0.0, 1.0]),
        ([7, 7, None], [None, None, None]),
        ([None], [None]),
    ],
)
def test_impute_and_scale(spark, scores, scaled):
    df = spark.createDataFrame([(score,) for score in scores], "score bigint")
    imputed_flags = [int(score is None) for score in scores]
    assert to_tuples(impute_and_scale(df, "score", "filled")) == list(
        zip(scaled, imputed_flags)
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1, 2, None), (2, 4, 9), (3, 7, 5), (None, 1, 6), (5, None, 1)]
    df = spark.createDataFrame(rows, "a int, b int, c int")

    def compute_corr(i, j):
        complete_pairs = [
            (row[i], row[j]) for row in rows if None not in (row[i], row[j])
        ]
        return len(complete_pairs), round(
            float(np.corrcoef(*zip(*complete_pairs))[0, 1]), 4
        )

    expected = [
        ("a", "b", *compute_corr(0, 1)),
        ("a", "c", *compute_corr(0, 2)),
        ("b", "c", *compute_corr(1, 2)),
    ]
    assert_same_rows(pairwise_corr(df, ["a", "b", "c"]), expected)


def test_constant_column_has_zero_correlation(spark):
    df = spark.range(10_007, numPartitions=7).withColumns(
        {"flat": lit(724.1), "n": lit(1)}
    )
    expected = [("id", "flat", 10_007, 0.0)]
    assert to_tuples(pairwise_corr(df, ["id", "flat"])) == expected
    assert to_tuples(weighted_pairwise_corr(df, ["id", "flat"], "n")) == expected


def test_weighted_correlation_matches_repeated_rows_despite_large_offset(spark):
    offset = 10**12
    rows = [(offset + 1, 2, 5), (offset + 2, 9, 1), (offset + 4, 3, 3), (None, 8, 2)]
    df = spark.createDataFrame(rows, "a long, b long, n long")
    shifted_df = df.withColumn("a", col("a") - offset)
    expected_df = pairwise_corr(repeat_rows(shifted_df, "n"), ["a", "b"])
    assert_same_rows(weighted_pairwise_corr(df, ["a", "b"], "n"), expected_df)


def test_rows_are_repeated_across_chunks(spark):
    df = spark.createDataFrame([("a", 1), ("b", 4), ("c", 9)], "name string, n long")
    assert_same_rows(
        repeat_rows(df, "n", chunk=4), [("a",)] + [("b",)] * 4 + [("c",)] * 9
    )


def test_pivot_returns_zero_counts_for_groups_without_pivot_values(spark):
    df = spark.createDataFrame(
        [(1, "x"), (1, "x"), (1, "X"), (2, None)], "k int, v string"
    )
    assert_same_rows(pivot_counts(df, ["k"], "v", ["x", "y"]), [(1, 2, 0), (2, 0, 0)])


def test_shares_of_a_zero_total_are_null(spark):
    df = spark.createDataFrame([(1, 3, 1), (2, None, 0)], "k int, a long, b long")
    shares_df = aggregate_shares(
        df, ["k"], {"a": F.sum("a"), "b": F.sum("b")}, "part", "amount"
    )
    nonzero_rows = [(1, "a", 3, 75.0), (1, "b", 1, 25.0), (1, "total", 4, 100.0)]
    assert_same_rows(
        shares_df, nonzero_rows + [(2, part, 0, None) for part in ("a", "b", "total")]
    )


def test_redacts_only_when_condition_is_true(spark):
    df = spark.createDataFrame(
        [("US", 1), ("us", 2), (None, 3)], "country string, hits int"
    )
    redacted_df = redact_where(df, col("country") == "US", ["hits"])
    assert to_tuples(redacted_df) == [("US", None), ("us", 2), (None, 3)]


def test_two_of_ten_positions_are_held_out(spark):
    test_df = spark.range(1, 21).filter(split_by_position(col("id")) == "test")
    assert to_tuples(test_df) == [(8,), (9,), (18,), (19,)]


def test_keyed_uniform_is_uniform_and_independent_of_partitioning(spark):
    def collect_samples(df, seed):
        return dict(to_tuples(df.select("id", keyed_uniform(["id"], seed))))

    ids_df = spark.range(20_000)
    samples = collect_samples(ids_df, 1)
    assert (
        samples
        == collect_samples(ids_df.repartition(3), 1)
        != collect_samples(ids_df, 2)
    )
    bin_counts, _ = np.histogram(list(samples.values()), bins=10, range=(0, 1))
    assert bin_counts.sum() == 20_000
    assert bin_counts == pytest.approx(2000, rel=0.1)


def test_keyed_uniform_distinguishes_null_positions(spark):
    df = spark.createDataFrame([("x", None), (None, "x")], "a string, b string")
    assert df.select(keyed_uniform(["a", "b"], 1)).distinct().count() == 2
