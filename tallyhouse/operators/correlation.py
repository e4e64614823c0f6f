"""Pairwise Pearson correlation, with all column pairs sharing the same passes over the data.

Each pair uses the rows where both values are non-null. An undefined correlation (fewer than two
such rows, or a constant variable) is reported as 0. Constants are detected by comparing min and
max, since floating-point error can leave their variance slightly off zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import (
    safe_divide,
    round_half_away,
    weighted_count,
    weighted_mean,
)
from tallyhouse.sources.files import materialize

DECIMALS = 4


def pairwise_corr(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``var1``, ``var2``, ``pair_count`` and ``corr`` for each group and column pair."""
    results = []
    for names, x, y in _column_pairs(columns):
        denominator = sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))
        corr = when(_both_have_variance(x, y), safe_divide(regr_sxy(y, x), denominator))
        results.append(_corr_result_struct(names, count(x), corr))
    summary = df.groupBy(*keys).agg(array(*results).alias("pairs"))
    return summary.select(*keys, inline("pairs"))


def weighted_pairwise_corr(
    df: DataFrame, columns: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute `pairwise_corr` with ``weight_col`` as each row's frequency weight.

    Spark has no weighted covariance, so one pass computes the means and a second sums the products
    of the deviations from them.
    """
    df = materialize(df, "weighted")
    weight = col(weight_col)
    pairs = list(_column_pairs(columns))

    def mean(x: Column) -> Column:
        return zeroifnull(weighted_mean(x, weight))

    pair_stats = df.agg(
        *(struct(mean(x), mean(y), _both_have_variance(x, y)) for _, x, y in pairs)
    ).first()
    results = []
    for (names, x, y), (x_mean, y_mean, both_vary) in zip(pairs, pair_stats):
        dx, dy = x - x_mean, y - y_mean
        denominator = sqrt(F.sum(weight * dx * dx)) * sqrt(F.sum(weight * dy * dy))
        corr = (
            safe_divide(F.sum(weight * dx * dy), denominator) if both_vary else lit(0.0)
        )
        results.append(_corr_result_struct(names, weighted_count(x, weight), corr))
    return df.agg(array(*results).alias("pairs")).select(inline("pairs"))


def _column_pairs(
    columns: Sequence[str],
) -> Iterator[tuple[tuple[str, str], Column, Column]]:
    """Yield each column pair's names and values, with both values null where either is null."""
    for names in combinations(columns, 2):
        x, y = (col(name).cast("double") for name in names)
        yield names, when(y.isNotNull(), x), when(x.isNotNull(), y)


def _both_have_variance(x: Column, y: Column) -> Column:
    return (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))


def _corr_result_struct(
    names: tuple[str, str], pair_count: Column, corr: Column
) -> Column:
    return struct(
        lit(names[0]).alias("var1"),
        lit(names[1]).alias("var2"),
        pair_count.alias("pair_count"),
        coalesce(round_half_away(corr, DECIMALS), lit(0.0)).alias("corr"),
    )
