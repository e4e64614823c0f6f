"""Mean imputation and min-max scaling of an integer column using table-wide statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    rint,
    struct,
    try_divide,
    zeroifnull,
)

from tallyhouse.functions.numbers import row_weight, weighted_count, weighted_mean


def column_stats(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return one row with ``row_count``, ``missing_count``, ``min``, ``max`` and ``mean``.

    The mean is rounded to one decimal place. ``weight`` names an optional frequency weight column.
    """
    value = col(column)
    sample_weight = row_weight(weight)
    row_count = zeroifnull(F.sum(sample_weight))
    return df.agg(
        row_count.alias("row_count"),
        (row_count - weighted_count(value, sample_weight)).alias("missing_count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.round(weighted_mean(value, sample_weight), 1).alias("mean"),
    )


def impute_and_scale(
    df: DataFrame, column: str, indicator_col: str, stats_df: DataFrame | None = None
) -> DataFrame:
    """Impute nulls with the mean, then min-max scale to [0, 1], rounded to three decimal places.

    ``stats_df`` is the output of `column_stats` and is computed from ``df`` by default. It is used
    as a scalar subquery to avoid a join or shuffle. ``indicator_col`` is 1 for imputed values and
    0 otherwise. With fewer than two distinct values, scaling is undefined and the column is null.
    """
    if stats_df is None:
        stats_df = column_stats(df, column)
    min_value = col("min").cast("double")
    max_value = col("max").cast("double")
    # Work in tenths to keep the arithmetic exact, so half-up rounding is reliable.
    params_struct = struct(
        (min_value * 10).alias("low_tenths"),
        rint(col("mean") * 10).alias("mean_tenths"),
        (max_value - min_value).alias("span"),
    )
    scale_params = stats_df.select(params_struct).scalar()
    imputed_tenths = coalesce(
        col(column).cast("double") * 10, scale_params["mean_tenths"]
    )
    scaled_thousandths = try_divide(
        (imputed_tenths - scale_params["low_tenths"]) * 100, scale_params["span"]
    )
    return df.withColumns(
        {
            column: floor(scaled_thousandths + 0.5) / 1000,
            indicator_col: col(column).isNull().cast("bigint"),
        }
    )
