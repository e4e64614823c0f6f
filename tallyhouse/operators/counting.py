"""Pivot counts into columns, compute shares of a total, and expand counts back into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when, zeroifnull

from tallyhouse.functions.numbers import row_weight, safe_divide


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str | Column],
    pivot_col: str,
    values: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Count each of ``values`` in ``pivot_col`` per group, as ``<value>_num`` columns.

    Groups with no matching values are kept with zero counts. Unlike ``pivot``, this is a single
    aggregation and supports streaming. If given, ``weight_col`` holds each row's frequency weight.
    """

    def count_value(value: str) -> Column:
        return F.sum(when(col(pivot_col) == value, row_weight(weight_col)).otherwise(0))

    return df.groupBy(*keys).agg(
        *(count_value(value).alias(f"{value}_num") for value in values)
    )


def aggregate_shares(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Return one row per group and named aggregate, plus a 'total' row for each group.

    ``name_col`` and ``value_col`` name the output columns. Null aggregates are treated as 0.
    ``share_pct`` is the percentage of the total, or null if the total is 0.
    """
    wide_df = df.groupBy(*keys).agg(
        *(zeroifnull(expr).alias(name) for name, expr in aggregates.items())
    )
    total = sum(map(col, aggregates))
    return (
        wide_df.withColumns({"total": total, "_whole": total})
        .unpivot([*keys, "_whole"], [*aggregates, "total"], name_col, value_col)
        .withColumn("share_pct", safe_divide(col(value_col) * 100.0, col("_whole")))
        .drop("_whole")
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 50_000) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Rows are exploded in chunks, so a large count never materializes as one large array.
    """
    chunk_starts = sequence(lit(0), col(count_col) - 1, lit(chunk))
    copy_indices = sequence(lit(1), least(col(count_col) - col("_start"), lit(chunk)))
    chunks = df.withColumn("_start", explode(chunk_starts))
    return chunks.withColumn("_copy", explode(copy_indices)).drop(
        count_col, "_start", "_copy"
    )
