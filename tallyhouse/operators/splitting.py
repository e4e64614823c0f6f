"""Deterministic train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tallyhouse.functions.text import quote_name
from tallyhouse.sources.warehouse import DataFrameSource, StorageSpec, Warehouse

TRAIN, TEST = "train", "test"
TRAIN_SHARE = 0.8


def keyed_uniform_sql(columns: Sequence[str], seed: int) -> str:
    """Return SQL for a pseudo-random number in [0, 1) determined only by the columns and seed.

    Unlike ``rand``, it is stable across reordering, repartitioning and task retries. ``xxhash64``
    skips nulls, so a null indicator is also hashed for each column.
    """
    hash_inputs = ", ".join(
        f"{name}, isnull({name})" for name in map(quote_name, columns)
    )
    return f"shiftrightunsigned(xxhash64({seed}, {hash_inputs}), 11) / {2**53}D"


def keyed_uniform(columns: Sequence[str], seed: int) -> Column:
    """Return `keyed_uniform_sql` as a column expression."""
    return expr(keyed_uniform_sql(columns, seed))


def split_by_threshold(uniform: Column, train_fraction: float = TRAIN_SHARE) -> Column:
    """Assign 'train' where the uniform value is below ``train_fraction``, otherwise 'test'."""
    return when(uniform < train_fraction, TRAIN).otherwise(TEST)


def split_by_position(row_number: Column, train_buckets: int = 8) -> Column:
    """Assign 'train' or 'test' by row number modulo 10, so both cover the sort order evenly."""
    return when(row_number % 10 < train_buckets, TRAIN).otherwise(TEST)


@dataclass(frozen=True)
class TrainTestSplit:
    """The full dataset with its ``split`` column, and the train and test sets without it."""

    full: DataFrame
    train: DataFrame
    test: DataFrame

    @staticmethod
    def of(df: DataFrame) -> TrainTestSplit:
        """Split a DataFrame into train and test sets by its ``split`` column."""
        subsets = (
            df.filter(col("split") == split_name).drop("split")
            for split_name in (TRAIN, TEST)
        )
        return TrainTestSplit(df, *subsets)


def store_split(
    warehouse: Warehouse, table_name: str, source: DataFrameSource
) -> TrainTestSplit:
    """Save rows with a ``split`` column as ``<table>``, ``<table>_train`` and ``<table>_test``.

    The train and test tables point to partitions of the full table, so each row is written once.
    """
    full_df = warehouse.replace(
        table_name, source, StorageSpec(partition_by=("split",))
    )
    schema = full_df.drop("split").schema
    train_df, test_df = (
        warehouse.register_folder(
            f"{table_name}_{split_name}",
            schema,
            f"split={split_name}",
            within=table_name,
        )
        for split_name in (TRAIN, TEST)
    )
    return TrainTestSplit(full_df, train_df, test_df)
