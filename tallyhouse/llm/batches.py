"""Helpers for applying NumPy functions to DataFrame rows in bounded-size batches."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

from tallyhouse.sources.files import materialize

# Sizes of the Arrow batches Spark sends to Python and of the slices NumPy processes.
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19
# Target text size per block. Each block is shuffled and held in memory as a single group.
BLOCK_BYTES = 8 << 20
# Maximum size of a table that can be broadcast to every Python worker.
BROADCAST_BYTES = 32 << 20

# Takes one Arrow array per input column and returns one sequence of values per output column.
BatchFunction = Callable[..., Sequence[Any]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already sets a limit."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def slice_by_size(
    column: pa.Array | pa.ChunkedArray, target_size: int = SLICE_BYTES
) -> list[slice]:
    """Split a column on row boundaries into slices of about ``target_size`` bytes or list items."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(np.asarray(length_fn(column).fill_null(0)) + 16)
    slice_starts = np.flatnonzero(np.diff(cumulative_sizes // target_size, prepend=-1))
    return [
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(column)])
    ]


def with_batch_columns(
    df: DataFrame, input_cols: Sequence[str], batch_fn: BatchFunction, schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to ``input_cols`` (largest first).

    Existing columns with the same names are replaced. Other columns are unchanged, and only the
    inputs are sent to Python. Invalid UTF-8 in string inputs is read as U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _compute_in_slices(
                batch_fn, batch if len(input_cols) > 1 else [batch], arrow_type
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    result = process_batches.asNondeterministic()(
        *(_sanitize_column(df, name) for name in input_cols)
    )
    struct_col = temp_column_name()
    return _unpack_struct(df.withColumn(struct_col, result), struct_col, result_schema)


def with_cogrouped_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    block_id: Column,
    lookup_df: DataFrame,
    make_batch_fn: Callable[[pa.Table], BatchFunction],
    schema: str,
) -> DataFrame:
    """Add columns like `with_batch_columns`, using a lookup table that is too large to broadcast.

    ``df`` is shuffled once, by ``block_id``. For each block, ``make_batch_fn`` receives the
    ``lookup_df`` rows with a matching ``block`` column and returns the batch function to apply.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)
    # Use positional aliases because cogroup does not support arbitrary column names.
    positional_names = [f"column_{i}" for i in range(len(df.columns))]
    keyed_df = df.select("*", block_id).withColumns(
        {name: _sanitize_column(df, name) for name in input_cols}
    )
    keyed_df = keyed_df.toDF(*positional_names, "block")
    input_indices = [df.columns.index(name) for name in input_cols]

    def process_block(block_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
        columns = [
            block_table[positional_names[i]].combine_chunks() for i in input_indices
        ]
        results = pa.chunked_array(
            _compute_in_slices(make_batch_fn(lookup_table), columns, arrow_type),
            arrow_type,
        )
        return block_table.select(positional_names).append_column("result", results)

    cogrouped = keyed_df.groupBy("block").cogroup(lookup_df.groupBy("block"))
    output_schema = keyed_df.schema[:-1].add("result", result_schema)
    struct_col = temp_column_name()
    result_df = cogrouped.applyInArrow(process_block, output_schema).toDF(
        *df.columns, struct_col
    )
    return _unpack_struct(result_df, struct_col, result_schema)


def _compute_in_slices(
    batch_fn: BatchFunction, columns: Sequence[pa.Array], struct_type: pa.StructType
) -> Iterator[pa.Array]:
    for row_slice in slice_by_size(columns[0]):
        results = batch_fn(*(column[row_slice] for column in columns))
        arrays = [
            pa.array(values, field.type) for values, field in zip(results, struct_type)
        ]
        yield pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def _sanitize_column(df: DataFrame, col_name: str) -> Column:
    is_string = isinstance(df.schema[col_name].dataType, StringType)
    return make_valid_utf8(col_name) if is_string else col(col_name)


def _unpack_struct(df: DataFrame, struct_col: str, schema: StructType) -> DataFrame:
    return df.withColumns({name: col(struct_col)[name] for name in schema.names}).drop(
        struct_col
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_per_worker[T](
    spark: SparkSession, source: Any, factory: Callable[[Any], T]
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter that caches ``factory(source)`` per Python worker."""
    broadcast_var = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def materialize_with_metrics(
    df: DataFrame, label: str, *metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize ``df`` and return it with its row count (``rows``) and any named ``metrics``."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count("*").alias("rows"), *metrics), label
    )
    return materialized_df, Row(**observation.get)


def estimate_block_count(df: DataFrame, text_col: str, block_bytes: int) -> int:
    """Estimate the number of blocks of ``block_bytes`` needed to hold ``df`` (at least one)."""
    total_bytes = df.agg(F.sum(coalesce(octet_length(text_col), lit(0)) + 64)).first()[
        0
    ]
    return math.ceil((total_bytes or 1) / block_bytes)


def hash_block_id(num_blocks: int, *cols: str | Column) -> Column:
    """Hash ``cols`` to a deterministic block ID that is stable across task retries."""
    return pmod(xxhash64(*cols), lit(num_blocks))


def collect_sample(
    df: DataFrame, total_rows: int, sample_size: int, *cols: str | Column
) -> pa.Table:
    """Collect up to ``sample_size`` of the ``total_rows``, sampled and ordered by a hash of ``cols``."""
    # Pre-filter so that each task does not send ``sample_size`` rows to the final top-k merge.
    candidates_df = df.where(hash_block_id(max(total_rows, 1), *cols) < 2 * sample_size)
    return candidates_df.orderBy(xxhash64(*cols)).limit(sample_size).toArrow()
