"""Streaming table sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.tables import MergeOnReadTable, UpsertTable


@dataclass(frozen=True)
class Sink:
    """A target table, its stream writer, and a callback that makes the written data queryable."""

    table: str
    writer: DataStreamWriter
    publish: Callable[[], DataFrame]


def append_sink(
    warehouse: Warehouse, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> Sink:
    """Create a sink that appends a stream to a table.

    Readers discover files and partitions through the metadata log of Spark's file sink.
    """
    writer = rows.writeStream.format("parquet").option("path", warehouse.path(table))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return Sink(
        table, writer, lambda: warehouse.register_folder(table, rows.schema, table)
    )


def upsert_sink(
    warehouse: Warehouse, table: str, aggregated_df: DataFrame, keys: Sequence[str]
) -> Sink:
    """Create a sink that upserts a streaming aggregate into a table by its grouping keys."""
    target_table = UpsertTable(warehouse, table, aggregated_df.schema, keys)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        target_table.write
    )
    return Sink(table, writer, target_table.publish)


def batch_sink(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    *tables: MergeOnReadTable,
) -> Sink:
    """Create a sink that calls ``process_batch`` to write each micro-batch to ``tables``.

    Each batch is persisted so the source is read only once. The sink's ``publish`` callback
    publishes all tables and returns the first.
    """

    def persist_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            process_batch(batch_df, batch_id)

    writer = rows.writeStream.foreachBatch(persist_and_process)
    return Sink(
        tables[0].name, writer, lambda: [table.publish() for table in tables][0]
    )


@contextmanager
def persisted(rows: DataFrame) -> Iterator[None]:
    """Persist a DataFrame for reuse within the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
