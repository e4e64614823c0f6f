"""Streaming file sources and query execution."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.session import is_local, temporary_settings
from tallyhouse.sources import files
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.delimited import (
    SINGLE_LINE,
    Dialect,
    HiddenFileMirror,
    csv_scan_exprs,
    csv_scan_schema,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.sinks import Sink

# Without a watermark, state grows with key cardinality, so keep it on disk rather than on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Row count tracking is only used for progress metrics and adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """File source and trigger options for a streaming job."""

    # Maximum files per micro-batch from each source. Defaults to all new files.
    files_per_batch: int | None = None
    # Trigger interval, such as "1 minute". By default, process the available files and stop.
    interval: str | None = None
    dialect: Dialect = SINGLE_LINE


AVAILABLE_NOW = StreamOptions()


def read_parquet_stream(
    spark: SparkSession, path: str, dataset: str, options: StreamOptions
) -> DataFrame:
    """Stream Parquet files from a directory using the raw dataset's declared schema."""
    return _build_stream_reader(spark, SCHEMAS[dataset], options).parquet(path)


@dataclass(frozen=True)
class CsvStream:
    """A streaming DataFrame of CSV rows, and the mirror that makes hidden files visible to it."""

    lines: DataFrame
    mirror: HiddenFileMirror


def read_csv_stream(
    warehouse: Warehouse,
    stream_name: str,
    path: str,
    fields: Sequence[str],
    options: StreamOptions,
) -> CsvStream:
    """Stream all files under ``path`` recursively, parsing them the same way as `read_csv`."""
    spark = warehouse.spark
    mirror = HiddenFileMirror(
        spark, path, warehouse.path(f"{stream_name}_hidden_files")
    )
    files.make_folder(spark, mirror.folder)
    reader = _build_stream_reader(spark, csv_scan_schema(fields), options).options(
        **options.dialect.read_options
    )
    mirrored_df = reader.csv(mirror.folder).selectExpr(
        *csv_scan_exprs(fields, mirror.source)
    )
    return CsvStream(
        reader.csv(path).selectExpr(*csv_scan_exprs(fields)).union(mirrored_df), mirror
    )


def _build_stream_reader(
    spark: SparkSession, schema: str, options: StreamOptions
) -> DataStreamReader:
    # The default maxFileAge would skip files copied in with a modification time over a week old.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader


def run(
    warehouse: Warehouse, sink: Sink, options: StreamOptions, *csv_sources: CsvStream
) -> DataFrame:
    """Run a streaming query from its checkpoint in the warehouse and return the output table.

    Hidden files in ``csv_sources`` are mirrored at startup and then once a minute.
    """

    def refresh_mirrors() -> None:
        for source in csv_sources:
            source.mirror.refresh()

    trigger = {"availableNow": True}
    if options.interval:
        trigger = {"processingTime": options.interval}
        # The query runs indefinitely, so its tables must be queryable from the start.
        sink.publish()
    refresh_mirrors()
    checkpoint_path = warehouse.path(f"_checkpoints/{sink.table}")
    # A query retains the settings it was started with.
    with temporary_settings(warehouse.spark, _stream_settings(warehouse.spark)):
        query = (
            sink.writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        while not query.awaitTermination(timeout=60):
            refresh_mirrors()
    finally:
        query.stop()
    return sink.publish()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, None) or default
        for key, default in STATE_DEFAULTS.items()
    }
    if is_local(spark):
        # Each shuffle partition has its own state store, so in local mode there is no benefit
        # to having more partitions than cores.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
