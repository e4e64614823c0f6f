"""Ingest flight files from ``<folder>/<airport>/<file>`` into tables partitioned by airport."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.operators.quality import ACCEPTED, OUTCOME_COLUMN, REJECTED
from tallyhouse.plans.flights.records import DIRECTIONS, INVALID, FlightDirection
from tallyhouse.session import run_concurrently
from tallyhouse.sources import delimited
from tallyhouse.sources.datasets import string_schema
from tallyhouse.sources.delimited import (
    FAULT,
    SINGLE_LINE,
    MULTILINE,
    RAGGED,
    RAW_LINE,
    UNKNOWN_HEADER,
    Dialect,
)
from tallyhouse.sources.warehouse import DataFrameSource, StorageSpec, Warehouse

FILE_KEY = ("direction", "airport", "file_name")
# Spark writes these files one per task, so being non-splittable does not reduce parallelism.
CSV_BY_AIRPORT = StorageSpec("csv", MULTILINE.options, partition_by=("airport",))
CSV_BY_OUTCOME = StorageSpec(
    "csv", MULTILINE.options, partition_by=(OUTCOME_COLUMN, "airport")
)
# None resolves fields by position. A mapping, even an empty one, resolves them by each file's
# header, and maps header aliases to field names.
Headers = Mapping[str, str] | None


def read_airport_folders(
    spark: SparkSession,
    folder: str,
    direction: FlightDirection,
    dialect: Dialect = SINGLE_LINE,
    headers: Headers = None,
) -> DataFrame:
    """Read the raw rows for all airports, adding ``airport`` and ``file_name`` columns."""
    if headers is None:
        raw_df = delimited.read_csv(spark, folder, direction.fields, dialect)
    else:
        raw_df = delimited.read_csv_by_header(
            spark, folder, direction.fields, dialect, headers
        )
    return delimited.add_path_columns(raw_df, folder, "airport")


def list_airport_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``airport`` and ``file_name`` of every file, including empty files."""
    return delimited.add_path_columns(
        delimited.list_files(spark, folder), folder, "airport"
    )


def publish(
    warehouse: Warehouse, source: DataFrameSource, direction: FlightDirection
) -> DataFrame:
    """Overwrite a direction's typed and quarantine tables in one pass; return the typed table.

    Both are stored as CSV partitioned by airport and record each row's source file. The quarantine
    keeps each row's ``fault`` and ``raw_line``; `get_rejection_reasons` reports the invalid values.
    """

    def validate() -> DataFrame:
        return direction.checked(source if isinstance(source, DataFrame) else source())

    warehouse.replace(direction.lines, validate, CSV_BY_OUTCOME)
    return register_published_tables(warehouse, direction)


def register_published_tables(
    warehouse: Warehouse, direction: FlightDirection
) -> DataFrame:
    """Register the two tables written by `publish`, and return the typed table.

    Fails if the direction has no completed load, or if a reload was interrupted.
    """
    columns = [*direction.fields, "file_name", FAULT, RAW_LINE, "airport"]
    column_types = {name: spec.value_type for name, spec in direction.types.items()}
    typed_schema = ", ".join(
        f"{name} {column_types.get(name, 'string')}" for name in columns
    )

    def register(table: str, schema: str, outcome: str) -> DataFrame:
        folder = f"{OUTCOME_COLUMN}={outcome}"
        return warehouse.register_folder(
            table, schema, folder, CSV_BY_AIRPORT, direction.lines
        )

    register(direction.quarantine, string_schema(columns), REJECTED)
    return direction.from_partitions(register(direction.table, typed_schema, ACCEPTED))


def ingest_folders(
    warehouse: Warehouse,
    folder: str,
    direction: FlightDirection,
    dialect: Dialect = SINGLE_LINE,
    headers: Headers = None,
) -> DataFrame:
    """Read, validate and publish all airport files for one direction, and write a file manifest."""
    spark = warehouse.spark
    read_raw = partial(read_airport_folders, spark, folder, direction, dialect, headers)
    published, _ = run_concurrently(
        spark,
        lambda: publish(warehouse, read_raw, direction),
        lambda: warehouse.replace(
            direction.files, partial(list_airport_files, spark, folder)
        ),
    )
    return published


def reload_airport(
    warehouse: Warehouse,
    folder: str,
    direction: FlightDirection,
    airport: str,
    dialect: Dialect = SINGLE_LINE,
    headers: Headers = None,
) -> DataFrame:
    """Overwrite one airport's partitions in a completed load from its current source files.

    Empty input leaves the airport with no rows. Other airports' rows are neither read nor written,
    and an interrupted reload is safe to rerun. Returns the typed table; the next run of the flight
    job rebuilds its downstream tables.
    """
    spark = warehouse.spark
    is_target_airport = col("airport") == airport
    raw_df = read_airport_folders(spark, folder, direction, dialect, headers).filter(
        is_target_airport
    )
    partitions = [
        {OUTCOME_COLUMN: outcome, "airport": airport}
        for outcome in (ACCEPTED, REJECTED)
    ]
    warehouse.replace_partitions(direction.lines, direction.checked(raw_df), partitions)
    if warehouse.has(direction.files):
        other_files = warehouse.read(direction.files).filter(~is_target_airport)
        airport_files = list_airport_files(spark, folder).filter(is_target_airport)
        warehouse.amend(direction.files, other_files.union(airport_files))
    return register_published_tables(warehouse, direction)


def get_rejection_reasons(
    quarantine: DataFrame, direction: FlightDirection
) -> DataFrame:
    """Return the quarantined rows that have invalid values; see `FlightDirection.rejected`."""
    invalid_df = quarantine.filter(col(FAULT) == INVALID).drop(FAULT, RAW_LINE)
    return direction.rejected(invalid_df.fillna("", ["airport", "file_name"]))


def audit_files(warehouse: Warehouse) -> DataFrame:
    """Count the rows read, stored and rejected (by reason) for each file of a completed load."""
    faults = dict(
        ragged=RAGGED, unknown_header=UNKNOWN_HEADER, invalid=INVALID, stored=None
    )
    inputs = {d: (warehouse.read(d.lines), warehouse.read(d.files)) for d in DIRECTIONS}
    predicates = {
        f"rows_{name}": col(FAULT).eqNullSafe(fault) for name, fault in faults.items()
    }
    return _count_per_file(inputs, {"rows_read": lit(True), **predicates})


def _count_per_file(
    inputs: Mapping[FlightDirection, tuple[DataFrame, DataFrame]],
    predicates: Mapping[str, Column],
) -> DataFrame:
    """Count rows matching each predicate per file, given each direction's rows and manifest."""
    counts = (
        df.withColumn("is_line", lit(True))
        .unionByName(manifest, allowMissingColumns=True)
        .fillna("", ["airport", "file_name"])
        .withColumn("direction", lit(direction.name))
        .groupBy(*FILE_KEY)
        .agg(
            *(
                count_if(col("is_line") & predicate).alias(name)
                for name, predicate in predicates.items()
            )
        )
        for direction, (df, manifest) in inputs.items()
    )
    return reduce(DataFrame.unionByName, counts)


def with_airport_totals(counts: DataFrame) -> DataFrame:
    """Return per-file counts plus subtotals (null ``file_name``) per direction and airport."""
    grouped = counts.groupingSets([FILE_KEY, FILE_KEY[:-1]], *FILE_KEY)
    return grouped.agg(F.sum("row_count").alias("row_count"))


def count_lines(
    spark: SparkSession, root: str, dialect: Dialect = SINGLE_LINE
) -> DataFrame:
    """Count data rows per file and airport under ``root/arrivals`` and ``root/departures``.

    Nothing is validated or written, so this can be used to check source files before loading.
    """

    def read_inputs(direction: FlightDirection) -> tuple[DataFrame, DataFrame]:
        folder = f"{root}/{direction.table}"
        raw_df = read_airport_folders(spark, folder, direction, dialect)
        return raw_df, list_airport_files(spark, folder)

    inputs = {direction: read_inputs(direction) for direction in DIRECTIONS}
    return with_airport_totals(_count_per_file(inputs, {"row_count": lit(True)}))
