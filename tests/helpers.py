"""Helpers for writing input files, simulating job crashes and inspecting query plans."""

from __future__ import annotations

import contextlib
import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallyhouse.plans.flights.records import FlightDirection
from tallyhouse.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the driver process."""


def create_warehouse(spark: SparkSession, location: str) -> Warehouse:
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", location)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same location under an empty catalog namespace to simulate a new application."""
    return create_warehouse(warehouse.spark, warehouse.location)


@contextlib.contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Inject a crash just before ``table`` is written and assert that the job raises it."""
    original_replace = Warehouse.replace

    def replace_or_crash(self, name, *args):
        if name == table:
            raise SimulatedCrash
        return original_replace(self, name, *args)

    with mock.patch.object(Warehouse, "replace", replace_or_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def write_csv_file(
    path: Path, header: Sequence[str], rows: Iterable[Sequence] = ()
) -> str:
    """Write a single CSV file without using Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def fits_file_name(line: tuple) -> bool:
    """Check whether a raw flight record's airport and file name are valid path components."""
    return all(name and "/" not in name for name in line[:2])


def write_flight_files(
    root: Path, direction: FlightDirection, records: Iterable[tuple]
) -> str:
    """Write raw flight records to ``root/<direction>/<airport>/<file>``."""
    rows_by_file = defaultdict(list)
    for airport, file_name, *fields in records:
        rows_by_file[airport, file_name].append(fields)
    folder = root / direction.table
    folder.mkdir(parents=True, exist_ok=True)
    for (airport, file_name), rows in rows_by_file.items():
        write_csv_file(folder / airport / file_name, direction.fields, rows)
    return str(folder)


def rows_per_task(df: DataFrame) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
