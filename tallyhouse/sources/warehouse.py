"""Table storage backed by a catalog namespace and a root directory.

Each write goes to a new directory and commits by saving the table's metadata in the warehouse. A
failed write leaves the previous version readable, and later sessions can discover every committed
table from the location alone, with or without a metastore.
"""

from __future__ import annotations

import atexit
import logging
import re
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quote_name, quote_text
from tallyhouse.session import run_concurrently
from tallyhouse.sources import files

log = logging.getLogger(__name__)

# The empty marker file that identifies a warehouse, and the directory of table metadata.
_MARKER, _DEFINITIONS = "_warehouse", "_tables"
# Replaces the namespace in stored view SQL, so views can be reopened under a different namespace.
_NAMESPACE_PLACEHOLDER = "`<namespace>"
_TABLE_REFERENCE_PATTERN = re.compile(
    rf"{_NAMESPACE_PLACEHOLDER}(?:_(\w+))?`\.`([^`]+)`"
)
# A DataFrame or a function that builds one. The function is skipped if a resumed run reuses the table.
DataFrameSource = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class StorageSpec:
    """A table's file format, data source options, partition columns and properties."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    properties: Mapping[str, str] = field(default_factory=dict)


PARQUET = StorageSpec()
# For large tables where adjacent rows repeat values. ORC encodes column by column, whereas Spark's
# Parquet writer goes value by value. Compression handles the repeats without dictionary encoding.
ORC_ZSTD = StorageSpec(
    "orc", {"compression": "zstd", "orc.dictionary.key.threshold": "0"}
)
# One JSON object per line. A line that does not match the declared schema fails the read.
JSON_LINES = StorageSpec("json", {"mode": "FAILFAST"})


class Warehouse:
    """Stores, registers and reads the tables of one namespace, which is created if absent.

    A new warehouse requires a new or empty location, so it never mixes with unrelated files.
    """

    # The run key recorded with each table write; see `ResumableWarehouse`.
    key: str | None = None

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = namespace
        self.location = files.qualify_path(spark, location)
        self._root = self
        self._registered: dict[str, str] = {}
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)
        self._annexes: dict[str, Warehouse] = {}
        self._claim_location()
        # Dropping a namespace deletes its directory, so keep that separate from the table data.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(namespace)} "
            f"LOCATION {quote_text(self._namespace_folder())}"
        )

    @staticmethod
    def open(
        spark: SparkSession, location: str, namespace: str | None = None
    ) -> Warehouse:
        """Open an existing warehouse, using a temporary namespace if none is given."""
        if not files.exists(spark, f"{location}/{_MARKER}"):
            raise FileNotFoundError(f"There is no warehouse at {location}.")
        if namespace:
            return Warehouse(spark, namespace, location)
        return ScratchWarehouse(spark, "opened", location)

    def annex(self, suffix: str) -> Warehouse:
        """Get or create the child warehouse ``<namespace>_<suffix>``, stored in a subdirectory."""
        if suffix not in self._annexes:
            child = Warehouse(
                self.spark, f"{self.namespace}_{suffix}", self.path(suffix)
            )
            child._root = self._root
            if not self._definition(suffix):
                self._note(suffix).write({"annex": True})
            self._annexes[suffix] = child
        return self._annexes[suffix]

    def name(self, table: str) -> str:
        """Return the table's qualified name, quoted for use in SQL."""
        return f"{quote_name(self.namespace)}.{quote_name(table)}"

    def path(self, table: str) -> str:
        """Return the directory that holds all versions of the table."""
        return f"{self.location}/{table}"

    def progress(self, table: str) -> files.JobCheckpoint:
        """Return the progress checkpoint for the job that writes the table."""
        return files.JobCheckpoint(self.spark, f"{self.location}/_progress/{table}")

    def has(self, table: str) -> bool:
        """Return whether the table or view was stored, in this session or an earlier one."""
        return bool(self._definition(table).keys() - {"annex"})

    def tables(self) -> list[tuple[Warehouse, str]]:
        """List tables and views as (warehouse, name) pairs: this warehouse's, then its children's."""
        metadata_files = files.list_child_names(self.spark, self.path(_DEFINITIONS))
        names = sorted(
            {
                file_name[:-2]
                for file_name in metadata_files
                if not file_name.startswith(".")
            }
        )
        metadata_by_name = {
            name: metadata for name in names if (metadata := self._definition(name))
        }
        child_names = [
            name for name, metadata in metadata_by_name.items() if "annex" in metadata
        ]
        own_tables = [
            (self, name) for name in metadata_by_name if name not in child_names
        ]
        return own_tables + [
            table for name in child_names for table in self.annex(name).tables()
        ]

    def holding(self, table: str) -> Warehouse:
        """Return the warehouse that contains the table, checking this one before its children."""
        if self.has(table):
            return self
        for warehouse, name in self.tables():
            if name == table:
                return warehouse
        raise AnalysisException(
            f"There is no finished table {table} in {self.location}."
        )

    def version(self, table: str) -> str:
        """Return a stored table's version ID, which changes whenever its data does."""
        return self._finished(table)["version"]

    def run_of(self, table: str) -> str | None:
        """Return the key of the resumable run that wrote the table."""
        return self._finished(table)["run"]

    def properties(self, table: str) -> Mapping[str, str]:
        """Return the table properties recorded at write time."""
        return self._finished(table)["properties"]

    def read(self, table: str) -> DataFrame:
        """Read a table or view by name. Fails if it is missing or uncommitted."""
        self._restore(table)
        return self.spark.table(self.name(table))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against this warehouse's tables. Non-query statements are rejected."""
        # Binding tables as CTEs avoids changing the session's current namespace and stops
        # temporary views from shadowing them. Only a query may follow these CTEs.
        ctes = ["_nothing AS (SELECT 1)"]
        for warehouse, table in self.tables():
            if re.search(rf"\b{re.escape(table)}\b", query, re.IGNORECASE):
                warehouse._restore(table)
                if warehouse is self:
                    ctes.append(f"{quote_name(table)} AS (TABLE {self.name(table)})")
        return self.spark.sql(
            f"WITH {', '.join(ctes)} (\n{query.strip().rstrip(';')}\n)"
        )

    def replace(
        self, table: str, source: DataFrameSource, storage: StorageSpec = PARQUET
    ) -> DataFrame:
        """Create or replace a table and read it back.

        The previous version's directory is retained so that in-flight queries can finish.
        """
        df = source if isinstance(source, DataFrame) else source()
        return self._store(table, df, storage, self.key)

    def amend(
        self, table: str, df: DataFrame, storage: StorageSpec = PARQUET
    ) -> DataFrame:
        """Overwrite a table but preserve its run key, so resuming that run keeps the new data."""
        return self._store(table, df, storage, self.run_of(table))

    def create(
        self, table: str, source: DataFrameSource, storage: StorageSpec = PARQUET
    ) -> DataFrame:
        """Create a table and read it back. Fails if the table already exists."""
        if self.has(table):
            raise AnalysisException(f"The table {table} exists in {self.location}.")
        return self.replace(table, source, storage)

    def replace_all(
        self, tables: Mapping[str, DataFrameSource]
    ) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        tasks = (
            partial(self.replace, table, source) for table, source in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *tasks)))

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Sequence[Mapping[str, str]]
    ) -> DataFrame:
        """Overwrite partitions, given as column-to-value mappings, with the matching rows of ``df``.

        Other partitions are untouched, and the table gets a new version ID. The input is
        materialized first. The table is marked unfinished until all partitions are written, and
        the operation is safe to retry.
        """
        metadata = {
            key: value
            for key, value in self._definition(table).items()
            if key != "unfinished"
        }
        self._restore(table, metadata)
        staged_df = files.materialize(df, "partitions")
        self._note(table).write(metadata | {"unfinished": True})
        for partition in partitions:
            partition_df = reduce(
                DataFrame.where,
                (staged_df[col] == partition[col] for col in partition),
                staged_df,
            )
            partition_spec = ", ".join(
                f"{quote_name(col)} = :value{i}" for i, col in enumerate(partition)
            )
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({partition_spec}) "
                "BY NAME SELECT * FROM {rows}",
                args={f"value{i}": value for i, value in enumerate(partition.values())},
                rows=partition_df.drop(*partition),
            )
        log.info("Replaced %s in %s", partitions, self.name(table))
        return self._define(table, metadata | {"version": _generate_version_id()})

    def register(
        self,
        table: str,
        schema: StructType | str,
        storage: StorageSpec = PARQUET,
        *,
        path: str,
    ) -> DataFrame:
        """Register files outside the warehouse as a table. Registering again picks up new files."""
        path_metadata = {"path": files.qualify_path(self.spark, path)}
        return self._define(
            table, _build_table_metadata(schema, storage) | path_metadata
        )

    def register_folder(
        self,
        table: str,
        schema: StructType | str,
        folder: str,
        storage: StorageSpec = PARQUET,
        within: str | None = None,
    ) -> DataFrame:
        """Register a warehouse directory as a table, which is empty if the directory is missing.

        The directory may be a partition, such as ``split=test``, of the parent table ``within``.
        One write then populates several tables, and replacing the parent updates them all.
        """
        return self._define(
            table,
            _build_table_metadata(schema, storage) | {"folder": folder, "of": within},
        )

    def define_view(
        self, view: str, query: str, properties: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Create or replace a stored view. The query must reference tables as returned by `name`."""
        query_template = query.replace(
            quote_name(self._root.namespace)[:-1], _NAMESPACE_PLACEHOLDER
        )
        return self._define(
            view, {"query": query_template, "properties": dict(properties or {})}
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List the unreferenced directories of a table's previous and uncommitted versions."""
        if not (metadata := self._definition(table)).get("version"):
            return []
        folders = (
            f"{table}/{name}"
            for name in files.list_child_names(self.spark, self.path(table))
        )
        return [self.path(folder) for folder in folders if folder != metadata["folder"]]

    def _claim_location(self) -> None:
        if files.exists(self.spark, self.path(_MARKER)):
            return
        if files.has_content(self.spark, self.location):
            raise ValueError(f"{self.location} is neither empty nor a warehouse.")
        files.write_bytes(self.spark, self.path(_MARKER), b"")

    def _namespace_folder(self) -> str:
        return self.path(f"_namespaces/{self.namespace}")

    def _note(self, table: str) -> files.JobCheckpoint:
        return files.JobCheckpoint(self.spark, self.path(f"{_DEFINITIONS}/{table}"))

    def _definition(self, table: str) -> dict[str, Any]:
        return self._note(table).read()

    def _finished(self, table: str) -> dict[str, Any]:
        metadata = self._definition(table)
        if not metadata or metadata.keys() & {"annex", "unfinished"}:
            raise AnalysisException(
                f"There is no finished table {table} in {self.location}."
            )
        return metadata

    def _store(
        self, table: str, df: DataFrame, storage: StorageSpec, run_key: str | None
    ) -> DataFrame:
        start_time = time.monotonic()
        version = _generate_version_id()
        writer = df.write.format(storage.format).options(**storage.options)
        writer.partitionBy(*storage.partition_by).save(self.path(f"{table}/{version}"))
        version_metadata = {
            "folder": f"{table}/{version}",
            "version": version,
            "run": run_key,
        }
        stored_df = self._define(
            table, _build_table_metadata(df.schema, storage) | version_metadata
        )
        log.info("Stored %s in %.1f s", self.name(table), time.monotonic() - start_time)
        return stored_df

    def _define(self, table: str, metadata: dict[str, Any]) -> DataFrame:
        self._restore(table, metadata)
        self._note(table).write(metadata)
        return self.spark.table(self.name(table))

    def _restore(self, table: str, metadata: dict[str, Any] | None = None) -> None:
        """Sync the catalog entries of a table or view and its dependencies with their metadata."""
        metadata = metadata or self._finished(table)
        restore = self._restore_view if "query" in metadata else self._restore_table
        restore(table, metadata)

    def _restore_view(self, table: str, metadata: dict[str, Any]) -> None:
        for suffix, source_table in dict.fromkeys(
            _TABLE_REFERENCE_PATTERN.findall(metadata["query"])
        ):
            (self._root.annex(suffix) if suffix else self._root)._restore(source_table)
        query = metadata["query"].replace(
            _NAMESPACE_PLACEHOLDER, quote_name(self._root.namespace)[:-1]
        )
        properties_clause = _format_sql_clause("TBLPROPERTIES", metadata["properties"])
        statement = (
            f"CREATE OR REPLACE VIEW {self.name(table)} {properties_clause} AS {query}"
        )
        with self._locks[table]:
            if self._registered.get(table) != statement:
                self.spark.sql(statement)
                self._registered[table] = statement

    def _table_sql(self, table: str, metadata: dict[str, Any]) -> str:
        """Build the CREATE TABLE statement, which changes whenever the table's version does."""
        base_metadata = (
            self._finished(metadata["of"]) if metadata.get("of") else metadata
        )
        location = base_metadata.get("path") or self.path(base_metadata["folder"])
        if base_metadata is not metadata:
            location += f"/{metadata['folder']}"
        if "of" in metadata:
            files.make_folder(self.spark, location)
        partition_cols = ", ".join(map(quote_name, metadata["partition_by"]))
        properties = {
            **metadata["properties"],
            "version": base_metadata.get("version", ""),
        }
        return f"""CREATE TABLE {self.name(table)} ({metadata["schema"]})
            USING {metadata["format"]} {_format_sql_clause("OPTIONS", metadata["options"])}
            {partition_cols and f"PARTITIONED BY ({partition_cols})"} LOCATION {quote_text(location)}
            {_format_sql_clause("TBLPROPERTIES", properties)}"""

    def _restore_table(self, table: str, metadata: dict[str, Any]) -> None:
        statement = self._table_sql(table, metadata)
        with self._locks[table]:
            if self._registered.get(table) != statement:
                self._unregister(table)
                self.spark.sql(statement)
                self._registered[table] = statement
            elif metadata.get("version") or metadata.get("of"):
                # A version's files are immutable, so no refresh is needed.
                return
            else:
                self.spark.catalog.refreshTable(self.name(table))
            if metadata["partition_by"]:
                self.spark.catalog.recoverPartitions(self.name(table))

    def _unregister(self, table: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        if not self.spark.catalog.tableExists(self.name(table)):
            return
        if self.spark.catalog.getTable(self.name(table)).tableType != "EXTERNAL":
            raise ValueError(f"{self.name(table)} exists and is not an external table.")
        self.spark.sql(f"DROP TABLE {self.name(table)}")


class ScratchWarehouse(Warehouse):
    """A warehouse with an application-scoped namespace, by default in a new shared scratch directory."""

    def __init__(self, spark: SparkSession, label: str, location: str | None = None):
        namespace = f"{label}_{uuid.uuid4().hex[:12]}"
        super().__init__(
            spark, namespace, location or files.create_scratch_folder(spark, label)
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self.discard)

    def _namespace_folder(self) -> str:
        return files.create_scratch_folder(self.spark, "namespace")

    def discard(self) -> None:
        """Drop this namespace and its children to avoid leaving stale metastore entries."""
        if SparkSession.getActiveSession():
            for warehouse in self, *self._annexes.values():
                self.spark.sql(
                    f"DROP DATABASE IF EXISTS {quote_name(warehouse.namespace)} CASCADE"
                )


class ResumableWarehouse(Warehouse):
    """A warehouse that reuses tables committed by a previous attempt of the same run.

    The run key identifies everything the tables depend on; see `compute_run_key`. If the key
    changes, every table is rebuilt.
    """

    def __init__(self, warehouse: Warehouse, key: str):
        vars(self).update(vars(warehouse), key=key)

    def depending_on(self, *parameters: object) -> ResumableWarehouse:
        """Return a warehouse whose run key also includes the given parameters or versions."""
        return ResumableWarehouse(self, f"{self.key} {parameters!r}")

    def annex(self, suffix: str) -> Warehouse:
        return ResumableWarehouse(super().annex(suffix), self.key)

    def replace(
        self, table: str, source: DataFrameSource, storage: StorageSpec = PARQUET
    ) -> DataFrame:
        metadata = self._definition(table)
        is_up_to_date = metadata.get("run") == self.key and "unfinished" not in metadata
        if is_up_to_date and files.exists(self.spark, self.path(metadata["folder"])):
            log.info("Kept %s, which an earlier attempt finished", self.name(table))
            return self.read(table)
        return super().replace(table, source, storage)


def compute_run_key(
    spark: SparkSession, input_paths: list[str], *parameters: object
) -> str:
    """Compute a run key from the input files' fingerprint and the run parameters."""
    return f"{files.fingerprint(spark, input_paths)} {parameters!r}"


def query_warehouse(spark: SparkSession, location: str, query: str) -> DataFrame:
    """Run a SQL query against the warehouse at ``location`` without rebuilding any tables."""
    return Warehouse.open(spark, location).sql(query)


def _generate_version_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _build_table_metadata(
    schema: StructType | str, storage: StorageSpec
) -> dict[str, Any]:
    schema_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return {"schema": schema_ddl, **asdict(storage)}


def _format_sql_clause(keyword: str, settings: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{quote_text(key)} {quote_text(value)}" for key, value in settings.items()
    )
    return pairs and f"{keyword} ({pairs})"
