"""CSV readers and writers. Fields are read as strings and cast by downstream jobs.

No data is dropped silently. Every row includes its ``source_file``, and malformed rows also have
a ``fault`` and their ``raw_line``. Spark's readers skip files whose names start with ``_`` or
``.``, so those files are copied to paths that Spark will read.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    replace,
    struct,
    substring_index,
    to_csv,
    when,
)

from tallyhouse.functions.text import decode_percent, quote_name, quote_text
from tallyhouse.sources import files
from tallyhouse.sources.datasets import string_schema
from tallyhouse.sources.warehouse import StorageSpec, Warehouse

SOURCE_FILE, FAULT, RAW_LINE = ORIGIN = "source_file", "fault", "raw_line"
# Parse errors: a row has the wrong field count, or its file's header has no recognized field.
RAGGED = "ragged"
UNKNOWN_HEADER = "unknown header"
# Spark's placeholder for a null or empty value in a partition directory name.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect with one header row, quotes escaped by doubling, and no whitespace trimming.

    Set ``multiline`` if quoted fields may contain line breaks. Spark then cannot split a file
    across tasks, so it suits many medium-sized files rather than a single huge one.
    """

    separator: str = ","
    multiline: bool = False

    @property
    def options(self) -> dict[str, str]:
        """Spark options for reading and writing this dialect."""
        return {
            "header": "true",
            "sep": self.separator,
            "escape": '"',
            "multiLine": str(self.multiline).lower(),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    @property
    def read_options(self) -> dict[str, str]:
        """Spark options for reading a directory recursively with a `csv_scan_schema`."""
        return {
            **self.options,
            "recursiveFileLookup": "true",
            "columnNameOfCorruptRecord": RAW_LINE,
            # Column pruning would stop the parser from checking the field count.
            "columnPruning": "false",
        }


SINGLE_LINE = Dialect()
MULTILINE = Dialect(multiline=True)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dialect: Dialect = SINGLE_LINE,
) -> None:
    """Write a DataFrame as CSV to a new directory, partitioned by the given columns."""
    df.write.options(**dialect.options).partitionBy(*partition_by).csv(path)


def as_csv_line(fields: Sequence[str]) -> Column:
    """Serialize the fields as one CSV line, the format quarantine tables use for rejected rows."""
    return to_csv(struct(*fields), SINGLE_LINE.options)


def csv_scan_schema(fields: Sequence[str]) -> str:
    """Build an all-STRING schema of the given fields plus the corrupt record column."""
    return string_schema([*fields, RAW_LINE])


def csv_scan_exprs(
    fields: Sequence[str], source: str = "_metadata.file_path"
) -> list[str]:
    """Build SQL expressions for the data and `ORIGIN` columns of a `csv_scan_schema` scan."""
    # Spark rejects scans that read only the corrupt record column, so reference a data field too.
    raw_expr = f"concat({RAW_LINE}, left(coalesce({quote_name(fields[0])}, ''), 0))"
    return [
        *map(quote_name, fields),
        f"{source} AS {SOURCE_FILE}",
        f"CASE WHEN length({raw_expr}) >= 0 THEN '{RAGGED}' END AS {FAULT}",
        rf"regexp_replace({raw_expr}, '\\A[\r\n]+|[\r\n]+\\z', '') AS {RAW_LINE}",
    ]


def drop_malformed_rows(df: DataFrame) -> DataFrame:
    """Drop malformed rows and the error columns. Non-CSV input is returned unchanged."""
    return df.filter(isnull(FAULT)).drop(FAULT, RAW_LINE) if FAULT in df.columns else df


@dataclass(frozen=True)
class HiddenFileMirror:
    """Mirrors hidden files under ``root`` to ``folder``, prefixing names so Spark reads them."""

    spark: SparkSession
    root: str
    folder: str

    def refresh(self, visible_uris: Sequence[str] | None = None) -> list[str]:
        """Copy any new hidden files and return the mirror paths of all hidden files.

        Pass ``visible_uris`` if the visible files have already been listed.
        """
        prefix_len = len(files.qualify_path(self.spark, self.root).rpartition("/")[0])
        copies = {
            path: self.folder + path[prefix_len:].replace("/", "/f")
            for path in files.list_hidden_files(self.spark, self.root, visible_uris)
        }
        files.map_paths_concurrently(
            lambda path: files.copy_if_absent(self.spark, path, copies[path]), copies
        )
        return list(copies.values())

    @property
    def source(self) -> str:
        """SQL expression that recovers the original file's URI when scanning the mirror."""
        suffix_expr = f"substr(_metadata.file_path, {len(files.as_uri(self.spark, self.folder)) + 1})"
        parent_uri = files.as_uri(self.spark, self.root).rpartition("/")[0]
        return f"concat({quote_text(parent_uri)}, replace({suffix_expr}, '/f', '/'))"


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    dialect: Dialect = SINGLE_LINE,
    strict: bool = False,
) -> DataFrame:
    """Read all files under a path, mapping columns to fields by position and ignoring headers.

    With ``strict``, a row with the wrong field count fails the read.
    """
    options = dialect.read_options | {"mode": "FAILFAST" if strict else "PERMISSIVE"}
    reader = spark.read.schema(csv_scan_schema(fields)).options(**options)
    with files.bulk_listing(spark):
        raw_df = reader.csv(path)
    visible_df = raw_df.selectExpr(*csv_scan_exprs(fields))
    mirror = HiddenFileMirror(spark, path, files.create_scratch_folder(spark, "hidden"))
    if not mirror.refresh(raw_df.inputFiles()):
        return visible_df
    with files.bulk_listing(spark):
        hidden_df = reader.csv(mirror.folder)
    return visible_df.union(
        hidden_df.selectExpr(*csv_scan_exprs(fields, mirror.source))
    )


def register_csv(
    warehouse: Warehouse,
    view: str,
    path: str,
    fields: Sequence[str],
    dialect: Dialect = SINGLE_LINE,
) -> DataFrame:
    """Register a view equivalent to `read_csv`, backed by the external table ``<view>_files``.

    Visible files are read in place; only hidden files are copied.
    """
    schema = csv_scan_schema(fields)
    storage = StorageSpec("csv", dialect.read_options)
    warehouse.register(f"{view}_files", schema, storage, path=path)
    table_exprs = {f"{view}_files": csv_scan_exprs(fields)}
    mirror_dir = f"{view}_hidden_files/{uuid4().hex}"
    if (
        mirror := HiddenFileMirror(warehouse.spark, path, warehouse.path(mirror_dir))
    ).refresh():
        warehouse.register_folder(f"{view}_hidden_files", schema, mirror_dir, storage)
        table_exprs[f"{view}_hidden_files"] = csv_scan_exprs(fields, mirror.source)
    queries = (
        f"SELECT {', '.join(table_exprs[table])} FROM {warehouse.name(table)}"
        for table in table_exprs
    )
    return warehouse.define_view(view, " UNION ALL ".join(queries))


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    fields: Sequence[str],
    dialect: Dialect = SINGLE_LINE,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all files under a path, mapping columns to fields by each file's header.

    Columns match a field name or an alias in ``headers``, ignoring case and surrounding whitespace.
    Missing fields are null, and extra columns are ignored. If a header matches no field, every row
    of that file is flagged as `UNKNOWN_HEADER`. Only the first line of each file is read to detect
    its layout, and files with the same layout are scanned together.
    """
    header_map = {name: name for name in fields} | dict(headers or {})
    header_map = {
        name.strip().lower(): field
        for name, field in header_map.items()
        if field in fields
    }

    def detect_layout(file: str) -> tuple[str | None, ...]:
        line = files.read_first_line(spark, file)
        names = next(
            csv.reader([line], delimiter=dialect.separator, skipinitialspace=True)
        )
        layout = tuple(header_map.get(name.strip().lower()) for name in names)
        return layout if any(layout) else ()

    mirror = HiddenFileMirror(spark, path, files.create_scratch_folder(spark, "hidden"))
    visible_uris = files.list_visible_files(spark, path)
    source_exprs = dict.fromkeys(map(unquote, visible_uris), "_metadata.file_path")
    source_exprs |= dict.fromkeys(mirror.refresh(visible_uris), mirror.source)
    file_groups = defaultdict(list)
    for file, layout in zip(
        source_exprs, files.map_paths_concurrently(detect_layout, source_exprs)
    ):
        file_groups[layout, source_exprs[file]].append(file)
    scan_group = partial(_scan_layout, spark, fields, dialect)
    dfs = [scan_group(*group_key, paths) for group_key, paths in file_groups.items()]
    return (
        reduce(DataFrame.union, dfs) if dfs else read_csv(spark, path, fields, dialect)
    )


def _scan_layout(
    spark: SparkSession,
    fields: Sequence[str],
    dialect: Dialect,
    layout: Sequence[str | None],
    source: str,
    paths: Sequence[str],
) -> DataFrame:
    """Scan files that share a column ``layout``, which is empty for an unrecognized header."""
    positional_cols = [f"slot_{position}" for position in range(max(len(layout), 1))]
    reader = spark.read.schema(csv_scan_schema(positional_cols)).options(
        **dialect.read_options
    )
    with files.bulk_listing(spark):
        # Escape glob characters so that Spark treats each path literally.
        raw_df = reader.csv([re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths])
    df = raw_df.selectExpr(*csv_scan_exprs(positional_cols, source))
    if not layout:
        raw_line = coalesce(RAW_LINE, as_csv_line(positional_cols))
        df = df.withColumns({FAULT: lit(UNKNOWN_HEADER), RAW_LINE: raw_line})
    null_col = lit(None).cast("string")
    columns = (
        F.col(positional_cols[layout.index(name)]) if name in layout else null_col
        for name in fields
    )
    return df.select(*(col.alias(name) for col, name in zip(columns, fields)), *ORIGIN)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``source_file`` URI of every data file under a path, including empty files."""
    visible_uris = files.list_visible_files(spark, path)
    uris = [uri.replace(":///", ":/", 1) for uri in visible_uris]
    uris += [
        files.as_uri(spark, file)
        for file in files.list_hidden_files(spark, path, visible_uris)
    ]
    return spark.createDataFrame(pa.table({SOURCE_FILE: pa.array(uris, pa.string())}))


def add_path_columns(df: DataFrame, root: str, key: str) -> DataFrame:
    """Replace ``source_file`` with the two columns parsed from ``root/<key>/<file_name>``.

    Files directly under the root are skipped without being read. Spark's output layout is also
    supported: a segment may have the form ``key=value``, and a large file may be a directory of
    part files.
    """
    depth = files.as_uri(df.sparkSession, root).rstrip("/").count("/") + 1
    dir_uri, file_uri = (
        substring_index(SOURCE_FILE, "/", depth + level) for level in (1, 2)
    )
    path_cols = {key: dir_uri, "file_name": file_uri}
    fields = [name for name in df.columns if name != SOURCE_FILE]
    return (
        df.filter(dir_uri != F.col(SOURCE_FILE))
        .withColumns(
            {name: substring_index(path, "/", -1) for name, path in path_cols.items()}
        )
        .select(*(_decode_folder_name(name).alias(name) for name in path_cols), *fields)
    )


def _decode_folder_name(col_name: str) -> Column:
    segment = F.col(col_name)
    # Partition values are percent-encoded twice: in the directory name and again in the URI.
    value = replace(substring_index(segment, "=", -1), lit("%25"), lit("%"))
    return decode_percent(
        when(segment == f"{col_name}={_EMPTY_PARTITION}", "")
        .when(segment.startswith(f"{col_name}="), value)
        .otherwise(segment)
    )
