"""File system utilities for local, HDFS and object store paths."""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import Any
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tallyhouse.session import is_local, temporary_settings

# Marker files, checksums and temporary output that Spark and Hadoop write alongside data files.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_",
    re.DOTALL,
)
_URI_PREFIX_PATTERN = re.compile(r"\A[^/:]+:(?://[^/]*)?")
_FILE_THREADS = 16
_PATHS_PER_CALL = 32
# Above this many sibling directories, a single Spark job lists them recursively.
_MAX_DRIVER_LISTING_FOLDERS = 8
_LISTING_LOCK = threading.RLock()


def _path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the URI format used by ``_metadata.file_path``."""
    return _path(spark, qualify_path(spark, path)).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file, returning empty bytes if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def _list_child_paths(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """List the immediate children of the given directories. File paths are returned as is."""
    fs, _ = _locate(spark, paths[0])
    # Split and join in the JVM, because each Py4J call costs as much as listing a file.
    path_strings = (
        getattr(spark._jvm, "java.util.regex.Pattern")
        .compile("\0")
        .split("\0".join(paths))
    )
    hadoop_paths = getattr(
        spark._jvm, "org.apache.hadoop.util.StringUtils"
    ).stringToPath(path_strings)
    statuses = fs.listStatus(hadoop_paths)
    child_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(child_paths).mkString("\0")
    )
    return [path for path in joined.split("\0") if path]


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    if not exists(spark, directory):
        return []
    return sorted(
        path.rpartition("/")[2] for path in _list_child_paths(spark, [directory])
    )


@contextmanager
def bulk_listing(spark: SparkSession) -> Iterator[None]:
    """Configure scans created in this context to list directory trees with one task per core.

    By default, Spark starts a job per large directory with a task per subdirectory, and each task
    result is ten times the size of the file it found. Settings already set on the session are
    not overridden.
    """
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    defaults = {
        f"{prefix}.threshold": str(_MAX_DRIVER_LISTING_FOLDERS),
        f"{prefix}.parallelism": str(spark.sparkContext.defaultParallelism),
    }
    with _LISTING_LOCK:
        overrides = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with temporary_settings(spark, overrides):
            yield


def _list_files_recursively(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    with bulk_listing(spark):
        return spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)


def list_visible_files(spark: SparkSession, path: str) -> list[str]:
    """List the URIs of files under a path that Spark's readers see, including empty files."""
    return _list_files_recursively(spark, path).inputFiles()


def list_hidden_files(
    spark: SparkSession, path: str, visible_uris: Iterable[str] | None = None
) -> list[str]:
    """List the data files under a path that Spark's readers silently skip.

    A file is hidden if its name, or that of a parent directory, starts with ``_`` or ``.``.
    Pass the result of `list_visible_files`, if available, to avoid listing those files again.
    """
    if visible_uris is None:
        visible_uris = list_visible_files(spark, path)
    visible_paths = {unquote(urlsplit(uri).path) for uri in visible_uris}
    hidden_paths, frontier = [], [qualify_path(spark, path)]
    while pending := {
        entry
        for entry in frontier
        if _URI_PREFIX_PATTERN.sub("", entry) not in visible_paths
    }:
        listings = map_paths_concurrently(
            partial(_list_child_paths, spark), batched(pending, _PATHS_PER_CALL)
        )
        entries = set(chain.from_iterable(listings))
        hidden_paths += entries & pending
        frontier = [
            entry
            for entry in entries - pending
            if not _METADATA_FILE_PATTERN.fullmatch(entry.rpartition("/")[2])
        ]
    return sorted(hidden_paths)


def copy_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file atomically unless the target already exists."""
    fs, target_path = _locate(spark, target)
    if not fs.exists(target_path):
        temp_path = target_path.suffix("._COPYING_")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(*_locate(spark, source), fs, temp_path, False, hadoop_conf)
        rename(spark, temp_path.toString(), target)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_path(spark, source), target_path):
        raise OSError(f"{source} could not be renamed to {target}.")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a text file, or an empty string if there is none."""
    fs, hadoop_path = _locate(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as stream:
        decompressed = codec.createInputStream(stream) if codec else stream
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(decompressed, "UTF-8")
        lines = iter(
            getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None
        )
        return next(filter(str.strip, lines), "").removeprefix("\ufeff")


def map_paths_concurrently[P, T](func: Callable[[P], T], paths: Iterable[P]) -> list[T]:
    """Apply a function to each path in a thread pool, since small file operations are I/O-bound."""
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        return list(pool.map(func, paths))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Compute a hash that changes when any file under the paths is added, removed or rewritten.

    Only names, sizes and modification times are read.
    """
    files_df = _list_files_recursively(spark, paths)
    visible_uris = files_df.inputFiles()
    digest = xxhash64("path", "length", "modificationTime")
    file_stats = [tuple(files_df.agg(count("*"), bit_xor(digest)).first())]
    for hidden_path in (
        file for path in paths for file in list_hidden_files(spark, path, visible_uris)
    ):
        fs, hadoop_path = _locate(spark, hidden_path)
        status = fs.getFileStatus(hadoop_path)
        file_stats.append((hidden_path, status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(file_stats).encode()).hexdigest()[:32]


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory that all executors can access, deleted when the application exits.

    It is created under the session's ``spark.checkpoint.dir``. That may be unset only in local
    mode, which falls back to the system temp directory. No settings are modified.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = f"file://{tempfile.gettempdir()}/tallyhouse-{os.getuid()}"
    fs, hadoop_path = _locate(spark, f"{base_dir}/{prefix}-{uuid.uuid4().hex}")
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and reload it, so it survives executor loss."""
    spark = df.sparkSession
    scratch_dir = create_scratch_folder(spark, prefix)
    df.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@dataclass(frozen=True)
class JobCheckpoint:
    """A small JSON checkpoint that records a job's progress.

    Writes alternate between two files, so an interrupted write leaves the previous checkpoint
    intact.
    """

    spark: SparkSession
    path: str

    def read(self) -> dict[str, Any]:
        """Return the latest fully written state, or an empty dict if there is none."""
        return self._newest()[1]

    def write(self, state: dict[str, Any]) -> None:
        """Save the state as the latest checkpoint if it has changed."""
        version, previous_state = self._newest()
        if json.dumps(state) != json.dumps(previous_state):
            content = json.dumps([version + 1, state]).encode()
            write_bytes(self.spark, f"{self.path}.{(version + 1) % 2}", content)

    def _newest(self) -> tuple[int, dict[str, Any]]:
        state_by_version = {0: {}}
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                version, state = json.loads(
                    read_bytes(self.spark, f"{self.path}.{slot}")
                )
                state_by_version[version] = state
        return max(state_by_version.items())
