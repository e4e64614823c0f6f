"""Streaming row history, partitioned by day so each batch reads only the partitions it affects."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import join_on
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Warehouse

_DAY_PARTITION_COLUMN = "kept_day"
_ROWS_PER_FILE = 2_000_000


class DailyStateStore:
    """An alternative to Spark's streaming state when lateness is unbounded and rows never expire.

    Each batch writes a new segment partitioned by day, then commits by checkpointing a manifest of
    the segments for each day. The manifest also avoids listing the full history. Once a day has
    ``merge_at`` segments of one generation, they are compacted into one segment of the next.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        event_time: Column,
        merge_at: int = 16,
    ):
        self._spark = warehouse.spark
        self._folder = warehouse.path(name)
        self._schema = schema.toNullable()
        self._day = coalesce(event_time.cast("date").cast("string"), lit("none"))
        self._merge_at = merge_at
        self._progress = warehouse.progress(name)
        self._state = self._progress.read() or {
            "batch": -1,
            "segment": None,
            "days": {},
        }

    def add(self, df: DataFrame, batch_id: int, only_new: bool = False) -> DataFrame:
        """Append a batch to the store and return the rows written.

        With ``only_new``, rows are deduplicated within the batch and against the stored history.
        Replaying a batch after a restart is idempotent and returns the same rows. The input is
        read twice, so persist a micro-batch before passing it in.
        """
        if batch_id < self._state["batch"]:
            raise RuntimeError(
                f"{self._folder} is ahead of its stream, whose checkpoint was lost."
            )
        if batch_id > self._state["batch"]:
            counts_by_day = dict(df.groupBy(self._day).count().collect())
            self._merge_crowded(counts_by_day)
            if only_new:
                df = join_on(
                    df.distinct(),
                    self._read(counts_by_day),
                    df.columns,
                    "left_anti",
                    True,
                )
            segment, days = self._write(df, counts_by_day, generation=0)
            manifest_updates = {day: [*self._segments(day), segment] for day in days}
            self._commit(
                {
                    "batch": batch_id,
                    "segment": segment,
                    "days": self._state["days"] | manifest_updates,
                }
            )
        return self._scan((self._state["segment"], day) for day in self._last_days())

    def of_last_days(self) -> DataFrame:
        """Return all rows in the day partitions that the latest batch wrote to."""
        return self._read(self._last_days())

    def _segments(self, day: str) -> list[str]:
        return self._state["days"].get(day, [])

    def _last_days(self) -> list[str]:
        return [
            day
            for day in self._state["days"]
            if self._state["segment"] in self._segments(day)
        ]

    def _read(self, days: Iterable[str]) -> DataFrame:
        return self._scan(
            (segment, day) for day in days for segment in self._segments(day)
        )

    def _scan(self, partitions: Iterable[tuple[str, str]]) -> DataFrame:
        paths = [
            f"{self._folder}/{segment}/{_DAY_PARTITION_COLUMN}={day}"
            for segment, day in partitions
        ]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self, df: DataFrame, counts_by_day: Mapping[str, int], generation: int
    ) -> tuple[str, list[str]]:
        """Write a new segment with few files per day, and return its ID and the days it contains."""
        segment = f"{generation}-{uuid4().hex[:12]}"
        if counts_by_day:
            num_buckets = math.ceil(max(counts_by_day.values()) / _ROWS_PER_FILE)
            num_partitions = max(
                num_buckets, self._spark.sparkContext.defaultParallelism
            )
            bucket = pmod(xxhash64(*df.columns), lit(num_buckets))
            repartitioned_df = df.withColumn(
                _DAY_PARTITION_COLUMN, self._day
            ).repartition(num_partitions, _DAY_PARTITION_COLUMN, bucket)
            repartitioned_df.write.partitionBy(_DAY_PARTITION_COLUMN).parquet(
                f"{self._folder}/{segment}"
            )
        names = files.list_child_names(self._spark, f"{self._folder}/{segment}")
        return segment, [
            name.partition("=")[2]
            for name in names
            if name.startswith(_DAY_PARTITION_COLUMN)
        ]

    def _merge_crowded(self, days: Iterable[str], generation: int = 0) -> None:
        segments_by_day = {
            day: [
                segment
                for segment in self._segments(day)
                if segment.startswith(f"{generation}-")
            ]
            for day in days
        }
        if to_compact := {
            day: segments
            for day, segments in segments_by_day.items()
            if len(segments) >= self._merge_at
        }:
            df = self._scan(
                (segment, day) for day in to_compact for segment in to_compact[day]
            )
            counts_by_day = dict(df.groupBy(self._day).count().collect())
            compacted_segment, _ = self._write(df, counts_by_day, generation + 1)
            manifest_updates = {
                day: sorted(
                    {compacted_segment, *self._segments(day)} - {*to_compact[day]}
                )
                for day in to_compact
            }
            self._commit(self._state | {"days": self._state["days"] | manifest_updates})
            self._merge_crowded(to_compact, generation + 1)

    def _commit(self, state: dict) -> None:
        self._progress.write(state)
        self._state = state
