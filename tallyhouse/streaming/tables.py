"""Merge-on-read streaming tables that write only the changes from each micro-batch."""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quote_name
from tallyhouse.sources.warehouse import StorageSpec, Warehouse

log = logging.getLogger(__name__)

_RECURSIVE_STORAGE = StorageSpec(options={"recursiveFileLookup": "true"})


class MergeOnReadTable(ABC):
    """A named view that merges the changes from all micro-batches by key.

    Every ``fold_every`` batches, the current rows are compacted into an alternate directory,
    which becomes the active one. This keeps change files from accumulating.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        fold_every: float = 50,
    ):
        self.name = name
        self._warehouse = warehouse
        self._schema = schema.toNullable()
        self._columns = [quote_name(column) for column in schema.names]
        self._keys = [quote_name(key) for key in keys]
        self._fold_every = fold_every
        self._progress = warehouse.progress(name)
        self._state = self._progress.read() or {"batch": -1, "side": "a", "unfolded": 0}

    @property
    def is_new(self) -> bool:
        """True if no batch has been applied yet."""
        return self._state["batch"] < 0

    def write(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Replaying the last committed batch after a restart is idempotent."""
        if batch_id < self._state["batch"]:
            raise RuntimeError(
                f"{self.name} is ahead of its stream, whose checkpoint was lost."
            )
        if batch_id == self._state["batch"]:
            # The stream still has to compute the batch in order to advance its own state.
            changes_df.write.format("noop").mode("append").save()
            return
        side = self._state["side"]
        uncompacted_batches = self._state["unfolded"] + 1
        current_df = self._commit(
            changes_df, f"{side}/{batch_id}", batch_id, side, uncompacted_batches
        )
        if uncompacted_batches >= self._fold_every:
            next_side = "b" if side == "a" else "a"
            self._commit(current_df, next_side, batch_id, next_side, unfolded=0)
        log.info("Applied batch %d to %s", batch_id, self._warehouse.name(self.name))

    def publish(self) -> DataFrame:
        """Register the view as of the last committed batch and return it as a DataFrame."""
        batch_id = self._state["batch"]
        side = self._state["side"]
        changes_table = f"{self.name}_changes_{side}"
        schema = f"{self._schema.toDDL()}, batch BIGINT"
        self._warehouse.register_folder(
            changes_table, schema, f"{self.name}/{side}", _RECURSIVE_STORAGE
        )
        committed_sql = f"SELECT * FROM {self._warehouse.name(changes_table)} WHERE batch <= {batch_id}"
        query = f"WITH changes AS ({committed_sql}) {self._current_rows()}"
        return self._warehouse.define_view(self.name, query)

    def _commit(
        self, df: DataFrame, folder: str, batch_id: int, side: str, unfolded: int
    ) -> DataFrame:
        path = self._warehouse.path(f"{self.name}/{folder}")
        df.withColumn("batch", lit(batch_id).cast("bigint")).write.parquet(
            path, "overwrite"
        )
        state = {"batch": batch_id, "side": side, "unfolded": unfolded}
        self._progress.write(state)
        self._state = state
        return self.publish()

    @abstractmethod
    def _current_rows(self) -> str:
        """Return the SQL that derives the table's current rows from ``changes``."""


class AppendTable(MergeOnReadTable):
    """An append-only table. Rows are never replaced, so compaction is disabled."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        super().__init__(warehouse, name, schema, keys=(), fold_every=math.inf)

    def _current_rows(self) -> str:
        return f"SELECT {', '.join(self._columns)} FROM changes"


class UpsertTable(MergeOnReadTable):
    """A table that keeps the latest row for each key."""

    def _current_rows(self) -> str:
        latest_row_expr = f"max_by(struct({', '.join(self._columns)}), batch) AS newest"
        keys = ", ".join(self._keys)
        return f"SELECT newest.* FROM (SELECT {latest_row_expr} FROM changes GROUP BY {keys})"


class GroupUpsertTable(MergeOnReadTable):
    """A table that keeps, for each key, all rows from the latest batch containing that key."""

    def _current_rows(self) -> str:
        keys = ", ".join(self._keys)
        columns = ", ".join(self._columns)
        latest_batch_sql = (
            f"SELECT {keys}, max(batch) AS batch FROM changes GROUP BY {keys}"
        )
        join_condition = " AND ".join(
            f"changes.{key} <=> newest.{key}" for key in [*self._keys, "batch"]
        )
        return f"SELECT {columns} FROM changes LEFT SEMI JOIN ({latest_batch_sql}) newest ON {join_condition}"


class CounterTable(MergeOnReadTable):
    """A table that sums the counts for each key across batches."""

    def _current_rows(self) -> str:
        columns = (
            col if col in self._keys else f"sum({col}) AS {col}"
            for col in self._columns
        )
        return (
            f"SELECT {', '.join(columns)} FROM changes GROUP BY {', '.join(self._keys)}"
        )
