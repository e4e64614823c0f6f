"""A copy-on-write table that supports merges on top of immutable Parquet files."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit, when

from tallyhouse.functions.text import quote_text
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import StorageSpec, Warehouse


class MergeTable:
    """A partitioned table updated by rewriting affected partitions and swapping them atomically.

    An in-place overwrite would lose data if the job failed midway, so each partition has two
    directories (slots). A commit writes to the inactive slots and then marks them active.
    Commits are atomic for readers, and unaffected partitions are neither read nor written.

    ``partition_expr`` maps a row to its partition and must have low cardinality, such as calendar
    months. Concurrent writers are not supported.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, partition_expr: Column
    ):
        self._warehouse = warehouse
        self._name = name
        self._schema = f"{schema}, slot STRING"
        self._partition = coalesce(partition_expr.cast("string"), lit("none"))
        self._path = warehouse.path(name)
        self._progress = warehouse.progress(name)
        self._state = self._progress.read()
        files.make_folder(warehouse.spark, self._path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._state)

    def has_merged(self, batch_id: str) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id in self._state.get("deliveries", [])

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return df.agg(collect_set(self._partition)).first()[0]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to the given partitions."""
        active_slots = self._live()
        selected_slots = [
            active_slots[name]
            for name in active_slots
            if partitions is None or name in partitions
        ]
        stored_df = self._warehouse.spark.read.schema(self._schema).parquet(self._path)
        return stored_df.filter(col("slot").isin(selected_slots)).drop("slot")

    def commit(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Replace every partition present in ``df`` and record the batch as merged."""
        slot_a, slot_b = (
            concat(self._partition, lit(suffix)) for suffix in ("_a", "_b")
        )
        inactive_slot = when(
            slot_a.isin(list(self._live().values())), slot_b
        ).otherwise(slot_a)
        observation = Observation()
        (
            df.withColumn("slot", inactive_slot)
            .observe(observation, collect_set("slot").alias("slots"))
            .write.partitionBy("slot")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self._path, mode="overwrite")
        )
        written_slots = {
            slot.rpartition("_")[0]: slot for slot in observation.get["slots"]
        }
        batch_ids = self._state.get("deliveries", []) + (
            [] if batch_id is None else [batch_id]
        )
        state = {"live": self._live() | written_slots, "deliveries": batch_ids}
        self._progress.write(state)
        self._state = state

    def publish(self, properties: Mapping[str, str] | None = None) -> DataFrame:
        """Register and return a view of the committed rows under the table's name."""
        slots_table = f"{self._name}_slots"
        storage = StorageSpec(partition_by=("slot",))
        self._warehouse.register_folder(slots_table, self._schema, self._name, storage)
        active_slots_sql = ", ".join(map(quote_text, self._live().values())) or "NULL"
        return self._warehouse.define_view(
            self._name,
            f"SELECT * EXCEPT (slot) FROM {self._warehouse.name(slots_table)} WHERE slot IN ({active_slots_sql})",
            properties,
        )

    def _live(self) -> dict[str, str]:
        return self._state.get("live", {})
