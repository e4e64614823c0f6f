"""Upserts and reads for the wide-column accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import decode_utf8, empty_as_null
from tallyhouse.functions.times import month_start, parse_instant
from tallyhouse.operators import cells as wide
from tallyhouse.operators.cells import CellColumn
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.warehouse import Warehouse

CELL_TABLE = "user_cells"
FAMILIES = ("user_info", "activity_log")
PAGE_VERSIONS = 3
# Maps each user record field to its column family and qualifier.
ACTIVITY_COLUMNS = {
    "user_name": CellColumn("user_info", "user_info"),
    "activity_type": CellColumn("activity_log", "activity"),
    "activity_time": CellColumn("activity_log", "activity_log"),
}
RECORD_COLUMNS = {"row_key": CellColumn("user_info", "Row_Key"), **ACTIVITY_COLUMNS}
# Index of each column within its family, assuming the row has no missing or extra columns.
DEFAULT_COLUMN_POSITIONS = {"user_name": 1, "activity_type": 0, "activity_time": 1}


def open_cell_table(
    warehouse: Warehouse, initial_cells: DataFrame | None = None
) -> MergeTable:
    """Open the cell table. A new table is seeded with ``initial_cells`` or starts empty.

    The table is partitioned by the month of the version timestamp. Matching versions fall in the
    same partition, so a merge rewrites only the affected months and leaves older history untouched.
    """
    partition_month = month_start(col("cell_time"))
    table = MergeTable(
        warehouse, CELL_TABLE, SCHEMAS["activity_cells"], partition_month
    )
    if initial_cells is not None and not table.exists():
        table.commit(initial_cells)
    return table


def upsert_records(
    warehouse: Warehouse, records: DataFrame, initial_cells: DataFrame | None = None
) -> DataFrame:
    """Upsert user records into the cell table in a single commit and return the full table.

    The table is created if it does not exist, and lists its two column families in a table
    property. The upsert is idempotent. Records without a row key are quarantined in
    ``keyless_user_records``.
    """
    table = open_cell_table(warehouse, initial_cells)
    has_key = empty_as_null(col("row_key")).isNotNull()
    valid_records = records.filter(has_key).withColumnRenamed("written_at", "cell_time")
    merged_cells = wide.records_to_cells(
        valid_records, "row_key", "cell_time", RECORD_COLUMNS
    )
    if table.exists():
        merged_cells = wide.upsert_cells(
            table.read(table.partitions_of(valid_records)), merged_cells
        )
    run_concurrently(
        warehouse.spark,
        lambda: table.commit(merged_cells),
        lambda: warehouse.replace("keyless_user_records", records.filter(~has_key)),
    )
    return table.publish({"families": ",".join(FAMILIES)})


def create_nested_view(warehouse: Warehouse, cell_table: str = CELL_TABLE) -> DataFrame:
    """Create the ``nested_cells`` view over a cell table, with one nested row per account."""
    query = wide.nest_cells_sql(warehouse.name(cell_table), FAMILIES)
    return warehouse.define_view("nested_cells", query)


def write_paged_cells(
    warehouse: Warehouse, cells: DataFrame, versions_per_page: int = PAGE_VERSIONS
) -> DataFrame:
    """Write each account's full history to ``paged_nested_cells`` as nested rows of bounded size."""
    return warehouse.replace(
        "paged_nested_cells", wide.paginate_cells(cells, FAMILIES, versions_per_page)
    )


def get_current_activity(cells: DataFrame) -> DataFrame:
    """Return one typed row per account from the latest version of each cell.

    An unparseable latest version yields null, since a fallback would report stale data as current.
    """
    return (
        wide.get_latest_values(cells, ACTIVITY_COLUMNS)
        .withColumns({field: decode_utf8(col(field)) for field in ACTIVITY_COLUMNS})
        .withColumn("activity_time", parse_instant("activity_time"))
    )


def read_by_position(cells: DataFrame) -> DataFrame:
    """Read each account's columns by position instead of by name.

    A missing or extra column shifts the positions. ``aligned`` is false for those accounts.
    """
    num_columns = max(DEFAULT_COLUMN_POSITIONS.values()) + 1
    nested_df = wide.nest_cells(
        wide.get_first_column_cells(cells, num_columns), FAMILIES
    )
    value_exprs, is_aligned = [], lit(True)
    for field, expected in ACTIVITY_COLUMNS.items():
        actual = wide.column_at(expected.family, DEFAULT_COLUMN_POSITIONS[field])
        value_exprs.append(decode_utf8(wide.latest_value(actual)).alias(field))
        is_aligned &= actual["name"].eqNullSafe(expected.name)
    positional_df = nested_df.select(
        "row_key", *value_exprs, is_aligned.alias("aligned")
    )
    return positional_df.withColumnRenamed("activity_time", "activity_time_text")
