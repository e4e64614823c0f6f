"""Operators for wide-column data, stored as one row per cell version.

A cell table has the columns ``row_key``, ``col_family``, ``col_name``, ``cell_time`` and
``cell_value``. The first four form the primary key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tallyhouse.functions.text import decode_utf8, quote_name, quote_text
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import number_rows

COLUMN_KEY = ("row_key", "col_family", "col_name")
CELL_KEY = (*COLUMN_KEY, "cell_time")
FAMILY_TYPE = """STRUCT<column: ARRAY<STRUCT<
    name: STRING, cell: ARRAY<STRUCT<timestamp: TIMESTAMP_NTZ, value: BINARY>>
>>>"""


class CellColumn(NamedTuple):
    """A column within a row, identified by family and name."""

    family: str
    name: str


def records_to_cells(
    records: DataFrame,
    row_key_col: str,
    version_col: str,
    columns: Mapping[str, CellColumn],
) -> DataFrame:
    """Unpivot flat records into one cell per non-null field, with the value as UTF-8 text.

    If multiple records write the same cell version, the maximum value is kept, so the result does
    not depend on input order.
    """
    cells = [
        struct(
            lit(column.family).alias("col_family"),
            lit(column.name).alias("col_name"),
            F.max(col(field).cast("string").cast("binary")).alias("cell_value"),
        )
        for field, column in columns.items()
    ]
    # Resolve conflicts before unpivoting, so the shuffle moves records rather than cells.
    return (
        records.groupBy(
            col(row_key_col).alias("row_key"), col(version_col).alias("cell_time")
        )
        .agg(array(*cells).alias("cells"))
        .select("row_key", "cell_time", inline("cells"))
        .filter(col("cell_value").isNotNull())
        .select(*CELL_KEY, "cell_value")
    )


def upsert_cells(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert cell versions on ``CELL_KEY``, keeping the incoming value on conflict."""
    return existing.join(incoming, list(CELL_KEY), "left_anti").unionByName(incoming)


def get_latest_values(cells: DataFrame, columns: Mapping[str, CellColumn]) -> DataFrame:
    """Return one row per key with each requested column's latest binary value, or null if absent.

    This is a plain aggregation, so it supports streaming, and keys with many versions are
    partially aggregated before the shuffle.
    """

    def aggregate_latest(column: CellColumn) -> Column:
        matches = (col("col_family") == column.family) & (
            col("col_name") == column.name
        )
        return max_by("cell_value", when(matches, col("cell_time")))

    return cells.groupBy("row_key").agg(
        *(aggregate_latest(column).alias(name) for name, column in columns.items())
    )


def nest_cells_sql(table: str, families: Sequence[str], keys: str = "row_key") -> str:
    """Build a query that returns one nested row per key of a cell table; see `nest_cells`.

    Versions are aggregated per column first, so a long history reaches its key's task as a few
    sorted arrays. Cells in other families collapse to one placeholder per key before the shuffle.
    """
    family_exprs = []
    for family in families:
        columns = f"""collect_list(named_struct('name', col_name, 'cell', cell))
            FILTER (WHERE col_family = {quote_text(family)})"""
        family_struct = (
            f"CAST(named_struct('column', sort_array({columns})) AS {FAMILY_TYPE})"
        )
        family_exprs.append(
            f"CASE WHEN size({columns}) > 0 THEN {family_struct} END AS {quote_name(family)}"
        )
    in_families = f"col_family IN ({', '.join(map(quote_text, families))})"
    return f"""
        SELECT {keys}, {", ".join(family_exprs)}
        FROM (
            SELECT {keys}, col_family, col_name, sort_array(collect_list(version), false) AS cell
            FROM (
                SELECT {keys},
                    if({in_families}, col_family, NULL) AS col_family,
                    if({in_families}, col_name, NULL) AS col_name,
                    if({in_families}, named_struct('timestamp', cell_time, 'value', cell_value), NULL)
                        AS version
                FROM {table}
            )
            GROUP BY {keys}, col_family, col_name
        )
        GROUP BY {keys}"""


def nest_cells(cells: DataFrame, families: Sequence[str]) -> DataFrame:
    """Return one row per key, with a struct per family (null if the key has no cells in it).

    Each struct has a ``column`` array sorted by ascending ``name``, and each column's ``cell`` array
    holds all its versions, latest first. A key's entire history must fit in a single row; if it
    might not, apply `get_latest_versions` first.
    """
    return cells.sparkSession.sql(nest_cells_sql("{cells}", families), cells=cells)


def paginate_cells(
    cells: DataFrame, families: Sequence[str], versions: int
) -> DataFrame:
    """Nest cells like `nest_cells`, in pages of bounded size that together hold every version.

    Page 0 has the latest ``versions`` versions of each column, page 1 the next, and so on. Versions
    are numbered in parallel ranges, so no single task receives a key's entire history.
    """
    if versions < 1:
        raise ValueError("A page holds at least one version.")
    in_families = col("col_family").isin(list(families))
    numbered = number_rows(
        cells.filter(in_families), [*COLUMN_KEY, desc("cell_time")], name="_number"
    )
    # Most columns fit on one page and can be left out of the lookup table.
    first_row_number = when(count("*") > versions, F.min("_number")).alias("_newest")
    multi_page_columns = (
        numbered.groupBy(*COLUMN_KEY).agg(first_row_number).filter(isnotnull("_newest"))
    )
    page_num = expr(f"coalesce((_number - _newest) div {versions}, 0)")
    paged = lookup_join(numbered, multi_page_columns, COLUMN_KEY, "left").withColumn(
        "page_num", page_num
    )
    placeholders = cells.filter(~in_families).select(
        "row_key", lit(0).alias("page_num")
    )
    query = nest_cells_sql("{cells}", families, "row_key, page_num")
    return cells.sparkSession.sql(
        query, cells=paged.unionByName(placeholders, allowMissingColumns=True)
    )


def get_latest_versions(cells: DataFrame, versions: int) -> DataFrame:
    """Return each cell's latest ``versions`` versions. Tasks prune older ones before the shuffle."""
    version_rank = row_number().over(
        Window.partitionBy(*COLUMN_KEY).orderBy(desc("cell_time"))
    )
    return (
        cells.withColumn("_age", version_rank)
        .filter(col("_age") <= versions)
        .drop("_age")
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Count each column's keys, total versions, maximum versions per key and non-UTF-8 values."""
    per_key = cells.groupBy(*COLUMN_KEY).agg(
        count("*").alias("versions"),
        count_if(decode_utf8(col("cell_value")).isNull()).alias("unreadable"),
    )
    return per_key.groupBy("col_family", "col_name").agg(
        count("*").alias("key_count"),
        F.sum("versions").alias("version_count"),
        F.max("versions").alias("max_versions"),
        F.sum("unreadable").alias("unreadable_count"),
    )


def get_first_column_cells(cells: DataFrame, num_columns: int) -> DataFrame:
    """Return the latest cell of each of the first ``num_columns`` columns per key and family.

    Nesting these is enough to read those positions, and keeps rows small even for the largest keys.
    """
    position = row_number().over(
        Window.partitionBy("row_key", "col_family").orderBy("col_name")
    )
    return (
        cells.groupBy(*COLUMN_KEY)
        .agg(
            F.max("cell_time").alias("cell_time"),
            max_by("cell_value", "cell_time").alias("cell_value"),
        )
        .withColumn("_position", position)
        .filter(col("_position") <= num_columns)
        .drop("_position")
    )


def column_at(family: str, position: int) -> Column:
    """Return a nested row's column at a zero-based position, or null if there is none."""
    return get(col(family)["column"], position)


def latest_value(column: Column) -> Column:
    """Return the latest binary value of a nested row's column."""
    return get(column["cell"], 0)["value"]
