"""Activity CSV ingestion. Rows with the wrong field count or an invalid timestamp are rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from tallyhouse.functions.times import instant_sql, parse_instant
from tallyhouse.operators.quality import nullify_empty_strings, with_pushdown_barrier
from tallyhouse.sources.datasets import ACTIVITY_LOG_FIELDS
from tallyhouse.sources.delimited import (
    FAULT,
    SINGLE_LINE,
    Dialect,
    register_csv,
    drop_malformed_rows,
)
from tallyhouse.sources.warehouse import Warehouse

# The rules are SQL strings so that the persistent view and `parse_log` can share them.
_ACCEPTED_CONDITION = "activity_time IS NULL OR instant IS NOT NULL"
_TYPED_SELECT_EXPRS = [
    f"instant AS {field}" if field == "activity_time" else field
    for field in ACTIVITY_LOG_FIELDS
]


def _with_instant(raw_df: DataFrame) -> DataFrame:
    return with_pushdown_barrier(raw_df, "instant", parse_instant("activity_time"))


def parse_log(raw_df: DataFrame) -> DataFrame:
    """Parse a raw batch or streaming log and return the accepted rows with UTC timestamps."""
    cleaned_df = nullify_empty_strings(drop_malformed_rows(raw_df), ACTIVITY_LOG_FIELDS)
    return (
        _with_instant(cleaned_df)
        .filter(_ACCEPTED_CONDITION)
        .selectExpr(*_TYPED_SELECT_EXPRS)
    )


def get_rejected_log_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw CSV rows that are malformed or have an unparseable timestamp."""
    return (
        _with_instant(raw_df)
        .filter(isnotnull(FAULT) | ~expr(_ACCEPTED_CONDITION))
        .drop("instant")
    )


def ingest_log(
    warehouse: Warehouse, path: str, dialect: Dialect = SINGLE_LINE
) -> DataFrame:
    """Register CSV files for querying in place and return the accepted rows.

    ``activity_log_raw`` exposes the raw strings, and ``activity_log`` is a typed view over it.
    Rejected rows are copied unchanged to ``activity_log_quarantine``, tagged with their source file.
    """
    raw_df = register_csv(
        warehouse, "activity_log_raw", path, ACTIVITY_LOG_FIELDS, dialect
    )
    warehouse.replace("activity_log_quarantine", get_rejected_log_rows(raw_df))
    return warehouse.define_view(
        "activity_log",
        f"""SELECT {", ".join(_TYPED_SELECT_EXPRS)}
        FROM {warehouse.name("activity_log_raw")}
        LATERAL VIEW explode(array({instant_sql("activity_time")})) parsed AS instant
        WHERE {FAULT} IS NULL AND ({_ACCEPTED_CONDITION})""",
    )
