"""Ingest the two CSV sources: ad action logs and performance totals per ad and country."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_json, isnotnull, isnull, struct, when

from tallyhouse.functions.text import empty_as_null
from tallyhouse.functions.times import instant_sql, parse_instant
from tallyhouse.operators import quality
from tallyhouse.operators.counting import repeat_rows
from tallyhouse.operators.quality import (
    ACCEPTED,
    OUTCOME_COLUMN,
    REJECTED,
    FieldType,
    nullify_empty_strings,
)
from tallyhouse.sources import delimited
from tallyhouse.sources.datasets import AD_PERFORMANCE_FIELDS, CUSTOMER_LOG_FIELDS
from tallyhouse.sources.delimited import (
    FAULT,
    SINGLE_LINE,
    ORIGIN,
    Dialect,
    drop_malformed_rows,
)
from tallyhouse.sources.warehouse import JSON_LINES, Warehouse

# Name and schema of the struct column that holds an ad's totals in stored tables.
TOTALS_STRUCT_COLUMN = "ad_performance"
TOTALS_STRUCT_SCHEMA = "region_id STRING, impressions BIGINT, clicks BIGINT, conversions BIGINT, country STRING"
COUNT_FIELDS = ("impressions", "clicks", "conversions")
TOTALS_STRUCT_FIELDS = ("region_id", *COUNT_FIELDS, "country")
# An integer of at most 18 digits, which always fits in 64 bits.
COUNT_PATTERN = " *[+-]?[0-9]{1,18} *"

_COUNT_FIELD_TYPE = FieldType(
    "bigint", COUNT_PATTERN, lambda text: text.try_cast("bigint"), required=True
)
_COUNT_TYPES = dict.fromkeys(COUNT_FIELDS, _COUNT_FIELD_TYPE)
_JSON_BY_OUTCOME = replace(JSON_LINES, partition_by=(OUTCOME_COLUMN,))
# Defined as SQL expressions so the stored view and `parse_logs` can share them.
_TYPED_LOG_EXPRS = [
    f"{instant_sql(name)} AS {name}" if name == "log_time" else name
    for name in CUSTOMER_LOG_FIELDS
]


def parse_logs(raw_df: DataFrame) -> DataFrame:
    """Parse logs with UTC timestamps. Invalid timestamps become null so the action still counts."""
    return nullify_empty_strings(
        drop_malformed_rows(raw_df), CUSTOMER_LOG_FIELDS
    ).selectExpr(*_TYPED_LOG_EXPRS)


def parse_logs_with_valid_time(raw_df: DataFrame) -> DataFrame:
    """Parse logs like `parse_logs`, keeping only rows with a valid timestamp."""
    logs = nullify_empty_strings(
        drop_malformed_rows(raw_df), CUSTOMER_LOG_FIELDS
    ).select(*CUSTOMER_LOG_FIELDS)
    parsed_df = quality.with_pushdown_barrier(
        logs, "log_time", parse_instant("log_time")
    )
    return parsed_df.filter(col("log_time").isNotNull())


def ingest_logs(
    warehouse: Warehouse, path: str, dialect: Dialect = SINGLE_LINE
) -> DataFrame:
    """Register the log CSV files for querying in place and return the parsed rows.

    ``customer_logs_raw`` exposes the fields as strings, and ``customer_logs`` is its typed view.
    Malformed rows are excluded from that view and kept in ``customer_logs_quarantine``. Rows with
    an invalid timestamp are retained and also reported in ``customer_logs_invalid_times``.
    """
    raw_df, parsed_df = _register_logs(warehouse, path, dialect)
    _write_log_errors(warehouse, raw_df.filter(_is_malformed_or_invalid_time()))
    return parsed_df


def ingest_and_count_logs(
    warehouse: Warehouse, path: str, dialect: Dialect = SINGLE_LINE
) -> DataFrame:
    """Ingest like `ingest_logs`, counting ``lines`` per ad, country and action in the same pass."""
    raw_df, _ = _register_logs(warehouse, path, dialect)
    error_record = when(_is_malformed_or_invalid_time(), struct(*raw_df.columns)).alias(
        "reported"
    )
    grouped = raw_df.groupBy("ad_id", "country", "user_action", error_record)
    counts = warehouse.replace(
        "customer_log_tallies", grouped.agg(count("*").alias("lines"))
    )
    invalid_df = repeat_rows(counts.filter(isnotnull("reported")), "lines")
    _write_log_errors(warehouse, invalid_df.select("reported.*"))
    return counts.filter(isnull(f"reported.{FAULT}")).drop("reported")


def _register_logs(
    warehouse: Warehouse, path: str, dialect: Dialect
) -> tuple[DataFrame, DataFrame]:
    raw_df = delimited.register_csv(
        warehouse, "customer_logs_raw", path, CUSTOMER_LOG_FIELDS, dialect
    )
    well_formed_source = f"{warehouse.name('customer_logs_raw')} WHERE {FAULT} IS NULL"
    query = f"SELECT {', '.join(_TYPED_LOG_EXPRS)} FROM {well_formed_source}"
    return raw_df, warehouse.define_view("customer_logs", query)


def _is_malformed_or_invalid_time() -> Column:
    return isnotnull(FAULT) | (
        isnotnull("log_time") & parse_instant("log_time").isNull()
    )


def _write_log_errors(warehouse: Warehouse, invalid_df: DataFrame) -> None:
    warehouse.replace("customer_logs_reported", invalid_df)
    for view, predicate in {
        "invalid_times": "IS NULL",
        "quarantine": "IS NOT NULL",
    }.items():
        query = f"SELECT * FROM {warehouse.name('customer_logs_reported')} WHERE {FAULT} {predicate}"
        warehouse.define_view(f"customer_logs_{view}", query)


def _build_totals_struct() -> Column:
    """Build the totals struct from the raw fields of a valid row."""
    counts = quality.cast_fields(_COUNT_TYPES)
    return struct(
        *(
            counts.get(name, empty_as_null(col(name))).alias(name)
            for name in TOTALS_STRUCT_FIELDS
        )
    )


def parse_nested_totals(raw_df: DataFrame) -> DataFrame:
    """Return ``ad_id`` and the totals struct for each raw row whose three counts are integers."""
    valid_df = nullify_empty_strings(
        raw_df.filter(quality.all_fields_valid(_COUNT_TYPES)), ["ad_id"]
    )
    return valid_df.select("ad_id", _build_totals_struct().alias(TOTALS_STRUCT_COLUMN))


def get_rejected_totals(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that fail count validation, each with its first invalid count."""
    return quality.get_rejected_rows(drop_malformed_rows(raw_df), _COUNT_TYPES)


def flatten_totals(totals: DataFrame) -> DataFrame:
    """Flatten the struct from `parse_nested_totals` into top-level columns."""
    return totals.select(
        "ad_id",
        *(col(TOTALS_STRUCT_COLUMN)[name].alias(name) for name in TOTALS_STRUCT_FIELDS),
    )


def ingest_totals(
    warehouse: Warehouse, path: str, dialect: Dialect = SINGLE_LINE
) -> DataFrame:
    """Load CSV files into the JSON Lines table ``ad_performance``, matching columns by header.

    The same pass writes rejected rows to ``ad_performance_quarantine`` with their raw values:
    those with a read error in ``fault``, and those with an invalid count (see
    `get_rejected_totals`).
    """

    def read_and_validate() -> DataFrame:
        raw_df = delimited.read_csv_by_header(
            warehouse.spark, path, AD_PERFORMANCE_FIELDS, dialect
        )
        is_accepted = col(OUTCOME_COLUMN) == ACCEPTED
        # The JSON writer omits null fields, so each record holds only its target table's fields.
        return quality.with_validation_outcome(
            raw_df, _COUNT_TYPES, whole=isnull(FAULT)
        ).select(
            "ad_id",
            when(is_accepted, _build_totals_struct()).alias(TOTALS_STRUCT_COLUMN),
            *(
                when(~is_accepted, col(name)).alias(name)
                for name in (*TOTALS_STRUCT_FIELDS, *ORIGIN)
            ),
            OUTCOME_COLUMN,
        )

    validated_df = warehouse.replace(
        "ad_performance_lines", read_and_validate, _JSON_BY_OUTCOME
    )

    def register_partition(table: str, outcome: str, df: DataFrame) -> DataFrame:
        partition_dir = f"{OUTCOME_COLUMN}={outcome}"
        parent_table = "ad_performance_lines"
        return warehouse.register_folder(
            table, df.schema, partition_dir, JSON_LINES, within=parent_table
        )

    register_partition(
        "ad_performance_quarantine",
        REJECTED,
        validated_df.drop(TOTALS_STRUCT_COLUMN, OUTCOME_COLUMN),
    )
    return register_partition(
        "ad_performance", ACCEPTED, validated_df.select("ad_id", TOTALS_STRUCT_COLUMN)
    )


def read_json_encoded_totals(
    spark: SparkSession, path: str, dialect: Dialect = SINGLE_LINE
) -> DataFrame:
    """Read CSV files containing ``ad_id`` and a JSON-encoded totals struct.

    A count that is not a JSON number becomes null without affecting the other struct fields.
    A malformed CSV row fails the read.
    """
    raw_df = delimited.read_csv(
        spark, path, ["ad_id", TOTALS_STRUCT_COLUMN], dialect, strict=True
    )
    return raw_df.select(
        "ad_id",
        from_json(TOTALS_STRUCT_COLUMN, TOTALS_STRUCT_SCHEMA).alias(
            TOTALS_STRUCT_COLUMN
        ),
    )
