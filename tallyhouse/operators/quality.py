"""Data quality checks that detect missing or invalid values and separate the affected rows."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    size,
    when,
)

from tallyhouse.functions.text import empty_as_null

OUTCOME_COLUMN = "outcome"
ACCEPTED, REJECTED = "accepted", "rejected"


@dataclass(frozen=True)
class FieldType:
    """Validation and type conversion rules for a raw string field."""

    value_type: str
    # Regex that the entire string must match. It must not match a comma.
    pattern: str
    # Returns null for an empty string. Must not raise on invalid input, whose result is ignored.
    convert: Callable[[Column], Column]
    # Whether a null or empty value fails validation.
    required: bool = False
    # Whether a string can match the pattern but still fail conversion, e.g. 30 February.
    may_not_convert: bool = False


def nullify_empty_strings(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace empty strings with null in the given fields."""
    return df.withColumns({name: empty_as_null(col(name)) for name in fields})


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters on it.

    Spark would evaluate a plain column twice, in the filter and in the projection. Wrapping it in
    a generator prevents this, because Spark does not push the filter through the generator.
    """
    return df.withColumn(name, explode(array(expr)))


def all_fields_valid(field_types: Mapping[str, FieldType]) -> Column:
    """Return a non-null boolean column that is true when every field is valid.

    The fields are concatenated and matched against a single regex. On wide rows, per-field checks
    would generate more code than the JVM will compile and run several times slower.
    """
    raw_values = {name: coalesce(name, lit("")) for name in field_types}
    row_pattern = ",".join(
        f"(?:{spec.pattern}){'' if spec.required else '?'}"
        for spec in field_types.values()
    )
    is_valid = concat_ws(",", *raw_values.values()).rlike(rf"\A{row_pattern}\z")
    for name, spec in field_types.items():
        if spec.may_not_convert:
            is_valid &= (raw_values[name] == "") | spec.convert(col(name)).isNotNull()
    return is_valid


def with_validation_outcome(
    raw_df: DataFrame, field_types: Mapping[str, FieldType], whole: Column
) -> DataFrame:
    """Add an ``outcome`` column so accepted and rejected rows can be written in one pass.

    A row is accepted if it was parsed completely (``whole`` is true) and all its fields are valid.
    """
    return raw_df.withColumn(
        OUTCOME_COLUMN,
        when(whole & all_fields_valid(field_types), ACCEPTED).otherwise(REJECTED),
    )


def cast_fields(field_types: Mapping[str, FieldType]) -> dict[str, Column]:
    """Return a cast expression per field. The results are only meaningful for accepted rows."""
    return {name: spec.convert(col(name)) for name, spec in field_types.items()}


def get_accepted_rows(
    raw_df: DataFrame, field_types: Mapping[str, FieldType]
) -> DataFrame:
    """Return the rows that pass validation, with fields cast to their target types."""
    return raw_df.filter(all_fields_valid(field_types)).withColumns(
        cast_fields(field_types)
    )


def get_rejected_rows(
    raw_df: DataFrame, field_types: Mapping[str, FieldType]
) -> DataFrame:
    """Return the raw rows that fail validation, with their first invalid field and error count.

    The added columns are ``bad_column``, ``bad_value`` and ``bad_count``.
    """
    field_errors = (
        when(~all_fields_valid({name: spec}), array(lit(name), name))
        for name, spec in field_types.items()
    )
    first_error = get("_faults", 0)
    return (
        raw_df.filter(~all_fields_valid(field_types))
        .withColumn("_faults", array_compact(array(*field_errors)))
        .select(
            *raw_df.columns,
            get(first_error, 0).alias("bad_column"),
            get(first_error, 1).alias("bad_value"),
            size("_faults").cast("bigint").alias("bad_count"),
        )
    )


def get_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of ``columns``, listing the null ones in ``missing_columns``."""
    null_checks = {name: col(name).isNull() for name in columns}
    missing_columns = concat_ws(
        ",", *(when(is_missing, name) for name, is_missing in null_checks.items())
    )
    return df.filter(reduce(operator.or_, null_checks.values())).withColumn(
        "missing_columns", missing_columns
    )


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return a job summary with the ``stage`` name and ``row_count`` of each output."""
    counts = (
        df.agg(lit(stage).alias("stage"), count("*").alias("row_count"))
        for stage, df in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)
