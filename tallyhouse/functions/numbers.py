"""Column expressions for parsing, rounding and aggregating numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

# An optional sign followed by ASCII digits, allowing leading and trailing spaces.
INTEGER_PATTERN = " *[+-]?[0-9]+ *"
# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def parse_integer(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    """Parse a string as bigint, or return null if it overflows or does not fully match ``pattern``."""
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("bigint"))


def is_finite(col: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(col.cast("double")) < math.inf


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def round_half_away(col: Column, scale: int) -> Column:
    """Round half away from zero, tolerating floating-point error just below the midpoint."""
    return F.round(F.round(col, scale + 9), scale)


def integer_mean(col: Column) -> Column:
    """Average an integer column using an exact sum, so equal means tie regardless of row order."""
    return safe_divide(F.sum(col.cast("decimal(28,0)")), count(col))


def weighted_count(col: Column, weight: Column) -> Column:
    """Count the non-null values in a group, counting each row ``weight`` times."""
    return zeroifnull(F.sum(when(col.isNotNull(), weight)))


def weighted_mean(col: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return safe_divide(F.sum(col.cast("double") * weight), weighted_count(col, weight))


def row_weight(weight_col: str | None) -> Column:
    """Return the frequency weight column, or a literal 1 if no column name is given."""
    return F.col(weight_col) if weight_col else lit(1)


def distinct_sketch(col: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(col.isNotNull(), xxhash64(col)), SKETCH_PRECISION)


def approx_distinct(col: Column) -> Column:
    """Estimate the number of distinct non-null values in a group, or 0 if there are none."""
    return hll_sketch_estimate(distinct_sketch(col))
