"""Column expressions for string and binary data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    replace,
    substring,
    try_validate_utf8,
    url_decode,
    when,
)


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null, matching how empty CSV fields are read."""
    return when(text != "", text)


def mask_ends(text: Column, left: int = 3, right: int = 3) -> Column:
    """Mask the leading and trailing characters: ``1234567890`` becomes ``***4567***``.

    Values of at most ``left + right`` characters are fully masked, which also hides their length.
    """
    middle = substring(text, left + 1, greatest(length(text) - (left + right), lit(0)))
    return concat(lit("*" * left), middle, lit("*" * right))


def decode_utf8(col: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(col.cast("string"))


def decode_percent(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a URI path, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def quote_name(name: str) -> str:
    """Quote a column or table name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a string as a Spark SQL literal, for statements that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
