"""Redact values from data before it is shared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def redact_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null where ``condition`` is true; keep them where it is false or null."""
    return df.withColumns(
        {name: when(condition, None).otherwise(col(name)) for name in columns}
    )
