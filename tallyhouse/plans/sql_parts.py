"""DuckDB SQL fragments shared across subject areas."""

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00"


def utc_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    return rf"""
    CASE WHEN regexp_full_match({expr}, '{_LOCAL_TIME_PATTERN}({_UTC_OFFSET_PATTERN})?') AND {expr} NOT LIKE '0000%'
    THEN try_cast(regexp_extract({expr}, '{_LOCAL_TIME_PATTERN}') AS TIMESTAMP) - coalesce(
        try_cast(nullif(regexp_extract({expr}, '(-|\+)(\d\d:\d\d)$', 2), '') || ':00' AS INTERVAL)
            * CASE WHEN regexp_matches({expr}, '-\d\d:\d\d$') THEN -1 ELSE 1 END,
        INTERVAL 0 MINUTE)
    END"""


def empty_to_null_sql(table: str) -> str:
    """Build a subquery that replaces empty strings with null in every column of a raw table."""
    return f"(SELECT nullif(COLUMNS('(.*)'), '') AS '\\1' FROM {table})"
