"""Column expressions for dates, times of day and timestamps.

All timestamps are ``TIMESTAMP_NTZ``, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    dayofweek,
    expr,
    lit,
    lpad,
    replace,
    substring,
    substring_index,
    trunc,
    when,
)

from tallyhouse.functions.text import quote_name

# A date, 'T' or a space, a time with up to six fractional digits, and an optional 'Z' or offset.
INSTANT_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?\z"
)
MONTH_DAY_YEAR_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
# H:MM, HH:MM, or end-of-day midnight (24:00 or 24:00:00).
CLOCK_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]|24:00(?::00)?"


def instant_sql(col_name: str) -> str:
    """Return the SQL expression for `parse_instant`, for use in persistent catalog views."""
    quoted_col = quote_name(col_name)
    offset_sign = f"substring({quoted_col}, -6, 1)"
    offset_hours = f"try_cast(substring({quoted_col}, -6, 3) AS INT)"
    offset_minutes = (
        f"try_cast(concat({offset_sign}, substring({quoted_col}, -2)) AS INT)"
    )
    return f"""
        CASE WHEN {quoted_col} RLIKE r'{INSTANT_PATTERN}' THEN
            CASE WHEN {offset_sign} IN ('+', '-')
                THEN try_cast(substring({quoted_col}, 1, length({quoted_col}) - 6) AS TIMESTAMP_NTZ)
                    - make_dt_interval(0, {offset_hours}, {offset_minutes})
                ELSE try_cast(replace({quoted_col}, 'Z', '') AS TIMESTAMP_NTZ)
            END
        END"""


def parse_instant(col_name: str) -> Column:
    """Parse ISO 8601 strings to UTC, assuming UTC if there is no offset. Invalid input yields null.

    This is stricter than a cast, which would accept padding, date-only values and time zone names.
    """
    return expr(instant_sql(col_name))


def to_month_day_year(text: Column) -> Column:
    """Parse a `MONTH_DAY_YEAR_PATTERN` string as a date. Empty or invalid dates yield null."""
    year_first = concat(substring(text, -4, 4), lit("/"), substring_index(text, "/", 2))
    return replace(year_first, lit("/"), lit("-")).try_cast("date")


def to_clock(text: Column) -> Column:
    """Normalize a `CLOCK_PATTERN` string to ``HH:MM:SS``, mapping hour 24 to 0 and empty to null."""
    padded = concat(lpad(text, 5, "0"), lit(":00"))
    return when(text.startswith("24:"), "00:00:00").when(text != "", padded)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of minutes from ``start`` to ``end``, truncated toward zero.

    ``timestamp_diff`` would apply the session time zone and shift times that fall in a DST gap.
    """
    return (end - start).cast("interval minute").cast("bigint")


def week_start(col: Column) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    day = col.cast("date")
    return date_sub(day, dayofweek(day) - 1)


def month_start(col: Column) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return trunc(col.cast("date"), "month")
