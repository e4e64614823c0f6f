"""Schemas, validation rules and type conversions for flight records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, substring_index, when

from tallyhouse.functions import times
from tallyhouse.operators import quality
from tallyhouse.operators.quality import (
    ACCEPTED,
    OUTCOME_COLUMN,
    REJECTED,
    FieldType,
    nullify_empty_strings,
)
from tallyhouse.sources.datasets import (
    ARRIVAL_FIELDS,
    DELAY_CAUSE_FIELDS,
    DEPARTURE_FIELDS,
)
from tallyhouse.sources.delimited import (
    FAULT,
    RAW_LINE,
    as_csv_line,
    drop_malformed_rows,
)

# Error code for a well-formed row that contains an invalid value.
INVALID = "invalid"

DATE = FieldType(
    "date", times.MONTH_DAY_YEAR_PATTERN, times.to_month_day_year, may_not_convert=True
)
# 24:00 is normalized to 00:00:00 without rolling over the date, which is the departure date.
CLOCK = FieldType("string", times.CLOCK_PATTERN, times.to_clock)
# Exports format whole minutes as "12.0" in columns with missing values.
MINUTES = FieldType(
    "bigint",
    r"-?[0-9]{1,18}(?:\.0)?",
    lambda text: substring_index(text, ".", 1).try_cast("bigint"),
)

# Unlisted fields remain strings.
FIELD_TYPES = {
    "flight_date": DATE,
    "scheduled_arrival": CLOCK,
    "actual_arrival": CLOCK,
    "wheels_on_time": CLOCK,
    "scheduled_departure": CLOCK,
    "actual_departure": CLOCK,
    "wheels_off_time": CLOCK,
    "scheduled_elapsed": MINUTES,
    "actual_elapsed": MINUTES,
    "delay_mins": MINUTES,
    "taxi_in_mins": MINUTES,
    "taxi_out_mins": MINUTES,
    **dict.fromkeys(DELAY_CAUSE_FIELDS.values(), MINUTES),
}

# Maps export headers to field names where the two differ.
EXPORT_HEADERS = {
    "Date (MM/DD/YYYY)": "flight_date",
    "Scheduled Arrival Time": "scheduled_arrival",
    "Actual Arrival Time": "actual_arrival",
    "Wheels-on Time": "wheels_on_time",
    "Scheduled departure time": "scheduled_departure",
    "Actual departure time": "actual_departure",
    "Wheels-off time": "wheels_off_time",
}


@dataclass(frozen=True)
class FlightDirection:
    """Schema, table names and validation for either arrival or departure files.

    Raw inputs have string columns and must include ``airport`` and ``file_name``.
    """

    name: str
    fields: tuple[str, ...]

    @property
    def table(self) -> str:
        """The name of both the input directory and the published table."""
        return f"{self.name}s"

    @property
    def quarantine(self) -> str:
        """The name of the quarantine table for rejected rows."""
        return f"{self.table}_quarantine"

    @property
    def lines(self) -> str:
        """The name of the table holding all rows, both published and quarantined."""
        return f"{self.name}_lines"

    @property
    def files(self) -> str:
        """The name of the table that tracks ingested files."""
        return f"{self.name}_files"

    @property
    def types(self) -> dict[str, FieldType]:
        """The typed fields, in source column order."""
        return {name: FIELD_TYPES[name] for name in self.fields if name in FIELD_TYPES}

    @property
    def text_fields(self) -> list[str]:
        """The fields that need no type conversion."""
        return [name for name in self.fields if name not in FIELD_TYPES]

    def accepted(self, raw: DataFrame) -> DataFrame:
        """Return valid, typed rows with their airport. Empty fields are valid and become null."""
        typed = nullify_empty_strings(
            quality.get_accepted_rows(drop_malformed_rows(raw), self.types),
            self.text_fields,
        )
        return typed.select("airport", *self.fields)

    def rejected(self, raw: DataFrame) -> DataFrame:
        """Return rows with invalid values, with their source, error details and full CSV line."""
        invalid = quality.get_rejected_rows(drop_malformed_rows(raw), self.types)
        return nullify_empty_strings(invalid, self.text_fields).select(
            lit(self.name).alias("direction"),
            "airport",
            "file_name",
            "carrier_code",
            "flight_no",
            "bad_column",
            "bad_value",
            "bad_count",
            as_csv_line(self.fields).alias(RAW_LINE),
        )

    def judged(self, raw: DataFrame) -> DataFrame:
        """Add a validation ``outcome`` to each row, plus ``fault`` and ``raw_line`` if rejected."""
        if FAULT not in raw.columns:
            raw = raw.withColumns(
                dict.fromkeys([FAULT, RAW_LINE], lit(None).cast("string"))
            )
        is_rejected = col(OUTCOME_COLUMN) == REJECTED
        error_code = when(is_rejected, coalesce(FAULT, lit(INVALID)))
        raw_line = when(is_rejected, coalesce(RAW_LINE, as_csv_line(self.fields)))
        validated = quality.with_validation_outcome(
            raw, self.types, whole=isnull(FAULT)
        )
        return validated.withColumns({FAULT: error_code, RAW_LINE: raw_line})

    def checked(self, raw: DataFrame) -> DataFrame:
        """Return the `judged` rows as strings, normalized if accepted and unchanged otherwise."""
        is_accepted = col(OUTCOME_COLUMN) == ACCEPTED
        string_columns = {
            name: when(is_accepted, value.cast("string")).otherwise(col(name))
            for name, value in quality.cast_fields(self.types).items()
        }
        normalized = self.judged(raw).withColumns(string_columns)
        return normalized.select(
            *self.fields, "file_name", FAULT, RAW_LINE, OUTCOME_COLUMN, "airport"
        )

    def from_partitions(self, partitioned: DataFrame) -> DataFrame:
        """Restore the ``airport`` column of typed rows read from a table partitioned by it.

        Partitioning moves that column to the end and turns empty strings into null.
        """
        return partitioned.fillna("", ["airport"]).select("airport", *self.fields)

    def among(self, movements: DataFrame) -> DataFrame:
        """Select this direction's typed rows from the output of `union_movements`."""
        return movements.filter(col("direction") == self.name).select(
            "airport", *self.fields
        )


ARRIVALS = FlightDirection("arrival", ARRIVAL_FIELDS)
DEPARTURES = FlightDirection("departure", DEPARTURE_FIELDS)
DIRECTIONS = (ARRIVALS, DEPARTURES)


def union_movements(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Union arrivals and departures, tagged by direction, filling missing columns with null."""
    tagged_arrivals = arrivals.select(lit(ARRIVALS.name).alias("direction"), "*")
    tagged_departures = departures.select(lit(DEPARTURES.name).alias("direction"), "*")
    return tagged_arrivals.unionByName(tagged_departures, allowMissingColumns=True)
