"""Generate small raw tables of edge cases: nulls, duplicates, padding, newlines, malformed values.

All values, including the names and the corrupted text, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.datasets import SCHEMAS, dataset_path

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "café",
    "cafe\u0301",
    "～",
    "\U0001f600",
    "NA",
    "null",
    "50%+1",
    "x" * 3000,
]
COUNTRIES = ["United States", "Norvia", "Brenesse", "Tolmark"]
EDGE_CASE_COUNTRIES = [
    None,
    "",
    "united states",
    "United States ",
    "Café",
    "Cafe\u0301",
]
NAMES = ["ann", "bo", "cy", "di"]
TIMESTAMPS = [
    "2024-11-30T23:30:00Z",
    "2024-12-01T07:30:00+08:00",
    "2024-11-30 23:30:00",
    "2024-11-30T23:00:00.000-00:30",
    "2024-12-01T00:00:00",
    "2024-12-07 23:59:59.999999",
    "2024-03-10T02:30:00",
    "2024-02-29T12:00:00.5+18:00",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-12-01",
    "2023-02-29T12:00:00",
    "2024-12-01T24:00:00",
    "2024-12-01T10:00:60",
    " 2024-12-01T10:00:00",
    "2024-12-01T10:00:00\n",
    "2024-12-01t10:00:00z",
    "2024-12-01T10:00:00+18:01",
    "2024-12-01T10:00:00.1234567",
    "2024-12-01T10:00:00+0800",
    "0000-00-00 00:00:00",
    "２024-12-01T10:00:00",
]
EDGE_CASE_INTEGERS = [
    None,
    "",
    " 7 ",
    "+7",
    "-3",
    "007",
    "7.0",
    "1e3",
    "1,200",
    "\t7",
    "7\n",
    "٧",
    "9" * 19,
]
AIRPORTS = ["ATL", "LAX", "ATL", "LAX", "QBA"]
EDGE_CASE_AIRPORTS = [
    "atl",
    "007",
    " ATL",
    "A/B",
    "_x",
    "a=b",
    "50%+",
    "ÅRE",
    "it's",
    "",
]
FILE_NAMES = ["a.csv", "a (2).csv", "a_late.csv", "b_late (2).csv"]
EDGE_CASE_FILE_NAMES = ["100%25+.csv", ".dot.csv", "[x]*.csv", "é è.csv", ""]


class RandomValueGenerator(random.Random):
    """Reproducible generator of typical values with occasional edge cases."""

    def mostly(
        self, typical_values: list, edge_cases: list, edge_case_rate: float = 0.2
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def number(self, max_value: int) -> int | None:
        return self.mostly([self.randint(0, max_value)], [None])

    def record(self, **fields) -> dict | None:
        return self.mostly([fields], [None], 0.05)


def _generate_session_row(draw: RandomValueGenerator) -> tuple:
    country = draw.mostly(COUNTRIES, EDGE_CASE_COUNTRIES)
    has_metrics = country != "Tolmark"
    return (
        draw.mostly(
            ["0123456789", "1234567", "123456", "12", "\U0001f600" * 8],
            EDGE_CASE_STRINGS,
        ),
        draw.number(5),
        draw.number(5),
        draw.number(5),
        draw.mostly([f"201707{day:02}" for day in range(1, 12)], [None, ""]),
        draw.record(
            visits=1,
            hits=draw.number(9),
            pageviews=draw.number(9) if has_metrics else None,
            transactions=draw.number(2) if has_metrics else None,
        ),
        draw.record(medium=draw.choice(EDGE_CASE_STRINGS)),
        draw.record(device_category=draw.choice(["mobile", None])),
        draw.record(country=country),
    )


def _generate_version_timestamp(draw: RandomValueGenerator) -> datetime:
    return datetime(2024, 1, 10, 2, 30) + timedelta(days=30 * draw.randrange(4))


def _generate_activity_row(draw: RandomValueGenerator) -> tuple:
    activity_type = draw.mostly(
        ["login", "login", "view"], [None, "", "Login", "login "]
    )
    return (
        draw.mostly(NAMES, EDGE_CASE_STRINGS),
        activity_type,
        draw.mostly(TIMESTAMPS, EDGE_CASE_TIMESTAMPS),
    )


def _generate_cell_rows(draw: RandomValueGenerator) -> list[tuple]:
    cells = {}
    for _ in range(150):
        key = draw.mostly([f"k{draw.randrange(40)}"], EDGE_CASE_STRINGS[1:], 0.1)
        user_name, activity_type, activity_time = _generate_activity_row(draw)
        extra_column = draw.choice(["user_info", "activity_log", "Other"]), draw.choice(
            EDGE_CASE_STRINGS[1:]
        )
        for column, text, probability in [
            (("user_info", "Row_Key"), key, 0.7),
            (("user_info", "user_info"), user_name, 0.7),
            (("activity_log", "activity"), activity_type, 0.7),
            (("activity_log", "activity_log"), activity_time, 0.7),
            (extra_column, user_name, 0.15),
        ]:
            if text is not None and draw.random() < probability:
                invalid_utf8 = [b"\xff\xfe", b"\xed\xa0\x80", b"login\xc3"]
                cells[key, *column, _generate_version_timestamp(draw)] = draw.mostly(
                    [text.encode()], invalid_utf8, 0.05
                )
    cells["stranger", "Other", "note", _generate_version_timestamp(draw)] = (
        b"no cell in either family"
    )
    return [(*key, value) for key, value in cells.items()]


def _generate_trip_row(draw: RandomValueGenerator) -> tuple:
    pickup_time = datetime(2015, 3, 1, 2, 30) + timedelta(hours=7 * draw.randrange(60))
    duration_seconds = draw.mostly(
        [draw.randrange(3000)], [0, -59, -61, 59.999999, 90000], 0.1
    )
    distance = draw.randrange(100) / 10
    edge_case_floats = [None, math.nan, math.inf, -math.inf, 0.0, -4.5]
    return (
        draw.mostly([distance], edge_case_floats, 0.1),
        draw.mostly([pickup_time], [None], 0.05),
        draw.mostly([pickup_time + timedelta(seconds=duration_seconds)], [None], 0.05),
        draw.number(4),
        draw.mostly([0.0, 5.54], edge_case_floats, 0.1),
        draw.mostly([3 + 2.5 * distance + draw.random()], edge_case_floats, 0.1),
    )


def _generate_trend_row(draw: RandomValueGenerator) -> tuple:
    country = draw.mostly(COUNTRIES, [*EDGE_CASE_COUNTRIES, "No ads"])
    weeks = [date(2024, 12, 1), date(2024, 11, 24)]
    return (
        draw.mostly([(country or "??")[:2].upper()], [None, "", "NA", "NO"]),
        country,
        draw.mostly([f"term {draw.randrange(15)}"], EDGE_CASE_STRINGS),
        draw.mostly(weeks, [None, date(2024, 11, 27)]),
        draw.mostly([None], [100, 100, 20, draw.randint(20, 100)], 0.4),
    )


def _generate_ad_key(draw: RandomValueGenerator) -> tuple:
    ad_id = draw.mostly([f"AD{draw.randrange(25)}"], EDGE_CASE_STRINGS, 0.1)
    return ad_id, draw.mostly(COUNTRIES, [*EDGE_CASE_COUNTRIES, "No trends"])


def _generate_ad_totals_row(draw: RandomValueGenerator) -> tuple:
    ad_id, country = _generate_ad_key(draw)
    counts = (
        draw.mostly([str(draw.randrange(40))], ["0", *EDGE_CASE_INTEGERS], 0.15)
        for _ in range(3)
    )
    return ad_id, draw.mostly(["R1", "R2"], EDGE_CASE_STRINGS), *counts, country


def _generate_log_row(draw: RandomValueGenerator) -> tuple:
    ad_id, country = _generate_ad_key(draw)
    action = draw.mostly(["view", "click", "purchase"], [None, "", "Click", "share"])
    log_id = draw.mostly(["L1", "L2"], [None, ""])
    return log_id, draw.mostly(TIMESTAMPS, EDGE_CASE_TIMESTAMPS), ad_id, action, country


def _generate_flight_row(draw: RandomValueGenerator) -> tuple:
    def generate_time_of_day() -> str | None:
        edge_cases = [
            None,
            "",
            "24:00",
            "24:00:00",
            "24:01",
            "7:5",
            "07:05:00",
            "0930",
            " 7:05",
            "7:05\n",
        ]
        return draw.mostly(["7:05", "00:00", "23:59"], edge_cases, 0.05)

    def generate_minutes() -> str | None:
        typical_values = [str(draw.randint(-20, 90)), f"{draw.randrange(9)}.0"]
        return draw.mostly(
            typical_values, [*EDGE_CASE_INTEGERS, "-0", "7.5", "7.00", "-"], 0.02
        )

    edge_case_dates = [
        None,
        "",
        "2/30/2024",
        "13/1/2024",
        "2024-01-05",
        "1/5/24",
        "1/5/0000",
        "1/5/1500",
    ]
    return (
        draw.mostly(AIRPORTS, EDGE_CASE_AIRPORTS, 0.05),
        draw.mostly(FILE_NAMES, EDGE_CASE_FILE_NAMES, 0.05),
        draw.mostly(["Q7", "XV"], EDGE_CASE_STRINGS, 0.1),
        draw.mostly(
            ["1/5/2024", "01/05/2024", "2/29/2024", "12/31/2024"], edge_case_dates, 0.1
        ),
        draw.mostly(["412", "0412", "7", "88", "90"], [None, ""], 0.1),
        draw.mostly(["T1"], EDGE_CASE_STRINGS),
        draw.mostly(AIRPORTS, [None, "", "lax", "B", "C", "D", "E"], 0.1),
        generate_time_of_day(),
        generate_time_of_day(),
        generate_minutes(),
        generate_minutes(),
        generate_minutes(),
        generate_time_of_day(),
        *(generate_minutes() for _ in range(6)),
    )


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every raw table. All tables except activity_cells include duplicates."""
    draw = RandomValueGenerator(seed)

    def generate_rows(count: int, row_factory) -> list[tuple]:
        rows = [row_factory(draw) for _ in range(count)]
        return rows + draw.choices(rows, k=count // 5)

    def generate_geo_id(draw: RandomValueGenerator) -> str | None:
        return draw.mostly(
            [str(draw.randrange(30))], [*EDGE_CASE_INTEGERS, "0" * 25 + "7"]
        )

    def generate_geo_mapping_row(draw: RandomValueGenerator) -> tuple:
        return (
            generate_geo_id(draw),
            draw.mostly(COUNTRIES, EDGE_CASE_COUNTRIES),
            *draw.choices(EDGE_CASE_STRINGS, k=2),
        )

    def generate_row_key(draw: RandomValueGenerator) -> str | None:
        return draw.mostly([f"k{draw.randrange(50)}"], EDGE_CASE_STRINGS)

    return {
        "web_sessions": generate_rows(200, _generate_session_row),
        "activity_cells": _generate_cell_rows(draw),
        "user_records": generate_rows(
            120,
            lambda rng: (
                generate_row_key(rng),
                *_generate_activity_row(rng),
                _generate_version_timestamp(rng),
            ),
        ),
        "activity_log": generate_rows(
            200,
            lambda rng: (
                *_generate_activity_row(rng),
                *rng.choices(EDGE_CASE_STRINGS, k=2),
            ),
        ),
        "taxi_trips": generate_rows(300, _generate_trip_row),
        "search_trends": generate_rows(300, _generate_trend_row),
        "geo_targets": generate_rows(
            40,
            lambda rng: (
                generate_geo_id(rng),
                rng.choice(["UN", "NO", "NA", "", None]),
            ),
        ),
        "geo_mapping": generate_rows(40, generate_geo_mapping_row),
        "ad_performance": generate_rows(80, _generate_ad_totals_row),
        "customer_logs": generate_rows(400, _generate_log_row),
        "flight_arrivals": generate_rows(500, _generate_flight_row),
        "flight_departures": generate_rows(500, _generate_flight_row),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all raw tables to data_dir. Tables missing from rows_by_table are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_rows(
            Path(dataset_path(str(data_dir), table_name)),
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write the rows of a raw table to a single Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)
