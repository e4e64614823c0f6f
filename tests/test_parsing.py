"""Compare the strict parsers with Python's parsers on valid and malformed strings.

The malformed inputs are synthetic, generated by adding random typos to valid strings.
"""

import random
import re
from datetime import UTC, date, datetime, timedelta

import pytest

from tallyhouse.functions.times import parse_instant
from tallyhouse.operators.quality import get_accepted_rows, get_rejected_rows
from tallyhouse.plans.flights.records import CLOCK, DATE, MINUTES
from tests.compare import assert_same_rows

TYPO_CHARS = [*"0123456789" * 3, *":-+./, TZ\n\t٧", ""]


def generate_typo_variants(*valid_texts: str) -> list[str]:
    rng = random.Random(0)
    variants = set(valid_texts)
    for _ in range(3000):
        text = rng.choice(valid_texts)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(TYPO_CHARS)
                + text[pos + rng.choice([0, 1, 1, 1]) :]
            )
        variants.add(text)
    return sorted(variants - {""})


def python_instant(text: str) -> datetime:
    pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    instant = datetime.fromisoformat(require_pattern_match(pattern, text))
    if abs(instant.utcoffset() or timedelta()) > timedelta(hours=18):
        raise ValueError(text)
    return instant.astimezone(UTC).replace(tzinfo=None) if instant.tzinfo else instant


def python_date(text: str) -> date:
    month, day, year = map(
        int, require_pattern_match(r"\d\d?/\d\d?/\d{4}", text).split("/")
    )
    return date(year, month, day)


def python_clock(text: str) -> str:
    if text in ("24:00", "24:00:00"):
        return "00:00:00"
    return (
        datetime.strptime(require_pattern_match(r"\d\d?:\d\d", text), "%H:%M")
        .time()
        .isoformat()
    )


def python_minutes(text: str) -> int:
    return int(require_pattern_match(r"-?\d{1,18}", text.removesuffix(".0")))


def require_pattern_match(pattern: str, text: str) -> str:
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return text


def parse_or_none(parse, text):
    try:
        return parse(text)
    except ValueError:
        return None


def test_parse_instant_matches_python_parser(spark):
    texts = generate_typo_variants(
        "2024-02-29T23:59:59Z", "2024-03-10 02:30:00", "2024-12-31T20:00:00.5-10:30"
    )
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [(text, parse_or_none(python_instant, text)) for text in texts]
    assert_same_rows(df.select("text", parse_instant("text")), expected)


@pytest.mark.parametrize(
    "field_type, parse, valid",
    [
        (DATE, python_date, ["2/29/2024", "12/31/2000", "04/03/1000"]),
        (CLOCK, python_clock, ["7:05", "23:59", "24:00", "24:00:00"]),
        (MINUTES, python_minutes, ["12", "-3.0", "9" * 18]),
    ],
)
def test_flight_field_parsers_match_python_parsers(spark, field_type, parse, valid):
    parsed_values = {
        text: parse_or_none(parse, text) for text in generate_typo_variants(*valid)
    }
    df = spark.createDataFrame(
        [(text, text) for text in parsed_values], "text string, field string"
    )
    field_types = {"field": field_type}
    accepted = [
        (text, value) for text, value in parsed_values.items() if value is not None
    ]
    rejected = [(text,) for text, value in parsed_values.items() if value is None]
    assert_same_rows(get_accepted_rows(df, field_types), accepted)
    assert_same_rows(get_rejected_rows(df, field_types).select("bad_value"), rejected)
