import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import numbers, text, times
from tests.compare import to_tuples


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``x`` maps each input to its expected output."""

    def assert_outputs(expression, cases, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        outputs = [value for (value,) in to_tuples(input_df.select(expression))]
        assert dict(zip(cases, outputs)) == cases

    return assert_outputs


def test_mask_ends_keeps_only_middle_characters(check):
    cases = {
        "1234567890": "***4567***",
        "123456": "******",
        "12": "******",
        "": "******",
        "\U0001f600" * 7: "***\U0001f600***",
        None: None,
    }
    check(text.mask_ends(col("x")), cases)


def test_invalid_utf8_is_null(check):
    cases = {"é".encode(): "é", b"": "", b"\xff": None, b"ok\xc3": None}
    check(text.decode_utf8(col("x")), cases, "binary")


def test_percent_decoding_preserves_plus_signs(check):
    cases = {"a%20(2)+b": "a (2)+b", "100%2525": "100%25", "é": "é"}
    check(text.decode_percent(col("x")), cases)


@pytest.mark.parametrize("value", ["it's", "back\\slash\\", "a`b", "\\'"])
def test_quoted_literals_and_identifiers_round_trip_through_sql(spark, value):
    result_df = spark.sql(
        f"SELECT {text.quote_text(value)} AS {text.quote_name(value)}"
    )
    assert result_df.first().asDict() == {value: value}


def test_integers_are_parsed_strictly(check):
    cases = {" +007 ": 7, "-3": -3, "0" * 30 + "1": 1, str(2**63 - 1): 2**63 - 1}
    invalid = [str(2**63), "7.0", "1e3", "\t7", "7\n", "٧", "", None]
    check(numbers.parse_integer(col("x")), cases | dict.fromkeys(invalid))


def test_is_finite_is_false_for_nan_and_infinity(check):
    cases = {
        0.0: True,
        -1e308: True,
        math.inf: False,
        -math.inf: False,
        math.nan: False,
    }
    check(numbers.is_finite(col("x")), cases, "double")


def test_safe_divide_returns_null_for_zero_denominator(check):
    check(
        numbers.safe_divide(lit(3), col("x")), {2: 1.5, 0: None, None: None}, "bigint"
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(check):
    cases = {
        0.045: 0.05,
        math.nextafter(0.045, 0): 0.05,
        -0.045: -0.05,
        0.0449999: 0.04,
    }
    check(numbers.round_half_away(col("x"), 2), cases, "double")


def test_approx_distinct_counts_empty_string_but_not_null(spark):
    df = spark.createDataFrame(
        [(1, ""), (1, "a"), (1, "a"), (2, None)], "k int, x string"
    )
    estimates_df = df.groupBy("k").agg(numbers.approx_distinct(col("x")))
    assert sorted(to_tuples(estimates_df)) == [(1, 2), (2, 0)]


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    estimate = (
        spark.range(2_000_000)
        .agg(numbers.approx_distinct(col("id") % 700_000))
        .first()[0]
    )
    assert estimate == pytest.approx(700_000, rel=0.03)


def test_timestamps_are_converted_to_utc(check):
    cases = {
        "2024-01-01T12:00:00Z": datetime(2024, 1, 1, 12),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T03:00:00.25+08:00": datetime(2023, 12, 31, 19, 0, 0, 250000),
        "2024-01-01T12:00:00-00:30": datetime(2024, 1, 1, 12, 30),
        "2024-02-29T23:59:59.999999-18:00": datetime(2024, 3, 1, 17, 59, 59, 999999),
    }
    check(times.parse_instant("x"), cases)


def test_timestamp_parsing_is_stricter_than_cast(check):
    invalid = [
        "2024-01-01",
        "2024-1-1 12:00:00",
        "2023-02-29T12:00:00",
        "2024-01-01T24:00:00",
        " 2024-01-01T12:00:00",
        "2024-01-01T12:00:00\n",
        "2024-01-01T12:00:00.1234567",
        "2024-01-01T12:00:00+18:01",
        "2024-01-01T12:00:00 UTC",
    ]
    check(times.parse_instant("x"), dict.fromkeys(invalid))


def test_parses_month_day_year_dates(check):
    cases = {
        "1/5/2024": date(2024, 1, 5),
        "12/31/2024": date(2024, 12, 31),
        "2/30/2024": None,
    }
    check(times.to_month_day_year(col("x")), cases | {"": None, None: None})


def test_time_of_day_is_zero_padded_and_midnight_is_normalized(check):
    cases = {
        "7:05": "07:05:00",
        "23:59": "23:59:00",
        "24:00": "00:00:00",
        "24:00:00": "00:00:00",
    }
    check(times.to_clock(col("x")), cases | {"": None, None: None})


def test_minutes_between_truncates_toward_zero_and_ignores_dst(check):
    start = lit("2015-03-08 01:00:50").cast("timestamp_ntz")
    cases = {
        "2015-03-08 01:02:10": 1,
        "2015-03-08 00:59:30": -1,
        "2015-03-08 04:00:50": 180,
    }
    cases["2015-03-08 02:30:50"] = 90
    check(times.minutes_between(start, col("x").cast("timestamp_ntz")), cases)


def test_weeks_start_on_sunday(check):
    sunday = date(2024, 12, 1)
    cases = {
        sunday: sunday,
        date(2024, 12, 7): sunday,
        date(2024, 11, 30): date(2024, 11, 24),
    }
    check(times.week_start(col("x")), cases, "date")
