import uuid

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.cli import main
from tallyhouse.plans.ads.sql import REGIONAL_TRENDS_SQL
from tallyhouse.plans.flights.records import DIRECTIONS
from tallyhouse.plans.sessions.sql import COUNTRY_TRAFFIC_SQL
from tallyhouse.plans.trips.sql import INCOMPLETE_TRIPS_SQL
from tallyhouse.sources import datasets
from tests.compare import assert_matches_sql
from tests.helpers import fits_file_name, write_csv_file, write_flight_files
from tests.odd_tables import generate_edge_case_rows, write_rows

CSV_FIELDS = {
    "activity_log": datasets.ACTIVITY_LOG_FIELDS,
    "ad_performance": datasets.AD_PERFORMANCE_FIELDS,
    "customer_logs": datasets.CUSTOMER_LOG_FIELDS,
}
AD_SOURCES = """--search-trends @search_trends --geo-targets @geo_targets --geo-mapping @geo_mapping
    --web-sessions @web_sessions --ad-performance @ad_performance --customer-logs @customer_logs"""
# Maps each command line to a substring expected in its output. @ expands to the input directory.
COMMANDS = {
    "sessions @web_sessions --threshold 3 --protected-country Norvia": "masked_sessions",
    "activity @user_records @activity_log --cells @activity_cells --multiline": "login_leaders",
    f"ads {AD_SOURCES} --week 2024-11-24 --multiline": "integrated_ads",
    "merge-traffic @web_sessions july": "Norvia",
    "follow-sessions @web_sessions --files-per-batch 1": "Norvia",
    "follow-accounts @activity_cells": "login",
    "follow-logins @activity_log @activity_cells --multiline": "login_count",
    "follow-ads @customer_logs @ad_performance --multiline": "Norvia",
    "follow-daily-actions @customer_logs --multiline": "2024-11-30",
    "follow-flights @departures departures --multiline": "wheels_off_time",
    "follow-route @ --multiline": "LAX",
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("inputs")
    tables = generate_edge_case_rows()
    for direction in DIRECTIONS:
        flight_rows = tables.pop(f"flight_{direction.table}")
        write_flight_files(root, direction, filter(fits_file_name, flight_rows))
    for name, rows in tables.items():
        if name in CSV_FIELDS:
            write_csv_file(root / name / "all.csv", CSV_FIELDS[name], rows)
        else:
            write_rows(root / name / "all.parquet", name, rows)
    return root


@pytest.fixture
def run_job(inputs, tmp_path, capsys):
    def run(command: str) -> str:
        args = [arg.replace("@", f"{inputs}/") for arg in command.split()]
        main(
            [
                *args,
                "--warehouse",
                str(tmp_path),
                "--namespace",
                f"test_{uuid.uuid4().hex}",
            ]
        )
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_job_prints_result(run_job, command):
    assert COMMANDS[command] in run_job(command)


def test_trained_model_is_reusable_across_commands(run_job, tmp_path, capsys):
    assert "rmse" in run_job("fares @taxi_trips --model ride --features trip_distance")
    assert "predicted_total_fare" in run_job("follow-fares @taxi_trips ride")
    for command, writes_table in ("evaluate", False), ("score", True):
        main([command, "ride", "trip_features_test", "--warehouse", str(tmp_path)])
        assert "mean_prediction" in capsys.readouterr().out
        assert (
            "trip_features_test_scored_by_ride" in run_job("tables")
        ) == writes_table
    assert "predicted_total_fare" in run_job(
        "sql TABLE`trip_features_test_scored_by_ride`"
    )


def test_downstream_commands_use_completed_flight_load(run_job):
    with pytest.raises(AnalysisException, match="no finished table"):
        run_job("delay-reports")
    assert "rows_rejected" in run_job(
        "flights @ --route LAX-ATL --multiline --by-header"
    )
    assert "QBA" in run_job(
        "reload-airport @arrivals arrivals QBA --multiline --rows 999"
    )
    assert "worst_routes" in run_job("delay-reports")


def test_query_writes_all_rows_regardless_of_display_limit(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "incomplete_trips", odd_dir, "--rows", "1", "--output", output])
    assert_matches_sql(spark.read.parquet(output), odd_dir, INCOMPLETE_TRIPS_SQL)


def test_result_can_be_written_as_csv(spark, odd_dir, tmp_path):
    main(
        [
            "sql",
            odd_dir,
            "SELECT 'a,b' AS it",
            "--output",
            str(tmp_path / "result"),
            "--csv",
        ]
    )
    assert [path.read_text() for path in tmp_path.glob("result/*.csv")] == [
        'it\n"a,b"\n'
    ]


def test_cli_options_are_passed_to_query(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    options = ["--week", "2024-11-24", "--k", "50", "--output", output]
    main(["query", "regional_trends", odd_dir, *options])
    expected_sql = REGIONAL_TRENDS_SQL.replace("2024-12-01", "2024-11-24").replace(
        "<= 5", "<= 50"
    )
    assert_matches_sql(spark.read.parquet(output), odd_dir, expected_sql)


def test_sql_reads_raw_tables_and_named_queries(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    statement = """SELECT country, pageviews FROM country_traffic
        WHERE country IN (SELECT country_name FROM search_trends WHERE score = 100)"""
    main(["sql", odd_dir, statement, "--using", "country_traffic", "--output", output])
    expected_sql = f"WITH country_traffic AS ({COUNTRY_TRAFFIC_SQL}) {statement}"
    assert_matches_sql(spark.read.parquet(output), odd_dir, expected_sql)


def test_list_command_describes_each_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["trip_preview"] == "Any n raw trips, for a first look."
    assert "load" not in descriptions
