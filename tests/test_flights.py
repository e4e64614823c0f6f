from datetime import date

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans.flights import ingest, queries, sql
from tallyhouse.plans.flights.job import (
    read_flight_tables,
    run_delay_reports,
    run_flight_job,
)
from tallyhouse.plans.flights.records import (
    ARRIVALS,
    DEPARTURES,
    DIRECTIONS,
    EXPORT_HEADERS,
)
from tallyhouse.plans.flights.routes import FLIGHT_KEY, Route, join_route_flights
from tallyhouse.sources.datasets import SCHEMAS, load
from tallyhouse.sources.delimited import MULTILINE
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.helpers import (
    fits_file_name,
    reopen_warehouse,
    rows_per_task,
    stopping_at,
    write_csv_file,
    write_flight_files,
)
from tests.least_squares import DirectFit
from tests.odd_tables import generate_edge_case_rows, write_tables

TAKEOFF_FEATURES = ["delay_mins_departure", "taxi_out_mins", "scheduled_elapsed"]
FLIGHT_SORT_COLUMNS = (
    """flight_date origin destination carrier_code flight_no scheduled_elapsed
    taxi_out_mins delay_mins_departure delay_mins_arrival""".split()
)
REFERENCE_SQL = {
    queries.flight_rejects: sql.FLIGHT_REJECTS_SQL,
    queries.flight_movements: sql.FLIGHT_MOVEMENTS_SQL,
    queries.route_delays: sql.ROUTE_DELAYS_SQL,
    queries.network_route_delays: sql.NETWORK_ROUTE_DELAYS_SQL,
    queries.route_delay_summary: sql.ROUTE_DELAY_SUMMARY_SQL,
    queries.worst_routes: sql.WORST_ROUTES_SQL,
    queries.delay_cause_shares: sql.DELAY_CAUSE_SHARES_SQL,
    queries.delay_by_departure_hour: sql.DELAY_BY_DEPARTURE_HOUR_SQL,
    queries.delay_correlations: sql.DELAY_CORRELATIONS_SQL,
    queries.route_match_audit: sql.ROUTE_MATCH_AUDIT_SQL,
    queries.delay_report_run: sql.DELAY_REPORT_RUN_SQL,
}


def make_flight_row(direction, airport, file_name="a.csv", **fields):
    values = {"flight_date": "1/5/2024", "flight_no": "7", **fields}
    return airport, file_name, *(values.get(name) for name in direction.fields)


def create_raw_flights_df(spark, direction, *rows):
    return spark.createDataFrame(rows, SCHEMAS[f"flight_{direction.table}"])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_join_key_skewed_on_both_sides_is_distributed_across_tasks(spark):
    departures_df = create_raw_flights_df(
        spark,
        DEPARTURES,
        *[make_flight_row(DEPARTURES, "ATL", destination="LAX")] * 4000,
    )
    arrivals_df = create_raw_flights_df(
        spark, ARRIVALS, *[make_flight_row(ARRIVALS, "LAX", origin="ATL")] * 4000
    )
    join_inputs = DEPARTURES.accepted(departures_df.coalesce(1)), ARRIVALS.accepted(
        arrivals_df.coalesce(1)
    )
    joined_df = join_route_flights(*join_inputs)
    task_row_counts = rows_per_task(joined_df)
    assert (
        sum(task_row_counts) == 4000 * 4000
        and max(task_row_counts) < sum(task_row_counts) / 3
    )


def test_delay_model_matches_reference_model(spark, filled_dir):
    order_by = ", ".join(f"{column} NULLS FIRST" for column in FLIGHT_SORT_COLUMNS)
    labelled_sql = (
        f"FROM ({sql.NETWORK_ROUTE_DELAYS_SQL}) WHERE delay_mins_arrival IS NOT NULL"
    )
    pdf = run_sql(filled_dir, f"{labelled_sql} ORDER BY {order_by}").to_pandas()
    train_mask = np.arange(1, len(pdf) + 1) % 10 < 8
    model = DirectFit(pdf[train_mask], "delay_mins_arrival", TAKEOFF_FEATURES)
    expected = [model.measure(pdf[~train_mask]).values()]
    assert_same_rows(queries.arrival_delay_model(spark, filled_dir), expected)


def test_midnight_arrival_does_not_change_flight_date(spark):
    raw_df = create_raw_flights_df(
        spark,
        ARRIVALS,
        make_flight_row(ARRIVALS, "LAX", actual_arrival="24:00", delay_mins="-3.0"),
    )
    typed_df = ARRIVALS.accepted(raw_df).select(
        "flight_date", "actual_arrival", "delay_mins"
    )
    assert to_tuples(typed_df) == [(date(2024, 1, 5), "00:00:00", -3)]


def test_rejected_row_keeps_raw_line_and_first_validation_error(spark):
    invalid_row = make_flight_row(
        ARRIVALS, "LAX", actual_arrival="25:00", actual_elapsed="1,2"
    )
    rejected_row = ARRIVALS.rejected(
        create_raw_flights_df(spark, ARRIVALS, invalid_row)
    ).first()
    assert rejected_row[-4:] == (
        "actual_arrival",
        "25:00",
        2,
        ',1/5/2024,7,,,,25:00,,"1,2",,,,,,,,',
    )


def test_shared_flight_numbers_fan_out_unless_join_key_includes_carrier(spark):
    carriers = ("Q7", "XV")
    departure_rows = [
        make_flight_row(DEPARTURES, "ATL", destination="LAX", carrier_code=carrier)
        for carrier in carriers
    ]
    arrival_rows = [
        make_flight_row(ARRIVALS, "LAX", origin="ATL", carrier_code=carrier)
        for carrier in carriers
    ]
    unmatched_row = make_flight_row(
        DEPARTURES, "ATL", destination="LAX", flight_no="07"
    )
    departures_df = DEPARTURES.accepted(
        create_raw_flights_df(spark, DEPARTURES, *departure_rows, unmatched_row)
    )
    arrivals_df = ARRIVALS.accepted(
        create_raw_flights_df(spark, ARRIVALS, *arrival_rows)
    )
    by_number_df = join_route_flights(departures_df, arrivals_df)
    by_carrier_df = join_route_flights(
        departures_df, arrivals_df, keys=[*FLIGHT_KEY, "carrier_code"]
    )
    assert_same_rows(by_number_df.select("origin"), [("ATL",)] * 4 + [(None,)])
    assert_same_rows(by_carrier_df.select("origin"), [("ATL",)] * 2 + [(None,)])


def test_validation_is_consistent_across_column_orders(warehouse, tmp_path):
    input_dir = tmp_path / "arrivals"
    write_csv_file(
        input_dir / "LAX" / "a.csv",
        ["flight_no", "delay_mins"],
        [["1", "5"], ["2", "x"]],
    )
    write_csv_file(
        input_dir / "ATL" / "b.csv", ["delay_mins", "flight_no"], [["6.0", "x"]]
    )
    stored_df = ingest.ingest_folders(warehouse, str(input_dir), ARRIVALS, headers={})
    result_df = stored_df.select("airport", "flight_no", "delay_mins")
    assert_same_rows(result_df, [("LAX", "1", 5), ("ATL", "x", 6)])
    assert to_tuples(warehouse.read(ARRIVALS.quarantine).select("flight_no")) == [
        ("2",)
    ]


@pytest.mark.parametrize("flights", [["3", "3"], []])
def test_reload_overwrites_one_airport_and_its_quarantine(warehouse, tmp_path, flights):
    initial_rows = [
        make_flight_row(ARRIVALS, "ATL", flight_no="1"),
        make_flight_row(ARRIVALS, "LAX", flight_no="2"),
        make_flight_row(ARRIVALS, "LAX", delay_mins="late"),
    ]
    reload_rows = [
        make_flight_row(ARRIVALS, "LAX", flight_no=flight_no) for flight_no in flights
    ] + [make_flight_row(ARRIVALS, "QBA")]
    ingest.ingest_folders(
        warehouse, write_flight_files(tmp_path / "1", ARRIVALS, initial_rows), ARRIVALS
    )
    reload_dir = write_flight_files(tmp_path / "2", ARRIVALS, reload_rows)
    for target_warehouse in (warehouse, reopen_warehouse(warehouse)):
        stored_df = ingest.reload_airport(target_warehouse, reload_dir, ARRIVALS, "LAX")
        expected = [("ATL", "1"), *(("LAX", flight_no) for flight_no in flights)]
        assert_same_rows(stored_df.select("airport", "flight_no"), expected)
        assert target_warehouse.read(ARRIVALS.quarantine).isEmpty()
        assert target_warehouse.read(ARRIVALS.lines).count() == len(expected)


def test_new_session_builds_reports_from_published_flights(spark, warehouse, odd_dir):
    for direction in DIRECTIONS:
        ingest.publish(
            warehouse, load(spark, odd_dir, f"flight_{direction.table}"), direction
        )
    reopened = reopen_warehouse(warehouse)
    run_delay_reports(reopened, *read_flight_tables(reopened))
    for query in (
        queries.network_route_delays,
        queries.route_delay_summary,
        queries.worst_routes,
        queries.delay_correlations,
        queries.delay_cause_shares,
        queries.delay_by_departure_hour,
    ):
        assert_matches_sql(reopened.read(query.__name__), odd_dir, REFERENCE_SQL[query])


def test_interrupted_job_resumes_and_new_files_trigger_rebuild(warehouse, tmp_path):
    root, tables = tmp_path / "input", {}
    for direction in DIRECTIONS:
        name = f"flight_{direction.table}"
        tables[name] = list(filter(fits_file_name, generate_edge_case_rows()[name]))
        write_flight_files(root, direction, tables[name])
    data_dir = write_tables(tmp_path / "tables", tables)

    with stopping_at(DEPARTURES.lines):
        run_flight_job(warehouse, str(root), dialect=MULTILINE)
    original_files = sorted(warehouse.read("arrivals").inputFiles())
    reopened = reopen_warehouse(warehouse)
    report_df = run_flight_job(reopened, str(root), dialect=MULTILINE)

    assert sorted(reopened.read("arrivals").inputFiles()) == original_files
    for result_df, expected_sql in [
        (report_df, sql.FLIGHT_LOAD_REPORT_SQL),
        (reopened.read("route_delays"), sql.ROUTE_DELAYS_SQL),
        (reopened.read("flight_file_counts"), sql.FLIGHT_FILE_COUNTS_SQL),
        (
            ingest.count_lines(reopened.spark, str(root), MULTILINE),
            sql.FLIGHT_FILE_COUNTS_SQL,
        ),
        (ARRIVALS.from_partitions(reopened.read("arrivals")), sql.TYPED_ARRIVALS_SQL),
        (
            DEPARTURES.from_partitions(reopened.read("departures")),
            sql.TYPED_DEPARTURES_SQL,
        ),
    ]:
        assert_matches_sql(result_df, data_dir, expected_sql)

    arrival_rejects_df, departure_rejects_df = (
        ingest.get_rejection_reasons(reopened.read(d.quarantine), d) for d in DIRECTIONS
    )
    assert_matches_sql(
        arrival_rejects_df.union(departure_rejects_df).drop("raw_line"),
        data_dir,
        sql.FLIGHT_REJECTS_SQL,
    )

    run_flight_job(reopened, str(root), Route("LAX", "ATL"), MULTILINE)
    assert sorted(reopened.read("arrivals").inputFiles()) == original_files
    assert to_tuples(
        reopened.read("route_delays").select("destination").distinct()
    ) == [("ATL",)]

    write_flight_files(root, ARRIVALS, [make_flight_row(ARRIVALS, "NEW")])
    report_df = run_flight_job(reopened, str(root), dialect=MULTILINE)
    assert to_tuples(report_df.where("airport = 'NEW'")) == [
        ("arrival", "NEW", 1, 1, 0)
    ]


def test_audit_reconciles_all_files_and_rows_in_malformed_batch(warehouse, tmp_path):
    root = tmp_path / "input"
    valid_row = make_flight_row(ARRIVALS, "LAX", scheduled_elapsed="105")
    truncated_row = (*valid_row[:9], "10")
    invalid_row = make_flight_row(ARRIVALS, "LAX", delay_mins="late")
    hidden_file_row = make_flight_row(ARRIVALS, "LAX", "_late.csv")
    write_flight_files(
        root,
        ARRIVALS,
        [
            valid_row,
            truncated_row,
            (*valid_row, "x", "x"),
            invalid_row,
            hidden_file_row,
        ],
    )
    write_csv_file(root / "departures" / "ATL" / "empty.csv", DEPARTURES.fields)
    (root / "departures" / "ATL" / "void.csv").touch()

    report_df = run_flight_job(warehouse, str(root))
    assert_same_rows(
        report_df, [("arrival", "LAX", 5, 2, 3), ("departure", "ATL", 0, 0, 0)]
    )
    expected_audit = [("a.csv", 4, 2, 0, 1, 1), ("_late.csv", 1, 0, 0, 0, 1)]
    expected_audit += [(name, 0, 0, 0, 0, 0) for name in ("empty.csv", "void.csv")]
    assert_same_rows(
        warehouse.read("flight_file_audit").drop("direction", "airport"), expected_audit
    )
    counts_df = ingest.count_lines(warehouse.spark, str(root)).select(
        "file_name", "row_count"
    )
    assert_same_rows(counts_df.dropna(), [row[:2] for row in expected_audit])
    expected_quarantine = [
        ("a.csv", "ragged", ",1/5/2024,7,,,,,10"),
        ("a.csv", "ragged", ",1/5/2024,7,,,,,105,,,,,,,,,,x,x"),
        ("a.csv", "invalid", ",1/5/2024,7,,,,,,,late,,,,,,,"),
    ]
    quarantine_df = warehouse.read(ARRIVALS.quarantine)
    assert_same_rows(
        quarantine_df.select("file_name", "fault", "raw_line"), expected_quarantine
    )

    write_flight_files(root, ARRIVALS, [hidden_file_row, hidden_file_row])
    assert run_flight_job(warehouse, str(root)).where("rows_stored = 3").count() == 1


def test_files_with_export_headers_load_in_any_column_order(warehouse, tmp_path):
    rows = [
        row for row in generate_edge_case_rows()["flight_arrivals"] if row[0] == "LAX"
    ]
    header_by_field = {field: header for header, field in EXPORT_HEADERS.items()}
    headers = [header_by_field.get(field, field) for field in ARRIVALS.fields]
    assert {"Date (MM/DD/YYYY)", "Wheels-on Time"} < set(headers)
    input_dir = tmp_path / "arrivals"
    write_csv_file(input_dir / "LAX" / "a.csv", headers, [row[2:] for row in rows[::2]])
    write_csv_file(
        input_dir / "LAX" / "b.csv", headers[::-1], [row[:1:-1] for row in rows[1::2]]
    )
    write_csv_file(input_dir / "LAX" / "c.csv", ["c1", "c2"], [["Q7", "1/5/2024"]])

    stored_df = ingest.ingest_folders(
        warehouse, str(input_dir), ARRIVALS, MULTILINE, EXPORT_HEADERS
    )
    data_dir = write_tables(tmp_path / "tables", {"flight_arrivals": rows})
    assert_matches_sql(stored_df, data_dir, sql.TYPED_ARRIVALS_SQL)
    unknown_header_df = warehouse.read(ARRIVALS.quarantine).where(
        "fault = 'unknown header'"
    )
    assert to_tuples(unknown_header_df.select("file_name", "raw_line")) == [
        ("c.csv", "Q7,1/5/2024")
    ]


def test_rerun_after_reload_reports_reloaded_data(warehouse, tmp_path):
    root = tmp_path / "input"
    write_flight_files(
        root, DEPARTURES, [make_flight_row(DEPARTURES, "ATL", destination="LAX")]
    )
    write_flight_files(
        root,
        ARRIVALS,
        [make_flight_row(ARRIVALS, "LAX", origin="ATL", delay_mins="5")] * 3,
    )
    run_flight_job(warehouse, str(root))
    reload_rows = [
        make_flight_row(ARRIVALS, "LAX", "b.csv", origin="ATL", delay_mins="77")
    ]
    reload_dir = write_flight_files(tmp_path / "again", ARRIVALS, reload_rows)
    ingest.reload_airport(reopen_warehouse(warehouse), reload_dir, ARRIVALS, "LAX")

    report_df = run_flight_job(warehouse, str(root))
    assert to_tuples(report_df.where("airport = 'LAX'")) == [
        ("arrival", "LAX", 1, 1, 0)
    ]
    assert to_tuples(warehouse.read("route_delays").select("delay_mins_arrival")) == [
        (77,)
    ]
    audit_df = warehouse.read("flight_file_audit").where("airport = 'LAX'")
    assert to_tuples(audit_df.select("file_name")) == [("b.csv",)]


def test_read_flight_tables_fails_on_incomplete_load(warehouse, tmp_path):
    for direction in DIRECTIONS:
        write_flight_files(
            tmp_path / "input", direction, [make_flight_row(direction, "LAX")]
        )
    for new_airport in "first", "second":
        write_flight_files(
            tmp_path / "input", ARRIVALS, [make_flight_row(ARRIVALS, new_airport)]
        )
        with stopping_at(DEPARTURES.lines):
            run_flight_job(warehouse, str(tmp_path / "input"))
        with pytest.raises(AnalysisException, match="finished"):
            read_flight_tables(reopen_warehouse(warehouse))
        run_flight_job(warehouse, str(tmp_path / "input"))
