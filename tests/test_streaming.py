"""Test incremental jobs with three input batches, a simulated crash and a restart."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.plans.activity import sql as activity_sql
from tallyhouse.plans.ads import sql as ads_sql
from tallyhouse.plans.ads.ingest import parse_nested_totals
from tallyhouse.plans.ads.performance import unnest_totals
from tallyhouse.plans.flights import sql as flights_sql
from tallyhouse.plans.flights.ingest import get_rejection_reasons
from tallyhouse.plans.flights.records import ARRIVALS, DEPARTURES
from tallyhouse.plans.sessions import sql as sessions_sql
from tallyhouse.plans.trips import sql as trips_sql
from tallyhouse.plans.trips.features import LABEL, TRIP_COLUMNS
from tallyhouse.plans.trips.job import run_fare_job
from tallyhouse.plans.trips.models import TIME_FEATURES
from tallyhouse.sources.datasets import (
    ACTIVITY_LOG_FIELDS,
    CUSTOMER_LOG_FIELDS,
    SCHEMAS,
    dataset_path,
    load,
)
from tallyhouse.sources.delimited import MULTILINE
from tallyhouse.sources.files import JobCheckpoint
from tallyhouse.streaming import activity, ads, flights, sessions, trips
from tallyhouse.streaming.history import DailyStateStore
from tallyhouse.streaming.runner import StreamOptions
from tallyhouse.streaming.tables import (
    CounterTable,
    GroupUpsertTable,
    MergeOnReadTable,
    UpsertTable,
)
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.helpers import (
    SimulatedCrash,
    fits_file_name,
    reopen_warehouse,
    write_csv_file,
    write_flight_files,
)
from tests.least_squares import DirectFit, split_train_test
from tests.odd_tables import generate_edge_case_rows, write_rows, write_tables

OPTIONS = StreamOptions(dialect=MULTILINE)
ROWS = generate_edge_case_rows()
CRASH_BEFORE_COMMIT = mock.patch.object(
    JobCheckpoint, "write", side_effect=SimulatedCrash
)
CRASH_AFTER_COMMIT = mock.patch.object(
    MergeOnReadTable, "publish", side_effect=SimulatedCrash
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def feed(warehouse):
    """Write three batches, rerunning the job after each and optionally crashing on the second."""

    def run_batches(write_batch: Callable, run_stream: Callable, crash_patch=None):
        for batch_id in range(3):
            write_batch(batch_id)
            if crash_patch and batch_id == 1:
                with crash_patch, pytest.raises(StreamingQueryException):
                    run_stream(reopen_warehouse(warehouse))
            else:
                result_df = run_stream(warehouse)
        return result_df

    return run_batches


def make_parquet_batch_writer(input_dir, table):
    return lambda batch_id: write_rows(
        input_dir / f"{batch_id}.parquet", table, ROWS[table][batch_id::3]
    )


def make_csv_batch_writer(input_dir, table, fields):
    return lambda batch_id: write_csv_file(
        input_dir / f"{batch_id}.csv", fields, ROWS[table][batch_id::3]
    )


def split_flight_batches(direction):
    """Split edge-case rows into three batches. Only the last has airports besides ATL and LAX."""
    batches = [[], [], []]
    for index, row in enumerate(
        filter(fits_file_name, ROWS[f"flight_{direction.table}"])
    ):
        batch_id = index % 3 if row[0] in ("ATL", "LAX") else 2
        batches[batch_id].append((row[0], f"{row[1]} {batch_id}", *row[2:]))
    return batches


@pytest.mark.parametrize("stop", [CRASH_BEFORE_COMMIT, CRASH_AFTER_COMMIT])
def test_session_counts(feed, inbox, odd_dir, stop):
    counts_df = feed(
        make_parquet_batch_writer(inbox, "web_sessions"),
        lambda wh: sessions.stream_country_sessions(wh, str(inbox)),
        stop,
    )
    assert_matches_sql(counts_df, odd_dir, sessions_sql.COUNTRY_SESSION_COUNTS_SQL)


def test_refresh_reads_only_new_files_and_preserves_spark_conf(spark, warehouse, inbox):
    original_conf = spark.conf.getAll
    assert sessions.stream_country_sessions(warehouse, str(inbox)).isEmpty()
    write_rows(inbox / "old.parquet", "web_sessions", ROWS["web_sessions"][:5])
    sessions.stream_country_sessions(warehouse, str(inbox))
    (inbox / "old.parquet").write_text("no longer Parquet")
    write_rows(inbox / "new.parquet", "web_sessions", ROWS["web_sessions"][:2])
    for wh in (warehouse, reopen_warehouse(warehouse)):
        counts_df = sessions.stream_country_sessions(wh, str(inbox))
        assert counts_df.groupBy().sum("session_count").first()[0] == 7
    assert spark.conf.getAll == original_conf


def test_merge_traffic_counts_each_batch_exactly_once(spark, warehouse, odd_dir):
    def merge_batch(batch_id):
        batch_df = spark.createDataFrame(
            ROWS["web_sessions"][batch_id::3], SCHEMAS["web_sessions"]
        )
        return sessions.merge_traffic(
            reopen_warehouse(warehouse), f"part {batch_id}", batch_df
        )

    merge_batch(0)
    with CRASH_BEFORE_COMMIT, pytest.raises(SimulatedCrash):
        merge_batch(1)
    for batch_id in (2, 1, 0):
        totals_df = merge_batch(batch_id)
    assert_matches_sql(totals_df, odd_dir, sessions_sql.COUNTRY_TRAFFIC_SQL)


def test_latest_activity(feed, inbox, odd_dir):
    accounts_df = feed(
        make_parquet_batch_writer(inbox, "activity_cells"),
        lambda wh: activity.stream_latest_activity(wh, str(inbox)),
        CRASH_BEFORE_COMMIT,
    )
    assert_matches_sql(accounts_df, odd_dir, activity_sql.LATEST_USER_ACTIVITY_SQL)


def test_login_counts(spark, feed, inbox, odd_dir):
    cells_df = load(spark, odd_dir, "activity_cells")
    counts_df = feed(
        make_csv_batch_writer(inbox, "activity_log", ACTIVITY_LOG_FIELDS),
        lambda wh: activity.stream_login_counts(wh, str(inbox), cells_df, OPTIONS),
        CRASH_AFTER_COMMIT,
    )
    assert_matches_sql(counts_df, odd_dir, activity_sql.LOGIN_COUNTS_SQL)


def test_ad_info(spark, feed, inbox, odd_dir):
    totals_df = parse_nested_totals(load(spark, odd_dir, "ad_performance"))
    ad_info_df = feed(
        make_csv_batch_writer(inbox, "customer_logs", CUSTOMER_LOG_FIELDS),
        lambda wh: ads.stream_ad_info(wh, str(inbox), totals_df, OPTIONS),
        CRASH_AFTER_COMMIT,
    )
    assert_matches_sql(unnest_totals(ad_info_df), odd_dir, ads_sql.AD_INFO_SQL)


def test_daily_actions(feed, warehouse, inbox, odd_dir):
    daily_df = feed(
        make_csv_batch_writer(inbox, "customer_logs", CUSTOMER_LOG_FIELDS),
        lambda wh: ads.stream_daily_actions(wh, str(inbox), OPTIONS),
        CRASH_BEFORE_COMMIT,
    )
    assert_matches_sql(daily_df, odd_dir, ads_sql.DAILY_AD_ACTIONS_SQL)
    invalid_rows_sql = f"FROM ({ads_sql.TYPED_CUSTOMER_LOGS_SQL}) WHERE ad_id IS NULL OR log_time IS NULL"
    assert (
        warehouse.read("live_unusable_ad_actions").count()
        == run_sql(odd_dir, invalid_rows_sql).num_rows
    )


def test_fare_predictions_impute_with_training_means(feed, warehouse, inbox, odd_dir):
    run_fare_job(warehouse, dataset_path(odd_dir, "taxi_trips"), "time", TIME_FEATURES)
    scored_df = feed(
        make_parquet_batch_writer(inbox, "taxi_trips"),
        lambda wh: trips.stream_fare_predictions(reopen_warehouse(wh), str(inbox)),
    )
    numbered_trips = run_sql(odd_dir, trips_sql.NUMBERED_TRIPS_SQL)
    reference = DirectFit(
        split_train_test(numbered_trips.to_pandas())[0], LABEL, TIME_FEATURES
    )
    expected_fares = reference.predict(numbered_trips.to_pandas())
    assert_same_rows(
        scored_df,
        numbered_trips.select(TRIP_COLUMNS).append_column("fare", [expected_fares]),
    )


def test_discovers_flight_files_in_new_directories(feed, warehouse, inbox, tmp_path):
    batches = split_flight_batches(ARRIVALS)
    data_dir = write_tables(tmp_path / "tables", {"flight_arrivals": sum(batches, [])})
    arrivals_df = feed(
        lambda batch_id: write_flight_files(inbox, ARRIVALS, batches[batch_id]),
        lambda wh: flights.follow_flight_files(
            wh, str(inbox / "arrivals"), ARRIVALS, OPTIONS
        ),
    )
    assert_matches_sql(arrivals_df, data_dir, flights_sql.TYPED_ARRIVALS_SQL)
    rejections_df = get_rejection_reasons(
        warehouse.read("live_arrivals_quarantine"), ARRIVALS
    )
    assert_matches_sql(
        rejections_df.drop("raw_line"), data_dir, flights_sql.FLIGHT_REJECTS_SQL
    )


def test_output_is_queryable_while_stream_is_running(spark, warehouse, inbox, tmp_path):
    rows = split_flight_batches(ARRIVALS)[0]
    input_dir = write_flight_files(inbox, ARRIVALS, rows)
    data_dir = write_tables(tmp_path / "tables", {"flight_arrivals": rows})
    options = StreamOptions(interval="1 second", dialect=MULTILINE)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            flights.follow_flight_files, warehouse, input_dir, ARRIVALS, options
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            spark.catalog.refreshTable(warehouse.name("live_arrival_lines"))
            arrivals_df = warehouse.read("live_arrivals")
            assert_matches_sql(arrivals_df, data_dir, flights_sql.TYPED_ARRIVALS_SQL)
        finally:
            query.stop()


@pytest.mark.parametrize(
    "early, late, stop",
    [
        (DEPARTURES, ARRIVALS, CRASH_BEFORE_COMMIT),
        (ARRIVALS, DEPARTURES, CRASH_AFTER_COMMIT),
    ],
)
def test_route_delays_handle_late_data_on_either_side(
    feed, inbox, tmp_path, early, late, stop
):
    early_batches = split_flight_batches(early)
    late_batches = split_flight_batches(late)
    tables = {
        f"flight_{early.table}": sum(early_batches, []),
        f"flight_{late.table}": sum(late_batches, []),
    }
    delayed_batches = [[], late_batches[0], late_batches[1] + late_batches[2]]

    def write_batch(batch_id):
        write_flight_files(inbox, early, early_batches[batch_id])
        write_flight_files(inbox, late, delayed_batches[batch_id])

    delays_df = feed(
        write_batch,
        lambda wh: flights.stream_route_delays(wh, str(inbox), options=OPTIONS),
        stop,
    )
    data_dir = write_tables(tmp_path / "tables", tables)
    assert_matches_sql(delays_df, data_dir, flights_sql.ROUTE_DELAYS_SQL)


@pytest.mark.parametrize("kind, copies", [(UpsertTable, 1), (GroupUpsertTable, 2)])
def test_compaction_keeps_latest_rows_and_drops_superseded_rows(
    spark, warehouse, kind, copies
):
    schema = spark.createDataFrame([], "key string, n int").schema
    expected = {}
    for batch_id, key in enumerate(["a", None, "b", None, "a", "a", "c"]):
        table = kind(warehouse, "latest", schema, ["key"], fold_every=2)
        table.write(spark.createDataFrame([(key, batch_id)] * copies, schema), batch_id)
        expected[key] = batch_id
        assert_same_rows(warehouse.read("latest"), list(expected.items()) * copies)
    assert warehouse.read("latest_changes_b").count() == 4 * copies


def test_counts_stay_correct_across_compactions_and_replays(spark, warehouse):
    increments_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, n long")
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        table = CounterTable(
            warehouse, "counts", increments_df.schema, ["key"], fold_every=2
        )
        table.write(increments_df, batch_id)
    assert_same_rows(warehouse.read("counts"), [("a", 5), (None, 10)])
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.write(increments_df, 0)


def corrupt_files(warehouse, pattern: str) -> None:
    """Overwrite matching warehouse files with invalid data so that reading them fails."""
    paths = list(Path(warehouse.location.removeprefix("file:")).glob(pattern))
    assert paths
    for path in paths:
        path.write_text("no longer Parquet")


def test_action_batch_reads_only_affected_date_partitions(warehouse, inbox):
    def process_batch(file_name, *rows):
        write_csv_file(inbox / file_name, CUSTOMER_LOG_FIELDS, rows)
        return ads.stream_daily_actions(warehouse, str(inbox))

    jan_row, sep_row = (
        ("L1", f"2024-0{month}-01 10:00:00", "ad", "click", "X") for month in (1, 9)
    )
    process_batch("1.csv", jan_row, sep_row)
    corrupt_files(warehouse, "live_ad_actions_seen/*/*=2024-09-01/*.parquet")
    daily_df = process_batch("_2.csv", jan_row, ("L2", *jan_row[1:]), jan_row[:4])
    expected_clicks = [(date(2024, 1, 1), 2), (date(2024, 9, 1), 1)]
    assert_same_rows(daily_df.select("log_date", "click_num"), expected_clicks)
    assert to_tuples(warehouse.read("live_unusable_ad_actions").select("fault")) == [
        ("ragged",)
    ]


def test_flight_batch_reads_only_affected_date_partitions(warehouse, inbox):
    def make_row(airport, other_airport, day, file_name="a.csv"):
        return (
            airport,
            file_name,
            "Q7",
            f"1/{day}/2024",
            "7",
            None,
            other_airport,
            *[None] * 12,
        )

    write_flight_files(
        inbox, DEPARTURES, [make_row("ATL", "LAX", day) for day in (1, 2, 3)]
    )
    write_flight_files(inbox, ARRIVALS, [])
    flights.stream_route_delays(warehouse, str(inbox))
    corrupt_files(warehouse, "live_route_movements/*/*=2024-01-02/*.parquet")
    truncated_row = make_row("LAX", "ATL", 2)[:10]
    write_flight_files(
        inbox,
        ARRIVALS,
        [make_row("LAX", "ATL", 1), make_row("LAX", "ATL", 3, "_b"), truncated_row],
    )
    delays_df = flights.stream_route_delays(warehouse, str(inbox)).select(
        F.day("flight_date"), "origin"
    )
    assert_same_rows(delays_df, [(1, "ATL"), (2, None), (3, "ATL")])

    assert flights.follow_flight_files(warehouse, str(inbox / "arrivals")).count() == 2
    quarantine_df = warehouse.read("live_arrivals_quarantine")
    rejections_df = quarantine_df.select("file_name", "fault", "raw_line")
    assert to_tuples(rejections_df) == [("a.csv", "ragged", "Q7,1/2/2024,7,,ATL,,,")]


def test_state_store_compacts_segments_and_replays_idempotently(spark, warehouse):
    def add_batch(batch_id):
        df = spark.range(batch_id + 1, numPartitions=1).withColumn(
            "day", lit(date(2024, 1, 5))
        )
        store = DailyStateStore(warehouse, "seen", df.schema, col("day"), merge_at=2)
        return store, store.add(df.union(df), batch_id, only_new=True)

    for batch_id in 0, 1, 2, 2, 3, 4:
        store, added_df = add_batch(batch_id)
        assert to_tuples(added_df.select("id")) == [(batch_id,)]
    assert (
        store.of_last_days().count() == 5
        and len(store.of_last_days().inputFiles()) == 2
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        add_batch(0)
