from datetime import datetime

import pytest

from tallyhouse.operators.cells import paginate_cells
from tallyhouse.plans.activity import accounts, queries, reports, sql
from tallyhouse.plans.activity.job import run_activity_job
from tallyhouse.plans.activity.log import ingest_log
from tallyhouse.sources.datasets import ACTIVITY_LOG_FIELDS, SCHEMAS, dataset_path
from tallyhouse.sources.delimited import MULTILINE, ORIGIN
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.helpers import (
    reopen_warehouse,
    rows_per_task,
    settings,
    stopping_at,
    write_csv_file,
)
from tests.odd_tables import generate_edge_case_rows

REFERENCE_SQL = {
    queries.load_user_cells: sql.LOAD_USER_CELLS_SQL,
    queries.upsert_user_cells: sql.UPSERT_USER_CELLS_SQL,
    queries.latest_user_activity: sql.LATEST_USER_ACTIVITY_SQL,
    queries.nested_cells: sql.NESTED_CELLS_SQL,
    queries.paged_nested_cells: sql.PAGED_NESTED_CELLS_SQL,
    queries.recent_nested_cells: sql.RECENT_NESTED_CELLS_SQL,
    queries.cell_column_profile: sql.CELL_COLUMN_PROFILE_SQL,
    queries.cells_by_position: sql.CELLS_BY_POSITION_SQL,
    queries.login_activity: sql.LOGIN_ACTIVITY_SQL,
    queries.merged_activity: sql.MERGED_ACTIVITY_SQL,
    queries.login_ranks: sql.LOGIN_RANKS_SQL,
    queries.login_leaders: sql.LOGIN_LEADERS_SQL,
}
OLD = datetime(2024, 1, 1)
NEW = datetime(2024, 2, 1)


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_sorts_logins_by_time_descending_with_nulls_last(spark, odd_dir):
    timestamps = [row[-1] for row in to_tuples(queries.login_activity(spark, odd_dir))]
    assert None in timestamps
    assert timestamps == sorted(
        timestamps, key=lambda ts: ts or datetime.min, reverse=True
    )


def test_login_join_distributes_skewed_key_across_tasks(spark):
    events_df = spark.range(4000, numPartitions=1).selectExpr(
        "string(id div 4000) AS user_name",
        "'login' AS activity_type",
        "NULL AS activity_time",
    )
    task_row_counts = rows_per_task(reports.join_logins(events_df, events_df))
    assert (
        sum(task_row_counts) == 4000 * 4000
        and max(task_row_counts) < sum(task_row_counts) / 3
    )


def test_pagination_distributes_hot_key_and_preserves_all_versions(spark):
    cells_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS row_key",
        "if(id % 30 = 0, 'user_info', 'activity_log') AS col_family",
        "if(id % 60 = 0, 'alias', 'name') AS col_name",
        "timestamp_ntz'2024-01-01' + make_interval(0, 0, 0, 0, 0, 0, id / 1e6) AS cell_time",
        "binary(string(id)) AS cell_value",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        pages_df = paginate_cells(cells_df, accounts.FAMILIES, versions=4)
        task_row_counts = rows_per_task(pages_df.filter("row_key = 'hot'"))
    assert (
        sum(task_row_counts) == 2700 / 4
        and max(task_row_counts) < sum(task_row_counts) / 4
    )
    flattened_rows = [
        (key, family, column["name"], cell["timestamp"], cell["value"])
        for key, _, *records in to_tuples(pages_df)
        for family, record in zip(accounts.FAMILIES, records)
        for column in (record["column"] if record else [])
        for cell in column["cell"][:4]
    ]
    assert_same_rows(flattened_rows, cells_df)


def test_ingest_log_reads_hidden_files_and_quarantines_malformed_rows(
    warehouse, tmp_path
):
    valid_row = ("ann", "login", "", "Oslo", "mobile")
    truncated_row = ("bo", "log")
    for file_name in "a.csv", "_late.csv":
        write_csv_file(
            tmp_path / "log" / file_name,
            ACTIVITY_LOG_FIELDS,
            [valid_row, truncated_row],
        )
    ingest_log(warehouse, str(tmp_path / "log"))
    reopened_warehouse = reopen_warehouse(warehouse)
    assert (
        to_tuples(reopened_warehouse.read("activity_log").select("user_name"))
        == [("ann",)] * 2
    )
    quarantined_df = reopened_warehouse.read("activity_log_quarantine").select(
        "fault", "raw_line"
    )
    assert to_tuples(quarantined_df) == [("ragged", "bo,log")] * 2


def test_invalid_latest_cell_does_not_fall_back_to_older_version(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    cells = [
        ("k", "user_info", "user_info", OLD, b"ann"),
        ("k", "user_info", "user_info", NEW, b"\xff"),
        ("k", "activity_log", "activity", OLD, b"login"),
        ("k", "activity_log", "activity_log", OLD, b"2024-01-01T00:00:00Z"),
        ("k", "activity_log", "activity_log", NEW, b"soon"),
    ]
    current_df = accounts.get_current_activity(
        spark.createDataFrame(cells, SCHEMAS["activity_cells"])
    )
    assert to_tuples(current_df) == [("k", None, "login", None)]


def test_deduplicates_logins_across_sources(spark, warehouse, tmp_path):
    # These users are synthetic test data.
    records = [
        ("k1", "ann", "login", "2024-01-01T12:00:00Z", NEW),
        ("k2", "bo", "purchase", "2024-01-02T08:30:00Z", NEW),
        ("k3", "di", "login", "2024-01-03T15:45:00Z", NEW),
        ("", "nobody", "login", "2024-01-03T15:45:00Z", NEW),
    ]
    log_rows = [
        ("ann", "login", "2024-01-01T20:00:00+08:00", "Oslo", "mobile"),
        ("cy", "login", "2024-01-03 15:45:00", "", ""),
        ("cy", "login", "3 January", "Rome, Italy", None),
    ]
    records_df = spark.createDataFrame(records, SCHEMAS["user_records"])
    cells_df = accounts.upsert_records(warehouse, records_df)
    log_df = ingest_log(
        warehouse, write_csv_file(tmp_path / "log.csv", ACTIVITY_LOG_FIELDS, log_rows)
    )
    counts_df = reports.count_distinct_logins(
        accounts.get_current_activity(cells_df), log_df
    )

    assert cells_df.count() == 12
    families_df = spark.sql(
        f"SHOW TBLPROPERTIES {warehouse.name('user_cells')} ('families')"
    )
    assert families_df.first().value == "user_info,activity_log"
    assert to_tuples(reports.get_top_users(counts_df)) == [("ann", 1, 1), ("cy", 1, 1)]
    assert_same_rows(warehouse.read("keyless_user_records"), records[3:])
    assert_same_rows(
        warehouse.read("activity_log_quarantine").drop(*ORIGIN), log_rows[2:]
    )


@pytest.mark.parametrize("table", ["keyless_user_records", "login_leaders"])
def test_rerun_after_failure_matches_uninterrupted_run(
    warehouse, odd_dir, tmp_path, table
):
    log_rows = generate_edge_case_rows()["activity_log"]
    log_path = write_csv_file(tmp_path / "log.csv", ACTIVITY_LOG_FIELDS, log_rows)
    records_path, cells_path = (
        dataset_path(odd_dir, name) for name in ("user_records", "activity_cells")
    )
    with stopping_at(table):
        run_activity_job(warehouse, records_path, log_path, cells_path, MULTILINE)
    reopened_warehouse = reopen_warehouse(warehouse)
    report_df = run_activity_job(
        reopened_warehouse, records_path, log_path, cells_path, MULTILINE
    )

    assert_matches_sql(report_df, odd_dir, sql.ACTIVITY_REPORT_RUN_SQL)
    assert_matches_sql(
        reopened_warehouse.read("user_cells"), odd_dir, sql.UPSERT_USER_CELLS_SQL
    )
    assert_matches_sql(
        reopened_warehouse.read("activity_log"), odd_dir, sql.TYPED_ACTIVITY_LOG_SQL
    )
    assert (
        reopened_warehouse.read("nested_cells").count()
        == reopened_warehouse.read("latest_user_activity").count()
    )
    row_counts = (
        reopened_warehouse.read(name).count()
        for name in ("activity_log", "activity_log_quarantine")
    )
    assert sum(row_counts) == len(log_rows)
