"""The activity job: upsert records as cells, register both sources, and build login reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.quality import row_counts
from tallyhouse.plans.activity import accounts, reports
from tallyhouse.plans.activity.log import ingest_log
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.delimited import SINGLE_LINE, Dialect
from tallyhouse.sources.warehouse import Warehouse


def run_activity_job(
    warehouse: Warehouse,
    records_path: str,
    log_path: str,
    initial_cells_path: str | None = None,
    dialect: Dialect = SINGLE_LINE,
) -> DataFrame:
    """Run the job on Parquet records and a CSV log, and return the row count of each output.

    The initial cells are read only if the cell table does not exist yet. The upsert is a single
    idempotent commit that completes before the reports start, so an interrupted job is safe to
    rerun.
    """
    spark = warehouse.spark
    records = read_dataset(spark, records_path, "user_records")
    initial_cells = None
    if initial_cells_path:
        initial_cells = read_dataset(spark, initial_cells_path, "activity_cells")

    def write_accounts() -> tuple[DataFrame, DataFrame]:
        merged_cells = accounts.upsert_records(warehouse, records, initial_cells)
        accounts.create_nested_view(warehouse)
        return merged_cells, warehouse.replace(
            "latest_user_activity", accounts.get_current_activity(merged_cells)
        )

    def write_events() -> DataFrame:
        # Materialize the events so the three downstream outputs don't each reparse the CSV files.
        parsed_df = ingest_log(warehouse, log_path, dialect)
        return warehouse.replace("logged_events", parsed_df.select(*reports.EVENT_KEY))

    (cells, current_activity), log_events = run_concurrently(
        spark, write_accounts, write_events
    )
    login_reports = warehouse.replace_all(
        {
            "login_activity": lambda: reports.join_logins(current_activity, log_events),
            "login_leaders": reports.get_top_users(
                reports.count_distinct_logins(current_activity, log_events)
            ),
        }
    )
    return row_counts(
        {
            "upsert_user_cells": cells,
            "ingest_activity_log": log_events,
            "latest_user_activity": current_activity,
            **login_reports,
        }
    )
