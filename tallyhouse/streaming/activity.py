"""Streaming jobs for the latest account state and login counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.plans.activity import reports
from tallyhouse.plans.activity.accounts import get_current_activity
from tallyhouse.plans.activity.log import get_rejected_log_rows, parse_log
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import ACTIVITY_LOG_FIELDS
from tallyhouse.sources.files import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.history import DailyStateStore
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    read_csv_stream,
    read_parquet_stream,
    run,
)
from tallyhouse.streaming.sinks import batch_sink, upsert_sink
from tallyhouse.streaming.tables import AppendTable, CounterTable


def stream_latest_activity(
    warehouse: Warehouse, path: str, options: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Upsert one row per account into ``live_user_activity`` from Parquet files of cell writes.

    The state holds each column's latest version, so a late-arriving older one cannot overwrite it.
    """
    accounts_df = get_current_activity(
        read_parquet_stream(warehouse.spark, path, "activity_cells", options)
    )
    sink = upsert_sink(warehouse, "live_user_activity", accounts_df, ["row_key"])
    return run(warehouse, sink, options)


def stream_login_counts(
    warehouse: Warehouse,
    log_path: str,
    cells_df: DataFrame,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain distinct login counts per user in ``live_login_counts`` from activity CSV files.

    Logins in the cell table are backfilled once, on the first run. Each batch is deduplicated only
    against logins from the days it contains. Rejected rows go to ``live_activity_quarantine``.
    """
    source = read_csv_stream(
        warehouse, "live_login_counts", log_path, ACTIVITY_LOG_FIELDS, options
    )
    backfill_df = reports.filter_logins(get_current_activity(cells_df))
    state_store = DailyStateStore(
        warehouse, "live_logins_seen", backfill_df.schema, col("activity_time")
    )
    schema = reports.count_per_user(backfill_df).schema
    counts_table = CounterTable(warehouse, "live_login_counts", schema, ["user_name"])
    quarantine_table = AppendTable(
        warehouse, "live_activity_quarantine", source.lines.schema
    )

    def update_login_counts(logins_df: DataFrame, batch_id: int) -> None:
        counts_table.write(
            reports.count_per_user(state_store.add(logins_df, batch_id, only_new=True)),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: update_login_counts(
                reports.filter_logins(parse_log(batch_df)), batch_id + 1
            ),
            lambda: quarantine_table.write(get_rejected_log_rows(batch_df), batch_id),
        )

    if counts_table.is_new:
        update_login_counts(materialize(backfill_df, "logins"), 0)
    return run(
        warehouse,
        batch_sink(source.lines, process_batch, counts_table, quarantine_table),
        options,
        source,
    )
