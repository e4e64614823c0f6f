"""Streaming jobs that count actions per ad from CSV log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from tallyhouse.functions.times import parse_instant
from tallyhouse.plans.ads import performance
from tallyhouse.plans.ads.ingest import parse_logs_with_valid_time, parse_logs
from tallyhouse.plans.ads.performance import (
    ACTION_COUNTS,
    AD_KEY,
    count_actions,
    count_daily_actions,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import CUSTOMER_LOG_FIELDS
from tallyhouse.sources.delimited import FAULT
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.history import DailyStateStore
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    read_csv_stream,
    run,
)
from tallyhouse.streaming.sinks import batch_sink
from tallyhouse.streaming.tables import AppendTable, CounterTable


def stream_ad_info(
    warehouse: Warehouse,
    log_path: str,
    totals_df: DataFrame,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_ad_info``: nested ad totals with their logged clicks, views and purchases.

    The totals are validated and written once at each startup. Batches only add their own counts to
    ``live_ad_counts`` and never read the totals; ``live_ad_info`` is a view that joins the two.
    Malformed rows go to ``live_ad_log_quarantine``.
    """

    def count_ad_actions(raw_df: DataFrame) -> DataFrame:
        return count_actions(parse_logs(raw_df).dropna(subset=AD_KEY))

    source = read_csv_stream(
        warehouse, "live_ad_counts", log_path, CUSTOMER_LOG_FIELDS, options
    )
    counts_table = CounterTable(
        warehouse, "live_ad_counts", count_ad_actions(source.lines).schema, AD_KEY
    )
    quarantine_table = AppendTable(
        warehouse, "live_ad_log_quarantine", source.lines.schema
    )
    warehouse.replace("live_ad_totals", performance.add_ctr(totals_df))
    if counts_table.is_new:
        counts_table.publish()
    # Joining on a struct forces a separate shuffle of the counts, so skewed ad keys can be split.
    warehouse.define_view(
        "live_ad_info",
        f"""SELECT ad.*, {", ".join(ACTION_COUNTS)}
        FROM {warehouse.name("live_ad_totals")} ad JOIN {warehouse.name(counts_table.name)} logged
        ON struct(ad.ad_id, ad.country) = struct(logged.ad_id, logged.country)""",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: counts_table.write(count_ad_actions(batch_df), batch_id),
            lambda: quarantine_table.write(batch_df.filter(isnotnull(FAULT)), batch_id),
        )

    run(
        warehouse,
        batch_sink(source.lines, process_batch, counts_table, quarantine_table),
        options,
        source,
    )
    return warehouse.read("live_ad_info")


def stream_daily_actions(
    warehouse: Warehouse, log_path: str, options: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain action counts per ad and UTC day in ``live_daily_ad_actions``.

    Duplicates count once, however late they arrive: each batch is deduplicated against the stored
    rows for the days it contains. Rows that are malformed, or lack an ad ID or a parseable
    timestamp, are appended unchanged to ``live_unusable_ad_actions``.
    """
    source = read_csv_stream(
        warehouse, "live_daily_ad_actions", log_path, CUSTOMER_LOG_FIELDS, options
    )
    actions_df = parse_logs_with_valid_time(source.lines)
    state_store = DailyStateStore(
        warehouse, "live_ad_actions_seen", actions_df.schema, col("log_time")
    )
    keys = ["ad_id", "log_date"]
    counts_table = CounterTable(
        warehouse, "live_daily_ad_actions", count_daily_actions(actions_df).schema, keys
    )
    quarantine_table = AppendTable(
        warehouse, "live_unusable_ad_actions", source.lines.schema
    )
    is_invalid = isnotnull(FAULT) | isnull("ad_id") | parse_instant("log_time").isNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = parse_logs_with_valid_time(batch_df).dropna(subset=["ad_id"])
        run_concurrently(
            warehouse.spark,
            lambda: counts_table.write(
                count_daily_actions(state_store.add(valid_df, batch_id, only_new=True)),
                batch_id,
            ),
            lambda: quarantine_table.write(batch_df.filter(is_invalid), batch_id),
        )

    return run(
        warehouse,
        batch_sink(source.lines, process_batch, counts_table, quarantine_table),
        options,
        source,
    )
