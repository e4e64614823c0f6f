"""Incremental session counts and traffic totals per country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.plans.sessions import transforms
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    read_parquet_stream,
    run,
)
from tallyhouse.streaming.sinks import upsert_sink


def stream_country_sessions(
    warehouse: Warehouse, path: str, options: StreamOptions = AVAILABLE_NOW
) -> DataFrame:
    """Maintain session counts per country in ``live_country_sessions`` from Parquet files."""
    sessions_df = read_parquet_stream(warehouse.spark, path, "web_sessions", options)
    counts_df = transforms.count_by_country(transforms.flatten_sessions(sessions_df))
    sink = upsert_sink(warehouse, "live_country_sessions", counts_df, ["country"])
    return run(warehouse, sink, options)


def merge_traffic(
    warehouse: Warehouse, batch_id: str, sessions_df: DataFrame
) -> DataFrame:
    """Merge a batch of sessions into ``live_country_traffic`` and return the totals.

    Previous batches are not reread. The batch ID is committed together with the totals, so the
    merge is idempotent if a batch is resubmitted by mistake or after a restart.
    """
    batch_totals_df = transforms.traffic_by_country(sessions_df)
    totals_table = MergeTable(
        warehouse, "live_country_traffic", batch_totals_df.schema.toDDL(), lit("all")
    )
    if not totals_table.has_merged(batch_id):
        totals_table.commit(
            transforms.sum_traffic(totals_table.read().unionByName(batch_totals_df)),
            batch_id,
        )
    return totals_table.publish()
