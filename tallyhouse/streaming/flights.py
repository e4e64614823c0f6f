"""Streaming jobs that ingest flight files and join a route's departures and arrivals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, when

from tallyhouse.operators.joins import join_on
from tallyhouse.operators.quality import ACCEPTED, OUTCOME_COLUMN, REJECTED, cast_fields
from tallyhouse.plans.flights.records import (
    ARRIVALS,
    DEPARTURES,
    FlightDirection,
    union_movements,
)
from tallyhouse.plans.flights.routes import (
    DEFAULT_ROUTE,
    FLIGHT_KEY,
    Route,
    join_route_flights,
)
from tallyhouse.sources.delimited import FAULT, RAW_LINE, add_path_columns
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import runner
from tallyhouse.streaming.history import DailyStateStore
from tallyhouse.streaming.runner import AVAILABLE_NOW, CsvStream, StreamOptions
from tallyhouse.streaming.sinks import append_sink, batch_sink, persisted
from tallyhouse.streaming.tables import GroupUpsertTable


def _read_airport_stream(
    warehouse: Warehouse,
    stream_name: str,
    folder: str,
    direction: FlightDirection,
    options: StreamOptions,
) -> CsvStream:
    source = runner.read_csv_stream(
        warehouse, stream_name, folder, direction.fields, options
    )
    return replace(source, lines=add_path_columns(source.lines, folder, "airport"))


def follow_flight_files(
    warehouse: Warehouse,
    folder: str,
    direction: FlightDirection = ARRIVALS,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each file in ``folder/<airport>`` exactly once, including files in new directories.

    A single stream appends all rows to a table partitioned by validation outcome and airport. For
    arrivals, the ``live_arrivals`` view exposes typed valid rows, and ``live_arrivals_quarantine``
    exposes raw rejected rows with their rejection reason. Departures follow the same naming.
    """
    raw_values = when(col(OUTCOME_COLUMN) == REJECTED, array(*direction.fields))
    source = _read_airport_stream(
        warehouse, f"live_{direction.lines}", folder, direction, options
    )
    column_exprs = {**cast_fields(direction.types), "as_written": raw_values}
    typed_df = direction.judged(source.lines).withColumns(column_exprs)
    sink = append_sink(
        warehouse, f"live_{direction.lines}", typed_df, [OUTCOME_COLUMN, "airport"]
    )

    def define_outcome_view(view: str, outcome: str, *columns: str) -> DataFrame:
        source_sql = (
            f"{warehouse.name(sink.table)} WHERE {OUTCOME_COLUMN} = '{outcome}'"
        )
        return warehouse.define_view(
            view, f"SELECT airport, {', '.join(columns)} FROM {source_sql}"
        )

    def publish_views() -> DataFrame:
        sink.publish()
        raw_exprs = (
            f"as_written[{index}] AS {name}"
            for index, name in enumerate(direction.fields)
        )
        define_outcome_view(
            f"live_{direction.quarantine}",
            REJECTED,
            "file_name",
            *raw_exprs,
            FAULT,
            RAW_LINE,
        )
        return define_outcome_view(
            f"live_{direction.table}", ACCEPTED, *direction.fields
        )

    accepted_df = runner.run(
        warehouse, replace(sink, publish=publish_views), options, source
    )
    return direction.from_partitions(accepted_df)


def stream_route_delays(
    warehouse: Warehouse,
    root: str,
    route: Route = DEFAULT_ROUTE,
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``live_route_delays`` from files in ``root/departures`` and ``root/arrivals``.

    A stream-stream outer join would require a watermark and delay unmatched departures until it
    passed. Instead, the route's valid departures and arrivals are stored by day. Each batch reads
    the state for its days once and recomputes the join for the affected flights. Quarantining
    invalid rows is left to `follow_flight_files`.
    """
    departures, arrivals = (
        _read_airport_stream(
            warehouse,
            f"live_route_{direction.table}",
            f"{root}/{direction.table}",
            direction,
            options,
        )
        for direction in (DEPARTURES, ARRIVALS)
    )
    movements_df = union_movements(
        DEPARTURES.accepted(route.departures(departures.lines)),
        ARRIVALS.accepted(route.arrivals(arrivals.lines)),
    )
    state_store = DailyStateStore(
        warehouse, "live_route_movements", movements_df.schema, col("flight_date")
    )

    def join_movements(df: DataFrame) -> DataFrame:
        return join_route_flights(DEPARTURES.among(df), ARRIVALS.among(df), route)

    schema = join_movements(state_store.of_last_days().limit(0)).schema
    delays_table = GroupUpsertTable(warehouse, "live_route_delays", schema, FLIGHT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Most files belong to other routes, so many batches are empty.
        if batch_df.isEmpty():
            return
        state_store.add(batch_df, batch_id)
        flight_keys_df = batch_df.select(*FLIGHT_KEY).distinct()
        affected_df = join_on(
            state_store.of_last_days(),
            flight_keys_df,
            FLIGHT_KEY,
            "left_semi",
            null_safe=True,
        )
        with persisted(affected_df):
            delays_table.write(join_movements(affected_df), batch_id)

    return runner.run(
        warehouse,
        batch_sink(movements_df, process_batch, delays_table),
        options,
        departures,
        arrivals,
    )
