"""Flight jobs that ingest raw files, build a route's delay table and write the delay reports."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.quality import row_counts
from tallyhouse.plans.flights import ingest, reports, routes
from tallyhouse.plans.flights.records import ARRIVALS, DEPARTURES, DIRECTIONS
from tallyhouse.plans.flights.routes import DEFAULT_ROUTE, Route, join_route_flights
from tallyhouse.session import run_concurrently
from tallyhouse.sources.delimited import SINGLE_LINE, Dialect
from tallyhouse.sources.warehouse import ResumableWarehouse, Warehouse, compute_run_key


def run_flight_job(
    warehouse: Warehouse,
    root: str,
    route: Route = DEFAULT_ROUTE,
    dialect: Dialect = SINGLE_LINE,
    headers: ingest.Headers = None,
) -> DataFrame:
    """Load ``root/arrivals`` and ``root/departures``, then write the ``route_delays`` table.

    Returns counts of rows read, stored and rejected per direction and airport; per-file counts are
    in ``flight_file_audit``. A rerun over the same files reuses completed tables and builds the
    rest, so changing the route does not repeat the load. Any airport reloaded between runs keeps
    its new data, and its downstream tables are rebuilt.
    """
    run = load_flights(warehouse, root, dialect, headers)
    departures, arrivals = read_flight_tables(run)
    route_run = run.depending_on(route)
    audit, _ = run_concurrently(
        warehouse.spark,
        lambda: _write_audit_tables(run),
        lambda: route_run.replace(
            "route_delays", lambda: join_route_flights(departures, arrivals, route)
        ),
    )
    rows_read, rows_stored = (
        F.sum(name).alias(name) for name in ("rows_read", "rows_stored")
    )
    totals = audit.groupBy("direction", "airport").agg(rows_read, rows_stored)
    return totals.withColumn("rows_rejected", col("rows_read") - col("rows_stored"))


def load_flights(
    warehouse: Warehouse,
    root: str,
    dialect: Dialect = SINGLE_LINE,
    headers: ingest.Headers = None,
) -> ResumableWarehouse:
    """Load both directions if needed, and return a resumable warehouse for downstream tables."""
    folders = {direction: f"{root}/{direction.table}" for direction in DIRECTIONS}
    run_key = compute_run_key(warehouse.spark, list(folders.values()), dialect, headers)
    run = ResumableWarehouse(warehouse, run_key)
    load = partial(ingest.ingest_folders, run, dialect=dialect, headers=headers)
    load_tasks = (
        partial(load, folder, direction) for direction, folder in folders.items()
    )
    run_concurrently(warehouse.spark, *load_tasks)
    return run.depending_on(
        *((run.version(d.lines), run.version(d.files)) for d in DIRECTIONS)
    )


def read_flight_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return the typed departures and arrivals. Fails unless the same load completed both."""
    if len({warehouse.run_of(direction.lines) for direction in DIRECTIONS}) > 1:
        raise AnalysisException(
            "The last load has not finished both directions. Run it again."
        )
    return ingest.register_published_tables(
        warehouse, DEPARTURES
    ), ingest.register_published_tables(warehouse, ARRIVALS)


def run_delay_reports(
    warehouse: Warehouse, departures: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Write all delay reports from the typed flight tables, and return the output row counts.

    The expensive steps, deduplication and the join across all routes, run once and are
    materialized. Every table is rebuilt, so an interrupted job is safe to rerun.
    """
    flights = warehouse.replace(
        "distinct_departures", routes.drop_redeliveries(departures)
    )
    joined = routes.join_network_flights(flights, routes.drop_redeliveries(arrivals))
    network_delays = warehouse.replace("network_route_delays", joined)
    report_tables = warehouse.replace_all(
        {
            "route_delay_summary": reports.summarize_routes(network_delays),
            "worst_routes": lambda: reports.rank_worst_routes(network_delays),
            "delay_correlations": reports.correlate_delays(network_delays),
            "delay_cause_shares": reports.summarize_delay_causes(flights),
            "delay_by_departure_hour": reports.delays_by_hour(flights),
            "arrival_delay_metrics": lambda: reports.train_and_evaluate_delay_model(
                warehouse, network_delays
            ),
        }
    )
    return row_counts({"network_route_delays": network_delays, **report_tables})


def _write_audit_tables(warehouse: Warehouse) -> DataFrame:
    """Write the file audit and the row counts per file and airport; return the audit."""
    audit = warehouse.replace(
        "flight_file_audit", partial(ingest.audit_files, warehouse)
    )
    counts = audit.withColumnRenamed("rows_read", "row_count")
    warehouse.replace("flight_file_counts", ingest.with_airport_totals(counts))
    return audit
