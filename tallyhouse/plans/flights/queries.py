"""Standalone flight queries over a data directory. Output tables go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.flights import job, reports, routes
from tallyhouse.plans.flights.records import ARRIVALS, DEPARTURES, union_movements
from tallyhouse.plans.flights.routes import DEFAULT_ROUTE, Route, drop_redeliveries
from tallyhouse.sources.datasets import load
from tallyhouse.sources.warehouse import ScratchWarehouse


def _load_raw_flights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "flight_departures"), load(
        spark, data_dir, "flight_arrivals"
    )


def _load_typed_flights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    departures, arrivals = _load_raw_flights(spark, data_dir)
    return DEPARTURES.accepted(departures), ARRIVALS.accepted(arrivals)


def _load_deduplicated_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_redeliveries(
        DEPARTURES.accepted(load(spark, data_dir, "flight_departures"))
    )


def _load_network_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.join_network_flights(
        *map(drop_redeliveries, _load_typed_flights(spark, data_dir))
    )


def flight_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows and return the source file and validation error of each."""
    departures, arrivals = _load_raw_flights(spark, data_dir)
    rejected = ARRIVALS.rejected(arrivals).unionByName(DEPARTURES.rejected(departures))
    quarantine = ScratchWarehouse(spark, "flights").replace(
        "flight_quarantine", rejected
    )
    return quarantine.drop("raw_line")


def flight_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all valid arrivals and departures."""
    return union_movements(*_load_typed_flights(spark, data_dir))


def route_delays(
    spark: SparkSession, data_dir: str, route: Route = DEFAULT_ROUTE
) -> DataFrame:
    """Write and return one route's departures with their delay causes and arrival delays."""
    departures, arrivals = _load_raw_flights(spark, data_dir)
    # Filter by route first to avoid validating unrelated rows.
    joined = routes.join_route_flights(
        DEPARTURES.accepted(route.departures(departures)),
        ARRIVALS.accepted(route.arrivals(arrivals)),
        route,
    )
    return ScratchWarehouse(spark, "flights").replace("route_delays", joined)


def network_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all departures, left-joined to the same carrier's arrivals."""
    network_delays = _load_network_delays(spark, data_dir)
    return ScratchWarehouse(spark, "flights").replace(
        "network_route_delays", network_delays
    )


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delays per route, carrier and month."""
    return reports.summarize_routes(_load_network_delays(spark, data_dir))


def worst_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top k routes per origin by mean arrival delay."""
    return reports.rank_worst_routes(_load_network_delays(spark, data_dir), k)


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airport's departure delays by cause."""
    return reports.summarize_delay_causes(
        _load_deduplicated_departures(spark, data_dir)
    )


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per airport and scheduled hour."""
    return reports.delays_by_hour(_load_deduplicated_departures(spark, data_dir))


def delay_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations among delays, taxi time and scheduled duration, per origin."""
    return reports.correlate_delays(_load_network_delays(spark, data_dir))


def route_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reliability of flight number and date as the join key on each route."""
    return routes.audit_flight_join(*_load_typed_flights(spark, data_dir))


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model predicting arrival delay at take-off, and return its test metrics."""
    warehouse = ScratchWarehouse(spark, "flights")
    return reports.train_and_evaluate_delay_model(
        warehouse, _load_network_delays(spark, data_dir)
    )


def delay_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all delay reports, sharing a single network join, and return their row counts."""
    return job.run_delay_reports(
        ScratchWarehouse(spark, "flights"), *_load_typed_flights(spark, data_dir)
    )
