"""Joins between typed departures and arrivals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from tallyhouse.operators.joins import skew_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import DELAY_CAUSE_FIELDS
from tallyhouse.sources.files import materialize

ROUTE_KEY = ("origin", "destination")
FLIGHT_KEY = ("flight_no", "flight_date")


@dataclass(frozen=True)
class Route:
    """An origin-destination airport pair. Its filters work on both raw and typed rows."""

    origin: str
    destination: str

    @staticmethod
    def parse(text: str) -> Route:
        """Parse a route string such as ``ATL-LAX``."""
        origin, destination = text.split("-")
        return Route(origin, destination)

    def __str__(self) -> str:
        return f"{self.origin}-{self.destination}"

    def departures(self, lines: DataFrame) -> DataFrame:
        """Filter departures to this route."""
        return lines.filter(
            (col("airport") == self.origin) & (col("destination") == self.destination)
        )

    def arrivals(self, lines: DataFrame) -> DataFrame:
        """Filter arrivals to this route."""
        return lines.filter(
            (col("airport") == self.destination) & (col("origin") == self.origin)
        )


DEFAULT_ROUTE = Route("ATL", "LAX")


def join_route_flights(
    departures: DataFrame,
    arrivals: DataFrame,
    route: Route = DEFAULT_ROUTE,
    keys: Sequence[str] = FLIGHT_KEY,
) -> DataFrame:
    """Left-join a route's departures to its arrivals, returning delays and delay causes.

    ``origin`` and the arrival delay are null for unmatched departures. The default join keys omit
    the carrier, so flight numbers shared by carriers cause fan-out; `audit_flight_join` shows how
    often. Add ``carrier_code`` to ``keys`` to disambiguate them.
    """
    route_departures = route.departures(departures).withColumnRenamed(
        "delay_mins", "delay_mins_departure"
    )
    route_arrivals = route.arrivals(arrivals).select(
        *keys, "origin", col("delay_mins").alias("delay_mins_arrival")
    )
    # Force a shuffle join: arrivals scale with departures, so they are unsafe to broadcast.
    return skew_join(
        route_departures, route_arrivals, keys, "left", always_shuffle=True
    ).select(
        "carrier_code",
        "flight_date",
        *ROUTE_KEY,
        "flight_no",
        "delay_mins_departure",
        "taxi_out_mins",
        *DELAY_CAUSE_FIELDS.values(),
        "delay_mins_arrival",
    )


def drop_redeliveries(lines: DataFrame) -> DataFrame:
    """Deduplicate typed rows on all fields, ignoring the source file."""
    return lines.drop("file_name").distinct()


def join_network_flights(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Left-join departures to arrivals on route, carrier, flight number and date.

    Deduplicate both inputs with `drop_redeliveries` first to avoid join fan-out.
    """
    join_keys = [*ROUTE_KEY, "carrier_code", "flight_date", "flight_no"]
    departure_delays = departures.withColumnsRenamed(
        {"airport": "origin", "delay_mins": "delay_mins_departure"}
    ).select(*join_keys, "scheduled_elapsed", "taxi_out_mins", "delay_mins_departure")
    arrival_delays = arrivals.withColumnsRenamed(
        {"airport": "destination", "delay_mins": "delay_mins_arrival"}
    ).select(*join_keys, lit(True).alias("matched"), "delay_mins_arrival")
    # Hot key detection scans each side again, so materialize both to avoid rerunning validation.
    join_inputs = run_concurrently(
        departures.sparkSession,
        lambda: materialize(departure_delays, "flights"),
        lambda: materialize(arrival_delays, "landings"),
    )
    joined = skew_join(*join_inputs, join_keys, "left")
    return joined.withColumn("matched", isnotnull("matched"))


def audit_flight_join(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Audit the join on flight number and date for each route.

    Counts departures that match no arrival, multiple arrivals or another carrier's arrival.
    Both sides are pre-aggregated per flight, so fan-out is measured without producing the rows.
    """
    join_keys = [*ROUTE_KEY, *FLIGHT_KEY]
    carrier = col("carrier_code")
    departure_count = col("copies")
    arrival_count = col("found")
    departure_stats = (
        departures.filter(col("destination").isNotNull())
        .withColumnRenamed("airport", "origin")
        .groupBy(*join_keys, carrier)
        .agg(count("*").alias("copies"))
    )
    arrival_stats = (
        arrivals.withColumnRenamed("airport", "destination")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("found"),
            F.min(carrier).alias("first_carrier"),
            F.max(carrier).alias("last_carrier"),
        )
    )
    conditions = {
        "unmatched_count": arrival_count.isNull(),
        "ambiguous_count": arrival_count > 1,
        "other_carrier_count": (carrier != col("first_carrier"))
        | (carrier != col("last_carrier")),
    }
    return (
        departure_stats.join(arrival_stats, join_keys, "left")
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum(departure_count).alias("departure_count"),
            *(
                F.sum(when(cond, departure_count).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            F.sum(departure_count * coalesce(arrival_count, lit(1))).alias(
                "joined_rows"
            ),
        )
    )
