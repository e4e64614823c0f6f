"""Delay reports.

``departures`` holds typed, deduplicated rows, and ``network_delays`` is the output of
`routes.join_network_flights`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, substring

from tallyhouse.functions.numbers import integer_mean
from tallyhouse.functions.times import month_start
from tallyhouse.operators import regression
from tallyhouse.operators.correlation import pairwise_corr
from tallyhouse.operators.counting import aggregate_shares
from tallyhouse.operators.ranking import number_rows, top_k_per_group
from tallyhouse.operators.splitting import TrainTestSplit, split_by_position
from tallyhouse.plans.flights.routes import ROUTE_KEY
from tallyhouse.sources.datasets import DELAY_CAUSE_FIELDS
from tallyhouse.sources.files import materialize
from tallyhouse.sources.warehouse import Warehouse

ARRIVAL_DELAY = "delay_mins_arrival"
TAKEOFF_FEATURES = ("delay_mins_departure", "taxi_out_mins", "scheduled_elapsed")
# Sort by every column so the train/test split does not depend on physical row order.
FLIGHT_ORDER = (
    "flight_date",
    *ROUTE_KEY,
    "carrier_code",
    "flight_no",
    "scheduled_elapsed",
    "taxi_out_mins",
    "delay_mins_departure",
    ARRIVAL_DELAY,
)


def summarize_routes(network_delays: DataFrame) -> DataFrame:
    """Aggregate flight counts, match counts and mean delays per route, carrier and month."""
    month = month_start(col("flight_date")).alias("month_start")
    return (
        network_delays.dropna(subset=["destination", "flight_date"])
        .groupBy(*ROUTE_KEY, "carrier_code", month)
        .agg(
            count("*").alias("flight_count"),
            count_if("matched").alias("matched_count"),
            avg("delay_mins_departure").alias("mean_departure_delay"),
            avg(ARRIVAL_DELAY).alias("mean_arrival_delay"),
        )
    )


def rank_worst_routes(network_delays: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k routes per origin by mean arrival delay, including ties."""
    route_stats = (
        network_delays.filter(col(ARRIVAL_DELAY).isNotNull())
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("flight_count"),
            integer_mean(col(ARRIVAL_DELAY)).alias("mean_arrival_delay"),
        )
    )
    materialized = materialize(route_stats, "routes")
    return top_k_per_group(
        materialized, ["origin"], "mean_arrival_delay", k, "route_rank"
    )


def summarize_delay_causes(departures: DataFrame) -> DataFrame:
    """Sum each airport's delay minutes by cause and in total."""
    minutes_by_cause = {
        cause: F.sum(field) for cause, field in DELAY_CAUSE_FIELDS.items()
    }
    return aggregate_shares(
        departures, ["airport"], minutes_by_cause, "cause", "delay_minutes"
    )


def delays_by_hour(departures: DataFrame) -> DataFrame:
    """Return the flight count and mean departure delay per airport and scheduled hour."""
    hour = (
        substring("scheduled_departure", 1, 2)
        .try_cast("bigint")
        .alias("scheduled_hour")
    )
    return departures.groupBy("airport", hour).agg(
        count("*").alias("flight_count"),
        avg("delay_mins").alias("mean_departure_delay"),
    )


def correlate_delays(network_delays: DataFrame) -> DataFrame:
    """Compute pairwise correlations of both delays, taxi time and scheduled duration per origin."""
    return pairwise_corr(
        network_delays, [*TAKEOFF_FEATURES, ARRIVAL_DELAY], keys=["origin"]
    )


def train_and_evaluate_delay_model(
    warehouse: Warehouse, network_delays: DataFrame
) -> DataFrame:
    """Train and save the 'arrival_delay' model, and evaluate it on a 20% holdout set."""
    labelled = network_delays.filter(col(ARRIVAL_DELAY).isNotNull())
    numbered = number_rows(
        labelled, FLIGHT_ORDER, keep=[*TAKEOFF_FEATURES, ARRIVAL_DELAY]
    )
    split = TrainTestSplit.of(
        numbered.withColumn("split", split_by_position(col("row_num")))
    )
    features_by_model = {"arrival_delay": TAKEOFF_FEATURES}
    models = regression.train_models(
        warehouse, split.train, ARRIVAL_DELAY, features_by_model
    )
    return regression.evaluate(models, split.test, ARRIVAL_DELAY).drop("model")
