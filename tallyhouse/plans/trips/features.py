"""Null auditing, feature engineering and train/test splitting for the fare models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, dayofweek, hour

from tallyhouse.functions.times import minutes_between
from tallyhouse.operators.quality import get_incomplete_rows
from tallyhouse.operators.ranking import number_rows
from tallyhouse.operators.splitting import split_by_position

TRIP_COLUMNS = (
    "trip_distance",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "tolls_amount",
    "fare_amount",
)
# Trips have no ID, so the other columns break pickup time ties to keep the split deterministic.
TRIP_ORDER = (
    "pickup_datetime",
    "dropoff_datetime",
    "fare_amount",
    "tolls_amount",
    "trip_distance",
    "passenger_count",
)
LABEL = "total_fare"


def find_trips_with_nulls(trips: DataFrame) -> DataFrame:
    """Return trips with missing values, along with the names of the affected columns."""
    return get_incomplete_rows(trips, TRIP_COLUMNS)


def audit_nulls(trips: DataFrame) -> DataFrame:
    """Return a single row with the count of trips that have missing values."""
    return find_trips_with_nulls(trips).agg(count("*").alias("any_na"))


def time_features() -> list[Column]:
    """Return columns for trip duration in minutes, pickup hour and pickup weekday (1 is Sunday)."""
    pickup = col("pickup_datetime")
    return [
        minutes_between(pickup, col("dropoff_datetime")).alias("trip_duration"),
        hour(pickup).cast("bigint").alias("pickup_hour"),
        dayofweek(pickup).cast("bigint").alias("pickup_day_of_week"),
    ]


def build_trip_features(trips: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return each trip's row number in pickup order, label, time features and ``also`` columns."""
    label = (col("tolls_amount") + col("fare_amount")).alias(LABEL)
    return number_rows(trips, TRIP_ORDER, keep=[label, *time_features(), *also])


def split_trips(trips: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Run `build_trip_features` and add a ``split`` holding out two in ten consecutive trips."""
    return build_trip_features(trips, also).withColumn(
        "split", split_by_position(col("row_num"))
    )
