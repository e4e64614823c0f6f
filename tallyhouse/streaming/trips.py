"""Streaming fare prediction for taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.operators.regression import load_model
from tallyhouse.plans.trips.models import score_raw_trips
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.runner import (
    AVAILABLE_NOW,
    StreamOptions,
    read_parquet_stream,
    run,
)
from tallyhouse.streaming.sinks import append_sink


def stream_fare_predictions(
    warehouse: Warehouse,
    path: str,
    model: str = "time",
    options: StreamOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Predict fares for a Parquet stream of trips and append the rows to ``live_scored_trips``.

    The named model is loaded from the warehouse once at startup. It cannot use ``row_num`` as a
    feature, since assigning row numbers requires the full dataset.
    """
    trips_df = read_parquet_stream(warehouse.spark, path, "taxi_trips", options)
    scored_df = score_raw_trips(load_model(warehouse, model), trips_df)
    return run(
        warehouse, append_sink(warehouse, "live_scored_trips", scored_df), options
    )
