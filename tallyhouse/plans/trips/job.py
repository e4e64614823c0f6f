"""The fare job: trains and saves a model from raw trips and evaluates it on a holdout set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.operators.regression import evaluate
from tallyhouse.operators.splitting import TrainTestSplit, store_split
from tallyhouse.plans.trips.features import LABEL, audit_nulls, split_trips
from tallyhouse.plans.trips.models import FARE_FEATURES, FARE_MODEL, train_fare_model
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import read_dataset
from tallyhouse.sources.warehouse import Warehouse


def write_trip_split(
    warehouse: Warehouse, trips: DataFrame, extra_columns: Sequence[str] = ()
) -> TrainTestSplit:
    """Overwrite ``trip_features``, ``trip_features_train`` and ``trip_features_test``."""
    return store_split(
        warehouse, "trip_features", lambda: split_trips(trips, extra_columns)
    )


def run_fare_job(
    warehouse: Warehouse,
    trips_path: str,
    model_name: str = FARE_MODEL,
    features: Sequence[str] = FARE_FEATURES,
) -> DataFrame:
    """Audit, prepare and split Parquet trips, save a fare model, and return its test metrics.

    Trips with nulls are counted in ``trip_null_audit`` but not dropped: the model imputes missing
    features and skips only rows without a fare.
    """
    trips = read_dataset(warehouse.spark, trips_path, "taxi_trips")
    raw_features = [feature for feature in features if feature in trips.columns]
    split, _ = run_concurrently(
        warehouse.spark,
        lambda: write_trip_split(warehouse, trips, raw_features),
        lambda: warehouse.replace("trip_null_audit", audit_nulls(trips)),
    )
    model = train_fare_model(warehouse, split.train, model_name, features)
    metrics = evaluate({model_name: model}, split.test, LABEL)
    return warehouse.replace(
        f"{model_name}_model_metrics", metrics.drop("model", "r_square")
    )
