"""Taxi trip queries over a data directory. Output tables and models go to scratch storage."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.regression import LinearModel
from tallyhouse.operators.scoring import score_table
from tallyhouse.operators.splitting import TEST, TRAIN, TrainTestSplit
from tallyhouse.plans.trips import features, job, models
from tallyhouse.session import run_concurrently
from tallyhouse.sources.datasets import dataset_path, load
from tallyhouse.sources.warehouse import ScratchWarehouse


def _load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "taxi_trips")


def _prepare_model_and_test_set(
    spark: SparkSession, data_dir: str
) -> tuple[LinearModel, DataFrame]:
    split = TrainTestSplit.of(features.split_trips(_load_trips(spark, data_dir)))
    return (
        models.train_fare_model(ScratchWarehouse(spark, "trips"), split.train),
        split.test,
    )


def _split_with_ride_features(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return TrainTestSplit.of(
        features.split_trips(_load_trips(spark, data_dir), also=models.RIDE_FEATURES)
    )


def trip_preview(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Any n raw trips, for a first look."""
    return _load_trips(spark, data_dir).limit(n)


def trip_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips with at least one null value."""
    return features.audit_nulls(_load_trips(spark, data_dir))


def incomplete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that contain nulls, with the names of their null columns."""
    return features.find_trips_with_nulls(_load_trips(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of trip row numbers with fare and time features."""
    features_df = features.build_trip_features(_load_trips(spark, data_dir))
    return ScratchWarehouse(spark, "trips").replace("trip_features", features_df)


def trip_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and test tables and return their rows, labeled by split."""
    return job.write_trip_split(
        ScratchWarehouse(spark, "trips"), _load_trips(spark, data_dir)
    ).full


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job and return the saved model's error metrics on the test set."""
    return job.run_fare_job(
        ScratchWarehouse(spark, "trips"), dataset_path(data_dir, "taxi_trips")
    )


def fare_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and imputation values of the saved fare model."""
    model, _ = _prepare_model_and_test_set(spark, data_dir)
    return model.to_frame(spark).drop("train_rows")


def saved_model_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fare job, then reload its model and score the stored train and test tables."""
    warehouse = ScratchWarehouse(spark, "trips")
    job.run_fare_job(warehouse, dataset_path(data_dir, "taxi_trips"))

    def score_split(split: str) -> DataFrame:
        report = score_table(
            spark, warehouse.location, models.FARE_MODEL, f"trip_features_{split}"
        )
        return report.select(lit(split).alias("split"), "*")

    return DataFrame.union(
        *run_concurrently(
            spark, partial(score_split, TRAIN), partial(score_split, TEST)
        )
    )


def fare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test set with the saved model's fare predictions."""
    return models.predict_fares(*_prepare_model_and_test_set(spark, data_dir))


def fare_errors_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's test error for each hour of the week."""
    return models.errors_by_hour(*_prepare_model_and_test_set(spark, data_dir))


def compare_fare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of models trained on three feature sets."""
    split = _split_with_ride_features(spark, data_dir)
    return models.compare_models(ScratchWarehouse(spark, "trips"), split)


def fare_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run forward selection for the fare model and return the features in selection order."""
    return models.run_forward_selection(_split_with_ride_features(spark, data_dir))
