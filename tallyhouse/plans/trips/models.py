"""Training, comparing and applying the fare models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from tallyhouse.operators import regression
from tallyhouse.operators.regression import LinearModel
from tallyhouse.operators.splitting import TrainTestSplit
from tallyhouse.plans.trips.features import LABEL, time_features
from tallyhouse.sources.warehouse import Warehouse

FARE_MODEL = "fare"
PREDICTION = f"predicted_{LABEL}"
TIME_FEATURES = ("trip_duration", "pickup_hour", "pickup_day_of_week")
# Raw columns used only for model comparison and feature selection.
RIDE_FEATURES = ("trip_distance", "passenger_count")
# Row numbers follow pickup time, so they let a model capture fare drift.
FARE_FEATURES = ("row_num", *TIME_FEATURES)
COMPARED_MODELS = {
    "time": TIME_FEATURES,
    "numbered": FARE_FEATURES,
    "distance": (*TIME_FEATURES, *RIDE_FEATURES),
}
CANDIDATE_FEATURES = ("trip_distance", *TIME_FEATURES, "passenger_count", "row_num")


def train_fare_model(
    warehouse: Warehouse,
    train: DataFrame,
    model_name: str = FARE_MODEL,
    features: Sequence[str] = FARE_FEATURES,
) -> LinearModel:
    """Fit and save one fare model, and return it as loaded from the warehouse."""
    return regression.train_models(warehouse, train, LABEL, {model_name: features})[
        model_name
    ]


def predict_fares(model: LinearModel, features: DataFrame) -> DataFrame:
    """Add the model's prediction column to the feature rows."""
    return features.withColumn(PREDICTION, model.prediction())


def score_raw_trips(model: LinearModel, trips: DataFrame) -> DataFrame:
    """Score a batch or stream of raw trips. The model must not depend on ``row_num``."""
    scored = predict_fares(model, trips.select("*", *time_features()))
    return scored.select(*trips.columns, PREDICTION)


def errors_by_hour(model: LinearModel, test: DataFrame) -> DataFrame:
    """Return the model's mean absolute error and the mean fare for each hour of the week."""
    group_keys = ["pickup_day_of_week", "pickup_hour"]
    errors = regression.error_by_group(
        {FARE_MODEL: model}, test, LABEL, group_keys
    ).drop("model")
    return errors.withColumnsRenamed(
        {"row_count": "trip_count", "mean_label": "mean_fare"}
    )


def compare_models(warehouse: Warehouse, split: TrainTestSplit) -> DataFrame:
    """Train and save each model in `COMPARED_MODELS`, and evaluate all on the same test set."""
    models = regression.train_models(warehouse, split.train, LABEL, COMPARED_MODELS)
    return regression.evaluate(models, split.test, LABEL).drop(
        "train_rows", "test_rows"
    )


def run_forward_selection(
    split: TrainTestSplit, candidates: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Run forward selection from an intercept-only model and return train and test RMSE per step.

    Features are selected on the training set only. Test RMSE shows how well they generalize.
    """
    solver = regression.LeastSquares(split.train, LABEL, candidates)
    selected = solver.select_features(candidates)
    terms = [regression.INTERCEPT, *selected]
    models = {
        feature: solver.fit(selected[:step]) for step, feature in enumerate(terms)
    }
    train_errors = [solver.train_rmse(selected[:step]) for step in range(len(terms))]

    step = array_position(lit(terms), col("model")) - 1
    return (
        regression.evaluate(models, split.test, LABEL)
        .filter(col("train_rows") > 0)
        .select(
            step.alias("round_num"),
            col("model").alias("feature"),
            get(lit(train_errors), step.cast("int")).alias("train_rmse"),
            col("rmse").alias("test_rmse"),
        )
    )
