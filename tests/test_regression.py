import math

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators import regression
from tallyhouse.operators.counting import repeat_rows
from tallyhouse.operators.regression import LeastSquares, LinearModel
from tests.compare import assert_same_rows, to_tuples
from tests.helpers import reopen_warehouse
from tests.least_squares import DirectFit


@pytest.fixture(scope="module")
def points() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    a, b, noise, uninformative = rng.normal(size=(4, 2000))
    return pd.DataFrame(
        {
            "y": 4 + 3 * a - b + noise,
            "a": a,
            "b": b,
            "useless": uninformative,
            "gappy": np.where(
                uninformative > 1, math.inf, np.where(uninformative < -1, math.nan, b)
            ),
            "twice_a": 2 * a,
            "a_plus_b": a + b,
            "far_b": 1e9 + b,
            "flat": 0.1,
            "absent": math.nan,
            "copies": rng.integers(1, 4, size=2000),
        }
    )


@pytest.fixture(scope="module")
def frame(spark, points):
    return spark.createDataFrame(points)


@pytest.fixture(scope="module")
def summary(frame):
    return LeastSquares(frame, "y", frame.columns[1:])


def collect_predictions(model, df):
    return [value for (value,) in to_tuples(df.select(model.prediction()))]


@pytest.mark.parametrize(
    "features",
    [
        [],
        ["a", "b"],
        ["a", "gappy"],
        ["a", "twice_a", "b", "a_plus_b"],
        ["flat", "absent", "a"],
    ],
)
def test_predictions_match_reference_model(points, frame, summary, features):
    reference = DirectFit(points, "y", features)
    assert collect_predictions(summary.fit(features), frame) == pytest.approx(
        reference.predict(points)
    )
    assert summary.train_rmse(features) == pytest.approx(
        reference.measure(points)["rmse"]
    )


def test_fit_is_numerically_stable_with_large_feature_offset(summary):
    base_model = summary.fit(["a", "b"])
    offset_model = summary.fit(["a", "far_b"])
    assert offset_model.weights["far_b"] == pytest.approx(
        base_model.weights["b"], rel=1e-6
    )


def test_weighted_fit_matches_repeated_rows(frame):
    features = ["a", "gappy"]
    weighted_model = LeastSquares(frame, "y", features, "copies").fit(features)
    repeated_model = LeastSquares(repeat_rows(frame, "copies"), "y", features).fit(
        features
    )
    assert weighted_model.train_rows == repeated_model.train_rows
    assert collect_predictions(weighted_model, frame) == pytest.approx(
        collect_predictions(repeated_model, frame)
    )


def test_weighted_metrics_match_repeated_rows(frame, summary):
    models = {"line": summary.fit(["a", "gappy"])}
    expected_df = regression.evaluate(models, repeat_rows(frame, "copies"), "y")
    assert_same_rows(regression.evaluate(models, frame, "y", "copies"), expected_df)


def test_selection_prefers_first_collinear_feature_and_skips_uninformative_features(
    summary,
):
    assert summary.select_features(["useless", "b", "twice_a", "a", "flat"]) == [
        "twice_a",
        "b",
    ]


def test_selection_stops_at_a_perfect_fit(frame):
    solver = LeastSquares(frame, "twice_a", ["b", "a", "useless"])
    assert solver.select_features(["b", "a", "useless"]) == ["a"]


def test_fit_excludes_null_and_non_finite_labels(spark):
    rows = [(1.0, 1.0), (2.0, 3.0), (9.0, None), (9.0, math.nan), (9.0, -math.inf)]
    model = LeastSquares(
        spark.createDataFrame(rows, "x double, y double"), "y", ["x"]
    ).fit(["x"])
    assert (model.train_rows, model.fill_values["x"]) == (2, 1.5)
    assert (model.intercept, model.weights["x"]) == pytest.approx((-1, 2))


def test_undefined_metrics_are_null(frame):
    constant_model = LeastSquares(frame, "flat", ["a"]).fit(["a"])
    metrics_df = regression.evaluate(
        {"flat": constant_model, "untrained": LinearModel()}, frame, "flat"
    )
    assert to_tuples(metrics_df) == [
        ("flat", 2000, 2000, pytest.approx(0), pytest.approx(0), None),
        ("untrained", 0, 2000, None, None, None),
    ]


def test_saved_model_is_overwritten_and_loads_in_new_catalog(warehouse, frame, summary):
    regression.train_models(warehouse, frame, "y", {"line": ["useless"]})
    saved_model = regression.train_models(
        warehouse, frame, "y", {"line": ["a", "gappy"]}
    )["line"]
    assert saved_model.weights == pytest.approx(summary.fit(["a", "gappy"]).weights)
    assert regression.load_model(reopen_warehouse(warehouse), "line") == saved_model


def test_label_cannot_be_a_feature(frame):
    with pytest.raises(ValueError):
        LeastSquares(frame, "y", ["a", "y"])
