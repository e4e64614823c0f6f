from collections import Counter
from unittest import mock

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators import regression
from tallyhouse.operators.scoring import score_table
from tallyhouse.plans.trips import models, queries, sql
from tallyhouse.plans.trips.job import run_fare_job
from tallyhouse.sources.datasets import dataset_path
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.least_squares import DirectFit, filter_labelled_rows, split_train_test

LABEL = "total_fare"
TIME_FEATURES = ["trip_duration", "pickup_hour", "pickup_day_of_week"]
COMPARED_MODELS = {
    "time": TIME_FEATURES,
    "numbered": ["row_num", *TIME_FEATURES],
    "distance": [*TIME_FEATURES, "trip_distance", "passenger_count"],
}
CANDIDATES = ("trip_distance", *TIME_FEATURES, "passenger_count", "row_num")
REFERENCE_SQL = {
    queries.trip_null_audit: sql.TRIP_NULL_AUDIT_SQL,
    queries.incomplete_trips: sql.INCOMPLETE_TRIPS_SQL,
    queries.trip_features: sql.TRIP_FEATURES_SQL,
    queries.trip_split: sql.TRIP_SPLIT_SQL,
}


@pytest.fixture
def split(filled_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    return split_train_test(run_sql(filled_dir, sql.NUMBERED_TRIPS_SQL).to_pandas())


@pytest.fixture
def direct(split) -> DirectFit:
    return DirectFit(split[0], LABEL, COMPARED_MODELS["numbered"])


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_preview_returns_1000_source_rows(spark, sample_dir):
    preview_counts = Counter(to_tuples(queries.trip_preview(spark, sample_dir)))
    assert preview_counts.total() == 1000
    assert preview_counts <= Counter(to_tuples(run_sql(sample_dir, "FROM taxi_trips")))


def test_error_metrics_match_reference_model(spark, filled_dir, split, direct):
    expected = list(direct.measure(split[1]).values())[:4]
    assert_same_rows(queries.fare_model(spark, filled_dir), [expected])


def test_weights_match_reference_model(spark, filled_dir, direct):
    assert_same_rows(queries.fare_model_weights(spark, filled_dir), direct.terms())


def test_every_held_out_trip_is_predicted(spark, filled_dir, split, direct):
    predictions_df = queries.fare_predictions(spark, filled_dir).select(
        "row_num", models.PREDICTION
    )
    assert_same_rows(
        predictions_df, zip(split[1]["row_num"], direct.predict(split[1]).tolist())
    )


def test_errors_by_hour(spark, filled_dir, split, direct):
    group_cols = ["pickup_day_of_week", "pickup_hour"]
    test_pdf = filter_labelled_rows(split[1], LABEL).astype(
        dict.fromkeys(group_cols, "Int64")
    )
    expected_pdf = (
        test_pdf.assign(error=direct.errors(test_pdf))
        .groupby(group_cols, dropna=False, as_index=False)
        .agg(n=(LABEL, "size"), fare=(LABEL, "mean"), error=("error", "mean"))
    )
    assert_same_rows(
        queries.fare_errors_by_hour(spark, filled_dir), pa.table(expected_pdf)
    )


def test_model_comparison_matches_reference_models(spark, filled_dir, split):
    train_pdf, test_pdf = split
    expected = [
        (
            name,
            *list(DirectFit(train_pdf, LABEL, features).measure(test_pdf).values())[2:],
        )
        for name, features in COMPARED_MODELS.items()
    ]
    assert_same_rows(queries.compare_fare_models(spark, filled_dir), expected)


def test_forward_selection_matches_refitting_every_candidate(spark, filled_dir, split):
    def compute_rmses(features):
        reference = DirectFit(split[0], LABEL, features)
        return [reference.measure(split_pdf)["rmse"] for split_pdf in split]

    selected = []
    expected = [(0, "intercept", *compute_rmses([]))]
    while remaining := [feature for feature in CANDIDATES if feature not in selected]:
        best_feature = min(
            remaining, key=lambda feature: compute_rmses([*selected, feature])[0]
        )
        if (
            compute_rmses([*selected, best_feature])[0]
            >= compute_rmses(selected)[0] * 0.999
        ):
            break
        selected.append(best_feature)
        expected.append((len(selected), best_feature, *compute_rmses(selected)))
    assert selected[0] == "trip_distance" and models.CANDIDATE_FEATURES == CANDIDATES
    assert_same_rows(queries.fare_feature_selection(spark, filled_dir), expected)


def test_empty_input_produces_no_model(spark, empty_dir):
    assert to_tuples(queries.fare_model(spark, empty_dir)) == [(0, 0, None, None)]
    assert queries.fare_model_weights(spark, empty_dir).isEmpty()
    assert queries.fare_feature_selection(spark, empty_dir).isEmpty()
    expected = [
        (split_name, 0, 0, None, None, None, None) for split_name in ("train", "test")
    ]
    assert_same_rows(queries.saved_model_scoring_run(spark, empty_dir), expected)


def test_fare_job_writes_tables_and_accepts_custom_features(
    warehouse, filled_dir, split
):
    features = ["trip_distance", "trip_duration"]
    metrics_df = run_fare_job(
        warehouse, dataset_path(filled_dir, "taxi_trips"), "ride", features
    )
    assert metrics_df.first().mae == pytest.approx(
        DirectFit(split[0], LABEL, features).measure(split[1])["mae"]
    )
    assert_matches_sql(
        warehouse.read("trip_null_audit"), filled_dir, sql.TRIP_NULL_AUDIT_SQL
    )
    for split_name, expected_pdf in zip(("train", "test"), split):
        stored_df = warehouse.read(f"trip_features_{split_name}").select("row_num")
        assert_same_rows(stored_df, zip(expected_pdf["row_num"]))


def test_saved_model_scoring_matches_reference_model(spark, filled_dir, split, direct):
    expected = []
    for split_name, split_pdf in zip(("train", "test"), split):
        _, labelled_count, *metrics = direct.measure(split_pdf).values()
        mean_prediction = float(direct.predict(split_pdf).mean())
        expected.append(
            (split_name, len(split_pdf), labelled_count, mean_prediction, *metrics)
        )
    assert_same_rows(queries.saved_model_scoring_run(spark, filled_dir), expected)


def test_scoring_loads_from_warehouse_location_without_retraining(
    spark, warehouse, odd_dir, tmp_path
):
    job_metrics = run_fare_job(warehouse, dataset_path(odd_dir, "taxi_trips")).first()
    version = warehouse.version("fare_model")
    test_df = warehouse.read("trip_features_test")
    with mock.patch.object(
        regression, "LeastSquares", side_effect=AssertionError("trained")
    ):
        for _ in range(2):
            report = score_table(
                spark, warehouse.location, "fare", "trip_features_test"
            ).first()
    assert (report.mae, report.rmse) == pytest.approx(
        (job_metrics.mae, job_metrics.rmse)
    )
    assert warehouse.version("fare_model") == version
    scored_df = warehouse.read("trip_features_test_scored_by_fare")
    assert_same_rows(
        scored_df.where("predicted_total_fare IS NOT NULL").select(test_df.columns),
        test_df,
    )

    for model_name, table_name in ("absent", "trip_features_test"), ("fare", "absent"):
        with pytest.raises(AnalysisException, match="absent"):
            score_table(spark, warehouse.location, model_name, table_name)
    with pytest.raises(FileNotFoundError):
        score_table(spark, str(tmp_path / "nowhere"), "fare", "trip_features_test")
