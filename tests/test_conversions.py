import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.operators.regression import LinearModel
from tallyhouse.plans.ads import conversions, queries, sql
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.least_squares import DirectFit, filter_labelled_rows, split_train_test
from tests.odd_tables import generate_edge_case_rows, write_tables

LABEL = "conversions"
FEATURE_SETS = {
    "simple": ["score", "ctr", "click_num"],
    "complex": ["score", "score_null", "ctr", "click_num", "view_num", "purchase_num"],
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def split_rows(spark, folder):
    return queries.conversion_split(spark, folder)


@pytest.fixture(scope="module")
def split(split_rows) -> tuple[pd.DataFrame, pd.DataFrame]:
    return split_train_test(split_rows.toArrow().to_pandas())


def fit_reference_models(train_pdf: pd.DataFrame) -> dict[str, DirectFit]:
    return {
        name: DirectFit(train_pdf, LABEL, features)
        for name, features in FEATURE_SETS.items()
    }


def compute_errors_by_group(
    keys: list[str], models: dict[str, DirectFit], pdf: pd.DataFrame
) -> list[tuple]:
    return [
        (name, *key, len(group), float(model.errors(group).mean()))
        for name, model in models.items()
        for key, group in filter_labelled_rows(pdf, LABEL).groupby(keys)
    ]


def test_split_preserves_rows_and_assigns_80_percent_to_train(
    spark, folder, split_rows, split
):
    train_pdf, test_pdf = split
    total = len(train_pdf) + len(test_pdf)
    assert_matches_sql(
        split_rows.drop("sample_num", "split"), folder, sql.INTEGRATED_ADS_SQL
    )
    assert 0 <= train_pdf.sample_num.min() and train_pdf.sample_num.max() < 0.8
    assert 0.8 <= test_pdf.sample_num.min() and test_pdf.sample_num.max() < 1
    assert len(train_pdf) / total == pytest.approx(0.8, abs=0.02)
    sizes = {"train": len(train_pdf), "test": len(test_pdf), "total": total}
    expected = [
        (split_name, size, 100 * size / total) for split_name, size in sizes.items()
    ]
    assert_same_rows(queries.conversion_split_shares(spark, folder), expected)


def test_split_is_independent_of_input_order(spark, odd_dir, tmp_path):
    reversed_dir = write_tables(
        tmp_path, {name: rows[::-1] for name, rows in generate_edge_case_rows().items()}
    )
    assert_same_rows(
        *(queries.conversion_split(spark, path) for path in (reversed_dir, odd_dir))
    )


def test_metrics_match_reference_models(spark, folder, split):
    expected = [
        (name, *(round(metric, 3) for metric in model.measure(split[1]).values()))
        for name, model in fit_reference_models(split[0]).items()
    ]
    assert_same_rows(queries.conversion_models(spark, folder), expected)


def test_coefficients_match_reference_models(spark, folder, split):
    models = fit_reference_models(split[0])
    expected = [
        (name, *term) for name, model in models.items() for term in model.terms()
    ]
    assert_same_rows(
        queries.conversion_model_weights(spark, folder), expected, tolerance=1e-7
    )


def test_errors_per_ad_match_reference_models(spark, folder, split):
    expected = compute_errors_by_group(
        ["ad_id"], fit_reference_models(split[0]), split[1]
    )
    assert_same_rows(queries.conversion_errors(spark, folder), expected, tolerance=1e-7)


def test_both_models_score_every_test_row(spark, folder, split_rows, split):
    predictions_df = queries.conversion_predictions(spark, folder)
    test_df = split_rows.where("split = 'test'").drop("sample_num", "split")
    assert_same_rows(predictions_df.select(test_df.columns), test_df)
    pdf = predictions_df.toArrow().to_pandas()
    for name, model in fit_reference_models(split[0]).items():
        assert pdf[f"predicted_{name}"].to_numpy() == pytest.approx(model.predict(pdf))


def test_unseen_ad_errors_match_reference_models_on_materialized_join(spark, folder):
    errors = to_tuples(queries.conversion_models_unseen_ads(spark, folder))
    pdf = run_sql(folder, sql.INTEGRATED_ADS_SQL).to_pandas()
    pdf["split"] = pdf.ad_id.map(
        {ad_id: split_name for _, ad_id, split_name, _, _ in errors}
    )
    train_pdf, test_pdf = split_train_test(pdf)
    assert train_pdf.ad_id.nunique() > test_pdf.ad_id.nunique() > 0
    expected = compute_errors_by_group(
        ["ad_id", "split"], fit_reference_models(train_pdf), pdf
    )
    assert_same_rows(errors, expected, tolerance=1e-7)


def test_empty_input_yields_null_metrics(spark, empty_dir):
    expected = [(name, 0, 0, None, None, None) for name in FEATURE_SETS]
    assert_same_rows(queries.conversion_models(spark, empty_dir), expected)
    assert queries.conversion_models_unseen_ads(spark, empty_dir).isEmpty()


def test_error_table_overwrite_requires_replace_flag(spark, warehouse):
    test_df = spark.createDataFrame(
        [("a", 5, 1)], "ad_id string, conversions long, weight long"
    )
    conversions.write_errors_by_ad(warehouse, {"flat": LinearModel(1, 2.0)}, test_df)
    improved_models = {"flat": LinearModel(1, 4.0)}
    with pytest.raises(AnalysisException):
        conversions.write_errors_by_ad(warehouse, improved_models, test_df)
    assert to_tuples(warehouse.read("flat_errors")) == [("flat", "a", 1, 3.0)]
    replaced_df = conversions.write_errors_by_ad(
        warehouse, improved_models, test_df, replace=True
    )
    assert to_tuples(replaced_df) == [("flat", "a", 1, 1.0)]
