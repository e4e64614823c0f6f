"""Train and evaluate two linear regression models of ad conversions.

Score is the only feature that varies across an ad's analysis rows, and it has low cardinality.
Training and evaluation therefore use weighted *examples*: the distinct combinations, each weighted
by its row count. This gives the same results as using the individual rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.operators import regression
from tallyhouse.operators.counting import aggregate_shares
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.regression import LinearModel
from tallyhouse.operators.splitting import (
    TEST,
    TRAIN,
    TRAIN_SHARE,
    TrainTestSplit,
    keyed_uniform,
    keyed_uniform_sql,
    split_by_threshold,
    store_split,
)
from tallyhouse.plans.ads.ingest import TOTALS_STRUCT_COLUMN
from tallyhouse.plans.ads.mart import SCORE_COLUMNS, AdMart
from tallyhouse.plans.ads.performance import ACTION_COUNTS, unnest_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import materialize
from tallyhouse.sources.warehouse import Warehouse

LABEL = "conversions"
FEATURE_SETS = {
    "simple": ("score", "ctr", "click_num"),
    "complex": ("score", "score_null", "ctr", "click_num", "view_num", "purchase_num"),
}
FEATURES = regression.all_features(FEATURE_SETS)
WEIGHT = "weight"
SPLIT_SEED = 1


def assign_train_test_split(
    integrated_df: DataFrame, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a uniform ``sample_num`` to each analysis row and derive an 80/20 ``split`` from it."""
    flat_df = unnest_totals(integrated_df)
    numbered_df = flat_df.withColumn("sample_num", keyed_uniform(flat_df.columns, seed))
    return numbered_df.withColumn("split", split_by_threshold(col("sample_num")))


def create_split_views(
    warehouse: Warehouse, table_name: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Create views equivalent to `assign_train_test_split` over the named analysis table.

    The views are ``conversion_rows``, ``conversion_rows_train`` and ``conversion_rows_test``.
    No data is copied.
    """
    source_df = warehouse.spark.table(table_name)
    columns = unnest_totals(source_df).columns
    select_list = ", ".join(
        name if name in source_df.columns else f"{TOTALS_STRUCT_COLUMN}.{name}"
        for name in columns
    )
    split_df = warehouse.define_view(
        "conversion_rows",
        f"""SELECT *, {keyed_uniform_sql(columns, seed)} AS sample_num,
            if(sample_num < {TRAIN_SHARE}D, '{TRAIN}', '{TEST}') AS split
        FROM (SELECT {select_list} FROM {table_name})""",
    )
    for split_name in TRAIN, TEST:
        source = f"{warehouse.name('conversion_rows')} WHERE split = '{split_name}'"
        warehouse.define_view(
            f"conversion_rows_{split_name}", f"SELECT * EXCEPT (split) FROM {source}"
        )
    return split_df


def summarize_split_sizes(split_df: DataFrame) -> DataFrame:
    """Return the row count and percentage for the train set, test set and full dataset."""
    counts = {
        split_name: count_if(col("split") == split_name) for split_name in (TRAIN, TEST)
    }
    return aggregate_shares(split_df, [], counts, "split", "row_count")


def write_split_tables(warehouse: Warehouse, split_df: DataFrame) -> TrainTestSplit:
    """Write ``conversion_rows``, its train and test tables, and a summary of their sizes."""
    split = store_split(warehouse, "conversion_rows", split_df)
    warehouse.replace("conversion_split_sizes", summarize_split_sizes(split.full))
    return split


def write_labeled_examples(warehouse: Warehouse, split_df: DataFrame) -> TrainTestSplit:
    """Write labeled rows to ``conversion_examples`` as weighted train and test examples."""
    examples = (
        split_df.filter(col(LABEL).isNotNull())
        .groupBy("ad_id", LABEL, *FEATURES, "split")
        .agg(count("*").alias(WEIGHT))
    )
    return store_split(warehouse, "conversion_examples", examples)


def train(warehouse: Warehouse, examples: DataFrame) -> dict[str, LinearModel]:
    """Fit and save both models, and return them as loaded from the warehouse."""
    return regression.train_models(warehouse, examples, LABEL, FEATURE_SETS, WEIGHT)


def evaluate_models(
    models: Mapping[str, LinearModel], examples: DataFrame
) -> DataFrame:
    """Return each model's metrics on the test examples, rounded to three decimal places."""
    metrics = regression.evaluate(models, examples, LABEL, WEIGHT)
    return metrics.withColumns(
        {name: F.round(name, 3) for name in ("mae", "rmse", "r_square")}
    )


def get_model_weights(
    spark: SparkSession, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return each model's weights and the means used to impute missing features."""
    weight_dfs = (
        model.to_frame(spark).select(
            lit(name).alias("model"), "feature", "weight", "fill_value"
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, weight_dfs)


def predict(models: Mapping[str, LinearModel], df: DataFrame) -> DataFrame:
    """Add a ``predicted_<name>`` column for each model."""
    return df.withColumns(
        {f"predicted_{name}": model.prediction() for name, model in models.items()}
    )


def write_errors_by_ad(
    warehouse: Warehouse,
    models: Mapping[str, LinearModel],
    examples: DataFrame,
    replace: bool = False,
) -> DataFrame:
    """Write each model's mean absolute error per ad to ``<name>_errors`` and return their union.

    Dashboards read these tables, so existing ones are overwritten only if ``replace`` is true.
    """
    write_table = warehouse.replace if replace else warehouse.create

    def write_model_errors(name: str) -> DataFrame:
        errors = regression.error_by_group(
            {name: models[name]}, examples, LABEL, ["ad_id"], WEIGHT
        )
        errors = errors.drop("mean_label").withColumnRenamed("row_count", "test_rows")
        return write_table(f"{name}_errors", errors)

    error_dfs = run_concurrently(
        warehouse.spark, *(partial(write_model_errors, name) for name in models)
    )
    return reduce(DataFrame.unionByName, error_dfs)


def evaluate_on_unseen_ads(mart: AdMart, seed: int = SPLIT_SEED) -> DataFrame:
    """Return each model's error per ad, using a train/test split that holds out entire ads.

    An ad's label repeats on all its analysis rows, so a row-level split leaks training ads into
    the test set and overstates model performance. Splitting by ad does not require individual
    rows, so the analysis table is not built.
    """
    ads = unnest_totals(mart.ads).select(
        "ad_id", "country", LABEL, "ctr", *ACTION_COUNTS
    )
    ads = ads.withColumn("split", split_by_threshold(keyed_uniform(["ad_id"], seed)))
    score_weights = mart.trend_weights(SCORE_COLUMNS)
    split = TrainTestSplit.of(
        materialize(lookup_join(ads, score_weights, ["country"]), "examples")
    )

    solver = regression.LeastSquares(split.train, LABEL, FEATURES, WEIGHT)
    models = {name: solver.fit(features) for name, features in FEATURE_SETS.items()}
    errors = regression.error_by_group(
        models, split.full, LABEL, ["ad_id", "split"], WEIGHT
    )
    return errors.drop("mean_label")
