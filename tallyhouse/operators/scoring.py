"""Batch scoring of a stored table with a saved model, in any later session without retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, var_pop, when

from tallyhouse.functions.numbers import is_finite, safe_divide
from tallyhouse.operators.regression import load_model
from tallyhouse.sources.warehouse import Warehouse


def score_table(
    spark: SparkSession,
    location: str,
    model_name: str,
    table_name: str,
    save_predictions: bool = True,
) -> DataFrame:
    """Score a table in the warehouse at ``location`` and return one row of summary metrics.

    The model and table must exist, and are looked up in the warehouse first, then in its annexes.
    If ``save_predictions`` is true, all scored rows overwrite ``<table>_scored_by_<model>`` in the
    input table's warehouse. The summary has ``scored_rows``, ``labelled_rows`` and
    ``mean_prediction``, plus ``mae``, ``rmse`` and ``r_square`` over the rows with a finite label.
    """
    warehouse = Warehouse.open(spark, location)
    model_warehouse = warehouse.holding(f"{model_name}_model")
    table_warehouse = warehouse.holding(table_name)
    label = model_warehouse.properties(f"{model_name}_model")["label"]
    prediction_col = f"predicted_{label}"
    scored_df = table_warehouse.read(table_name).withColumn(
        prediction_col, load_model(model_warehouse, model_name).prediction()
    )
    if save_predictions:
        scored_df = table_warehouse.replace(
            f"{table_name}_scored_by_{model_name}", scored_df
        )

    raw_label = (col(label) if label in scored_df.columns else lit(None)).cast("double")
    actual = when(is_finite(raw_label), raw_label)
    error = col(prediction_col) - actual
    variance = when(F.min(actual) < F.max(actual), var_pop(actual))
    return scored_df.agg(
        count("*").alias("scored_rows"),
        count(actual).alias("labelled_rows"),
        avg(prediction_col).alias("mean_prediction"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        (1 - safe_divide(avg(error * error), variance)).alias("r_square"),
    )
