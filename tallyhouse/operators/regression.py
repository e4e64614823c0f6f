"""Linear regression: ordinary least squares with an intercept.

Rows without a finite label are dropped. In both training and scoring, null or non-finite feature
values are imputed with the mean of the feature's finite training values, or 0 if there are none.
The optional ``weight`` column holds frequency weights: a row counts as that many identical rows.

Spark reduces the training data to means and cross products in two aggregations. Any feature
subset is then fitted from that small matrix, so model comparison and feature selection never
rescan the data, and constant or collinear features still get an exact least-squares fit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from tallyhouse.functions.numbers import (
    row_weight,
    is_finite,
    safe_divide,
    weighted_mean,
)
from tallyhouse.sources.warehouse import StorageSpec, Warehouse

INTERCEPT = "intercept"
MODEL_SCHEMA = pa.schema(
    {
        "feature": "string",
        "weight": "double",
        "fill_value": "double",
        "train_rows": "int64",
    }
)
# Relative differences below this are treated as floating-point summation error.
_NUMERICAL_TOLERANCE = 1e-12


def _finite(name: str) -> Column:
    value = col(name).cast("double")
    return when(is_finite(value), value)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with coefficients in the original feature units. Predicts null if untrained."""

    train_rows: int = 0
    intercept: float | None = None
    weights: Mapping[str, float] = field(default_factory=dict)
    fill_values: Mapping[str, float] = field(default_factory=dict)

    def prediction(self) -> Column:
        """Return the prediction as a column expression for batch or streaming scoring."""
        predicted = lit(self.intercept).cast("double")
        for name, coefficient in self.weights.items():
            predicted += (
                coalesce(_finite(name), lit(self.fill_values[name])) * coefficient
            )
        return predicted

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term, including the intercept. Empty if untrained."""
        terms = {INTERCEPT: self.intercept, **self.weights} if self.train_rows else {}
        columns = [
            list(terms),
            list(terms.values()),
            [self.fill_values.get(name) for name in terms],
            [self.train_rows] * len(terms),
        ]
        return spark.createDataFrame(pa.table(columns, schema=MODEL_SCHEMA)).coalesce(1)

    @staticmethod
    def from_frame(model_df: DataFrame) -> LinearModel:
        """Deserialize a model from the output of `to_frame`."""
        terms = {term.feature: term for term in model_df.collect()}
        if not terms:
            return LinearModel()
        intercept = terms.pop(INTERCEPT)
        return LinearModel(
            intercept.train_rows,
            intercept.weight,
            {name: term.weight for name, term in terms.items()},
            {name: term.fill_value for name, term in terms.items()},
        )


class LeastSquares:
    """A least-squares solver backed by the sufficient statistics of a training set.

    The constructor scans the training data twice.
    """

    def __init__(
        self,
        train: DataFrame,
        label: str,
        features: Sequence[str],
        weight: str | None = None,
    ):
        if INTERCEPT in features or label in features:
            raise ValueError(
                f"A feature cannot be named {INTERCEPT!r} or be the label."
            )
        self._label = label
        columns = list(dict.fromkeys([label, *features]))
        sample_weight = col("_copies")
        labelled_df = train.filter(is_finite(col(label))).select(
            *(_finite(name).alias(name) for name in columns),
            row_weight(weight).alias("_copies"),
        )

        def mean_and_range(name: str) -> Column:
            return struct(
                weighted_mean(col(name), sample_weight), F.max(name) - F.min(name)
            )

        row_count, *stats = labelled_df.agg(
            F.sum(sample_weight), *map(mean_and_range, columns)
        ).first()
        self.row_count: int = row_count or 0
        self._means = {name: mean or 0.0 for name, (mean, _) in zip(columns, stats)}
        # Constant columns have zero range and are excluded from the fit.
        self._spans = {name: span for name, (_, span) in zip(columns, stats) if span}
        self._products = (
            self._cross_products(labelled_df, sample_weight)
            if label in self._spans
            else {}
        )

    def fit(self, features: Sequence[str]) -> LinearModel:
        """Fit a model using only the given features."""
        if not self.row_count:
            return LinearModel()
        coefficients = dict.fromkeys(features, 0.0)
        for name, scaled_coef in self._solve(features).items():
            coefficients[name] = (
                scaled_coef * self._spans[self._label] / self._spans[name]
            )
        fill_values = {name: self._means[name] for name in features}
        intercept = self._means[self._label] - sum(
            coefficients[name] * fill_values[name] for name in features
        )
        return LinearModel(self.row_count, intercept, coefficients, fill_values)

    def train_rmse(self, features: Sequence[str]) -> float:
        """Return the training RMSE of a model fitted on the given features."""
        if not self._products:
            return 0.0
        label = self._label
        ss_total = self._products[label, label]
        scaled_coefs = self._solve(features)
        ss_residual = ss_total - sum(
            coef * self._products[name, label] for name, coef in scaled_coefs.items()
        )
        if ss_residual <= ss_total * _NUMERICAL_TOLERANCE:
            return 0.0
        return self._spans[label] * math.sqrt(ss_residual / self.row_count)

    def select_features(
        self, candidates: Sequence[str], min_gain: float = 0.001
    ) -> list[str]:
        """Run forward selection while the relative drop in training RMSE exceeds ``min_gain``.

        Returns the features in selection order. Ties go to the earlier candidate.
        """
        selected: list[str] = []
        while remaining := [name for name in candidates if name not in selected]:
            candidate_rmse = {
                name: self.train_rmse([*selected, name]) for name in remaining
            }
            best_rmse = min(candidate_rmse.values())
            if best_rmse >= self.train_rmse(selected) * (1 - min_gain):
                break
            selected.append(
                next(
                    name
                    for name in remaining
                    if candidate_rmse[name] <= best_rmse * (1 + _NUMERICAL_TOLERANCE)
                )
            )
        return selected

    def _cross_products(
        self, rows: DataFrame, copies: Column
    ) -> dict[tuple[str, str], float]:
        """Sum cross products weighted by ``copies``, centering and scaling to preserve precision."""
        scaled_exprs = {
            name: coalesce((col(name) - self._means[name]) / span, lit(0.0))
            for name, span in self._spans.items()
        }
        pairs = list(combinations_with_replacement(scaled_exprs, 2))
        columns = {name: col(name) for name in scaled_exprs}
        sum_exprs = [F.sum(copies * columns[a] * columns[b]) for a, b in pairs]
        products = dict(
            zip(pairs, rows.withColumns(scaled_exprs).agg(*sum_exprs).first())
        )
        return products | {(b, a): total for (a, b), total in products.items()}

    def _solve(self, features: Sequence[str]) -> dict[str, float]:
        """Solve for the scaled coefficients. Collinear features get the minimum-norm solution."""
        active_features = [name for name in features if (name, name) in self._products]
        if not active_features:
            return {}
        xtx = np.array(
            [[self._products[a, b] for b in active_features] for a in active_features]
        )
        xty = np.array([self._products[name, self._label] for name in active_features])
        norms = np.sqrt(np.diag(xtx))
        solution = np.linalg.lstsq(
            xtx / np.outer(norms, norms), xty / norms, _NUMERICAL_TOLERANCE
        )[0]
        return dict(zip(active_features, (solution / norms).tolist()))


def all_features(feature_sets: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the distinct features across all feature sets."""
    return list(
        dict.fromkeys(name for features in feature_sets.values() for name in features)
    )


def train_models(
    warehouse: Warehouse,
    train: DataFrame,
    label: str,
    feature_sets: Mapping[str, Sequence[str]],
    weight: str | None = None,
) -> dict[str, LinearModel]:
    """Fit and save a model for each named feature set, overwriting any existing one.

    Each model is saved to the table ``<name>_model`` and reloaded before it is returned, so
    evaluation uses the same model as downstream jobs.
    """
    get_solver = cache(
        lambda: LeastSquares(train, label, all_features(feature_sets), weight)
    )

    def fit_to_frame(features: Sequence[str]) -> DataFrame:
        return get_solver().fit(features).to_frame(warehouse.spark)

    storage_spec = StorageSpec(properties={"label": label})
    for name, features in feature_sets.items():
        warehouse.replace(
            f"{name}_model", partial(fit_to_frame, features), storage_spec
        )
    return {name: load_model(warehouse, name) for name in feature_sets}


def load_model(warehouse: Warehouse, name: str) -> LinearModel:
    """Load a model saved by `train_models` in this or an earlier session."""
    return LinearModel.from_frame(warehouse.read(f"{name}_model"))


def evaluate(
    models: Mapping[str, LinearModel],
    test: DataFrame,
    label: str,
    weight: str | None = None,
) -> DataFrame:
    """Evaluate all models in one aggregation over the rows with a finite label.

    Returns ``model``, ``train_rows``, ``test_rows``, ``mae``, ``rmse`` and ``r_square``. A metric
    is null when undefined: on empty input, or for ``r_square`` when the label is constant.
    """
    actual = col(label).cast("double")
    sample_weight = row_weight(weight)
    labelled_df = test.filter(is_finite(actual))
    variance = when(
        F.min(actual) < F.max(actual), _variance(labelled_df, actual, weight)
    )
    error_exprs, metric_structs = [], []
    for index, (name, model) in enumerate(models.items()):
        error_exprs.append((model.prediction() - actual).alias(f"_error_{index}"))
        error = col(f"_error_{index}")
        mse = weighted_mean(error * error, sample_weight)
        metric_structs.append(
            struct(
                lit(name).alias("model"),
                lit(model.train_rows).cast("bigint").alias("train_rows"),
                zeroifnull(F.sum(sample_weight)).alias("test_rows"),
                weighted_mean(F.abs(error), sample_weight).alias("mae"),
                sqrt(mse).alias("rmse"),
                (1 - safe_divide(mse, variance)).alias("r_square"),
            )
        )
    scored_df = labelled_df.select("*", *error_exprs)
    return scored_df.agg(array(*metric_structs).alias("models")).select(
        inline("models")
    )


def _variance(rows: DataFrame, value: Column, weight: str | None) -> Column:
    """Return the population variance. Spark has no weighted form, so that needs a mean subquery."""
    if weight is None:
        return var_pop(value)
    deviation = value - rows.agg(weighted_mean(value, col(weight))).scalar()
    return weighted_mean(deviation**2, col(weight))


def error_by_group(
    models: Mapping[str, LinearModel],
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute each model's mean absolute error per group, over the rows with a finite label.

    Returns ``model``, the group keys, ``row_count``, ``mean_label`` and ``abs_error``.
    """
    actual = col(label).cast("double")
    sample_weight = row_weight(weight)

    def build_mae_struct(name: str) -> Column:
        mae = weighted_mean(F.abs(models[name].prediction() - actual), sample_weight)
        return struct(lit(name).alias("model"), mae.alias("abs_error"))

    return (
        rows.filter(is_finite(actual))
        .groupBy(*keys)
        .agg(
            F.sum(sample_weight).alias("row_count"),
            weighted_mean(actual, sample_weight).alias("mean_label"),
            array(*map(build_mae_struct, models)).alias("models"),
        )
        .select("*", inline("models"))
        .select("model", *keys, "row_count", "mean_label", "abs_error")
    )
