"""In-memory NumPy reference implementation of linear regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd


def filter_labelled_rows(df: pd.DataFrame, label: str) -> pd.DataFrame:
    return df[np.isfinite(df[label].astype(float))]


class DirectFit:
    def __init__(self, train: pd.DataFrame, label: str, features: Sequence[str]):
        self.label, self.features = label, list(features)
        train = filter_labelled_rows(train, label)
        self.train_rows = len(train)
        self.fill_values = self._finite(train).mean().fillna(0.0)
        self.weights = np.linalg.lstsq(self._design(train), train[label].astype(float))[
            0
        ]

    def terms(self) -> list[tuple]:
        names = ["intercept", *self.features]
        return list(zip(names, self.weights.tolist(), [None, *self.fill_values]))

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self._design(df) @ self.weights

    def errors(self, df: pd.DataFrame) -> pd.Series:
        df = filter_labelled_rows(df, self.label)
        return (df[self.label] - self.predict(df)).abs()

    def measure(self, df: pd.DataFrame) -> dict[str, float]:
        errors = self.errors(df)
        mse = float((errors**2).mean())
        return {
            "train_rows": self.train_rows,
            "test_rows": len(errors),
            "mae": float(errors.mean()),
            "rmse": mse**0.5,
            "r_square": 1
            - mse / float(filter_labelled_rows(df, self.label)[self.label].var(ddof=0)),
        }

    def _finite(self, df: pd.DataFrame) -> pd.DataFrame:
        return df[self.features].astype(float).replace([np.inf, -np.inf], np.nan)

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(df)), self._finite(df).fillna(self.fill_values)]
        )


def split_train_test(df: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df["split"] == "train"], df[df["split"] == "test"]
