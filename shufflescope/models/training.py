"""Shared feature engineering and model training utilities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, greatest, least, lit, ln

from shufflescope.functions.units import BYTES_PER_MIB

SEED = 42

_ROWS_PER_TRAINING_TASK = 25_000

# Minimal L2 regularization to stabilize the fit when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column built from numeric SQL expressions."""
    return df.withColumn(
        "features",
        array_to_vector(expr(f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)")),
    )


def log_mib(bytes_col: str) -> str:
    """Return a SQL expression that log-scales a byte count as ln(1 + MiB), so 0 maps to 0."""
    return f"log1p({bytes_col} / {BYTES_PER_MIB})"


def repartition_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort within partitions by ``keys``, which must uniquely identify a row.

    Spark ML draws random numbers per partition, so seeded training is only reproducible with the
    same partitioning and row order.
    """
    return df.repartition(
        1 + df.count() // _ROWS_PER_TRAINING_TASK, *keys
    ).sortWithinPartitions(*keys)


@dataclass(frozen=True)
class DurationModel:
    """Linear regression on log duration. Predicts 1 if the training data is empty."""

    regression: LinearRegressionModel | None
    shortest: float = 1.0
    longest: float = 1.0

    @classmethod
    def fit(cls, df: DataFrame, duration_col: str) -> DurationModel:
        """Train on ``features`` to predict ``duration_col``, which must be positive.

        The solver takes a single pass, or runs iteratively if there are thousands of features.
        """
        min_duration, max_duration = df.agg(
            F.min(duration_col), F.max(duration_col)
        ).first()
        if min_duration is None:
            return cls(None)
        estimator = LinearRegression(solver="auto", regParam=_RIDGE_PENALTY)
        return cls(
            estimator.fit(df.select("features", ln(duration_col).alias("label"))),
            min_duration,
            max_duration,
        )

    def predict(self, df: DataFrame, name: str, reach: float = 100.0) -> DataFrame:
        """Replace ``features`` with the prediction, clamped to within a factor of ``reach`` of the training range."""
        if self.regression is None:
            return df.withColumn(name, lit(1.0)).drop("features")
        clamped = least(
            greatest(exp("prediction"), lit(self.shortest / reach)),
            lit(self.longest * reach),
        )
        return (
            self.regression.transform(df)
            .withColumn(name, clamped)
            .drop("features", "prediction")
        )
