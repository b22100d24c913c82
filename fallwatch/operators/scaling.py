"""Z-scoring of feature arrays with statistics fitted on training rows only."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A spread this small relative to the column's magnitude is rounding noise of
# a constant column, which keeps scale 1 (as an exactly zero spread does).
CONSTANT_TOLERANCE = 1e-12


def safe_scale(std: np.ndarray, mean: np.ndarray) -> np.ndarray:
    std = np.nan_to_num(np.asarray(std, dtype=float), nan=0.0)
    constant = std <= CONSTANT_TOLERANCE * np.abs(np.nan_to_num(mean))
    return np.where(constant, 1.0, std)


@dataclass
class Scaler:
    """Per-position mean and scale; model-sized, so it lives on the driver."""
    mean: np.ndarray
    scale: np.ndarray

    def transform_expr(self, features: Column) -> Column:
        means = F.array(*[F.lit(float(v)) for v in self.mean])
        scales = F.array(*[F.lit(float(v)) for v in self.scale])
        return F.transform(features, lambda x, i: (x - F.get(means, i)) / F.get(scales, i))


def fit_scaler(train: DataFrame, dim: int, features: str = "features") -> Scaler:
    """Mean and population std per position over training rows, nulls skipped.

    One aggregation with 2 x dim partial aggregates; only dim pairs reach the driver.
    """
    aggs = []
    for i in range(dim):
        x = F.get(F.col(features), i)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(dim)], dtype=float)
    std = np.array([row[f"s{i}"] if row[f"s{i}"] is not None else np.nan for i in range(dim)], dtype=float)
    return Scaler(mean, safe_scale(std, mean))


def standardize(df: DataFrame, scaler: Scaler, features: str = "features") -> DataFrame:
    return df.withColumn(features, scaler.transform_expr(F.col(features)))


def no_null_feature(features: str = "features") -> Column:
    """True when every element of the feature array is present (and not NaN)."""
    return F.forall(F.col(features), lambda x: x.isNotNull() & ~F.isnan(x))
