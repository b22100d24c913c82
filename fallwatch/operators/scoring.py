"""A fitted fall classifier with its scaling: scores raw features and is stored as a small table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.channels import FEATURE_NAMES
from fallwatch.operators.models import INTERCEPT, LinearModel
from fallwatch.operators.scaling import Scaler, no_null_feature


@dataclass
class FallScorer:
    """Linear model on z-scored features."""

    scaler: Scaler
    model: LinearModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows without a null feature, with ``margin``, fall ``probability`` and ``prediction`` in place of ``features``."""
        margin = self.model.margin(self.scaler.transform_expr(F.col("features")))
        return (rows.where(no_null_feature()).withColumn("margin", margin).drop("features")
                .withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("margin"))))
                .withColumn("prediction", F.when(F.col("margin") > 0, 1).otherwise(0)))

    def table(self, spark: SparkSession) -> DataFrame:
        """One row for each feature and one for the intercept."""
        rows = [(name, float(m), float(s), float(c)) for name, m, s, c in zip(
            FEATURE_NAMES, self.scaler.mean, self.scaler.scale, self.model.coefficients)]
        return spark.createDataFrame([*rows, (INTERCEPT, 0.0, 1.0, float(self.model.intercept))],
                                     "feature string, mean double, scale double, coefficient double")

    @classmethod
    def from_table(cls, table: DataFrame) -> FallScorer:
        rows = {r["feature"]: r for r in table.collect()}
        mean, scale, coefficients = (np.array([rows[n][c] for n in FEATURE_NAMES]) for c in ("mean", "scale", "coefficient"))
        return cls(Scaler(mean, scale), LinearModel(coefficients, rows[INTERCEPT]["coefficient"]))
