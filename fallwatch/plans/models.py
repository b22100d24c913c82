"""Model jobs on the stored feature table: fits, scores, importances and decision maps.

The fit set is the training recordings without a missing feature, z-scored
with its own mean and population std; test recordings are scaled with the
same statistics.  Falls weigh 10 and non-falls 1 in the weighted models.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.channels import FEATURE_NAMES
from fallwatch.operators import models as mdl
from fallwatch.operators import splits
from fallwatch.operators.decomposition import fit_fold_pcas, model_table
from fallwatch.operators.joint import Fit, fit_together, joined_margin
from fallwatch.operators.joint import model_table as joint_table
from fallwatch.operators.scaling import fit_scaler, standardize
from fallwatch.operators.scoring import FallScorer
from fallwatch.plans.feature_table import DIM, fit_rows, run_feature_job, held_out_rows

FALL_WEIGHT = 10.0


def weighted(df: DataFrame, fall_weight: float = FALL_WEIGHT) -> DataFrame:
    return df.withColumn("weight", F.when(F.col("label") == 1, F.lit(fall_weight)).otherwise(F.lit(1.0)))


def scaled_sets(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(fit set, test set), both z-scored with the fit set's statistics, with weights."""
    table = run_feature_job(spark, base_dir)["features"]
    fit = fit_rows(table)
    scaler = fit_scaler(fit, DIM)
    return (mdl.sized(weighted(standardize(fit, scaler))),
            weighted(standardize(held_out_rows(table), scaler)))


def coefficient_table(spark: SparkSession, model: mdl.LinearModel, intercept: bool = True) -> DataFrame:
    rows = [(name, float(v)) for name, v in zip(FEATURE_NAMES, model.coefficients)]
    if intercept:
        rows.append((mdl.INTERCEPT, float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def logistic_l2(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    fit, _ = scaled_sets(spark, base_dir)
    return coefficient_table(spark, mdl.fit_logistic(fit, C, "l2"))


def logistic_l1(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    fit, _ = scaled_sets(spark, base_dir)
    return coefficient_table(spark, mdl.fit_logistic(fit, C, "l1"))


def fit_adaline(fit: DataFrame, alpha: float, penalty: str) -> mdl.LinearModel:
    """Least squares on the already z-scored fit set (mean 0, scale 1 in z-space)."""
    moments = mdl.class_moments(fit, DIM)[0]
    zeros, ones = np.zeros(DIM), np.ones(DIM)
    return mdl.solve_least_squares(moments, zeros, ones, zeros, alpha, penalty, {0: 1.0, 1: FALL_WEIGHT})


def adaline_l2(spark: SparkSession, base_dir: str, alpha: float = 0.0001) -> DataFrame:
    fit, _ = scaled_sets(spark, base_dir)
    return coefficient_table(spark, fit_adaline(fit, alpha, "l2"))


def adaline_l1(spark: SparkSession, base_dir: str, alpha: float = 0.001) -> DataFrame:
    fit, _ = scaled_sets(spark, base_dir)
    return coefficient_table(spark, fit_adaline(fit, alpha, "l1"))


def svm_linear(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    fit, _ = scaled_sets(spark, base_dir)
    return coefficient_table(spark, mdl.fit_linear_svm(fit, C), intercept=False)


def _both(fit: DataFrame, test: DataFrame) -> DataFrame:
    return fit.unionByName(test)


def svm_rbf(spark: SparkSession, base_dir: str, C: float = 1.0, gamma: float | None = None,
            max_landmarks: int = mdl.MAX_LANDMARKS) -> DataFrame:
    """Margins of every scored recording; gamma defaults to 1 / (features x variance) = 1/63.

    The kernel is exact for up to ``max_landmarks`` training recordings and approximated from as many beyond.
    """
    fit, test = scaled_sets(spark, base_dir)
    g = gamma if gamma is not None else 1.0 / DIM
    kmap, model = mdl.fit_rbf_svm(fit, C, g, max_landmarks)
    mapped = kmap.features(_both(fit, test))
    margin = model.margin(F.col("phi"))
    return mapped.select("recording_id", "split", "label", margin.alias("margin"),
                         F.when(margin > 0, 1).otherwise(0).alias("prediction"))


def svm_probability(spark: SparkSession, base_dir: str, C: float = 1.0, folds: int = 5,
                    seed: int = 0) -> DataFrame:
    """Linear SVM margins calibrated by a logistic fit on out-of-fold margins."""
    fit, test = scaled_sets(spark, base_dir)
    # One training set for each fold, without its rows, and a last one with all rows.
    sets = F.array_except(F.sequence(F.lit(0), F.lit(folds)), F.array("fold"))
    folded = mdl.sized(splits.stratified_folds(fit, k=folds, seed=seed).withColumn("sets", sets))
    *held, full = fit_together(folded, [Fit(k, "hinge", C) for k in range(folds + 1)], folds + 1, scale=False)
    out_of_fold = folded.join(F.broadcast(joint_table(spark, {(f,): m for f, m in enumerate(held)}, "fold int")), "fold")
    calib = out_of_fold.select(F.array(joined_margin()).alias("features"), "label", F.lit(1.0).alias("weight"))
    sigmoid = mdl.fit_logistic(mdl.sized(calib), 1e12, "l2", max_iter=200, tol=1e-8)
    margin = full.model.margin(F.col("features"))
    prob = 1.0 / (1.0 + F.exp(-(margin * float(sigmoid.coefficients[0]) + float(sigmoid.intercept))))
    return _both(fit, test).select("recording_id", "split", "label", margin.alias("margin"),
                                   prob.alias("probability"))


def _forest_sets(spark: SparkSession, base_dir: str):
    table = run_feature_job(spark, base_dir)["features"]
    fit = fit_rows(table).withColumn("weight", F.lit(1.0))
    test = held_out_rows(table).withColumn("weight", F.lit(1.0))
    return fit, test


def random_forest(spark: SparkSession, base_dir: str, n_estimators: int = 100, max_depth: int = 5,
                  seed: int = 42) -> DataFrame:
    fit, test = _forest_sets(spark, base_dir)
    model = mdl.fit_forest(fit, n_estimators, max_depth, seed=seed)
    return mdl.forest_scores(model, _both(fit, test)).select("recording_id", "split", "label", "score", "prediction")


def importance_table(spark: SparkSession, model) -> DataFrame:
    values = model.featureImportances.toArray()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rows = [(rank + 1, FEATURE_NAMES[i], float(values[i])) for rank, i in enumerate(order)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def feature_importance(spark: SparkSession, base_dir: str, n_estimators: int = 100, max_depth: int = 5,
                       seed: int = 42) -> DataFrame:
    fit, _ = _forest_sets(spark, base_dir)
    return importance_table(spark, mdl.fit_forest(fit, n_estimators, max_depth, seed=seed))


def predict_scores(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    fit, test = scaled_sets(spark, base_dir)
    model = mdl.fit_logistic(fit, C, "l2")
    margin = model.margin(F.col("features"))
    return test.select("recording_id", "label", margin.alias("margin"),
                       (1.0 / (1.0 + F.exp(-margin))).alias("probability"),
                       F.when(margin > 0, 1).otherwise(0).alias("prediction"))


def fit_fall_scorer(table: DataFrame, C: float = 1.0) -> FallScorer:
    """The model of ``predict_scores`` with its scaling, fitted on a stored feature table."""
    fit = fit_rows(table)
    scaler = fit_scaler(fit, DIM)
    return FallScorer(scaler, mdl.fit_logistic(mdl.sized(weighted(standardize(fit, scaler))), C, "l2"))


def decision_grid(spark: SparkSession, base_dir: str, columns: tuple[str, str] = ("acc_X_mean", "acc_X_std"),
                  step: float = 0.02, C: float = 1.0) -> DataFrame:
    """Classes of a weighted L2 logistic model on two z-scored features over a mesh.

    The mesh spans one unit beyond each column's range in steps of ``step``;
    it is one ``range`` whose id is split into the two axis indices, so no
    cross join is needed.
    """
    fit, _ = scaled_sets(spark, base_dir)
    idx = [FEATURE_NAMES.index(c) for c in columns]
    pair = fit.select(F.array(*[F.get(F.col("features"), i) for i in idx]).alias("features"), "label", "weight")
    model = mdl.fit_logistic(pair, C, "l2")
    bounds = pair.agg(*[F.min(F.get(F.col("features"), i)).alias(f"lo{i}") for i in range(2)],
                      *[F.max(F.get(F.col("features"), i)).alias(f"hi{i}") for i in range(2)]).first()
    x0, y0 = bounds["lo0"] - 1.0, bounds["lo1"] - 1.0
    nx = int(np.ceil((bounds["hi0"] + 1.0 - x0) / step))
    ny = int(np.ceil((bounds["hi1"] + 1.0 - y0) / step))
    mesh = spark.range(nx * ny).select((F.lit(x0) + F.floor(F.col("id") / ny) * step).alias("x"),
                                       (F.lit(y0) + (F.col("id") % ny) * step).alias("y"))
    margin = model.margin(F.array("x", "y"))
    return mesh.select(F.lit(columns[0]).alias("x_feature"), F.lit(columns[1]).alias("y_feature"), "x", "y",
                       margin.alias("margin"), F.when(margin > 0, 1).otherwise(0).alias("prediction"))


def model_chain(spark: SparkSession, base_dir: str, n_folds: int = 5, seed: int = 1, C: float = 1.0,
                components: int | None = 15) -> DataFrame:
    """Out-of-fold margins of scaler -> PCA -> weighted logistic, all refitted per fold."""
    from fallwatch.operators.decomposition import project_by_model
    table = run_feature_job(spark, base_dir)["features"]
    data = weighted(splits.stratified_folds(fit_rows(table), k=n_folds, seed=seed))
    models = fit_fold_pcas(data, DIM, "fold", folds=list(range(n_folds)))
    k = components or DIM
    copies = data.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
    projected = project_by_model(copies, model_table(spark, models, k), "model").withColumn("features", F.col("pcs"))
    out = None
    for f in range(n_folds):
        rows = projected.filter(F.col("model") == f)
        model = mdl.fit_logistic(rows.filter(F.col("fold") != f), C, "l2")
        margin = model.margin(F.col("features"))
        part = rows.filter(F.col("fold") == f).select(
            "recording_id", F.col("fold").cast("int").alias("fold"), "label", margin.alias("margin"),
            F.when(margin > 0, 1).otherwise(0).alias("prediction"))
        out = part if out is None else out.unionByName(part)
    return out
