"""Feature table, splits, scaling and PCA: SQL where it can state the result, NumPy otherwise."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fallwatch.functions.channels import FEATURE_NAMES
from fallwatch.operators import splits
from fallwatch.operators.decomposition import fit_fold_pcas, fit_pca
from fallwatch.operators.scaling import fit_scaler, standardize
from fallwatch.plans import feature_table as ft
from tests.support import assert_matches_sql

JOBS = [
    ("build_feature_table", ft.BUILD_FEATURE_TABLE_SQL),
    ("assemble_features", ft.ASSEMBLE_FEATURES_SQL),
    ("class_weights", ft.CLASS_WEIGHTS_SQL),
    ("standardize", ft.STANDARDIZE_SQL),
    ("stratified_holdout", ft.STRATIFIED_HOLDOUT_SQL),
    ("stratified_folds", ft.STRATIFIED_FOLDS_SQL),
    ("ordered_folds", ft.ORDERED_FOLDS_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(ft, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", JOBS[3:], ids=[j[0] for j in JOBS[3:]])
def test_job_matches_sql(spark, sf_mid, name, sql):
    assert_matches_sql(getattr(ft, name)(spark, sf_mid), sf_mid, sql)


def test_scaler_small_cases(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    got = [r["features"] for r in standardize(df, fit_scaler(df, 2)).collect()]
    assert sorted(got) == [[-1.0, 0.0], [1.0, 0.0]]


def test_folds_keep_class_shares_and_survive_repartitioning(spark):
    rows = [(f"id{i:03d}", int(i % 4 == 0)) for i in range(103)]
    df = spark.createDataFrame(rows, "recording_id string, label int")
    a = {r[0]: r[2] for r in splits.stratified_folds(df.repartition(5), k=10, seed=3).collect()}
    b = {r[0]: r[2] for r in splits.stratified_folds(df.repartition(2), k=10, seed=3).collect()}
    assert a == b
    for label in (0, 1):
        sizes = np.bincount([a[i] for i, y in rows if y == label], minlength=10)
        assert sizes.max() - sizes.min() <= 1
    ordered = splits.ordered_folds(df, k=10).collect()
    zeros = sorted((r["recording_id"], r["fold"]) for r in ordered if r["label"] == 0)
    folds = [f for _, f in zeros]
    assert folds == sorted(folds) and np.bincount(folds)[0] >= np.bincount(folds)[-1]


def _random_rows(spark, n=40, dim=6, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim)) * np.arange(1, dim + 1) + 100.0
    x[:, 2] = x[:, 0] * 2 + rng.normal(scale=0.01, size=n)
    rows = [(f"r{i}", i % 4, [float(v) for v in x[i]]) for i in range(n)]
    return x, spark.createDataFrame(rows, "recording_id string, fold int, features array<double>")


def _numpy_pca(x):
    z = (x - x.mean(0)) / x.std(0)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(values)[::-1]
    return values[order], vectors[:, order]


def test_pca_matches_numpy_eigh(spark):
    x, df = _random_rows(spark)
    model = fit_pca(df, x.shape[1])
    values, vectors = _numpy_pca(x)
    assert np.allclose(model.eigenvalues, values, atol=1e-8)
    for c in range(x.shape[1]):
        assert min(np.abs(model.components[:, c] - vectors[:, c]).max(),
                   np.abs(model.components[:, c] + vectors[:, c]).max()) < 1e-6
        assert model.components[np.argmax(np.abs(model.components[:, c])), c] > 0


def test_fold_pcas_equal_separate_fits(spark):
    x, df = _random_rows(spark)
    models = fit_fold_pcas(df, x.shape[1], "fold", folds=[0, 1, 2, 3])
    for f in range(4):
        keep = np.array([i % 4 != f for i in range(len(x))])
        values, _ = _numpy_pca(x[keep])
        assert np.allclose(models[f].eigenvalues, values, atol=1e-8)
        assert np.allclose(models[f].mean, x[keep].mean(0))


def test_variance_ratios_sum_to_one(spark, sf_small):
    rows = ft.pca_variance(spark, sf_small).orderBy("component").collect()
    assert rows and rows[-1]["cumulative"] == pytest.approx(1.0)
    assert all(r["ratio"] >= 0 for r in rows)
    loadings = ft.pca_loadings(spark, sf_small)
    sq = loadings.groupBy("component").agg(F.sum(F.col("loading") ** 2).alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sq)
    assert loadings.select("feature").distinct().count() == len(FEATURE_NAMES)
