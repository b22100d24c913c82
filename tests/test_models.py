"""Classifier fits against optimality conditions, closed forms and separable toy data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fallwatch.functions.channels import FEATURE_NAMES
from fallwatch.operators import models as mdl
from fallwatch.plans import models


def _fit_arrays(spark, base_dir):
    fit, _ = models.scaled_sets(spark, base_dir)
    rows = fit.collect()
    z = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    w = np.array([r["weight"] for r in rows])
    return z, y, w


def _coefs(df):
    table = {r["feature"]: r["coefficient"] for r in df.collect()}
    beta = np.array([table[n] for n in FEATURE_NAMES])
    return beta, table.get(mdl.INTERCEPT)


def test_adaline_l2_matches_closed_form(spark, sf_mid):
    z, y, w = _fit_arrays(spark, sf_mid)
    alpha = 0.05
    beta, b = _coefs(models.adaline_l2(spark, sf_mid, alpha=alpha))
    t = np.where(y == 1, 1.0, -1.0)
    A = np.hstack([z, np.ones((len(z), 1))])
    reg = np.eye(A.shape[1]) * len(z) * alpha
    reg[-1, -1] = 0
    want = np.linalg.lstsq(A.T @ (w[:, None] * A) + reg, A.T @ (w * t), rcond=None)[0]
    assert np.allclose(beta, want[:-1], atol=1e-6) and b == pytest.approx(want[-1], abs=1e-6)


def test_adaline_l1_satisfies_optimality(spark, sf_mid):
    z, y, w = _fit_arrays(spark, sf_mid)
    alpha = 0.01
    beta, b = _coefs(models.adaline_l1(spark, sf_mid, alpha=alpha))
    t = np.where(y == 1, 1.0, -1.0)
    r = t - z @ beta - b
    grad = -(z * (w * r)[:, None]).sum(0) / len(z)
    assert abs((w * r).sum()) / len(z) < 1e-6
    active = beta != 0
    assert np.allclose(grad[active], -alpha * np.sign(beta[active]), atol=1e-5)
    assert np.all(np.abs(grad[~active]) <= alpha + 1e-5)
    assert (~active).sum() > 0


def test_logistic_l2_gradient_vanishes(spark, sf_mid):
    z, y, w = _fit_arrays(spark, sf_mid)
    C = 1.0
    beta, b = _coefs(models.logistic_l2(spark, sf_mid, C=C))
    t = np.where(y == 1, 1.0, -1.0)
    m = z @ beta + b
    s = -t / (1 + np.exp(t * m))
    grad = beta + C * (z * (w * s)[:, None]).sum(0)
    assert np.abs(grad).max() < 1e-3 * max(1.0, np.abs(beta).max())
    assert abs(C * (w * s).sum()) < 1e-3


def test_logistic_l1_is_sparse(spark, sf_mid):
    beta, b = _coefs(models.logistic_l1(spark, sf_mid, C=0.05))
    assert (beta == 0).sum() > DIM_HALF


DIM_HALF = len(FEATURE_NAMES) // 2


def test_rbf_separates_rings_where_linear_cannot(spark):
    rng = np.random.default_rng(0)
    angle = rng.uniform(0, 2 * np.pi, 120)
    radius = np.where(np.arange(120) % 2 == 0, 1.0, 3.0) + rng.normal(scale=0.1, size=120)
    x = np.c_[radius * np.cos(angle), radius * np.sin(angle)]
    labels = (np.arange(120) % 2 == 0).astype(int)
    df = spark.createDataFrame([(f"p{i:03d}", [float(v) for v in x[i]], int(labels[i]), 1.0) for i in range(120)],
                               "recording_id string, features array<double>, label int, weight double")
    kmap, model = mdl.fit_rbf_svm(df, C=10.0, gamma=1.0)
    pred = kmap.features(df).select("label", (model.margin(F.col("phi")) > 0).cast("int").alias("p"))
    rbf_acc = pred.filter(F.col("label") == F.col("p")).count() / 120
    linear = mdl.fit_linear_svm(df, 10.0)
    lin = df.select("label", (linear.margin(F.col("features")) > 0).cast("int").alias("p"))
    lin_acc = lin.filter(F.col("label") == F.col("p")).count() / 120
    assert rbf_acc > 0.95 and lin_acc < 0.9


def test_forest_importances_sum_to_one(spark, sf_small):
    rows = models.feature_importance(spark, sf_small, n_estimators=10, max_depth=3).collect()
    assert len(rows) == len(FEATURE_NAMES)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    ranked = sorted(rows, key=lambda r: r["rank"])
    assert [r["importance"] for r in ranked] == sorted((r["importance"] for r in rows), reverse=True)


def test_predict_scores_laws(spark, sf_mid):
    rows = models.predict_scores(spark, sf_mid).collect()
    assert rows
    for r in rows:
        assert (r["probability"] > 0.5) == (r["prediction"] == 1)
