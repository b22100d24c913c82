"""The L1 logistic fit meets the optimality conditions of its objective, the intercept's included."""

from __future__ import annotations

import numpy as np

from fallwatch.operators.models import fit_logistic


def test_l1_minimiser_penalises_the_intercept_like_a_feature(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4))
    y = (x[:, 0] - 1.5 + rng.normal(size=300) > 0).astype(int)
    w = np.where(y == 1, 1.5, 1.0)
    df = spark.createDataFrame([(r.tolist(), int(a), float(b)) for r, a, b in zip(x, y, w)],
                               "features array<double>, label int, weight double")
    C = 1.0
    model = fit_logistic(df, C, "l1")
    beta = np.append(model.coefficients, model.intercept)
    design = np.column_stack([x, np.ones(300)])
    gradient = C * design.T @ (w * (1 / (1 + np.exp(-design @ beta)) - y))
    assert abs(beta[-1]) > 0.01
    held = beta != 0
    assert np.allclose(gradient[held], -np.sign(beta[held]), atol=1e-3)
    assert (np.abs(gradient[~held]) <= 1 + 1e-3).all()
