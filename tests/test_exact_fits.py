"""The hinge and L1 least-squares fits reach the minimisers that define them."""

import numpy as np
import pytest

from fallwatch.functions.channels import FEATURE_NAMES
from fallwatch.operators.hinge import fit_hinge
from fallwatch.plans import models


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def fit_set(request, spark, sf_mid):
    rows, _ = models.scaled_sets(spark, sf_mid.replace("sf0.01", request.param))
    local = rows.select("features", "label", "weight").toPandas()
    return rows, np.stack(local["features"]), np.where(local["label"] == 1, 1.0, -1.0), local["weight"].to_numpy()


def test_hinge_fit_has_a_dual_certificate(fit_set):
    rows, x, y, w = fit_set
    beta, intercept = fit_hinge(rows, 1.0)
    margin = y * (x @ beta + intercept)
    # Only rows at or within the margin may shape the coefficients; their shares are solved for here.
    inside, edge = margin < 1 - 1e-3, np.abs(margin - 1) <= 1e-3
    fixed = (w * y * inside) @ np.column_stack([x, np.ones(len(x))])
    sides = (y[:, None] * np.column_stack([x, np.ones(len(x))]))[edge]
    share = np.linalg.lstsq(sides.T, np.append(beta, 0.0) - fixed, rcond=None)[0]
    assert np.allclose(sides.T @ share + fixed, np.append(beta, 0.0), atol=1e-2 * np.abs(beta).max())
    assert (share > -1e-2).all() and (share < w[edge] + 1e-2).all()


@pytest.mark.parametrize("alpha", [0.001, 0.01])
def test_l1_least_squares_is_optimal(fit_set, alpha):
    rows, x, y, w = fit_set
    model = models.fit_adaline(rows, alpha, "l1")
    beta = model.coefficients
    assert len(beta) == len(FEATURE_NAMES)
    residual = w * (x @ beta + model.intercept - y)
    slope = x.T @ residual / len(x)
    violation = np.where(beta != 0, np.abs(slope + alpha * np.sign(beta)), np.abs(slope) - alpha)
    assert violation.max() < 1e-6 * alpha
    assert abs(residual.mean()) < 1e-9
