"""Fits made together equal the single fits, which reach their optimum one by one."""

from __future__ import annotations

import numpy as np
import pytest

from fallwatch.operators import models as mdl
from fallwatch.operators.scaling import standardize


def test_l1_fit_with_dependent_features_of_many_rows():
    rng = np.random.default_rng(8)
    x = rng.normal(0, 1, (400, 30))
    x = np.column_stack([x, x[:, :15] - x[:, 15:], x[:, :15] + 1e-4 * rng.normal(0, 1, (400, 15))])
    A, c = 1e5 * x.T @ x, 1e5 * x.T @ (x[:, 0] + rng.normal(0, 1, 400))
    for found in (mdl.lasso(A, c, 1.0, max_steps=1000), mdl.lasso_by_signs(A, c, 1.0, np.zeros(60))):
        slope = A @ found - c
        assert np.abs(slope + np.sign(found))[found != 0].max() < 1e-3
        assert np.abs(slope[found == 0]).max(initial=0) < 1 + 1e-3
