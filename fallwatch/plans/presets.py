"""Parameter grids and sweeps used by the tuning and validation-curve jobs.

Each search names its fold scheme (count, shuffled or not, seed).  Grids are
lists of candidate dicts in grid order; the candidate number is the index.
"""

from __future__ import annotations

from itertools import product


def logspace(start: float, stop: float, num: int) -> list[float]:
    """``num`` values from 10**start to 10**stop, evenly spaced in the exponent."""
    if num == 1:
        return [10.0 ** start]
    return [10.0 ** (start + (stop - start) * i / (num - 1)) for i in range(num)]


# Search grids: family -> (candidates, folds, seed); seed None means unshuffled folds.
SVM_LINEAR_C = [i / 1000 for i in range(1, 11)]
SVM_RBF_C = [0.1, 0.25, 0.5, 0.9]
SVM_RBF_GAMMA = [0.001, 0.0025, 0.003]
SVM_GRID = ([{"kernel": "linear", "C": c} for c in SVM_LINEAR_C]
            + [{"kernel": "rbf", "C": c, "gamma": g} for c, g in product(SVM_RBF_C, SVM_RBF_GAMMA)])

LOGISTIC_C = [0.09, 0.1, 0.2, 0.3]
LOGISTIC_GRID = [{"penalty": pen, "C": c} for pen in ("l2", "l1") for c in LOGISTIC_C]

ADALINE_L1_ALPHA = [0.0005, 0.001, 0.0025, 0.005, 0.0075, 0.01]
ADALINE_L2_ALPHA = [0.1, 0.2, 0.4, 0.6, 0.8, 1.0]
ADALINE_GRID = ([{"penalty": "l1", "alpha": a} for a in ADALINE_L1_ALPHA]
                + [{"penalty": "l2", "alpha": a} for a in ADALINE_L2_ALPHA])

KNN_GRID = [{"n_neighbors": k, "p": p} for k in range(10, 25) for p in (1, 2)]
KNN_COMPONENTS = 15

FOREST_GRID = [{"n_estimators": t, "max_depth": d, "min_samples_leaf": leaf, "ccp_alpha": a}
               for t, d, leaf, a in product([25, 50, 75, 100], [2, 3, 4], [2, 4, 6], [0.001, 0.002])]

SEARCHES = {
    "svm": (SVM_GRID, 10, 1),
    "logistic": (LOGISTIC_GRID, 10, 1),
    "adaline": (ADALINE_GRID, 10, 1),
    "knn": (KNN_GRID, 10, None),
    "forest": (FOREST_GRID, 10, 42),
}

# Validation-curve sweeps: family -> (list of (curve name, candidates), folds, seed).
SVM_CURVE_C = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
SVM_GAMMA_SWEEP = logspace(-4, 0, 100)
CURVES = {
    "svm": ([("rbf_gamma", [{"kernel": "rbf", "C": 0.1, "gamma": g} for g in SVM_GAMMA_SWEEP]),
             ("rbf_C", [{"kernel": "rbf", "C": c, "gamma": 0.005} for c in SVM_CURVE_C]),
             ("linear_C", [{"kernel": "linear", "C": c} for c in SVM_CURVE_C])], 5, 17),
    "logistic": ([("l2_C", [{"penalty": "l2", "C": c} for c in SVM_CURVE_C]),
                  ("l1_C", [{"penalty": "l1", "C": c} for c in SVM_CURVE_C])], 5, 1),
    "adaline": ([("l1_alpha", [{"penalty": "l1", "alpha": a} for a in logspace(-2, 0, 20)]),
                 ("l2_alpha", [{"penalty": "l2", "alpha": a} for a in logspace(-2, 2, 20)])], 5, 1),
    "knn": ([("p1", [{"n_neighbors": k, "p": 1} for k in range(1, 25)]),
             ("p2", [{"n_neighbors": k, "p": 2} for k in range(1, 25)])], 5, 42),
    "forest": ([("depth", [{"n_estimators": 20, "max_depth": d} for d in [1, *range(2, 21, 2)]]),
                ("trees", [{"n_estimators": t, "max_depth": 4} for t in [10, 50, 100, 150, 200, 300, 400]])],
               10, 42),
}

# Training weight of the fall class relative to non-falls, per family.
CLASS_WEIGHT = {"svm": 10.0, "logistic": 10.0, "adaline": 10.0, "knn": 1.0, "forest": 1.0}
