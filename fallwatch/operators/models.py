"""Weighted linear classifiers, kernel and forest models over feature arrays.

Conventions: ``features`` is an array<double>, ``label`` 0/1, ``weight`` the
training weight.  For the penalised objectives ``C * sum(w * loss) + penalty``
MLlib minimises ``sum(w * loss) / W + regParam * penalty`` (W = total weight),
so ``regParam = 1 / (C * W)``; W is recomputed for every fit set.

Fitted linear models are coefficient vectors, small enough for the driver,
and are applied back as column expressions, keeping scoring JVM-side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fallwatch.operators.hinge import fit_hinge

INTERCEPT = "(intercept)"
ZERO_BELOW = 1e-6


@dataclass
class LinearModel:
    coefficients: np.ndarray
    intercept: float

    def margin(self, features: Column) -> Column:
        coefs = F.array(*[F.lit(float(v)) for v in self.coefficients])
        dot = F.aggregate(F.zip_with(features, coefs, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return dot + F.lit(float(self.intercept))


ROWS_PER_PARTITION = 5_000


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Cache a fit set in as many partitions as its row count needs.

    Every optimiser iteration is one Spark job over the fit set; a small set
    in many partitions spends its time launching tasks, a large one keeps
    one partition per ``rows_per_partition`` rows.
    """
    rows = df.count()
    parts = max(1, -(-rows // rows_per_partition))
    return df.repartition(parts).cache()


def total_weight(df: DataFrame, weight: str = "weight") -> float:
    return float(df.agg(F.sum(weight)).first()[0] or 0.0)


def _vectors(df: DataFrame, constant: bool = False) -> DataFrame:
    """Columns for MLlib's fits; ``constant`` appends a feature of 1 that is penalised like any other.

    MLlib gives a column that never varies the coefficient 0.  Half of the rows are therefore mirrored,
    features and class alike, which leaves every row's loss as it is.
    """
    label = F.col("label").cast("double")
    if not constant:
        return df.select(array_to_vector("features").alias("fv"), label.alias("label"),
                         F.col("weight").cast("double").alias("weight"))
    mirrored = F.pmod(F.xxhash64("features"), F.lit(2)) == 1
    sign = F.when(mirrored, -1.0).otherwise(1.0)
    feats = F.transform(F.concat("features", F.array(F.lit(1.0))), lambda x: x * sign)
    return df.select(array_to_vector(feats).alias("fv"), F.when(mirrored, 1 - label).otherwise(label).alias("label"),
                     F.col("weight").cast("double").alias("weight"))


def fit_logistic(df: DataFrame, C: float, penalty: str = "l2", max_iter: int = 1000,
                 tol: float = 1e-10) -> LinearModel:
    """Weighted logistic regression.

    L2: 0.5 |beta|^2 + C sum w log(1 + exp(-y m)), intercept free.
    L1: |beta|_1 + |b| + C sum w log(...), the intercept penalised like a
    feature of constant 1 (fitted as one, without a free intercept).
    """
    W = total_weight(df)
    if penalty == "l2":
        lr = LogisticRegression(featuresCol="fv", labelCol="label", weightCol="weight", family="binomial",
                                regParam=1.0 / (C * W), elasticNetParam=0.0, standardization=False,
                                fitIntercept=True, maxIter=max_iter, tol=tol)
        model = lr.fit(_vectors(df))
        return LinearModel(model.coefficients.toArray(), float(model.intercept))
    lr = LogisticRegression(featuresCol="fv", labelCol="label", weightCol="weight", family="binomial",
                            regParam=1.0 / (C * W), elasticNetParam=1.0, standardization=False,
                            fitIntercept=False, maxIter=max_iter, tol=tol)
    coefs = lr.fit(_vectors(df, constant=True)).coefficients.toArray()
    coefs = np.where(np.abs(coefs) < ZERO_BELOW, 0.0, coefs)
    return LinearModel(coefs[:-1], float(coefs[-1]))


def fit_linear_svm(df: DataFrame, C: float) -> LinearModel:
    """0.5 |beta|^2 + C sum w max(0, 1 - y m), intercept free."""
    return LinearModel(*fit_hinge(df, C))


# ---------------------------------------------------------------------------
# Least squares on +-1 targets, solved exactly from second moments.

def class_moments(df: DataFrame, dim: int, group: str | None = None, center: np.ndarray | None = None):
    """Per (group, label): sums of outer products of [x - center, 1], from one pass.

    Weights and +-1 targets depend only on the label, so these unweighted
    per-class sums give every weighted second moment a least-squares fit needs.
    """
    from fallwatch.operators.decomposition import moment_sums
    key = F.col("label") if group is None else F.col(group) * 2 + F.col("label")
    sums = moment_sums(df.withColumn("_gl", key), dim, "_gl", center=center)
    out: dict = {}
    for gl, gram in sums.items():
        g, label = (0, gl) if group is None else divmod(gl, 2)
        out.setdefault(g, {})[label] = gram
    return out


def solve_least_squares(per_label: dict, mean: np.ndarray, scale: np.ndarray, center: np.ndarray,
                        alpha: float, penalty: str, weights: dict[int, float],
                        start: LinearModel | None = None) -> LinearModel:
    """Exact minimiser of (1/n) sum w 0.5 (y - beta.z - b)^2 + alpha * pen(beta).

    z = (x - mean) / scale.  The per-label moment sums of [x - center, 1] are
    mapped to [z, 1] by an affine transform, so no second pass over the data
    is needed for any fold, penalty or alpha.
    """
    dim = len(mean)
    shift = (mean - center) / scale
    M = np.zeros((dim + 1, dim + 1))
    M[:dim, :dim] = np.diag(1.0 / scale)
    M[:dim, dim] = -shift
    M[dim, dim] = 1.0
    Q = np.zeros((dim + 1, dim + 1))
    c = np.zeros(dim + 1)
    n = 0.0
    for label, gram in per_label.items():
        w = weights[label]
        y = 1.0 if label == 1 else -1.0
        G = M @ gram @ M.T
        Q += w * G
        c += w * y * G[:, dim]
        n += gram[dim, dim]
    if penalty == "l2":
        reg = np.eye(dim + 1) * (n * alpha)
        reg[dim, dim] = 0.0
        theta = np.linalg.lstsq(Q + reg, c, rcond=None)[0]
        return LinearModel(theta[:dim], float(theta[dim]))
    # The best intercept is linear in the coefficients, which leaves a problem in these alone.
    inner, total, cross = Q[:dim, :dim], Q[dim, dim], Q[:dim, dim]
    beta = lasso(inner - np.outer(cross, cross) / total, c[:dim] - cross * c[dim] / total, n * alpha,
                 None if start is None else start.coefficients)
    return LinearModel(beta, float((c[dim] - cross @ beta) / total))


def lasso(A: np.ndarray, c: np.ndarray, penalty: float, start: np.ndarray | None = None,
          tol: float = 1e-8, max_steps: int = 500_000) -> np.ndarray:
    """Minimiser of 0.5 x.A.x - c.x + penalty |x|_1 for a positive semidefinite ``A``.

    Accelerated proximal gradient steps find which coefficients are not 0 and their signs; the linear
    system for these then gives their exact values.  If ``max_steps`` are not enough, as with features that
    depend on each other, ``lasso_by_signs`` goes on from there.  Returns only a point whose optimality conditions
    hold within ``tol`` of the penalty, or within rounding, and raises otherwise.
    """
    step = 1 / max(np.linalg.eigvalsh(A)[-1], 1e-300)

    def violation(x: np.ndarray) -> float:
        slope = A @ x - c
        return float(np.where(x != 0, np.abs(slope + penalty * np.sign(x)), np.abs(slope) - penalty).max())

    x = np.zeros(len(c)) if start is None else start.copy()
    ahead, momentum = x, 1.0
    for k in range(max_steps):
        moved = ahead - step * (A @ ahead - c)
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        if (ahead - new) @ (new - x) > 0:
            momentum = 1.0
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        ahead, x, momentum = new + (momentum - 1) / following * (new - x), new, following
        if k % 100 == 0:
            used = np.flatnonzero(x)
            exact = np.zeros_like(x)
            exact[used] = np.linalg.lstsq(A[np.ix_(used, used)], c[used] - penalty * np.sign(x[used]), rcond=None)[0]
            for point in (exact, x):
                if violation(point) <= tol * penalty:
                    return point
    return lasso_by_signs(A, c, penalty, x, tol)


def lasso_by_signs(A: np.ndarray, c: np.ndarray, penalty: float, start: np.ndarray, tol: float = 1e-8,
                   max_steps: int = 10_000) -> np.ndarray:
    """The minimiser that ``lasso`` looks for, found by a search over the signs of the coefficients.

    Every step solves for the coefficients in use with their signs held, and stops on the way at the best point
    where one changes its sign.  When all in use are optimal, the worst of the others joins them.
    """
    x, eps = start.copy(), np.finfo(float).eps
    # Moves without curvature, along features that depend on each other, get a finite length.
    ridge = 1e-14 * np.linalg.eigvalsh(A)[-1]
    for _ in range(max_steps):
        slope = A @ x - c
        rounding = 4 * eps * len(c) * (np.abs(A) @ np.abs(x) + np.abs(c)).max()
        off = np.where(x != 0, np.abs(slope + penalty * np.sign(x)), np.abs(slope) - penalty)
        if off.max() <= tol * penalty + rounding:
            return x
        sign = np.sign(x)
        if not (off[x != 0] > tol * penalty + rounding).any():
            joins = np.argmax(off)
            sign[joins] = -np.sign(slope[joins])
        used, move = np.flatnonzero(sign), np.zeros_like(x)
        move[used] = np.linalg.solve(A[np.ix_(used, used)] + ridge * np.eye(len(used)), -(slope + penalty * sign)[used])
        crossing = np.divide(-x, move, out=np.ones_like(x), where=move != 0)
        crossing[(crossing <= 0) | (crossing > 1)] = 1.0
        points = [np.where((crossing == t) & (t < 1), 0.0, x + t * move) for t in np.unique(np.append(crossing, 1.0))]
        changes = [(q - x) @ slope + 0.5 * (q - x) @ A @ (q - x) + penalty * (np.abs(q).sum() - np.abs(x).sum())
                   for q in points]
        x = points[int(np.argmin(changes))]
    raise RuntimeError(f"the L1 fit is not optimal after {max_steps} steps")


# ---------------------------------------------------------------------------
# Gaussian-kernel SVM through a Nystroem feature map.

@dataclass
class KernelMap:
    """phi(x) = exp(-gamma |x - l|^2)_l @ proj for landmark rows l."""
    landmarks: np.ndarray
    proj: np.ndarray
    gamma: float

    def features(self, df: DataFrame, features: str = "features", out: str = "phi") -> DataFrame:
        spark = df.sparkSession
        shared = spark.sparkContext.broadcast((self.landmarks, self.proj, self.gamma))
        out_schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
        cols = df.columns

        def apply(batches):
            import pandas as pd
            lm, proj, gamma = shared.value
            for pdf in batches:
                x = np.stack(pdf[features].to_numpy()) if len(pdf) else np.zeros((0, lm.shape[1]))
                sq = (x * x).sum(1)[:, None] + (lm * lm).sum(1)[None, :] - 2 * x @ lm.T
                phi = np.exp(-gamma * np.clip(sq, 0.0, None)) @ proj
                yield pd.concat([pdf[cols].reset_index(drop=True),
                                 pd.Series(list(phi), name=out)], axis=1)
        return df.mapInPandas(apply, out_schema)


MAX_LANDMARKS = 300


def pick_landmarks(train: DataFrame, max_landmarks: int = MAX_LANDMARKS) -> np.ndarray:
    """Feature rows of the training rows with the smallest id hashes, at most ``max_landmarks``."""
    picked = (train.select("features", F.md5(F.col("recording_id")).alias("_h"))
              .orderBy("_h").limit(max_landmarks).collect())
    return np.array([r["features"] for r in picked], dtype=float)


def kernel_map(lm: np.ndarray, gamma: float) -> KernelMap:
    """Nystroem map for landmark rows ``lm`` (in the space the kernel is taken in)."""
    sq = (lm * lm).sum(1)[:, None] + (lm * lm).sum(1)[None, :] - 2 * lm @ lm.T
    K = np.exp(-gamma * np.clip(sq, 0.0, None))
    values, vectors = np.linalg.eigh(K)
    keep = values > 1e-10 * max(values.max(), 1e-300)
    proj = vectors[:, keep] / np.sqrt(values[keep])
    return KernelMap(lm, proj, gamma)


def fit_kernel_map(train: DataFrame, gamma: float, max_landmarks: int = MAX_LANDMARKS) -> KernelMap:
    """Landmarks are the training rows with the smallest id hashes, at most ``max_landmarks``.

    With every training row a landmark the map reproduces the kernel exactly
    on training rows; beyond the bound it is the Nystroem approximation.
    """
    return kernel_map(pick_landmarks(train, max_landmarks), gamma)


def fit_rbf_svm(train: DataFrame, C: float, gamma: float,
                max_landmarks: int = MAX_LANDMARKS) -> tuple[KernelMap, LinearModel]:
    kmap = fit_kernel_map(train, gamma, max_landmarks)
    mapped = kmap.features(train).withColumn("features", F.col("phi")).drop("phi").cache()
    model = fit_linear_svm(mapped, C)
    mapped.unpersist()
    return kmap, model


# ---------------------------------------------------------------------------
# Random forest on unscaled features.

def fit_forest(train: DataFrame, n_estimators: int = 100, max_depth: int = 5, min_samples_leaf: int = 1,
               min_info_gain: float = 0.0, seed: int = 42):
    """Bootstrap samples, Gini splits, square-root feature sampling per split."""
    rf = RandomForestClassifier(featuresCol="fv", labelCol="label", weightCol="weight",
                                numTrees=n_estimators, maxDepth=max_depth,
                                minInstancesPerNode=min_samples_leaf, minInfoGain=min_info_gain,
                                featureSubsetStrategy="sqrt", impurity="gini", bootstrap=True, seed=seed)
    return rf.fit(_vectors(train))


def forest_scores(model, df: DataFrame) -> DataFrame:
    """Adds score (positive-class probability) and prediction."""
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(df.withColumn("fv", array_to_vector("features")))
    return (scored.withColumn("score", F.get(vector_to_array("probability"), 1))
            .withColumn("prediction", F.col("prediction").cast("int"))
            .drop("fv", "rawPrediction", "probability"))
