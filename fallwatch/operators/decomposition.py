"""Scaler + principal components fitted from one distributed moment pass.

For each group (a whole fit set, or each cross-validation fold) one
aggregation sums the outer products of the feature vectors, augmented with a
constant 1 so the same pass yields counts and sums.  Each row emits the upper
triangle of its outer product and the partial aggregate combines them before
the shuffle, so only (groups x 2080) sums leave the executors.  Complements
(all folds but one) are differences of these sums, so every fold's scaler
and PCA come from a single pass.  The 63 x 63 eigen-decomposition runs on
the driver: its size depends on the feature count, never on the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.operators.scaling import safe_scale


@dataclass
class PcaModel:
    """Standardisation and principal axes of one fit set."""
    n: int
    mean: np.ndarray          # per feature
    scale: np.ndarray         # population std, 1 for constant features
    eigenvalues: np.ndarray   # min(n, d) values, descending, sample covariance of z
    components: np.ndarray    # d x min(n, d); column c is axis c, largest |entry| positive

    def top(self, k: int) -> np.ndarray:
        return self.components[:, :min(k, self.components.shape[1])]


def column_means(df: DataFrame, dim: int, features: str = "features") -> np.ndarray:
    row = df.agg(*[F.avg(F.get(F.col(features), i)).alias(f"m{i}") for i in range(dim)]).first()
    return np.array([row[f"m{i}"] or 0.0 for i in range(dim)], dtype=float)


def moment_sums(df: DataFrame, dim: int, group: str | None = None, features: str = "features",
                center: np.ndarray | None = None) -> dict:
    """Per group: the (dim+1) x (dim+1) sums of outer products of [x - center, 1]."""
    c = np.zeros(dim) if center is None else center
    shift = F.array(*[F.lit(float(v)) for v in c])
    aug = F.concat(F.transform(F.col(features), lambda x, i: x - F.get(shift, i)), F.array(F.lit(1.0)))
    key = [F.col(group).alias("_g")] if group else [F.lit(0).alias("_g")]
    first = df.select(*key, aug.alias("_y")).select(
        "_g", "_y", F.posexplode("_y").alias("_i", "_yi"))
    pairs = first.select(
        "_g", "_i", "_yi",
        F.posexplode(F.slice(F.col("_y"), F.col("_i") + 1, F.lit(dim + 1) - F.col("_i"))).alias("_o", "_yj"))
    sums = (pairs.groupBy("_g", "_i", "_o").agg(F.sum(F.col("_yi") * F.col("_yj")).alias("_s")).collect())
    out: dict = {}
    for r in sums:
        g = out.setdefault(r["_g"], np.zeros((dim + 1, dim + 1)))
        i, j = r["_i"], r["_i"] + r["_o"]
        g[i, j] = g[j, i] = r["_s"]
    return out


def fit_from_sums(gram: np.ndarray, center: np.ndarray) -> PcaModel:
    dim = gram.shape[0] - 1
    n = int(round(gram[dim, dim]))
    mu = gram[:dim, dim] / n
    cov_pop = gram[:dim, :dim] / n - np.outer(mu, mu)
    mean = mu + center
    std = np.sqrt(np.clip(np.diag(cov_pop), 0.0, None))
    scale = safe_scale(std, mean)
    cov_z = cov_pop * (n / max(n - 1, 1)) / np.outer(scale, scale)
    values, vectors = np.linalg.eigh((cov_z + cov_z.T) / 2)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    keep = min(n, dim)
    values, vectors = np.clip(values[:keep], 0.0, None), vectors[:, :keep]
    pivots = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[pivots, np.arange(keep)])
    signs[signs == 0] = 1.0
    return PcaModel(n, mean, scale, values, vectors * signs)


def fit_pca(df: DataFrame, dim: int, features: str = "features") -> PcaModel:
    """Scaler and all principal axes of one fit set (rows without null features)."""
    center = column_means(df, dim, features)
    sums = moment_sums(df, dim, None, features, center)
    if not sums:
        raise ValueError("the fit set is empty")
    return fit_from_sums(sums[0], center)


def fit_fold_pcas(df: DataFrame, dim: int, fold: str = "fold", features: str = "features",
                  folds: list[int] | None = None) -> dict[int, PcaModel]:
    """For every fold f, the scaler and PCA of all rows outside f, from one pass."""
    center = column_means(df, dim, features)
    sums = moment_sums(df, dim, fold, features, center)
    total = sum(sums.values())
    keys = folds if folds is not None else sorted(sums)
    return {f: fit_from_sums(total - sums.get(f, 0.0), center) for f in keys}


def standardized(features: Column, mean: Column, scale: Column) -> Column:
    return F.transform(features, lambda x, i: (x - F.get(mean, i)) / F.get(scale, i))


def projected(z: Column, components: Column) -> Column:
    """Dot product of z with each component (an array of arrays)."""
    return F.transform(components, lambda comp: F.aggregate(
        F.zip_with(z, comp, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v))


def literal_array(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def project_with(df: DataFrame, model: PcaModel, k: int, features: str = "features",
                 out: str = "pcs") -> DataFrame:
    comps = model.top(k)
    comp_col = F.array(*[literal_array(comps[:, c]) for c in range(comps.shape[1])])
    z = standardized(F.col(features), literal_array(model.mean), literal_array(model.scale))
    return df.withColumn(out, projected(z, comp_col))


def model_table(spark: SparkSession, models: dict[int, PcaModel], k: int, key: str = "model") -> DataFrame:
    """One row per fitted model with its scaler and top-k axes, for a join by key."""
    rows = [(int(m), [float(v) for v in pm.mean], [float(v) for v in pm.scale],
             [[float(v) for v in pm.top(k)[:, c]] for c in range(pm.top(k).shape[1])])
            for m, pm in models.items()]
    return spark.createDataFrame(
        rows, f"{key} int, _mean array<double>, _scale array<double>, _comps array<array<double>>")


def project_by_model(df: DataFrame, models: DataFrame, key: str = "model", features: str = "features",
                     out: str = "pcs") -> DataFrame:
    """Project each row with the model named in its ``key`` column.

    The model table holds one small row per fold, a size fixed by the fold
    count, so it is broadcast.
    """
    joined = df.join(F.broadcast(models), key)
    z = standardized(F.col(features), F.col("_mean"), F.col("_scale"))
    return joined.withColumn(out, projected(z, F.col("_comps"))).drop("_mean", "_scale", "_comps")
