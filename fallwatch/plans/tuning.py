"""Cross-validated searches, validation curves and held-out reports per model family.

For every fold f and candidate, the model chain (scaler, then classifier) is
fitted on the training recordings outside f and scores all of them: rows in
f give the validation F2, the others the training F2.  A fitted linear model
on z-scored features is folded back into raw-feature coefficients, so scoring
every row under every (fold, candidate) model is a join with one small
coefficient table, whose size is fixed by the grid and fold count.

Least-squares candidates are solved on the driver from per-(fold, class)
moment sums of one pass, and other linear candidates are fitted together.
Forests grow concurrently from a thread pool, since each is a short
distributed job.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import classification as cls
from fallwatch.functions.channels import FEATURE_NAMES
from fallwatch.operators import batched, forests
from fallwatch.operators import evaluation as ev
from fallwatch.operators import models as mdl
from fallwatch.operators import splits
from fallwatch.operators.decomposition import column_means, fit_fold_pcas, fit_pca
from fallwatch.operators.joint import Fit, fit_together
from fallwatch.plans.feature_table import DIM, fit_rows, run_feature_job, held_out_rows
from fallwatch.plans.models import importance_table
from fallwatch.plans.presets import CLASS_WEIGHT, CURVES, SEARCHES
from fallwatch.session import scratch_path
from fallwatch.sources.sinks import store, write_results

THREADS = 8
SEARCH_ITER, SEARCH_TOL = 100, 1e-6
ROWS_FOR_ALL_MODELS = 250


def params_text(params: dict) -> str:
    return ";".join(f"{k}={v}" for k, v in params.items())


def _raw_space(model: mdl.LinearModel, mean: np.ndarray, scale: np.ndarray) -> tuple[list[float], float]:
    w = model.coefficients / scale
    return [float(v) for v in w], float(model.intercept - w @ mean)


def _weighted(df: DataFrame, family: str) -> DataFrame:
    return df.withColumn("weight", F.when(F.col("label") == 1, F.lit(CLASS_WEIGHT[family])).otherwise(F.lit(1.0)))


def linear_models(family: str, data: DataFrame, n_folds: int, candidates: list[dict],
                  max_iter: int = SEARCH_ITER, tol: float = SEARCH_TOL, refit: bool = True) -> dict:
    """(fold, candidate) -> fitted model, each fitted on the rows outside the fold.

    Fold -1 is the refit on all rows.
    """
    folds = list(range(n_folds))
    scalers = fit_fold_pcas(data, DIM, "fold", folds=folds)
    scalers[-1] = fit_pca(data, DIM)
    weighted = mdl.sized(_weighted(data, family))
    jobs = [(f, c) for f in [*folds, *([-1] if refit else [])] for c in range(len(candidates))]
    if family == "adaline":
        center = column_means(data, DIM)
        moments = mdl.class_moments(data, DIM, "fold", center)
        total = {lab: sum(m[lab] for m in moments.values() if lab in m) for lab in (0, 1)}
        weights = {0: 1.0, 1: CLASS_WEIGHT[family]}
        out = {}
        # Per fold and penalty, alphas run from strong to weak, each solve warm-started
        # from the previous one (a regularisation path).
        order = sorted(jobs, key=lambda j: (j[0], candidates[j[1]]["penalty"], -candidates[j[1]]["alpha"]))
        previous = {}
        for f, c in order:
            part = {lab: total[lab] - moments.get(f, {}).get(lab, 0.0) for lab in (0, 1)}
            part = {lab: g for lab, g in part.items() if np.asarray(g).any()}
            sc = scalers[f]
            p = candidates[c]
            key = (f, p["penalty"])
            model = mdl.solve_least_squares(part, sc.mean, sc.scale, center, p["alpha"], p["penalty"], weights,
                                            start=previous.get(key))
            previous[key] = model
            out[(f, c)] = ("linear", model, sc)
        weighted.unpersist()
        return out

    out = {}
    # A row takes part in every model, so tasks get few rows, but no more tasks than run at once.
    spread = mdl.sized(weighted, max(ROWS_FOR_ALL_MODELS, -(-weighted.count() // data.sparkSession.sparkContext.defaultParallelism)))
    # Linear models of every fold and candidate are fitted together, each to a proven gap.
    linear = [(f, c) for f, c in jobs if candidates[c].get("kernel", "linear") == "linear"]
    if linear:
        loss = "logistic" if family == "logistic" else "hinge"
        sets = F.array_except(F.sequence(F.lit(0), F.lit(n_folds)), F.array("fold"))
        # The last set has the rows of all folds.
        fits = [Fit(f if f >= 0 else n_folds, loss, candidates[c]["C"], penalty=candidates[c].get("penalty", "l2"))
                for f, c in linear]
        for job, scorer in zip(linear, fit_together(spread.withColumn("sets", sets), fits, n_folds + 1)):
            out[job] = ("linear", scorer.model, scorer.scaler)

    # Kernel models advance together too, one pass per optimiser step.
    together = [j for j in jobs if j not in out]
    if together:
        specs = {}
        landmarks = {}
        maps = {}
        for i, (f, c) in enumerate(together):
            p = candidates[c]
            sc = scalers[f]
            if f not in landmarks:
                pool_rows = weighted.filter(F.col("fold") != f) if f >= 0 else weighted
                landmarks[f] = (mdl.pick_landmarks(pool_rows) - sc.mean) / sc.scale
            if (f, p["gamma"]) not in maps:
                maps[f, p["gamma"]] = mdl.kernel_map(landmarks[f], p["gamma"])
            kmap = maps[f, p["gamma"]]
            specs[i] = batched.Spec(f, "hinge", p["C"], sc.mean, sc.scale, kmap.landmarks, kmap.proj, kmap.gamma)
        thetas = batched.train(spread, specs, max_steps=max_iter, tol=tol)
        for i, job in enumerate(together):
            out[job] = ("kernel", (specs[i], thetas[i]), scalers[job[0]])
    spread.unpersist()
    weighted.unpersist()
    return out


def linear_scores(spark: SparkSession, data: DataFrame, fitted: dict, folds: list[int]) -> DataFrame:
    """Margins of every row under every (fold, candidate) model: model, candidate, recording_id, label,
    row_fold, margin."""
    rows = []
    kernel = []
    for (f, c), (kind, model, sc) in fitted.items():
        if f not in folds:
            continue
        if kind == "linear":
            w, b = _raw_space(model, sc.mean, sc.scale)
            rows.append((f, c, w, b))
        else:
            kernel.append((f, c, *model))
    out = None
    if rows:
        coef = spark.createDataFrame(rows, "fold_model int, candidate int, w array<double>, b double")
        joined = data.withColumn("fold_model", F.explode(F.array(*[F.lit(f) for f in sorted({r[0] for r in rows})])))
        joined = joined.join(F.broadcast(coef), "fold_model")
        margin = F.aggregate(F.zip_with("features", "w", lambda a, x: a * x), F.lit(0.0), lambda acc, v: acc + v) \
            + F.col("b")
        out = joined.select(F.col("fold_model").alias("model"), "candidate", "recording_id", "label",
                            F.col("fold").alias("row_fold"), margin.alias("margin"))
    if kernel:
        names = spark.createDataFrame([(i, f, c) for i, (f, c, _, _) in enumerate(kernel)], "spec int, model int, candidate int")
        rows = data.select("recording_id", "label", F.col("fold").alias("row_fold"), "features")
        found = batched.margins(rows, {i: k[2] for i, k in enumerate(kernel)}, {i: k[3] for i, k in enumerate(kernel)})
        scored = found.join(F.broadcast(names), "spec").select(
            "model", "candidate", "recording_id", "label", "row_fold", "margin")
        out = scored if out is None else out.unionByName(scored)
    return out


def forest_fold_scores(data: DataFrame, n_folds: int, candidates: list[dict], seed: int) -> DataFrame:
    """Scores of every row under every (fold, candidate) forest, in the layout of ``linear_scores``.

    Per fold and least leaf size, one forest is grown that holds all candidates of that leaf size.
    """
    weighted = mdl.sized(data.withColumn("weight", F.lit(1.0)))
    by_leaf: dict[int, dict[int, dict]] = {}
    for c, p in enumerate(candidates):
        by_leaf.setdefault(p.get("min_samples_leaf", 1), {})[c] = p

    def grow(job):
        fold, leaf = job
        settings = by_leaf[leaf].values()
        model = mdl.fit_forest(weighted.filter(F.col("fold") != fold), max(p["n_estimators"] for p in settings),
                               max(p["max_depth"] for p in settings), leaf,
                               min(p.get("ccp_alpha", 0.0) for p in settings), seed)
        return forests.read_forest(model)

    jobs = [(fold, leaf) for fold in range(n_folds) for leaf in by_leaf]
    with ThreadPoolExecutor(THREADS) as pool:
        grown = dict(zip(jobs, pool.map(grow, jobs)))
    weighted.unpersist()
    rows = data.select("recording_id", "label", F.col("fold").alias("row_fold"), "features")
    scored = [forests.score_settings(rows, [(grown[fold, leaf], by_leaf[leaf]) for leaf in by_leaf])
              .withColumn("model", F.lit(fold)) for fold in range(n_folds)]
    staged = store(reduce(DataFrame.unionByName, scored), scratch_path(data.sparkSession, "forest-scores"))
    return staged.withColumnRenamed("score", "margin")


def _with_prediction(scores: DataFrame, family: str) -> DataFrame:
    if "prediction" in scores.columns:
        return scores
    return scores.withColumn("prediction", F.when(F.col("margin") > 0, 1).otherwise(0))


def fold_scores(scores: DataFrame, family: str) -> DataFrame:
    """F2 per candidate, fold and split ('validation' = the held-out fold)."""
    tagged = _with_prediction(scores, family).withColumn(
        "split", F.when(F.col("row_fold") == F.col("model"), "validation").otherwise("train"))
    counts = ev.confusion_counts(tagged, ["candidate", "model", "split"])
    return counts.select("candidate", F.col("model").cast("int").alias("fold"), "split",
                         cls.f_beta(2).alias("score"))


def _data(spark: SparkSession, base_dir: str, out: str):
    table = run_feature_job(spark, base_dir, f"{out}/feature_job")["features"]
    return table, fit_rows(table)


def _folded(data: DataFrame, n_folds: int, seed: int | None) -> DataFrame:
    if seed is None:
        return splits.ordered_folds(data, k=n_folds)
    return splits.stratified_folds(data, k=n_folds, seed=seed)


def _fit_and_score(spark, family, folded, n_folds, candidates, seed, max_iter=SEARCH_ITER, tol=SEARCH_TOL,
                   refit=True):
    if family == "forest":
        fitted = {}
        scores = forest_fold_scores(folded, n_folds, candidates, seed)
    else:
        fitted = linear_models(family, folded, n_folds, candidates, max_iter, tol, refit)
        scores = linear_scores(spark, folded, fitted, list(range(n_folds)))
    return fitted, scores


def tune_and_evaluate(spark: SparkSession, base_dir: str, family: str, out_dir: str | None = None,
                      candidates: list[dict] | None = None, table: DataFrame | None = None) -> DataFrame:
    """Search, winner by mean validation F2 (first on ties), refit, held-out report.

    Writes fold scores, out-of-fold predictions of the winner with per-fold
    ROC and confusion matrices, test predictions, test ROC and the report
    (and, for forests, ranked importances).  ``table`` is a stored feature
    table to use instead of building one.
    """
    out = out_dir or scratch_path(spark, f"{family}-tune")
    grid, n_folds, seed = SEARCHES[family]
    candidates = candidates or grid
    table, data = _data(spark, base_dir, out) if table is None else (table, fit_rows(table))
    folded = _folded(data, n_folds, seed).cache()
    fitted, scores = _fit_and_score(spark, family, folded, n_folds, candidates, seed)
    per_fold = store(fold_scores(scores, family), f"{out}/fold_scores")
    means = (per_fold.filter(F.col("split") == "validation").groupBy("candidate")
             .agg(F.avg("score").alias("cv_f2")).orderBy(F.col("cv_f2").desc(), "candidate").first())
    best, cv_f2 = int(means["candidate"]), float(means["cv_f2"])

    oof = _with_prediction(scores, family).filter(
        (F.col("candidate") == best) & (F.col("row_fold") == F.col("model")))
    oof = store(oof.select("recording_id", F.col("model").alias("fold"), "label", F.col("margin").alias("score"),
                           "prediction"), f"{out}/fold_predictions")
    write_results(ev.roc_curve(oof, ["fold"]), f"{out}/fold_roc")
    write_results(ev.confusion_matrix(oof, ["fold"]), f"{out}/fold_confusion")

    test = held_out_rows(table).withColumn("fold", F.lit(-1))
    if family == "forest":
        p = candidates[best]
        model = mdl.fit_forest(mdl.sized(data.withColumn("weight", F.lit(1.0))), p["n_estimators"], p["max_depth"],
                               p["min_samples_leaf"], p["ccp_alpha"], seed)
        test_scores = mdl.forest_scores(model, test).withColumnRenamed("score", "margin")
        write_results(importance_table(spark, model), f"{out}/feature_importance")
    else:
        test_scores = linear_scores(spark, test, {(-1, best): fitted[(-1, best)]}, [-1])
    preds = store(_with_prediction(test_scores, family).select(
        "recording_id", "label", F.col("margin").alias("score"), "prediction").withColumn("run", F.lit(0)),
        f"{out}/test_predictions")
    write_results(ev.roc_curve(preds, ["run"]).drop("run"), f"{out}/test_roc")
    report = ev.metric_table(preds, ["run"]).join(ev.roc_auc(preds, ["run"]).select("run", "auc"), "run", "left")
    result = report.select(F.lit(family).alias("family"), F.lit(best).alias("candidate"),
                           F.lit(params_text(candidates[best])).alias("params"), F.lit(cv_f2).alias("cv_f2"),
                           "rows", "accuracy", "precision", "recall", "f1", "f2", "f4", "mcc", "auc")
    folded.unpersist()
    return store(result, f"{out}/test_report")


def validation_curves(spark: SparkSession, base_dir: str, family: str, out_dir: str | None = None) -> DataFrame:
    """Train and validation F2 per fold along each preset sweep, reduced to mean ± population std."""
    out = out_dir or scratch_path(spark, f"{family}-curves")
    sweeps, n_folds, seed = CURVES[family]
    _, data = _data(spark, base_dir, out)
    folded = _folded(data, n_folds, seed).cache()
    parts = None
    for name, candidates in sweeps:
        _, scores = _fit_and_score(spark, family, folded, n_folds, candidates, seed,
                                   max_iter=1000 if family == "logistic" else SEARCH_ITER, refit=False)
        labels = spark.createDataFrame([(i, json.dumps(c, sort_keys=True)) for i, c in enumerate(candidates)],
                                       "candidate int, params string")
        part = fold_scores(scores, family).join(F.broadcast(labels), "candidate").withColumn("curve", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    per_fold = store(parts, f"{out}/fold_scores")
    summary = per_fold.groupBy("curve", "candidate", "params", "split").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("std"))
    summary = summary.select("curve", "candidate", "params", "split", "mean", "std",
                             (F.col("mean") - F.col("std")).alias("lower"),
                             (F.col("mean") + F.col("std")).alias("upper"))
    folded.unpersist()
    return store(summary, f"{out}/summary")


def svm_tune_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    return tune_and_evaluate(spark, base_dir, "svm")


def logistic_tune_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    return tune_and_evaluate(spark, base_dir, "logistic")


def adaline_tune_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    return tune_and_evaluate(spark, base_dir, "adaline")


def forest_tune_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    return tune_and_evaluate(spark, base_dir, "forest")


def svm_validation_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation_curves(spark, base_dir, "svm")


def logistic_validation_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation_curves(spark, base_dir, "logistic")


def adaline_validation_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation_curves(spark, base_dir, "adaline")


def forest_validation_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation_curves(spark, base_dir, "forest")


def best_model(spark: SparkSession, base_dir: str, family: str = "logistic",
               out_dir: str | None = None) -> DataFrame:
    """Refit of the search winner on all training recordings, kept as raw-feature coefficients."""
    out = out_dir or scratch_path(spark, f"{family}-best")
    grid, n_folds, seed = SEARCHES[family]
    _, data = _data(spark, base_dir, out)
    folded = _folded(data, n_folds, seed).cache()
    fitted, scores = _fit_and_score(spark, family, folded, n_folds, grid, seed)
    means = (fold_scores(scores, family).filter(F.col("split") == "validation").groupBy("candidate")
             .agg(F.avg("score").alias("cv_f2")).orderBy(F.col("cv_f2").desc(), "candidate").first())
    best = int(means["candidate"])
    kind, model, sc = fitted[(-1, best)]
    w, b = _raw_space(model, sc.mean, sc.scale)
    rows = [(family, best, params_text(grid[best]), float(means["cv_f2"]), name, float(v))
            for name, v in zip(FEATURE_NAMES, w)]
    rows.append((family, best, params_text(grid[best]), float(means["cv_f2"]), mdl.INTERCEPT, b))
    folded.unpersist()
    return store(spark.createDataFrame(
        rows, "family string, candidate int, params string, cv_f2 double, feature string, coefficient double"),
        f"{out}/model")
