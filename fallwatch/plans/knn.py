"""Nearest-neighbour classification jobs: scoring, cross-validated search and curves.

The model chain is: standardise with the fitting rows' mean and population
std, project onto their first 15 principal components, then vote among the
k nearest fitting rows.  Every fold refits the chain on the rows outside it.
Neighbours are found once per fold and distance at the largest k; every
smaller k reads a prefix of the same ranked list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import classification as cls
from fallwatch.operators import evaluation as ev
from fallwatch.operators import splits
from fallwatch.operators.decomposition import fit_fold_pcas, fit_pca, model_table, project_by_model, project_with
from fallwatch.operators.neighbors import nearest_neighbors, predicted, votes
from fallwatch.plans.feature_table import DIM, fit_rows, run_feature_job, held_out_rows
from fallwatch.plans.presets import KNN_COMPONENTS
from fallwatch.session import scratch_path
from fallwatch.sources.sinks import store, write_results


def classify(table: DataFrame, k: int, p: int, components: int = KNN_COMPONENTS) -> DataFrame:
    """Score test rows against all training rows: recording_id, label, score, prediction."""
    train, test = fit_rows(table), held_out_rows(table)
    model = fit_pca(train, DIM)
    points = (project_with(train, model, components).select(
        F.lit(0).alias("model"), F.col("recording_id").alias("id"), "label", F.col("pcs").alias("vec"),
        F.lit(True).alias("is_ref"), F.lit(False).alias("is_query"))
        .unionByName(project_with(test, model, components).select(
            F.lit(0).alias("model"), F.col("recording_id").alias("id"), "label", F.col("pcs").alias("vec"),
            F.lit(False).alias("is_ref"), F.lit(True).alias("is_query"))))
    shares = votes(nearest_neighbors(points, k, p), [k])
    return (test.select("recording_id", "label")
            .join(shares.select(F.col("qid").alias("recording_id"), "score"), "recording_id", "left")
            .select("recording_id", "label", "score", predicted(F.col("score")).alias("prediction")))


def cv_votes(data: DataFrame, n_folds: int, ks: list[int], ps: list[int],
             components: int = KNN_COMPONENTS, train: bool = True) -> DataFrame:
    """Votes of every row under every fold's model, for each p and k.

    ``data`` carries recording_id, label, features and fold.  A row is a
    reference for the models of the other folds and a query for all of them:
    its own fold's model gives its validation vote, the others its training vote.
    Without ``train`` only the validation votes are found.
    Returns model (the held-out fold), recording_id, label, split, p, n_neighbors, score.
    """
    spark = data.sparkSession
    models = fit_fold_pcas(data, DIM, "fold", folds=list(range(n_folds)))
    table = model_table(spark, models, components)
    # Few bytes would otherwise be joined into few tasks, each with many copies to project.
    spread = data.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "recording_id")
    copies = spread.select("recording_id", "label", "features", "fold",
                           F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("model"))
    projected = project_by_model(copies, table, "model")
    points = projected.select("model", F.col("recording_id").alias("id"), "label", F.col("pcs").alias("vec"),
                              (F.col("fold") != F.col("model")).alias("is_ref"),
                              (F.lit(train) | (F.col("fold") == F.col("model"))).alias("is_query"))
    # Each distance reads the points several times; stored, they are projected once and later plans stay small.
    points = store(points, scratch_path(spark, "knn-points"))
    out = None
    for p in ps:
        shares = votes(nearest_neighbors(points, max(ks), p), ks).withColumn("p", F.lit(p))
        out = shares if out is None else out.unionByName(shares)
    rows = data.select(F.col("recording_id").alias("qid"), "label", "fold")
    return (out.join(rows, "qid")
            .select("model", F.col("qid").alias("recording_id"), "label",
                    F.when(F.col("fold") == F.col("model"), "validation").otherwise("train").alias("split"),
                    "p", "n_neighbors", "score"))


def fold_f2(cv: DataFrame, ks: list[int], ps: list[int], n_folds: int) -> DataFrame:
    """F2 of class 1 per p, k, fold and split; an empty side scores 0."""
    scored = cv.withColumn("prediction", predicted(F.col("score")))
    counts = ev.confusion_counts(scored, ["p", "n_neighbors", "model", "split"])
    f2 = counts.select("p", "n_neighbors", F.col("model").alias("fold"), "split", cls.f_beta(2).alias("score"))
    spark = cv.sparkSession
    grid = spark.createDataFrame([(p, k, f, s) for p in ps for k in ks for f in range(n_folds)
                                  for s in ("train", "validation")],
                                 "p int, n_neighbors int, fold int, split string")
    return (grid.join(f2, ["p", "n_neighbors", "fold", "split"], "left")
            .withColumn("score", F.coalesce(F.col("score"), F.lit(0.0))))


def _data(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return fit_rows(run_feature_job(spark, base_dir, out)["features"])


def _table(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    return run_feature_job(spark, base_dir, out)["features"]


def knn_euclidean(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return classify(_table(spark, base_dir), k, 2)


def knn_manhattan(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return classify(_table(spark, base_dir), k, 1)


GRID_KS = list(range(10, 25))
GRID_PS = [1, 2]


def _grid_scores(data: DataFrame, n_folds: int = 10) -> DataFrame:
    folded = splits.ordered_folds(data, k=n_folds)
    scores = fold_f2(cv_votes(folded, n_folds, GRID_KS, GRID_PS), GRID_KS, GRID_PS, n_folds)
    candidate = ((F.col("n_neighbors") - GRID_KS[0]) * len(GRID_PS) + (F.col("p") - 1)).cast("int")
    return scores.select(candidate.alias("candidate"), F.col("n_neighbors").cast("int").alias("n_neighbors"),
                         F.col("p").cast("int").alias("p"), F.col("fold").cast("int").alias("fold"),
                         "split", "score")


def grid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten ordered folds; n_neighbors 10..24 (outer) x p in {1, 2} (inner)."""
    return _grid_scores(_data(spark, base_dir))


CURVE_KS = list(range(1, 25))


def _curve_scores(data: DataFrame, n_folds: int = 5, seed: int = 42) -> DataFrame:
    folded = splits.stratified_folds(data, k=n_folds, seed=seed)
    scores = fold_f2(cv_votes(folded, n_folds, CURVE_KS, GRID_PS), CURVE_KS, GRID_PS, n_folds)
    return scores.select(F.col("p").cast("int").alias("p"), F.col("n_neighbors").cast("int").alias("n_neighbors"),
                         F.col("fold").cast("int").alias("fold"), "split", "score")


def validation_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five shuffled folds (seed 42); n_neighbors 1..24 for p = 1 and p = 2."""
    return _curve_scores(_data(spark, base_dir))


def fold_predictions(spark: SparkSession, base_dir: str, n_neighbors: int = 10, p: int = 2,
                     n_folds: int = 10, seed: int = 1) -> DataFrame:
    folded = splits.stratified_folds(_data(spark, base_dir), k=n_folds, seed=seed)
    cv = cv_votes(folded, n_folds, [n_neighbors], [p], train=False)
    return cv.select("recording_id", F.col("model").cast("int").alias("fold"), "label", "score",
                     predicted(F.col("score")).alias("prediction"))


def _summary(scores: DataFrame, keys: list[str]) -> DataFrame:
    agg = scores.groupBy(*keys).agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("std"))
    return agg.select(*keys, "mean", "std", (F.col("mean") - F.col("std")).alias("lower"),
                      (F.col("mean") + F.col("std")).alias("upper"))


def knn_validation_curves(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or scratch_path(spark, "knn-curves")
    data = _data(spark, base_dir, f"{out}/feature_job")
    per_fold = store(_curve_scores(data), f"{out}/fold_scores")
    return store(_summary(per_fold, ["p", "n_neighbors", "split"]), f"{out}/summary")


def knn_tune_and_evaluate(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          table: DataFrame | None = None) -> DataFrame:
    """Search, refit of the winner on all training rows, held-out report.

    ``table`` is a stored feature table to use instead of building one.
    """
    out = out_dir or scratch_path(spark, "knn-tune")
    table = _table(spark, base_dir, f"{out}/feature_job") if table is None else table
    scores = store(_grid_scores(fit_rows(table)), f"{out}/fold_scores")
    means = (scores.filter(F.col("split") == "validation")
             .groupBy("candidate", "n_neighbors", "p").agg(F.avg("score").alias("cv_f2")))
    best = means.orderBy(F.col("cv_f2").desc(), "candidate").first()
    k, p = int(best["n_neighbors"]), int(best["p"])
    predictions = store(classify(table, k, p), f"{out}/test_predictions")
    scored = predictions.withColumn("run", F.lit(0))
    report = ev.metric_table(scored, ["run"])
    auc = ev.roc_auc(scored, ["run"]).select("run", "auc")
    write_results(ev.roc_curve(scored, ["run"]).drop("run"), f"{out}/test_roc")
    result = report.join(auc, "run", "left").select(
        F.lit(k).alias("n_neighbors"), F.lit(p).alias("p"), F.lit(float(best["cv_f2"])).alias("cv_f2"),
        "rows", "accuracy", "precision", "recall", "f1", "f2", "f4", "mcc", "auc")
    return store(result, f"{out}/test_report")
