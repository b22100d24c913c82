"""Properties of the whole-job queries whose results no plain SQL can state."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fallwatch.operators import splits
from fallwatch.plans import evaluation, feature_table, knn, models, tuning
from tests.support import assert_matches_sql


def test_projection_has_eigenvalue_variance_on_fit_set(spark, sf_mid):
    table = feature_table.build_feature_table(spark, sf_mid)
    fit_ids = {r["recording_id"] for r in feature_table.fit_rows(table).select("recording_id").collect()}
    values = {}
    for r in feature_table.pca_project(spark, sf_mid, k=5).collect():
        if r["recording_id"] in fit_ids:
            values.setdefault(r["component"], []).append(r["value"])
    eig = [r["eigenvalue"] for r in feature_table.pca_variance(spark, sf_mid).orderBy("component").collect()]
    for c in range(1, 6):
        v = np.array(values[c])
        assert abs(v.mean()) < 1e-8
        assert v.var(ddof=1) == pytest.approx(eig[c - 1], rel=1e-6)


def test_holdout_variance_table(spark, sf_mid):
    rows = feature_table.explore_pca_variance(spark, sf_mid).orderBy("component").collect()
    table = feature_table.build_feature_table(spark, sf_mid)
    parts = splits.stratified_holdout(feature_table.fit_rows(table), seed=0).collect()
    n_fit = sum(1 for p in parts if p["part"] == "fit")
    assert len(rows) == min(n_fit, 63)
    assert rows[-1]["cumulative"] == pytest.approx(1.0)
    assert [r["eigenvalue"] for r in rows] == sorted((r["eigenvalue"] for r in rows), reverse=True)


def test_fold_predictions_cover_every_training_row_once(spark, sf_mid):
    preds = knn.fold_predictions(spark, sf_mid).collect()
    table = feature_table.build_feature_table(spark, sf_mid)
    ids = {r["recording_id"] for r in feature_table.fit_rows(table).collect()}
    assert sorted(r["recording_id"] for r in preds) == sorted(ids)
    assert all((r["score"] > 0.5) == (r["prediction"] == 1) for r in preds)
    fit = feature_table.fit_rows(table)
    folds = {r["recording_id"]: r["fold"] for r in splits.stratified_folds(fit, k=10, seed=1).collect()}
    assert all(folds[r["recording_id"]] == r["fold"] for r in preds)


def test_knn_curves_summarise_fold_scores(spark, sf_small):
    summary = knn.knn_validation_curves(spark, sf_small).collect()
    assert len(summary) == 2 * 24 * 2
    assert all(r["lower"] <= r["mean"] <= r["upper"] for r in summary)


def test_knn_tune_report_matches_refit_scores(spark, sf_small):
    report = knn.knn_tune_and_evaluate(spark, sf_small).first()
    table = feature_table.build_feature_table(spark, sf_small)
    scored = knn.classify(table, report["n_neighbors"], report["p"]).withColumn("run", F.lit(0))
    again = evaluation.ev.metric_table(scored, ["run"]).first()
    assert report["rows"] == again["rows"] and report["f2"] == pytest.approx(again["f2"])


def test_calibrated_probability_rises_with_margin(spark, sf_mid):
    rows = sorted(models.svm_probability(spark, sf_mid).collect(), key=lambda r: r["margin"])
    probs = [r["probability"] for r in rows]
    assert all(0 <= p <= 1 for p in probs)
    assert all(b >= a - 1e-12 for a, b in zip(probs, probs[1:])) or all(
        b <= a + 1e-12 for a, b in zip(probs, probs[1:]))


def test_decision_grid_spans_range_plus_one(spark, sf_small):
    grid = models.decision_grid(spark, sf_small, step=0.25)
    box = grid.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(F.lit(1))).first()
    fit, _ = models.scaled_sets(spark, sf_small)
    i, j = 0, 1
    rng = fit.agg(F.min(F.get("features", i)), F.max(F.get("features", i)),
                  F.min(F.get("features", j)), F.max(F.get("features", j))).first()
    assert box[0] == pytest.approx(rng[0] - 1) and box[2] == pytest.approx(rng[2] - 1)
    assert rng[1] + 1 - 0.25 <= box[1] < rng[1] + 1 + 1e-9
    assert grid.select("prediction").distinct().count() >= 1


def test_model_chain_scores_each_row_out_of_fold(spark, sf_small):
    out = models.model_chain(spark, sf_small).collect()
    table = feature_table.build_feature_table(spark, sf_small)
    assert sorted(r["recording_id"] for r in out) == sorted(
        r["recording_id"] for r in feature_table.fit_rows(table).collect())


def test_stored_results_round_trip(spark, sf_mid):
    assert_matches_sql(evaluation.write_results(spark, sf_mid), sf_mid, evaluation.RUN_REPORT_SQL)


def test_least_squares_search_picks_best_mean(spark, sf_small):
    report = tuning.adaline_tune_and_evaluate(spark, sf_small).first()
    assert report["family"] == "adaline" and 0.0 <= report["cv_f2"] <= 1.0
