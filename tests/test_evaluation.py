"""Model-score reports against their plain-SQL statement and hand-computed cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fallwatch.functions import classification as cls
from fallwatch.operators import evaluation as ev
from fallwatch.plans import evaluation
from tests.support import assert_matches_sql

JOBS = [
    ("confusion_matrix", evaluation.CONFUSION_MATRIX_SQL),
    ("accuracy", evaluation.ACCURACY_SQL),
    ("precision", evaluation.PRECISION_SQL),
    ("recall", evaluation.RECALL_SQL),
    ("f_beta", evaluation.F_BETA_SQL),
    ("fall_f1", evaluation.FALL_F1_SQL),
    ("mcc", evaluation.MCC_SQL),
    ("roc_curve", evaluation.ROC_CURVE_SQL),
    ("roc_auc", evaluation.ROC_AUC_SQL),
    ("fold_roc", evaluation.FOLD_ROC_SQL),
    ("fold_confusion", evaluation.FOLD_CONFUSION_SQL),
    ("holdout_report", evaluation.HOLDOUT_REPORT_SQL),
    ("run_report", evaluation.RUN_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_report_matches_sql_on_dirty_tables(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(evaluation, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_report_matches_sql(spark, sf_mid, name, sql):
    assert_matches_sql(getattr(evaluation, name)(spark, sf_mid), sf_mid, sql)


def _scored(spark, labels, preds, scores=None):
    scores = scores or [None] * len(labels)
    rows = [("r", i, y, p, s) for i, (y, p, s) in enumerate(zip(labels, preds, scores))]
    return spark.createDataFrame(rows, "run_id string, score_id long, label int, prediction int, score double")


def test_metrics_on_known_counts(spark):
    # TP 3, FP 2, FN 1, TN 4
    labels = [1, 1, 1, 0, 0, 1, 0, 0, 0, 0]
    preds = [1, 1, 1, 1, 1, 0, 0, 0, 0, 0]
    row = ev.metric_table(_scored(spark, labels, preds), ["run_id"]).first()
    assert row["accuracy"] == pytest.approx(0.7)
    assert row["precision"] == pytest.approx(0.6)
    assert row["recall"] == pytest.approx(0.75)
    assert row["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert row["f2"] == pytest.approx(0.714286, abs=1e-6)
    assert row["f4"] == pytest.approx(0.739130, abs=1e-6)
    assert row["mcc"] == pytest.approx(0.408248, abs=1e-6)


def test_no_predicted_positives_gives_zero(spark):
    row = ev.metric_table(_scored(spark, [1, 0, 1], [0, 0, 0]), ["run_id"]).first()
    assert row["precision"] == 0.0 and row["mcc"] == 0.0 and row["f2"] == 0.0


def test_auc_with_tied_scores(spark):
    df = _scored(spark, [0, 0, 1, 1], [0, 0, 0, 1], [0.1, 0.5, 0.5, 0.9])
    assert ev.roc_auc(df, ["run_id"]).first()["auc"] == pytest.approx(0.875)


def test_auc_unchanged_by_increasing_transform(spark):
    labels = [0, 1, 0, 1, 1, 0, 1, 0]
    scores = [0.2, 0.8, 0.4, 0.4, 0.9, 0.1, 0.3, 0.7]
    a = ev.roc_auc(_scored(spark, labels, [0] * 8, scores), ["run_id"]).first()["auc"]
    b = ev.roc_auc(_scored(spark, labels, [0] * 8, [s ** 3 + 5 for s in scores]), ["run_id"]).first()["auc"]
    assert a == pytest.approx(b)


def test_roc_points_rise_to_one_and_survive_repartitioning(spark):
    labels = [i % 3 == 0 for i in range(200)]
    scores = [round((i * 37 % 101) / 101, 2) for i in range(200)]
    df = _scored(spark, [int(y) for y in labels], [0] * 200, scores)
    curve = ev.roc_curve(df.repartition(7), ["run_id"]).orderBy("point").collect()
    assert curve[0]["fpr"] == 0.0 and curve[0]["threshold"] is None
    fpr = [r["fpr"] for r in curve]
    tpr = [r["tpr"] for r in curve]
    assert fpr == sorted(fpr) and tpr == sorted(tpr)
    assert fpr[-1] == pytest.approx(1.0) and tpr[-1] == pytest.approx(1.0)
    again = ev.roc_curve(df.repartition(3), ["run_id"]).orderBy("point").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in curve]


def test_ratio_expression_handles_zero(spark):
    row = spark.range(1).select(cls.ratio(F.lit(0), F.lit(0)).alias("x")).first()
    assert row["x"] == 0.0
