"""Tuning jobs: short candidate lists, and winners that agree with the fold scores they come from."""

from __future__ import annotations

import pytest

from fallwatch.operators import models as mdl
from fallwatch.operators import splits
from fallwatch.operators.scaling import fit_scaler, standardize
from fallwatch.plans import tuning
from fallwatch.plans.feature_table import DIM, build_feature_table, fit_rows
from fallwatch.plans.models import weighted

SHORT = {"logistic": [{"penalty": "l2", "C": 0.1}, {"penalty": "l1", "C": 0.1}],
         "svm": [{"kernel": "linear", "C": 0.001}, {"kernel": "linear", "C": 0.01}]}


@pytest.mark.parametrize("family", SHORT)
def test_search_reports_the_best_candidate(spark, sf_mid, tmp_path, family):
    report = tuning.tune_and_evaluate(spark, sf_mid, family, str(tmp_path), SHORT[family]).first()
    scores = spark.read.parquet(str(tmp_path / "fold_scores")).where("split = 'validation'").collect()
    means = [sum(r.score for r in scores if r.candidate == c) / 10 for c in (0, 1)]
    assert len(scores) == 20 and report.cv_f2 == pytest.approx(max(means))
    assert means[report.candidate] == pytest.approx(max(means))
    predictions = spark.read.parquet(str(tmp_path / "test_predictions"))
    assert report.rows == predictions.count() and 0 <= report.auc <= 1


def test_search_models_equal_single_fits(spark, sf_mid):
    data = splits.stratified_folds(fit_rows(build_feature_table(spark, sf_mid)), k=3, seed=1).cache()
    for family, candidates in SHORT.items():
        found = tuning.linear_models(family, data, 3, candidates[:1])
        _, model, scaler = found[(1, 0)]
        part = weighted(data.where("fold <> 1"))
        scaled = standardize(part, fit_scaler(part, DIM)).cache()
        want = (mdl.fit_logistic(scaled, 0.1) if family == "logistic" else mdl.fit_linear_svm(scaled, 0.001))
        assert model.coefficients == pytest.approx(want.coefficients, abs=1e-4)
        assert set(found) == {(f, 0) for f in (-1, 0, 1, 2)}
