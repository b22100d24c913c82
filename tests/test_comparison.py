"""Thresholds, comparison of runs and feature drift against SQL and plain versions."""

from __future__ import annotations

import random
from math import comb

import numpy as np
import pytest

from fallwatch.operators.comparison import coin_p_value
from fallwatch.operators.drift import period_distances
from fallwatch.plans import evaluation, monitoring
from tests.support import assert_matches_sql


@pytest.mark.parametrize("job,sql", [(evaluation.choose_thresholds, evaluation.CHOOSE_THRESHOLDS_SQL),
                                     (evaluation.compare_runs, evaluation.COMPARE_RUNS_SQL)])
def test_reports_match_sql(spark, sf_mid, odd_dir, job, sql):
    for folder in (sf_mid, odd_dir):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_threshold_rules(spark, tmp_path):
    # Run a has a repeated row and one that isn't a number; run b has no fall in its folds, run c no score.
    rows = [("a", 0, 1, 0.9), ("a", 0, 0, 0.8), ("a", 1, 0, float("nan")), ("a", None, 1, 0.9), ("a", None, 1, 0.1),
            ("b", 0, 0, 0.3), ("b", None, 1, 0.4), ("c", 0, 1, None), ("d", 0, 1, 0.2)]
    table = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)] + [(0, *rows[0], 1)],
                                  "score_id long, run_id string, fold int, label int, score double, prediction int")
    table.write.parquet(str(tmp_path / "model_scores.parquet"))
    got = {r[0]: tuple(r)[1:] for r in evaluation.choose_thresholds(spark, str(tmp_path)).collect()}
    assert got == {"a": (0.9, 1.0, pytest.approx(5 / 9), 1.0), "b": (None, None, None, 1.0),
                   "c": (None, None, None, None), "d": (0.2, 1.0, None, None)}


def test_coin_p_values():
    assert coin_p_value(1, 5) == pytest.approx(0.21875)
    for n in (0, 1, 2, 7, 40, 301, 900):
        for k in {0, n // 4, max(n // 2 - 1, 0), n // 2}:
            want = min(1.0, 2 * sum(comb(n, i) for i in range(k + 1)) / 2 ** n)
            assert coin_p_value(k, n - k) == coin_p_value(n - k, k) == pytest.approx(want, rel=1e-9, abs=1e-150)
    # Two standard deviations (of 15811 tosses) from the middle, at the middle, and as far as possible.
    assert coin_p_value(5 * 10**8 - 31623, 5 * 10**8 + 31623) == pytest.approx(0.0455, abs=1e-4)
    assert coin_p_value(0, 10**9) == 0 and coin_p_value(5 * 10**8, 5 * 10**8) == 1


def _distance(new, old):
    points = np.array(sorted({*new, *old}))
    return max(abs(np.mean(np.array(new) <= x) - np.mean(np.array(old) <= x)) for x in points)


def test_distances_match_plain_version(spark):
    rng = random.Random(2)
    rows = [("f", p, rng.choice([None, *range(8)])) for p in (0, 1, 2, 5, 6, 7, 12) for _ in range(9)]
    rows += [("g", 0, 1), ("g", 0, 2), ("g", 3, 2), ("g", 3, 3), ("g", 4, None), ("h", 1, None), ("h", 2, 1)]
    df = spark.createDataFrame([(f, p, None if v is None else float(v)) for f, p, v in rows], "feature string, period int, value double")
    got = {(r.feature, r.period): (r.recordings, r.earlier, r.distance) for r in period_distances(df).collect()}
    assert got["g", 3] == (2, 2, 0.5)
    assert len(got) == 12
    for (feature, period), (n, earlier, distance) in got.items():
        new = [v for f, p, v in rows if f == feature and p == period and v is not None]
        old = [v for f, p, v in rows if f == feature and p < period and v is not None]
        assert (n, earlier) == (len(new), len(old))
        assert distance == (pytest.approx(_distance(new, old)) if new and old else None)


def test_drift_covers_all_recordings(spark, sf_small):
    rows = monitoring.feature_drift(spark, sf_small).collect()
    assert {r.week.weekday() for r in rows} == {0} and len({r.feature for r in rows}) == 63
    by_key = {(r.week, r.feature): r for r in rows}
    last = max(r.week for r in rows)
    table = monitoring.build_feature_table(spark, sf_small)
    latest = by_key[last, "acc_X_mean"]
    assert latest.recordings + latest.earlier == table.where("features[0] IS NOT NULL").count()
    for (week, feature), r in by_key.items():
        assert r.distance is None or 0 <= r.distance <= 1
        if feature.endswith("_std"):
            assert r.distance == by_key[week, feature.replace("_std", "_var")].distance
