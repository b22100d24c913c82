"""Windows, alarms, dropouts and upload quality: SQL, worked examples and checks against whole recordings."""

from __future__ import annotations

import numpy as np
import pytest

from fallwatch.functions.channels import CHANNELS, STATS
from fallwatch.operators.dropouts import channel_gaps
from fallwatch.operators.windows import alarm_starts, window_features
from fallwatch.plans import evaluation, ingest, models, monitoring
from tests.support import assert_matches_sql, close

SAMPLES = "recording_id string, sample_idx long, time_s double, " + ", ".join(f"{c} double" for c in CHANNELS)


@pytest.mark.parametrize("name,sql", [
    ("sensor_dropouts", monitoring.SENSOR_DROPOUTS_SQL), ("quarantine_report", monitoring.QUARANTINE_REPORT_SQL)])
def test_monitoring_jobs_match_sql(spark, sf_small, odd_dir, name, sql):
    for folder in (sf_small, odd_dir):
        assert_matches_sql(getattr(monitoring, name)(spark, folder), folder, sql)


def test_error_breakdown_matches_sql(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        assert_matches_sql(evaluation.error_breakdown(spark, folder), folder, evaluation.ERROR_BREAKDOWN_SQL)


def test_quarantine_counts_every_rejected_file(spark, sf_mid):
    report = monitoring.quarantine_report(spark, sf_mid).collect()
    rejected = ingest.validate_recordings(spark, sf_mid).where("not accepted").count()
    assert sum(r.rejected for r in report) == rejected
    assert all(r.week.weekday() == 0 for r in report)


@pytest.mark.parametrize("block", [2, 3, 8192])
def test_gaps_over_blocks(spark, block):
    # Positions 0 to 5 hold 5, null, null, 7, no row, 6; the second recording starts late and ends without a value.
    rows = [("a", i, 0.0, *[v] * 9) for i, v in [(0, 5.0), (1, None), (2, None), (3, 7.0), (5, 6.0)]]
    rows += [("b", i, 0.0, *[v] * 9) for i, v in [(7, 1.0), (8, 1.0), (21, None)]]
    rows += [("c", 3, 0.0, *[None] * 9)]
    got = {(r[0], r[1]): tuple(r)[2:] for r in channel_gaps(spark.createDataFrame(rows, SAMPLES), block).collect()}
    assert len(got) == 27
    want = {"a": (6, 3, 0.5, 2, 0.02), "b": (22, 20, 20 / 22, 2, 0.13), "c": (4, 4, 1.0, 1, 0.04)}
    assert all(close(row, want[recording], 1e-12) for (recording, _), row in got.items())


def _features(values):
    """The seven statistics of each channel of a (samples, channels) array, as the feature job defines them."""
    stats = {"mean": np.mean, "std": lambda x: x.std(ddof=1), "var": lambda x: x.var(ddof=1), "min": np.min, "max": np.max,
             "range": np.ptp, "rms": lambda x: np.sqrt(np.mean(x * x))}
    return [float(stats[s](values[:, c][~np.isnan(values[:, c])])) for c in range(9) for s in STATS]


def test_window_features_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(50, 0.1, (57, 9))
    values[:, 4] = 12.3
    values[rng.random(values.shape) < 0.1] = np.nan
    places = [i for i in range(60) if i not in (4, 20, 21)]
    rows = [("a", i, i / 100, *[None if np.isnan(v) else float(v) for v in row]) for i, row in zip(places, values)]
    got = {r.window: r for r in window_features(spark.createDataFrame(rows, SAMPLES), size=20).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5]
    for w, row in got.items():
        inside = [k for k, i in enumerate(places) if 10 * w <= i < 10 * w + 20]
        assert (row.samples, row.start_s) == (len(inside), places[inside[0]] / 100)
        assert close(tuple(row.features), tuple(_features(values[inside])), 1e-9)


def test_short_recordings_score_as_a_whole(spark, sf_mid):
    windows = monitoring.locate_falls(spark, sf_mid).cache()
    whole = {r.recording_id: r for r in models.predict_scores(spark, sf_mid).collect()}
    last = ingest.ingest_recordings(spark, sf_mid).groupBy("recording_id").agg({"sample_idx": "max"}).collect()
    short = {r[0] for r in last if r[1] < 324} & whole.keys()
    assert short
    for r in windows.where(windows.recording_id.isin(list(short))).collect():
        want = whole[r.recording_id]
        assert (r.window, r.prediction) == (0, want.prediction)
        assert r.margin == pytest.approx(want.margin, abs=1e-6) and r.probability == pytest.approx(want.probability, abs=1e-6)
    assert windows.count() > len(whole)


def test_alarms_are_unbroken_runs(spark):
    scored = spark.createDataFrame([("a", w, p) for w, p in enumerate([0, 1, 1, 0, 1])] + [("a", 6, 1), ("b", 0, 1)],
                                   "recording_id string, window long, prediction int")
    assert sorted(map(tuple, alarm_starts(scored).collect())) == [("a", 1), ("a", 4), ("a", 6), ("b", 0)]


def test_alarm_report_adds_up(spark, sf_small):
    report = monitoring.alarm_report(spark, sf_small).collect()
    clean = ingest.ingest_recordings(spark, sf_small)
    falls = clean.where("movement = 2").select("recording_id").distinct().count()
    assert sum(r.falls for r in report) == falls
    assert sum(r.hours for r in report) == pytest.approx(clean.where("movement <> 2").count() * 0.01 / 3600)
    assert all(r.falls_found <= r.falls and (r.hours > 0 or r.false_alarms_per_hour is None) for r in report)
