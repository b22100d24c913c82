"""Resampling and class profiles: plain-SQL statement, known answers and index gaps."""

from __future__ import annotations

import numpy as np
import pytest

from fallwatch.operators.signals import class_profile, resample_linear
from fallwatch.plans import signals
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name,sql", [("resample_linear", signals.RESAMPLE_LINEAR_SQL),
                                      ("class_profile", signals.CLASS_PROFILE_SQL),
                                      ("explore_class_profiles", signals.EXPLORE_CLASS_PROFILES_SQL)])
def test_job_matches_sql_on_dirty_tables(spark, odd_dir, name, sql):
    assert_matches_sql(getattr(signals, name)(spark, odd_dir), odd_dir, sql)


def _clean(spark, rows):
    return spark.createDataFrame(rows, "recording_id string, sample_idx long, acc_X double")


def test_known_answer_and_gaps(spark):
    # Indices with gaps: only the order matters, not the index values.
    df = _clean(spark, [("a", 0, 0.0), ("a", 1, 10.0), ("a", 2, 40.0),
                        ("b", 3, 0.0), ("b", 7, 10.0), ("b", 100, 40.0), ("c", 0, 1.0)])
    got = resample_linear(df, 5, ["acc_X"]).collect()
    by_rec = {}
    for r in got:
        by_rec.setdefault(r["recording_id"], {})[r["point_idx"]] = r["value"]
    assert set(by_rec) == {"a", "b"}
    for rec in ("a", "b"):
        assert [by_rec[rec][j] for j in range(5)] == pytest.approx([0, 5, 10, 25, 40])


def test_long_and_short_recordings_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = []
    for rec, n in (("long", 2000), ("short", 3), ("mid", 97)):
        values = rng.normal(size=n)
        rows += [(rec, i, float(v)) for i, v in enumerate(values)]
    df = _clean(spark, rows).repartition(4)
    for m in (2, 7, 648):
        got = resample_linear(df, m, ["acc_X"]).collect()
        for rec in ("long", "short", "mid"):
            v = np.array([x[2] for x in rows if x[0] == rec])
            want = np.interp(np.linspace(0, len(v) - 1, m), np.arange(len(v)), v)
            mine = sorted((r["point_idx"], r["value"]) for r in got if r["recording_id"] == rec)
            assert [j for j, _ in mine] == list(range(m))
            assert np.allclose([x for _, x in mine], want)


def test_profile_of_one_and_three(spark):
    res = spark.createDataFrame([("a", "acc_X", 0, 1.0), ("b", "acc_X", 0, 3.0), ("c", "acc_X", 0, None)],
                                "recording_id string, channel string, point_idx int, value double")
    classes = spark.createDataFrame([("a", "yes"), ("b", "yes"), ("c", "no")], "recording_id string, fall string")
    rows = {r["fall"]: r for r in class_profile(res, classes).collect()}
    assert (rows["yes"]["mean"], rows["yes"]["std"], rows["yes"]["sensor"]) == (2.0, 1.0, "acc")
    assert rows["no"]["mean"] is None and rows["no"]["recordings"] == 1
